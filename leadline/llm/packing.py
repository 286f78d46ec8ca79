"""Packing tokenised documents into sequences of fixed capacity by hierarchical best fit.

Pieces are dealt into groups of bounded size and packed best-fit decreasing within each. After
that, at most one sequence of a group is half full or less, because two such sequences would
have been one. So merging groups can only save as many sequences as there are groups, and each
group hands just its emptiest sequences, as items, up a tree in which they are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import id_and_text
from leadline.llm.tokens import text_encoder, tokenizer_file
from leadline.session import reliable_checkpoint

GROUP_PIECES = 1 << 16  # pieces packed together at the lowest level
FAN_IN = 16  # groups whose emptiest sequences are packed again together


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, each put, in the given order, where it leaves least room.

    Open bins are kept by free room, and one bit per amount of room says whether there is any.
    """
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, count = 0, 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        fitting = free >> n
        if fitting:
            left = n + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, target = capacity, count
            count += 1
        bins[i], offsets[i] = target, capacity - left
        left -= n
        if left:
            if not room[left]:
                free |= 1 << left
            room[left].append(target)
    return bins, offsets


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, but for the first where they don't fit evenly."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *((s, capacity) for s in range(first, length, capacity))]


def _pieces(path: str, capacity: int, end_id: int) -> Callable:
    columns = ("piece", "start", "length", "ids_crc32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path)
        for batch in batches:
            docs, rows = [], []
            for i, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    docs.append(i)
                    rows.append((k, start, length, zlib.crc32(ids[start:start + length].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(docs, pa.int64())), *[pa.array(c, pa.int64()) for c in zip(*rows)]],
                ["doc_id", *columns])

    return run


def _pack_group(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(table["length"].to_numpy(), capacity)
        first = table["packing_group"][0].as_py() << 32
        return (table.append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets)))
    return run


def _pack_again(capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs sequences as items; ``members`` are the first-level sequences in each, with their shifts."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("used", "descending"), ("sequence_id", "ascending")])
        bins, shift = best_fit(table["used"].to_numpy(), capacity)
        whole: dict[int, dict] = {}
        for row, b, s in zip(table.to_pylist(), bins.tolist(), shift.tolist()):
            to = whole.setdefault(b, {"sequence_id": row["sequence_id"], "used": 0, "members": []})
            to["used"] += row["used"]
            to["members"] += [{"id": m["id"], "shift": m["shift"] + s} for m in row["members"]]
        group = table["packing_group"][0].as_py()
        return pa.Table.from_pylist([{"packing_group": group} | w for w in whole.values()], table.schema)

    return run


def packed_pieces(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                  end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is the ids of its text and ``end_id``; a NULL text counts as empty. Only documents
    longer than ``capacity`` are cut, without loss: ``start`` is the number of the document's ids
    before a piece. The pieces of a sequence follow each other without gaps from offset 0.
    ``ids_crc32`` is the checksum of a piece's ids as little-endian 32-bit numbers. Repeated rows
    are packed as often as they come.
    """
    texts, id_type = id_and_text(docs, id_col, text_col)
    columns = f"doc_id {id_type}, piece long, start long, length long, ids_crc32 long"
    pieces = reliable_checkpoint(texts.mapInArrow(_pieces(tokenizer_file(tokenizer), capacity, end_id), columns))
    groups = pieces.count() // GROUP_PIECES + 1
    packed = reliable_checkpoint(
        pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("packing_group").applyInArrow(_pack_group(capacity), f"{columns}, packing_group long, "
                                               "sequence_id long, offset long"))
    merged = _merge_groups(packed, groups, capacity)
    if merged is not None:
        packed = (packed.join(merged, "sequence_id", "left")
                  .withColumn("sequence_id", F.coalesce("target", "sequence_id"))
                  .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0))))
    return packed.select(F.col("doc_id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                         "sequence_id", "offset")


def _merge_groups(packed: DataFrame, groups: int, capacity: int) -> DataFrame | None:
    """``(sequence_id, target, shift)`` of first-level sequences that moved into another one."""
    open_bins = (packed.groupBy("packing_group", "sequence_id").agg(F.sum("length").alias("used"))
                 .where(F.col("used") < capacity)
                 .withColumn("members", F.array(F.struct(F.col("sequence_id").alias("id"),
                                                         F.lit(0).cast("long").alias("shift")))))
    done = []
    while groups > 1:
        # top-k per group is cut in every task before the shuffle
        order = F.row_number().over(_emptiest_first())
        groups = -(-groups // FAN_IN)
        level = reliable_checkpoint(
            open_bins.withColumn("_rank", order).where(F.col("_rank") <= FAN_IN).drop("_rank")
            .withColumn("packing_group", F.pmod("packing_group", F.lit(groups)))
            .groupBy("packing_group").applyInArrow(_pack_again(capacity), open_bins.schema))
        done.append(level)
        open_bins = level.where(F.col("used") < capacity)
    if not done:
        return None
    # a sequence's last level says where it ended
    moves = None
    for k, level in enumerate(done):
        rows = level.select(F.lit(k).alias("level"), F.col("sequence_id").alias("target"), F.explode("members").alias("m"))
        moves = rows if moves is None else moves.union(rows)
    return (moves.groupBy(F.col("m.id").alias("sequence_id"))
            .agg(F.max_by(F.struct("target", F.col("m.shift").alias("shift")), "level").alias("last"))
            .select("sequence_id", "last.target", "last.shift").where("sequence_id != target OR shift != 0"))


def _emptiest_first():
    from pyspark.sql import Window
    return Window.partitionBy("packing_group").orderBy("used", "sequence_id")
