"""Training-ready token matrices: documents packed best-fit decreasing into rows of fixed width.

Every task packs the documents it reads, a bounded number of ids at a time, so no text or id
crosses the network. Rows of open room are found by a segment tree over amounts of room.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import id_and_text
from leadline.llm.tokens import text_encoder, tokenizer_file

BUFFER_IDS = 1 << 22  # ids that a task packs together


class RoomTree:
    """Open rows by free room. A node of the segment tree tells whether any row below it is open."""

    def __init__(self, width: int) -> None:
        self.leaves = 1 << width.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns ``(room, row)`` with the least room that is enough."""
        node = need + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: the next larger rooms lie beyond the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.open[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def pack_rows(lengths: list[int], width: int) -> list[list[int]]:
    """Item numbers of each row, best-fit decreasing; no length may exceed ``width``."""
    tree, rows = RoomTree(width), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[i]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], row)
    return rows


def _matrices(path: str, width: int, height: int, end_id: int, pad_id: int) -> Callable:
    names = ("matrix_id", "n_rows", "ids", "cu_seqlens", "position_resets", "starts")

    def packed(pieces: list[tuple], first_id: int) -> Iterator[dict]:
        rows = pack_rows([len(ids) for _, _, ids in pieces], width)
        for k in range(0, len(rows), height):
            part = rows[k:k + height]
            ids = np.full((len(part), width), pad_id, dtype="<u4")
            ends, resets, docs, starts = [0], [], [], []
            for r, row in enumerate(part):
                at = 0
                for i in row:
                    doc, start, own = pieces[i]
                    ids[r, at:at + len(own)] = own
                    resets.append(r * width + at)
                    at += len(own)
                    ends.append(r * width + at)
                    docs.append(doc)
                    starts.append(start)
                if at < width:
                    ends.append((r + 1) * width)
            yield {"matrix_id": first_id + k // height, "n_rows": len(part), "ids": ids.tobytes(),
                   "cu_seqlens": ends, "position_resets": resets, "starts": starts, "doc_ids": docs}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces, held = text_encoder(path), [], 0
        next_id = TaskContext.get().partitionId() << 32

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal pieces, held, next_id
            for matrix in packed(pieces, next_id):
                next_id += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([matrix["matrix_id"]], pa.int64()), pa.array([matrix["n_rows"]], pa.int32()),
                     pa.array([matrix["ids"]], pa.binary()),
                     *[pa.array([matrix[c]], pa.list_(pa.int32())) for c in ("cu_seqlens", "position_resets")],
                     pa.array([matrix["starts"]], pa.list_(pa.int64())),
                     pa.array([matrix["doc_ids"]], pa.list_(doc_type))], [*names, "doc_ids"])
            pieces, held = [], 0

        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                for start in range(0, len(ids), width):
                    pieces.append((doc.as_py(), start, ids[start:start + width]))
                    held += len(pieces[-1][2])
                    if held >= BUFFER_IDS:
                        yield from flush()
        if pieces:
            yield from flush()

    return run


def token_matrices(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 2048,
                   height: int = 64, end_id: int = 50256, pad_id: int = 50256,
                   tokenizer: str | None = None) -> DataFrame:
    """One row per matrix of at most ``height`` rows by ``width`` ids.

    ``ids`` holds the matrix row by row as little-endian 32-bit numbers. The other positions count
    along it: ``cu_seqlens`` are the cumulative lengths of its segments from 0 to its size, a row's
    padding being a segment of its own; ``position_resets`` are the places where a document's
    piece begins and position numbers restart. ``doc_ids`` and ``starts`` say, in that order, which
    document each piece belongs to and how many of its ids come before it, so every document can
    be put together again. A document is its text's ids and ``end_id``; longer ones than
    ``width`` are cut, and none is dropped. NULL texts count as empty; repeated rows are packed each time.
    """
    texts, id_type = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        _matrices(tokenizer_file(tokenizer), width, height, end_id, pad_id),
        "matrix_id long, n_rows int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
        f"starts array<long>, doc_ids array<{id_type}>")
