"""What each of several filters removes, alone and after others, in every order of applying them.

Every text is judged once; what it fails is kept as a bit mask. Copies are found by inserting the
whole texts into tries, first within each task, so that a text with very many copies is sent once
from each, and then within ranges of text prefixes. The masks are counted, and all orders are worked
out from these few counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.text_trie import TextTrie, prefix_ranges
from leadline.llm.texts import bound_batches

FILTERS = "ABCDE"  # few words, repeated words, capitals, markup characters, copies
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT = 50  # distinct words, in percent of all words
MOST_CAPITALS = 2  # A-Z, in percent of all characters
CAPITALS = bytes(range(65, 91))
MARKUP = b"#$%&*|"
SPACE = re.compile(rb"[ \t-\r]")
PIECE = 1 << 22  # bytes whose words are held at a time
HELD = 1 << 26  # bytes of different texts that a task holds before it hands them on


def failed_filters(text: bytes) -> int:
    """The bits of the filters A to D that a UTF-8 text fails. Words lie between ASCII white space."""
    words, distinct, at = 0, set(), 0
    while at < len(text):
        gap = SPACE.search(text, at + PIECE)
        end = gap.end() if gap else len(text)
        found = text[at:end].split()
        words += len(found)
        distinct.update(found)
        at = end
    characters = len(text.decode("utf-8", "surrogatepass"))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (words < LEAST_WORDS, 100 * len(distinct) < LEAST_DISTINCT * words,
             100 * capitals > MOST_CAPITALS * characters, len(text.translate(None, MARKUP)) < len(text))
    return sum(1 << k for k, fail in enumerate(fails) if fail)


def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 6
    types = [id_type, pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["doc_id", "part", "failed", "n", "range", "text"])


def failed_masks(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """``(doc_id, part, failed, n)``: how many rows of an id and part fail just the filters in ``failed``.

    A text fails as a copy if it equals the text of any smaller id. Rows without an id are no
    copies and have none; repeated rows of an id are not copies of each other.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = prefix_ranges(texts.select("text"), parts)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def handed_on(trie: TextTrie, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        """Rows that are copies here are settled; only those of the smallest id take their text along."""
        rows, size = [], 0
        for text, end in trie.texts():
            where = ranges.part(text)
            for (doc, part), n in end.rows.items():
                first = doc is not None and doc == end.smallest
                copy = COPY if doc is not None and not first else 0
                # settled rows go anywhere
                rows.append((doc, part, end.value | copy, n, where if first else len(rows) % parts, text if first else None))
                size += len(text) if first else 0
            if size > 1 << 22 or len(rows) > 1 << 14:
                yield _rows(rows, kind)
                rows, size = [], 0
        yield _rows(rows, kind)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = TextTrie(), None
        for batch in batches:
            kind = batch["doc_id"].type
            for doc, part, text in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), batch["text"]):
                data = text.as_buffer().to_pybytes()
                end = trie.insert(data, (doc, part))
                if end.value is None:
                    end.value = failed_filters(data)
            if trie.size > HELD:
                yield from handed_on(trie, kind)
                trie = TextTrie()
        if kind is not None:
            yield from handed_on(trie, kind)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = TextTrie(), None
        for batch in batches:
            kind = batch["doc_id"].type
            yield batch.filter(batch["text"].is_null()).select(["doc_id", "part", "failed", "n"])
            open_rows = batch.filter(batch["text"].is_valid())
            for *row, failed, n, text in zip(*[open_rows[c].to_pylist() for c in ("doc_id", "part", "failed", "n")],
                                             open_rows["text"]):
                trie.insert(text.as_buffer().to_pybytes(), tuple(row), n).value = failed
        if kind is not None:
            rows = [(doc, part, end.value | (COPY if doc != end.smallest else 0), n, 0, None)
                    for _, end in trie.texts() for (doc, part), n in end.rows.items()]
            yield _rows(rows, kind).select(["doc_id", "part", "failed", "n"])

    return (texts.mapInArrow(judge, f"doc_id {id_type}, part string, failed int, n long, range int, text binary")
            .repartitionById(parts, F.col("range"))
            .mapInArrow(settle, f"doc_id {id_type}, part string, failed int, n long"))


def _total(counts: str, value, of) -> Column:
    """Sum of ``value`` over the masks for which ``of`` holds."""
    return F.aggregate(counts, F.lit(0).cast("long"),
                       lambda total, c: total + F.when(of(c["failed"]), value(c)).otherwise(F.lit(0).cast("long")))


def filter_audit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant`` ones
    fail its filter but went before. ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are removed ones with quality 1 and toxic 1 in ``labels``. ``shapley`` sums what the
    filter removes over all orders. NULL texts are empty, a NULL part is the empty one, repeated
    rows count each time, and no documents give no rows. Of repeated labels, 1 wins.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = [{"filter_order": order, "step": k + 1, "bit": 1 << FILTERS.index(letter),
              "before": sum(1 << FILTERS.index(x) for x in order[:k])}
             for order in orders for k, letter in enumerate(order)]
    marks = (labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                  F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    counts = (failed_masks(docs, id_col=id_col, text_col=text_col, part_col=part_col).join(marks, "doc_id", "left")
              .groupBy("part", "failed").agg(
                  F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                  F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic"))
              .groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts")))
    step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    bit, before = F.col("bit"), F.col("before")

    def removed(failed: Column) -> Column:
        return (failed.bitwiseAND(bit) != 0) & (failed.bitwiseAND(before) == 0)

    share = F.lit(factorial(len(FILTERS)))  # orders in which a filter is the first of those that a text fails
    return counts.select("part", "counts", F.inline(step)).select(
        "part", "filter_order", "step",
        _total("counts", lambda c: c["n"], lambda f: f.bitwiseAND(bit.bitwiseOR(before)) == 0).alias("kept"),
        _total("counts", lambda c: c["n"], removed).alias("removed"),
        _total("counts", lambda c: c["n"], lambda f: (f.bitwiseAND(bit) != 0) & (f.bitwiseAND(before) != 0)).alias("redundant"),
        _total("counts", lambda c: c["n"], lambda f: f == bit).alias("unique_fails"),
        _total("counts", lambda c: c["good"], removed).alias("good_lost"),
        _total("counts", lambda c: c["toxic"], removed).alias("toxic_lost"),
        _total("counts", lambda c: c["n"] * (share / F.bit_count(c["failed"])).cast("long"),
               lambda f: f.bitwiseAND(bit) != 0).alias("shapley"))
