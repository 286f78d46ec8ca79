"""Benchmark passages in documents, copied exactly or with few edits.

By the q-gram lemma, a region within ``k`` edits of an item of ``m`` characters shares at least
``m + 1 - q - k q`` of its q-grams, all on diagonals that lie at most ``k`` apart. Shared
q-grams are counted in overlapping bands of diagonals; regions whose band reaches that number
are verified by an alignment that stays within the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.texts import bound_batches, id_and_text

GRAM = 10  # bytes of a q-gram
SHORT = 40  # bytes from which an item may have edits
BLOCK_BYTES = 1 << 22  # benchmark text that is sent to the executors at a time
MARKS = 1 << 24  # bits that tell at once whether a q-gram may occur in the benchmark

_IS_SPACE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def normalised(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes in lower case with single spaces for punctuation and white space.

    Also the places of these bytes in the whole lower-case text, and that text.
    """
    low = text.lower()
    if len(low) != len(text):  # a few letters have longer lower-case forms
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    data = np.frombuffer(low.encode("utf-8", "replace"), dtype=np.uint8)
    space = _IS_SPACE[data]
    kept = ~space
    kept[1:] |= ~space[:-1]
    places = np.flatnonzero(kept)
    out = data[places].copy()
    out[space[places]] = 32
    return out, places, data


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``GRAM`` bytes."""
    if len(data) < GRAM:
        return np.empty(0, dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data),), "<u8", padded.tobytes(), 0, (1,))
    n = len(data) - GRAM + 1
    return (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ eight[GRAM - 8:GRAM - 8 + n]


def banded_distance(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """``(edits, start, end)`` of the best match of an item on the diagonals of a region, within the budget.

    The match may begin at each of the bytes that the region has more than the item, and at the
    next one. A row holds one cost per diagonal; insertions within a row go by a running minimum.
    """
    steps = np.arange(len(region) - len(item) + 1)
    cost, start = np.zeros(len(steps), dtype=np.int64), steps
    for i, byte in enumerate(item):
        cross, above = cost + (region[i:i + len(steps)] != byte), np.append(cost[1:], len(item)) + 1
        source = np.where(cross <= above, start, np.append(start[1:], 0))
        reach = np.minimum(cross, above) - steps
        best = np.minimum.accumulate(reach)
        at = np.maximum.accumulate(np.where(reach == best, steps, 0))
        cost, start = best + steps, source[at]
        if cost.min() > budget:
            return None
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), len(item) + end


class BenchmarkIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self.items = []
        self.short = ahocorasick.Automaton()  # items found as runs of whole words, each with the ids that have it
        codes, owners, offsets = [], [], []
        for item_id, text in items:
            data = normalised(text or "")[0]
            data = data[int(data[0] == 32):len(data) - int(data[-1] == 32)] if len(data) else data
            if 0 < len(data) < SHORT:
                word = f" {data.tobytes().decode('latin-1')} "  # one character per byte
                self.short.add_word(word, (len(word), [*self.short.get(word, (0, []))[1], item_id]))
            elif len(data):
                found = grams(data)
                codes.append(found)
                owners.append(np.full(len(found), len(self.items)))
                offsets.append(np.arange(len(found)))
                # as many edits as the rate allows and the lemma can still tell from none
                self.items.append((item_id, data, min(int(error_rate * len(data)), (len(data) - GRAM) // GRAM)))
        self.short.make_automaton()
        code = np.concatenate([np.empty(0, np.uint64), *codes])
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.owner, self.offset = (np.concatenate([np.empty(0, np.int64), *x])[order] for x in (owners, offsets))
        self.marks = np.zeros(MARKS, dtype=bool)
        self.marks[self._mark(self.code)] = True
        self.budget = np.array([k for _, _, k in self.items], dtype=np.int64)
        self.needed = np.array([len(d) + 1 - GRAM - k * GRAM for _, d, k in self.items], dtype=np.int64)

    @staticmethod
    def _mark(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)).astype(np.int64)

    def regions(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item number, first byte, end)`` of regions that share enough q-grams with an item.

        The first byte can lie before the text and the end behind it.
        """
        codes = grams(data)
        places = np.flatnonzero(self.marks[self._mark(codes)])
        if not len(places):
            return
        low, high = (np.searchsorted(self.code, codes[places], side) for side in ("left", "right"))
        count = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        owner, diagonal = self.owner[at], np.repeat(places, count) - self.offset[at]
        width = self.budget[owner] + 1
        band = diagonal // width
        shift = int(-band.min()) + 2 if len(band) else 0
        # a match's diagonals lie in one of the bands of double width that begin at every band
        both = np.concatenate([owner, owner]) * (1 << 40) + np.concatenate([band, band - 1]) + shift
        found, shared = np.unique(both, return_counts=True)
        for key in found[shared >= self.needed[found >> 40]].tolist():
            item, band = key >> 40, (key & (1 << 40) - 1) - shift
            _, pattern, budget = self.items[item]
            yield item, band * (budget + 1) - budget, (band + 2) * (budget + 1) - 1 + budget + len(pattern)

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """``(item id, first character, end character, edits)`` of each passage."""
        data, places, whole = normalised(text)
        found, taken = [], []
        for item, first, end in self.regions(data):
            before, after = max(0, -first), max(0, end - len(data))
            region = np.pad(data[max(0, first):end].astype(np.int16), (before, after), constant_values=-1)
            match = banded_distance(self.items[item][1], region, self.items[item][2])
            if match:
                found.append((match[0], item, max(0, first + match[1]), min(len(data), first + match[2])))
        for edits, item, a, b in sorted(found):  # bands overlap, so a passage may have been seen twice
            if not any(i == item and a < y and x < b for _, i, x, y in taken):
                taken.append((edits, item, a, b))
        passages = [(self.items[item][0], a, b, edits) for edits, item, a, b in taken]
        if len(self.short):
            padded = f" {data.tobytes().decode('latin-1')} ".replace("  ", " ")
            shift = 1 - int(len(data) > 0 and data[0] == 32)
            for last, (length, ids) in self.short.iter(padded):
                first = last - length + 2 - shift
                passages += [(item_id, first, first + length - 2, 0) for item_id in ids]
        if not passages:
            return []
        chars = np.cumsum((whole & 0xC0) != 0x80)  # characters up to each byte
        return sorted((item_id, int(chars[places[a]]) - 1, int(chars[places[b - 1]]), edits) for item_id, a, b, edits in passages)


def _search(items: list[tuple[int, str]], error_rate: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BenchmarkIndex(items, error_rate)
        for batch in batches:
            docs, rows = [], []
            for i, text in enumerate(batch["text"]):
                found = index.matches(text.as_py()) if text.is_valid else []
                docs += [i] * len(found)
                rows += found
            if rows:
                item, first, end, edits = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(docs)), pa.array(item), *[pa.array(c, pa.int64()) for c in (first, end, edits)]],
                    ["doc_id", "item_id", "start", "end", "edits"])
    return run


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 2 * size // BLOCK_BYTES + 1
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       error_rate: float = 0.05) -> DataFrame:
    """One row per benchmark item found in a document: ``doc_id, item_id, start, end, edits``.

    Case, punctuation and white space do not count; ``edits`` (inserted, dropped or changed bytes
    of what is left) are at most ``error_rate`` of an item's length. ``start`` and ``end`` are
    characters of the document. Items with fewer than ``SHORT`` such bytes are found as exact runs of
    whole words; leave out of ``benchmark`` what says too little. NULL texts and items without a
    letter or digit match nothing. Repeated documents each give their rows, repeated items count once.
    The benchmark is searched for in blocks of bounded size, each in one pass over all documents.
    """
    texts, id_type = id_and_text(docs, id_col, text_col)
    found = None
    for items in _blocks(benchmark, item_col, item_text_col):
        rows = texts.mapInArrow(_search(items, error_rate),
                                f"doc_id {id_type}, item_id long, start long, end long, edits long")
        found = rows if found is None else found.union(rows)
    return found.withColumnRenamed("doc_id", id_col)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", error_rate: float = 0.05) -> DataFrame:
    """The rows, with all their columns, in which ``benchmark_passages`` finds nothing. Nothing is shuffled.

    Rows with NULL or empty texts stay, and repeated rows stay or go together.
    """
    def clean(items: list[tuple[int, str]]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, error_rate)
            for batch in batches:
                yield batch.filter(pa.array([not (t.is_valid and index.matches(t.as_py())) for t in batch[text_col]], pa.bool_()))
        return run

    bound_batches(docs.sparkSession)
    for items in _blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
