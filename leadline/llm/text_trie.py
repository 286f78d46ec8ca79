"""Whole texts in compressed tries, and how to deal texts over tasks so that equal ones meet.

Equal texts share their beginning, so tasks take ranges of text prefixes. The bounds come from a
sample of the texts, cut to the shortest prefixes that tell neighbours apart. Texts that share
all of a long beginning are dealt over several tasks by a hash of the whole text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = 256  # characters of a text that a bound is taken from
SAMPLED = 20  # texts looked at for each bound
MOST_SAMPLED = 100_000  # texts looked at for all bounds together


def same_length(a: bytes, b: bytes, start: int = 0) -> int:
    """How many bytes ``a`` and ``b[start:]`` have in common at their beginning."""
    if b.startswith(a, start):
        return len(a)
    n = min(len(a), len(b) - start)
    if n == 0:
        return 0
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n, start)
    return int(differ.argmax()) if differ.any() else n


class Node:
    """The end of an edge, and of a text if it has rows: their number by id and further marks."""

    __slots__ = ("label", "children", "smallest", "rows", "value")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.rows = label, {}, None
        self.smallest = self.value = None


class TextTrie:
    """Texts whose common beginnings are stored once; each keeps the smallest id that it came with."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, row: tuple, n: int = 1) -> Node:
        """Adds ``n`` equal rows, whose first field is the id, and returns the end of the text."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at
            same = same_length(child.label, text, at)
            if same < len(child.label):  # the texts part within the edge
                upper = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + same
        if node.rows is None:
            node.rows = Counter()
        node.rows[row] += n
        if row[0] is not None and (node.smallest is None or row[0] < node.smallest):
            node.smallest = row[0]
        return node

    def texts(self) -> Iterator[tuple[bytes, Node]]:
        """Every text with its end."""
        ahead = [(b"", self.root)]
        while ahead:
            before, node = ahead.pop()
            text = before + node.label
            if node.rows is not None:
                yield text, node
            ahead += [(text, child) for child in node.children.values()]


class PrefixRanges:
    """Numbers the ranges between sorted bounds; a bound that stands there several times is split by hash."""

    def __init__(self, bounds: list[bytes]) -> None:
        self.bounds = bounds

    def part(self, text: bytes) -> int:
        key = text[:4 * PREFIX].decode("utf-8", "ignore")[:PREFIX].encode()
        low, high = bisect_left(self.bounds, key), bisect_right(self.bounds, key)
        return high - crc32(text) % (high - low) if high > low + 1 else high


def prefix_ranges(texts: DataFrame, parts: int) -> PrefixRanges:
    """Ranges of about equal size for the column ``text``; copies of one text count once.

    The sample only decides which task gets which texts, never a result.
    """
    wanted = min(MOST_SAMPLED, SAMPLED * parts)
    share = min(1.0, wanted / max(1, texts.count()))
    found = (texts.sample(share, seed=11)
             .select(F.substring("text", 1, PREFIX).alias("prefix"), F.crc32(F.encode("text", "utf-8")).alias("crc"),
                     F.octet_length("text").alias("size")).distinct().where("prefix IS NOT NULL").collect())
    found = sorted((row["prefix"].encode("utf-8", "surrogatepass"), row["size"] + 64) for row in found)
    total, reached, bounds = sum(size for _, size in found), 0, []
    for k, (prefix, size) in enumerate(found):
        if k and reached * parts >= total * (len(bounds) + 1) and len(bounds) < parts - 1:
            before = found[k - 1][0]
            bounds.append(prefix[:same_length(before, prefix) + 1] if before < prefix else prefix)
        reached += size
    return PrefixRanges(sorted(bounds))
