"""Documents whose word shingle sets are similar, found with partition-and-enumerate signatures.

Sets are sorted into bands of similar size. Two sets with Jaccard similarity of at least ``s``
differ in at most ``k = (1 - s) / (1 + s) * (|a| + |b|)`` features, so within a band ``k`` has an
upper bound. The feature domain is split by hash into groups of ``SPLIT`` partitions, with enough
groups that at least one group of two similar sets has at most ``SPLIT - KEPT`` partitions that
differ. Every way to choose ``KEPT`` partitions of a group, with the features in them, is a
signature, so similar sets share at least one. Sets that share signatures, directly or through
others, are candidates. Of a crowded group of them, each is first compared with a few centres; sets
linked to the same centre are done with each other. All other pairs are compared exactly, in blocks
of bounded size.

Most sets of a corpus resemble no other. They are set aside first by a bound that loses nothing:
a set with a similar partner has at most ``(1 - s) * |a|`` features that occur in no other set,
even when only a fixed share of the feature domain is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.blocks import plan_meetings, sent_if_few
from leadline.llm.graph import connected_components, local_components
from leadline.llm.shingles import mix, set_fingerprint, shingle_set
from leadline.llm.texts import id_and_text
from leadline.session import reliable_checkpoint

SPLIT = 5  # partitions in each group of the feature domain
KEPT = 3  # partitions that a signature covers
LEAST_COVERED = 2  # features that a signature must cover to count on its own
BAND_RATIO = 1.3  # largest over smallest set size of a band
WATCHED = 1.6  # share of the feature domain looked at for lone features, as a multiple of 1 - similarity
HELD_PAIRS = 1 << 20  # pairs held in a task before they are handed on
PART_FEATURES = 1 << 20  # features of the sets whose signatures meet in one task, on average
SENT_HOLDERS = 16  # sets of one feature that are handed on as they are; of more, two speak for all
BLOCK_FEATURES = 1 << 19  # features of a block of sets that are compared with each other
BLOCK_SETS = 2048  # sets of such a block
CENTRES = 8  # sets of a crowded band that all others are compared with first


def _bands(size: int, similarity: float) -> list[tuple[int, int]]:
    """``(band, largest size in it)`` where a set of this size can meet a similar set at least as large."""
    first = int(math.log(size) / math.log(BAND_RATIO) + 1e-9)
    last = int(math.log(size / similarity) / math.log(BAND_RATIO) + 1e-9)
    return [(b, math.ceil(BAND_RATIO ** (b + 1))) for b in range(first, last + 1)]


def signatures(features: np.ndarray, similarity: float) -> np.ndarray:
    """The signatures of one set of 64-bit features, in all bands where it can meet similar sets.

    There is one group more than needed, so similar sets share the signatures of two groups at
    least. Signatures that cover fewer than ``LEAST_COVERED`` features say little, and many sets
    that are not alike would share them; they only count in pairs, from different groups.
    """
    out = []
    for band, largest in _bands(len(features), similarity):
        differ = int((1 - similarity) / (1 + similarity) * 2 * largest + 1e-9)
        groups = differ // (SPLIT - KEPT + 1) + 2
        part = (mix(features ^ np.uint64(band + 1)) >> np.uint64(32)) * np.uint64(groups * SPLIT) >> np.uint64(32)
        part = part.astype(np.min_scalar_type(groups * SPLIT))  # short numbers sort faster
        order = np.argsort(part, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(features[order] + np.uint64(7)), dtype=np.uint64)])
        cuts = np.searchsorted(part[order], np.arange(groups * SPLIT + 1, dtype=part.dtype))
        inside = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(groups, SPLIT)
        size = np.diff(cuts).reshape(groups, SPLIT)
        chosen = np.array(list(combinations(range(SPLIT), KEPT)))
        total = (np.arange(groups, dtype=np.uint64) * np.uint64(64) + np.uint64(band << 40))[:, None] + np.arange(
            len(chosen), dtype=np.uint64)
        for c in chosen.T:
            total = mix(total) + inside[:, c]
        total, light = mix(total), size[:, chosen].sum(axis=2) < LEAST_COVERED
        out.append(total[~light])
        group, few = np.nonzero(light)[0], total[light]
        a, b = np.triu_indices(len(few), 1)
        a, b = a[group[a] != group[b]], b[group[a] != group[b]]
        out.append(mix(few[a] ^ mix(few[b] + np.uint64(5))))
    return np.concatenate(out)


def watched(features: np.ndarray, similarity: float) -> np.ndarray:
    """The features that lie in the part of the domain looked at for lone features."""
    share = min(1.0, WATCHED * (1 - similarity))
    return features[mix(features + np.uint64(3)) >> np.uint64(32) <= np.uint64(int(share * 2**32))]


def _runs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(value, set)`` pairs by value: the values, the sets, where each value starts and its number of pairs."""
    order = np.argsort(pairs[:, 0])
    value, key = pairs[order, 0], pairs[order, 1].view(np.int64)
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    return value, key, first, np.diff([*first, len(value)])


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)]
    return a[new], b[new]


def _contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links each set to the smallest one that it reaches: at most one link per set, with the same groups."""
    sets, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    label = local_components(len(sets), at[:len(a)], at[len(a):])
    moved = label != np.arange(len(sets))
    return sets[moved], sets[label[moved]]


def _settle_features(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a feature that many sets hold, two sets go on to tell the other tasks; the rest are counted here.

    A set that stands in several documents may be counted in several tasks. Its count is then too
    high, so that it is compared in vain, but never too low.
    """
    value, key, first, count = _runs(pairs)
    low, high = np.minimum.reduceat(key, first), np.maximum.reduceat(key, first)
    hot = count > SENT_HOLDERS
    inside = np.repeat(hot, count)
    rest = inside & (key != np.repeat(low, count)) & (key != np.repeat(high, count))
    keys, common = np.unique(key[rest], return_counts=True)
    values = np.concatenate([value[~inside], value[first[hot]], value[first[hot]]])
    return values, np.concatenate([key[~inside], low[hot], high[hot]]), keys, common


def _settle_signatures(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sets that share signatures are linked here; only the smallest that they reach goes on, with the signatures of all."""
    value, key, first, count = _runs(pairs)
    low = np.minimum.reduceat(key, first)
    to = np.repeat(low, count)
    a, b = _contracted(key[key != to], to[key != to])
    if len(a):
        at = np.minimum(np.searchsorted(a, low), len(a) - 1)
        low = np.where(a[at] == low, b[at], low)
    return value[first], low, a, b


def _pairs(sets: Iterator[tuple[int, np.ndarray]], parts: int, settle: Callable) -> Iterator[pa.RecordBatch]:
    """``(value, set)`` pairs sent by value: one binary row per target part, not one row per pair.

    ``settle`` first reduces what the pairs of a task have in common, so that a value which very
    many sets hold sends few pairs to its part. What it settled is spread over all parts.
    """

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        value, key, *settled = settle(np.concatenate(held))
        order = np.argsort(value)
        pairs = np.stack([value[order], key[order].view(np.uint64)], 1)
        part = (pairs[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[first].astype(np.int64)),
             pa.array([pairs[a:b].tobytes() for a, b in zip(first, [*first[1:], len(pairs)])], pa.binary()),
             pa.array([x.tobytes() for x in np.array_split(np.stack(settled, 1), len(first))], pa.binary())],
            ["part", "pairs", "settled"])

    held, count = [], 0
    for key, values in sets:
        held.append(np.stack([values, np.full(len(values), key, np.int64).view(np.uint64)], 1))
        count += len(values)
        if count >= HELD_PAIRS:
            yield packed(held)
            held, count = [], 0
    if count:
        yield packed(held)


def _received(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind).reshape(-1, 2) for x in table[column]])


def _common_features(table: pa.Table) -> pa.Table:
    """How many of a set's features in this part other sets have too."""
    value, key, first, count = _runs(_received(table, "pairs", np.uint64))
    shared = np.repeat(np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first), count)
    keys, common = np.unique(_distinct_pairs(value[shared], key[shared])[1], return_counts=True)
    settled = _received(table, "settled", np.int64)
    return pa.table({"key": np.concatenate([keys, settled[:, 0]]), "common": np.concatenate([common, settled[:, 1]])})


def _shared_signatures(table: pa.Table) -> pa.Table:
    """Links every set to the smallest that it reaches over signatures shared in this part."""
    _, _, *links = _settle_signatures(_received(table, "pairs", np.uint64))
    settled = _received(table, "settled", np.int64)
    a, b = _contracted(*[np.concatenate(x) for x in zip(links, settled.T)])
    return pa.table({"a": a, "b": b})


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of a left and a right set.

    Features that the same sets hold count as one column with a weight, so near copies make
    small matrices.
    """
    sets = [*left, *right]
    feature = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(feature, kind="stable")
    feature, owner = feature[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], feature[1:] != feature[:-1]]))
    count = np.diff([*first, len(feature)])
    holders = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), first)
    _, example, weight = np.unique(holders[count > 1], return_index=True, return_counts=True)
    first, count = first[count > 1][example], count[count > 1][example]
    out = np.zeros((len(left), len(right)), dtype=np.float64)
    for k in range(0, len(first), 2048):
        starts, counts = first[k:k + 2048], count[k:k + 2048]
        column = np.repeat(np.arange(len(starts)), counts)
        at = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        held = np.zeros((len(sets), len(starts)), dtype=np.float32)
        held[owner[at], column] = 1
        out += (held[: len(left)] * weight[k:k + 2048].astype(np.float32)) @ held[len(left):].T
    return out.astype(np.int64)


def _near_centre(similarity: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Links the sets of a part that are similar to a centre with the smallest centre which that one reaches."""

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(f.as_py(), np.uint64) for f in table["features"]]
        keys, centre = table["key"].to_numpy(), table["centre"].to_numpy()
        middle = np.flatnonzero(centre)[np.argsort(keys[centre])]
        size = np.array([len(s) for s in sets])
        common = overlaps(sets, [sets[i] for i in middle])
        near = common * similarity.denominator >= (size[:, None] + size[middle] - common) * similarity.numerator
        label = local_components(len(middle), *np.nonzero(near[middle]))
        found = near.any(axis=1)
        return pa.table({"key": keys[found], "centre": keys[middle][label[near[found].argmax(axis=1)]]})

    return run


def _settled_by_centres(sized: DataFrame, features: DataFrame, similarity: Fraction) -> DataFrame | None:
    """``(key, centre)`` of sets in crowded bands of a component that are linked to one of a few centres.

    Most sets of a large group of near copies resemble its centres. They need not be compared with
    each other any more, which would take time with the square of their number.
    """
    cell = ["component", "band"]
    crowded = reliable_checkpoint(sized.groupBy(*cell).agg(F.ceil(F.sum("amount") / BLOCK_FEATURES).cast("int").alias("parts"))
                                  .where("parts > 1"))
    if crowded.isEmpty():
        return None
    inside = sized.join(sent_if_few(crowded), cell)
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("key"))
    centres = inside.withColumn("place", place).where(F.col("place") <= CENTRES)
    name = F.concat_ws("/", *cell, "part")
    rows = (inside.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts"))).select("key", name.alias("part"), F.lit(False).alias("centre"))
            .union(centres.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                   .select("key", name, F.lit(True))))
    return reliable_checkpoint(features.join(sent_if_few(rows), "key").groupBy("part").applyInArrow(_near_centre(similarity), "key long, centre long").distinct())


def _compare(similarity: Fraction) -> Callable[[pa.Table], pa.Table]:
    """Links the similar sets of a meeting: each to the smallest set that it reaches there."""

    def run(table: pa.Table) -> pa.Table:
        side = np.unique(table["block"].to_pylist(), return_inverse=True)[1]  # 0, or 0 and 1
        keys = table["key"].to_numpy()
        order = np.lexsort((keys, side))
        sets = [np.frombuffer(table["features"][i].as_py(), np.uint64) for i in order]
        keys, n = keys[order], int((side == 0).sum())
        start = n if n < len(sets) else 0
        size = np.array([len(s) for s in sets])
        common = overlaps(sets[:n], sets[start:])
        union = size[:n, None] + size[None, start:] - common
        a, b = np.nonzero(common * similarity.denominator >= union * similarity.numerator)
        label = local_components(len(sets), a, b + start)
        low = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(low, label, keys)
        low = low[label]
        return pa.table({"a": keys[low != keys], "b": low[low != keys]})

    return run


def similar_sets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``text_hash``, Spark's ``xxhash64`` of the text.

    Documents link when the Jaccard similarity of their shingle sets is at least ``similarity``;
    ``component_id`` is the smallest id reachable over links, the document's own included. All
    links count, also in large groups of near copies. Texts that are NULL or without words have
    no shingles and link with nothing, nor do rows without an id. Repeated rows come back as
    often as they came.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts, id_type = id_and_text(docs, id_col, text_col)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for text in batch["text"]:
                if len(features := shingle_set(text.as_py(), words)):
                    yield set_fingerprint(features), features

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                features = shingle_set(text.as_py(), words)
                rows.append((len(features), len(watched(features, similarity)),
                             set_fingerprint(features) if len(features) and doc.is_valid else None))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], *[pa.array(c, pa.int64()) for c in zip(*rows)]],
                                             ["doc_id", "text_hash", "n_shingles", "watched", "key"])

    def watch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pairs(((key, watched(s, similarity)) for key, s in sets_of(batches)), parts, _settle_features)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words) for t in batch["text"]]
            # rows with different texts may share an id; only the text of a key belongs to it
            own = [len(s) > 0 and set_fingerprint(s) == k for s, k in zip(found, batch["key"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([s.tobytes() for s in found], pa.binary())],
                                             ["key", "features"]).filter(pa.array(own, pa.bool_()))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pairs(((key.as_py(), signatures(np.frombuffer(s.as_py(), np.uint64), similarity))
                       for batch in batches for key, s in zip(batch["key"], batch["features"])), signed,
                      _settle_signatures)

    sets = reliable_checkpoint(
        texts.withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(measure, f"doc_id {id_type}, text_hash long, n_shingles long, watched long, key long"))
    packed = "part long, pairs binary, settled binary"
    common = (texts.where("doc_id IS NOT NULL").mapInArrow(watch, packed)
              .groupBy("part").applyInArrow(_common_features, "key long, common long")
              .groupBy("key").agg(F.sum("common").alias("common")))
    members = (sets.where("key IS NOT NULL").groupBy("key")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("watched").alias("watched"))
               .join(common, "key", "left")  # of a short set, all that others share may lie outside the watched part
               .where(F.col("watched") - F.coalesce("common", F.lit(0)) <= (1 - similarity) * F.col("n_shingles") + 1e-6))
    chosen = sent_if_few(members.select("key", "doc_id", "n_shingles"))
    signed = 1 + (chosen.agg(F.sum("n_shingles")).first()[0] or 0) // PART_FEATURES
    features = reliable_checkpoint(texts.join(chosen.select("key", "doc_id"), "doc_id")
                                   .select("key", "text").mapInArrow(fetch, "key long, features binary"))
    candidates = connected_components(
        features.mapInArrow(sign, packed).groupBy("part").applyInArrow(_shared_signatures, "a long, b long"))
    sized = (features.select("key", (F.length("features") / 8).alias("size")).distinct()
             .join(candidates.withColumnRenamed("node", "key"), "key")
             .withColumn("amount", F.greatest("size", F.lit(BLOCK_FEATURES // BLOCK_SETS)))
             .withColumn("band", F.floor(F.log("size") / F.lit(math.log(1.0001 / similarity)))))
    exactly = Fraction(str(similarity))
    settled = _settled_by_centres(sized, features, exactly)
    if settled is not None:
        sized = sized.join(settled, "key", "left")
    met = plan_meetings(sized, ["component"], ["band"], "key", BLOCK_FEATURES, weight="amount",
                        settled=None if settled is None else "centre")
    compared = (features.join(sent_if_few(met.select("key", "block", "meetings")), "key")
                .withColumn("meeting", F.explode("meetings")).drop("meetings")
                .groupBy("meeting").applyInArrow(_compare(exactly), "a long, b long"))
    links = connected_components(compared if settled is None else compared.union(settled))
    labelled = (sets.join(links.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.coalesce("component", "key")))
    lowest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(lowest, "component", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"))
