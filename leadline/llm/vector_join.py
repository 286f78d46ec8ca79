"""Near-duplicate vectors by an epsilon grid order join.

Vectors with cosine similarity of at least ``s`` lie, as unit vectors, within ``sqrt(2 - 2 s)`` of
each other, and so do their projections on any orthonormal axes. Cells of that width on the two
leading principal axes deal the vectors out: only the same and adjacent cells can hold matches,
and large cells are cut into parts that meet pairwise. Within a meeting the vectors are put in
grid order on further axes and the sequence is halved again and again; two intervals whose
bounding boxes lie too far apart are skipped, and short intervals are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.blocks import plan_meetings
from leadline.llm.graph import connected_components, local_components
from leadline.session import reliable_checkpoint

AXES = 12  # leading principal axes that order and bound the intervals of a meeting
CELL_AXES = 2  # of these, axes whose cells deal vectors out to tasks
SAMPLE = 4096  # vectors that the principal axes are taken from; they steer speed, not results
BLOCK_VECTORS = 4096  # vectors of a part
INTERVAL = 256  # vectors of an interval that is compared without further halving


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal columns, those of the largest spread first."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1]


def _scaled(vector: np.ndarray) -> np.ndarray:
    """The vector times a power of two that keeps its squares in the range of a double."""
    return np.ldexp(vector, -np.frexp(np.abs(vector).max())[1])


def _project(vectors: np.ndarray, axes: np.ndarray | None) -> np.ndarray:
    """Coordinates of unit vectors on the leading axes (the plain ones for another vector length)."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    if axes is not None and axes.shape[0] == unit.shape[1]:
        unit = unit @ axes
    out = np.zeros((len(unit), AXES))
    out[:, : min(AXES, unit.shape[1])] = unit[:, :AXES]
    return out


def _join_intervals(left: np.ndarray, right: np.ndarray, same: bool, reach: float,
                    compare: Callable[[slice, slice], None]) -> None:
    """Calls ``compare`` for every two short intervals of the sequences that may hold a match."""
    todo = [(0, len(left), 0, len(right))]
    while todo:
        a, b, c, d = todo.pop()
        if a >= b or c >= d or same and a >= d:
            continue
        x, y = left[a:b], right[c:d]
        gap = np.maximum(0, np.maximum(x.min(0) - y.max(0), y.min(0) - x.max(0)))
        if gap @ gap > reach * reach:
            continue
        if b - a <= INTERVAL and d - c <= INTERVAL:
            compare(slice(a, b), slice(c, d))
            continue
        # halves of equal depth on both sides, so that a sequence joined with itself splits alike
        m, n = (a + b) // 2, (c + d) // 2
        halves = [(a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)]
        todo += [h for h in halves if not (same and h[0] >= h[3])]


def _compare(similarity: float, reach: float, axes: np.ndarray | None) -> Callable[[pa.Table], pa.Table]:
    """Counts the links of the vectors of a meeting, and points each to the smallest id it reaches."""

    def run(table: pa.Table) -> pa.Table:
        side = np.unique(table["block"].to_pylist(), return_inverse=True)[1]  # 0, or 0 and 1
        vectors = np.stack([np.frombuffer(v.as_py()) for v in table["vector"]])
        places = _project(vectors, axes)
        order = np.lexsort((*np.floor(places / reach).T[::-1], side))
        vectors, places = vectors[order], places[order]
        keys, copies = table["vec_id"].to_numpy()[order], table["copies"].to_numpy()[order]
        norm = np.linalg.norm(vectors, axis=1)
        n = int((side == 0).sum())
        same = n == len(keys)
        start = 0 if same else n
        links = np.zeros(len(keys), dtype=np.int64)
        ends = [], []

        def compare(x: slice, y: slice) -> None:
            y = slice(y.start + start, y.stop + start)
            near = vectors[x] @ vectors[y].T >= similarity * np.outer(norm[x], norm[y])
            if same and x.start == y.start:
                near &= np.arange(x.start, x.stop)[:, None] < np.arange(y.start, y.stop)
            if not near.any():
                return
            links[x] += near @ copies[y]
            links[y] += copies[x] @ near
            a, b = np.nonzero(near)
            width = x.stop - x.start
            label = local_components(width + y.stop - y.start, a, b + width)
            both = np.concatenate([np.arange(x.start, x.stop), np.arange(y.start, y.stop)])
            moved = np.flatnonzero(label != np.arange(len(label)))
            ends[0].append(both[moved])
            ends[1].append(both[label[moved]])

        _join_intervals(places[:n], places[start:], same, reach, compare)
        label = local_components(len(keys), *[np.concatenate(e) if e else np.empty(0, np.int64) for e in ends])
        low = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(low, label, keys)
        found = links > 0
        return pa.table({"vec_id": keys[found], "links": links[found], "low": low[label][found]})

    return run


def similar_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", similarity: float = 0.98) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their labels are equal and not NULL, their lengths are equal, and
    their cosine, in double precision, is at least ``similarity``. ``n_links`` counts the other
    vectors linked directly, copies included; ``component_id`` is the smallest id reachable
    over links, the vector's own included, and ``kept`` marks the vector that has that id.
    Vectors that are NULL, empty or zero or hold NULL or non-finite components link with
    nothing, nor do rows without an id. Ids are whole numbers; a row that repeats another one
    counts as a vector of its own.
    """
    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-9
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
        & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    sound = rows.where(usable)
    # equal vectors are compared once; the smallest id stands for all of them
    alike = sound.groupBy("label", "vector").agg(F.min("vec_id").alias("key"), F.count("*").alias("copies"))
    sample = [r[0] for r in sound.select("vector").limit(SAMPLE).collect()]
    width = len(sample[0]) if sample else 0
    sample = np.array([_scaled(np.array(v)) for v in sample if len(v) == width])
    axes = principal_axes(sample / np.linalg.norm(sample, axis=1, keepdims=True)) if len(sample) else None
    cells = [f"cell{i}" for i in range(CELL_AXES)]
    label_type = rows.schema["label"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scaled(np.array(v, dtype=np.float64)) for v in batch["vector"].to_pylist()]
            size = np.array([len(v) for v in found])
            cell = np.zeros((len(found), CELL_AXES), dtype=np.int32)
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                cell[own] = np.floor(_project(np.stack([found[i] for i in own]), axes)[:, :CELL_AXES] / reach)
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["key"], batch["copies"], pa.array(size, pa.int32()),
                 *[pa.array(cell[:, i]) for i in range(CELL_AXES)], pa.array([v.tobytes() for v in found], pa.binary())],
                ["label", "vec_id", "copies", "width", *cells, "vector"])

    placed = reliable_checkpoint(alike.mapInArrow(
        place, f"label {label_type}, vec_id long, copies long, width int, "
               f"{', '.join(f'{c} int' for c in cells)}, vector binary"))
    met = plan_meetings(placed, ["label", "width"], cells, "vec_id", BLOCK_VECTORS)
    found = reliable_checkpoint(
        met.withColumn("meeting", F.explode("meetings"))
        .select("meeting", "block", "vec_id", "copies", "vector")
        .groupBy("meeting").applyInArrow(_compare(similarity, reach, axes), "vec_id long, links long, low long"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (alike.select("label", "vector", "key", "copies")
              .join(links.withColumnRenamed("vec_id", "key"), "key", "left")
              .join(component.withColumnRenamed("node", "key"), "key", "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "key").alias("component_id")))
    linked = sound.join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    rest = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                        F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).select(
        F.col("vec_id").alias(id_col), "n_links", "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"))
