"""A document quality model that learns which passages decide, from labels of whole documents.

Attention-based multiple-instance learning: a text is cut into passages, each is encoded by the
same small network, a gated attention layer weighs the codes, and their weighted sum is scored.
Only document labels are needed; the attention weights are learned along with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.texts import bound_batches, id_and_text

PASSAGE = 512  # bytes of a passage
PIECE = 2048  # passages whose features are computed at a time
BUCKETS = 256  # buckets that character trigrams are counted in
FEATURES = BUCKETS + 8
HIDDEN = 32
TRAINING_DOCS = 8000  # labelled documents that a model is fitted on, at most
TRAINING_PASSAGES = 1 << 17  # passages that these documents have together, at most; none is used in part
EPOCHS = 25
BATCH_PASSAGES = 8192  # passages scored at a time

_KIND = np.full(256, 5)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of the whole text; a text without any has one empty passage.

    The features are the frequencies of character trigrams, by hash, and of kinds of
    characters, the passage's length, and how much of it stood in the document before.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    n = max(1, -(-len(data) // PASSAGE))
    out = np.zeros((n, FEATURES), dtype=np.float32)
    if len(data) < 3:
        return out
    runs, places = [], []  # an eighth of all runs of eight bytes, and their passages
    for first in range(0, n, PIECE):
        start, end = first * PASSAGE, min(len(data), (first + PIECE) * PASSAGE)
        of = np.arange(end - start) // PASSAGE
        size = np.bincount(of)[:, None]
        rows = slice(first, first + len(size))
        wide = data[start:end + 2].astype(np.uint32)
        code = (wide[:-2] * np.uint32(0x9E3779B1)) ^ (wide[1:-1] * np.uint32(0x85EBCA77)) ^ (wide[2:] * np.uint32(0xC2B2AE3D))
        code = (code * np.uint32(0x27D4EB2F)) >> np.uint32(24)
        counts = np.bincount(of[:len(code)] * BUCKETS + code, minlength=len(size) * BUCKETS)
        out[rows, :BUCKETS] = np.sqrt(counts.reshape(-1, BUCKETS) / size)
        out[rows, BUCKETS:BUCKETS + 6] = np.bincount(of * 6 + _KIND[data[start:end]], minlength=len(size) * 6).reshape(-1, 6) / size
        out[rows, BUCKETS + 6] = size[:, 0] / PASSAGE
        part = data[start:end + 7]
        if len(data) > 16 and len(part) > 7:
            eight = np.ndarray((len(part) - 7,), "<u8", part.tobytes(), 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
            watched = np.flatnonzero(eight >> np.uint64(61) == 0)
            runs.append(eight[watched])
            places.append(first + of[watched])
    if runs:
        seen, at = np.concatenate(runs), np.concatenate(places)
        again = np.ones(len(seen), dtype=bool)
        again[np.unique(seen, return_index=True)[1]] = False
        out[:, BUCKETS + 7] = np.bincount(at[again], minlength=n) / np.maximum(np.bincount(at, minlength=n), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class PassageModel:
    """Weights of the encoder, the gated attention and the scorer, and the features' mean and spread."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray
    share: float = 0.5  # of label 1; the score of every document where there was nothing to learn from

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of documents whose passages begin at the rows ``first``."""
        if not self.weights:
            return np.full(len(first), self.share)
        return _sigmoid(_forward(self.weights, (rows - self.mean) / self.spread, first)[0]).astype(np.float64)


def _forward(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> tuple:
    of = np.repeat(np.arange(len(first)), np.diff([*first, len(x)]))
    code = np.tanh(x @ w["encode"] + w["encode_bias"])
    view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
    energy = (view * gate) @ w["attend"]
    weight = np.exp(energy - np.maximum.reduceat(energy, first)[of])
    weight /= np.add.reduceat(weight, first)[of]
    pooled = np.add.reduceat(code * weight[:, None], first)
    return pooled @ w["score"] + w["score_bias"], of, code, view, gate, weight, pooled


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss."""
    logit, of, code, view, gate, weight, pooled = _forward(w, x, first)
    d_logit = (_sigmoid(logit) - label) / len(label)
    d_pooled = np.outer(d_logit, w["score"])[of]
    d_weight = (d_pooled * code).sum(1)
    d_energy = weight * (d_weight - np.add.reduceat(weight * d_weight, first)[of])
    d_both = np.outer(d_energy, w["attend"])
    d_view, d_gate = d_both * gate * (1 - view**2), d_both * view * gate * (1 - gate)
    d_code = (d_pooled * weight[:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - code**2)
    return {"encode": x.T @ d_code, "encode_bias": d_code.sum(0), "view": code.T @ d_view, "gate": code.T @ d_gate,
            "attend": (view * gate).T @ d_energy, "score": pooled.T @ d_logit, "score_bias": d_logit.sum()[None]}


def fit(docs: list[np.ndarray], labels: np.ndarray) -> PassageModel:
    """Fits a model to documents given as passage features; the same input gives the same model."""
    share = float(labels.mean()) if len(labels) else 0.5
    every = np.concatenate(docs) if docs else np.zeros((1, FEATURES), np.float32)
    model = PassageModel({}, every.mean(0), every.std(0) + 0.01, share)
    if share in (0.0, 1.0) or not docs:
        return model
    rng = np.random.default_rng(7)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    w = {k: (rng.normal(0, s[0] ** -0.5, s) * (not k.endswith("bias"))).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    docs = [(d - model.mean) / model.spread for d in docs]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(docs))
        for k in range(0, len(order), 128):
            part = order[k:k + 128]
            first = np.cumsum([0, *[len(docs[i]) for i in part[:-1]]])
            found = _gradients(w, np.concatenate([docs[i] for i in part]), first, labels[part])
            step += 1
            rate = 0.003 * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, g in found.items():  # Adam with a little weight decay
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                w[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8) + 1e-5 * w[name]).astype(np.float32)
    model.weights = w
    return model


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [passages(text.as_py()).astype(np.float16).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(found, pa.binary())],
                                         ["doc_id", "label", "passages"])


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> PassageModel:
    """Learns from labels 0 and 1, at most ``TRAINING_DOCS`` of them, chosen by a hash of the id.

    Documents count with all their passages, as any may decide the label. In the order of the
    hash, whole documents are taken until they have ``TRAINING_PASSAGES`` together.
    Rows without an id or a label are left out. Without both labels there is nothing to learn,
    and every document later scores the share of label 1.
    """
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
              .where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS))
    texts, id_type = id_and_text(docs, id_col, text_col)
    sizes = (texts.join(F.broadcast(chosen), "doc_id")  # at most TRAINING_DOCS rows
             .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(1), F.ceil(F.octet_length("text") / PASSAGE))).alias("size"))
             .where(F.col("size") <= TRAINING_PASSAGES))
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.select("doc_id", so_far.alias("total")).where(F.col("total") <= TRAINING_PASSAGES).select("doc_id")
    rows = (texts.join(F.broadcast(chosen.join(F.broadcast(fitting), "doc_id")), "doc_id")
            .select("doc_id", "label", "text")
            .mapInArrow(_encode, f"doc_id {id_type}, label int, passages binary").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["passages"]))
    return fit([np.frombuffer(r["passages"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in rows],
               np.array([r["label"] for r in rows], dtype=np.float32))


def _batch_scores(texts: pa.Array, model: PassageModel) -> np.ndarray:
    scores, held, count = [np.empty(0)], [], 0
    for k, text in enumerate(texts, 1):
        held.append(passages(text.as_py()))
        count += len(held[-1])
        if count >= BATCH_PASSAGES or k == len(texts):
            scores.append(model.scores(np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])))
            held, count = [], 0
    return np.concatenate(scores)


def score_quality(docs: DataFrame, model: PassageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` per row, from 0 to 1; the higher, the likelier is label 1. NULL texts count as empty."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_batch_scores(batch["text"], model))],
                                             ["doc_id", "score"])

    texts, id_type = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(score, f"doc_id {id_type}, score double").withColumnRenamed("doc_id", id_col)


def keep_quality(docs: DataFrame, model: PassageModel, least: float, *, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``. Nothing is shuffled."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(batch[text_col], model) >= least))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(keep, docs.schema)
