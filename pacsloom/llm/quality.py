"""Text quality by attention over passages.

Only whole documents carry a quality label, but what makes a document poor may
sit in a few of its passages. Each document is a bag of passages: every passage
is encoded, gated attention gives each one a weight within its document, and
the weighted sum of the encodings is scored. Encoder, attention and scorer are
trained together from the document labels.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import fold, text_slices

PASSAGE_BYTES = 512
BUCKETS = 512
BLOCK = 4096


def passage_counts(lengths: np.ndarray) -> np.ndarray:
    """Passages of each text; an empty text has one empty passage."""
    return np.maximum(-(-lengths // PASSAGE_BYTES), 1)


def passage_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of every passage of a slice, in order.

    Square roots of the shares of hashed byte trigrams (case and punctuation
    kept), and the share of trigrams that are new within the passage, which
    is low where words repeat.
    """
    lengths = np.diff(offsets)
    per_text = passage_counts(lengths)
    first = np.cumsum(per_text) - per_text
    total = int(per_text.sum())
    owner = np.repeat(np.arange(len(lengths)), lengths)
    passage = first[owner] + (np.arange(len(data)) - offsets[owner]) // PASSAGE_BYTES
    wide = data.astype(np.uint32)
    grams = (wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))) * np.uint32(2654435761)
    grams = (grams >> np.uint32(23)).astype(np.int64)
    whole = passage[:-2] == passage[2:]
    keys = passage[:-2][whole] * BUCKETS + grams[whole]
    counts = np.bincount(keys, minlength=total * BUCKETS).reshape(total, BUCKETS).astype(np.float32)
    grams_each = np.maximum(counts.sum(1, keepdims=True), 1)
    fresh = (counts > 0).sum(1, keepdims=True) / np.minimum(grams_each, BUCKETS)
    return np.hstack([np.sqrt(counts / grams_each), fresh]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    encode: np.ndarray
    encode_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    weigh: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, inputs: int, hidden: int = 16, attention: int = 8) -> AttentionModel:
        rng = np.random.default_rng(11)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

        return cls(
            draw(inputs, hidden) * 4,
            np.zeros(hidden),
            draw(hidden, attention),
            draw(hidden, attention),
            draw(attention),
            draw(hidden),
            np.zeros(1),
        )

    def passages(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encoding and attention score of each passage."""
        h = np.tanh(features @ self.encode + self.encode_bias)
        return h, (np.tanh(h @ self.content) * _sigmoid(h @ self.gate)) @ self.attend

    def pool(self, h: np.ndarray, scores: np.ndarray, first: np.ndarray, sizes: np.ndarray):
        """Attention weights within each document, and the weighted encodings."""
        top = np.repeat(np.maximum.reduceat(scores, first), sizes)
        weight = np.exp(scores - top)
        weight /= np.repeat(np.add.reduceat(weight, first), sizes)
        return weight, np.add.reduceat(h * weight[:, None], first)

    def gradients(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, importance: np.ndarray):
        first = np.cumsum(sizes) - sizes
        h = np.tanh(x @ self.encode + self.encode_bias)
        content, gate = np.tanh(h @ self.content), _sigmoid(h @ self.gate)
        weight, pooled = self.pool(h, (content * gate) @ self.attend, first, sizes)
        error = (_sigmoid(pooled @ self.weigh + self.bias) - labels) * importance
        d_pooled = np.repeat(error[:, None] * self.weigh, sizes, axis=0)
        d_weight = (h * d_pooled).sum(1)
        mean = np.repeat(np.add.reduceat(weight * d_weight, first), sizes)
        d_score = weight * (d_weight - mean)
        d_mixed = d_score[:, None] * self.attend
        d_content = d_mixed * gate * (1 - content**2)
        d_gate = d_mixed * content * gate * (1 - gate)
        d_h = weight[:, None] * d_pooled + d_content @ self.content.T + d_gate @ self.gate.T
        d_in = d_h * (1 - h**2)
        return AttentionModel(
            x.T @ d_in,
            d_in.sum(0),
            h.T @ d_content,
            h.T @ d_gate,
            (content * gate).T @ d_score,
            pooled.T @ error,
            np.array([error.sum()]),
        )


def fit(x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02) -> AttentionModel:
    """Adam over all bags at once, both labels counting alike."""
    model = AttentionModel.start(x.shape[1])
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    names = [f.name for f in fields(model)]
    first = {n: 0.0 for n in names}
    second = {n: 0.0 for n in names}
    for step in range(1, steps + 1):
        slopes = model.gradients(x, sizes, labels, importance)
        for n in names:
            g = getattr(slopes, n) + (1e-5 * getattr(model, n) if n == "encode" else 0)
            first[n] = 0.9 * first[n] + 0.1 * g
            second[n] = 0.999 * second[n] + 0.001 * g**2
            move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-9)
            setattr(model, n, getattr(model, n) - rate * move)
    return model


def _featurise(batches):
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"], BLOCK * PASSAGE_BYTES):
            sizes = passage_counts(np.diff(offsets))
            bags = np.split(passage_features(data, offsets).astype(np.float16), np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_pydict(
                {
                    "quality": batch["quality"].slice(first, len(bags)),
                    "bag": pa.array([b.tobytes() for b in bags], pa.binary()),
                }
            )


def train(documents: DataFrame, labels: DataFrame, per_label: int = 700, max_characters: int = 60_000):
    """Fit the model on a bounded sample of labelled documents.

    At most ``per_label`` documents of each label, none of them longer than
    ``max_characters``, are learned from. Conflicting labels of one document
    count as the lowest. Returns None without labelled documents.
    """
    known = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    draw = F.xxhash64("doc_id")
    sample = None
    for value in (0, 1):
        part = known.filter(F.col("quality") == value).orderBy(draw, "doc_id").limit(per_label)
        sample = part if sample is None else sample.unionByName(part)
    texts = documents.select("doc_id", "text").filter(F.length("text") <= max_characters)
    # The sample has at most 2 * per_label rows of two numbers, so it is safe to broadcast.
    rows = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("text", "quality")
        .orderBy(F.xxhash64("text"))
        .limit(2 * per_label)
        .mapInArrow(_featurise, "quality int, bag binary")
        .collect()
    )
    if not rows:
        return None
    bags = [np.frombuffer(r["bag"], np.float16).reshape(-1, BUCKETS + 1) for r in rows]
    sizes = np.array([len(b) for b in bags])
    return fit(np.concatenate(bags).astype(np.float32), sizes, np.array([r["quality"] for r in rows], float))


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Score every whole text from 0 (poor) to 1 (good).

    Returns ``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5).
    Null and empty texts are one empty passage; without a model every score
    is 0.5. Equal texts get equal scores; other columns are ignored.
    """

    def score(batches):
        for batch in batches:
            for start, data, offsets in text_slices(batch["text"], BLOCK * PASSAGE_BYTES):
                scores = np.full(len(offsets) - 1, 0.5)
                if model is not None:
                    scores = _score_slice(model, data, offsets)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"].slice(start, len(scores)), "score": pa.array(scores, pa.float64())}
                )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _score_slice(model: AttentionModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = passage_counts(np.diff(offsets))
    step = BLOCK * PASSAGE_BYTES
    # A single text longer than a block is encoded block by block.
    ranges = [(0, len(data))] if len(sizes) > 1 else [(a, min(a + step, len(data))) for a in range(0, max(len(data), 1), step)]
    parts = [
        model.passages(passage_features(data[a:b], offsets if len(sizes) > 1 else np.array([0, b - a])))
        for a, b in ranges
    ]
    h, scores = (np.concatenate(p) for p in zip(*parts))
    _, pooled = model.pool(h, scores, np.cumsum(sizes) - sizes, sizes)
    return _sigmoid(pooled @ model.weigh + model.bias)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is never learned from."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "quality"])
    held_out = fold(F.col("doc_id"), 1, 3)
    scored = score_quality(documents, train(documents, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
