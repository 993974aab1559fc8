"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (byte trigrams
and 4-grams of the lower-cased letters), and a linear softmax turns that
average into language probabilities. Both layers are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled
documents; a held-back part of the sample sets the softmax temperature and
the confidence below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import fold, text_key, text_slices

UNDETERMINED = "und"
BUCKETS = 1 << 13

# Letters lower-cased, other ASCII bytes become one word gap.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = _FOLDED[91:97] = _FOLDED[123:128] = 32


def subword_counts(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, for each text of a slice, how often each subword bucket occurs."""
    letters = _FOLDED[data]
    pairs = letters[:-1] | (letters[1:] << np.uint32(8))
    three = pairs[:-1] | (letters[2:] << np.uint32(16))
    four = three[:-1] | (letters[3:] << np.uint32(24))
    three = ((three * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)
    four = ((four * np.uint32(2246822519)) >> np.uint32(19)).astype(np.int64)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        counts = np.bincount(three[start : max(stop - 2, start)], minlength=BUCKETS)
        yield counts + np.bincount(four[start : max(stop - 3, start)], minlength=BUCKETS)


@dataclass
class LanguageModel:
    """``table`` holds the score each subword adds for each language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        logits = counts @ self.table / np.maximum(counts.sum(-1, keepdims=True), 1) + self.bias
        logits = logits / self.temperature
        p = np.exp(logits - logits.max(-1, keepdims=True))
        return p / p.sum(-1, keepdims=True)


def labelled_sample(documents: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, chosen by a hash of the id."""
    sizes = {r["lang"]: r["count"] for r in documents.groupBy("lang").count().collect()}
    if not sizes:
        return documents.limit(0)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        documents.withColumn("_draw", draw)
        .filter(F.col("_draw") < share[F.col("lang")])
        .orderBy("_draw")
        .limit(2 * per_language * len(sizes))
        .drop("_draw")
    )


def _featurise(batches):
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            kept = [(np.flatnonzero(c), c) for c in subword_counts(data, offsets)]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": batch["lang"].slice(first, len(kept)),
                    "buckets": pa.array([i.astype(np.uint16).tobytes() for i, _ in kept], pa.binary()),
                    "counts": pa.array([c[i].astype(np.float32).tobytes() for i, c in kept], pa.binary()),
                }
            )


def train(
    documents: DataFrame,
    per_language: int = 500,
    dimensions: int = 16,
    epochs: int = 12,
    reject_rate: float = 0.0005,
) -> LanguageModel | None:
    """Fit the model on rows with text and lang; None when there are no such rows.

    The sample is bounded by ``per_language`` documents for each language. At
    most ``reject_rate`` of rightly predicted held-back documents would be
    rejected.
    """
    usable = documents.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    rows = (
        labelled_sample(usable, per_language)
        .select("text", "lang")
        .mapInArrow(_featurise, "lang string, buckets binary, counts binary")
        .collect()
    )
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    rng = np.random.default_rng(7)
    order = rng.permutation(len(rows))
    held = order[: len(rows) // 5]
    fitted = order[len(rows) // 5 :]
    target = np.array([languages.index(r["lang"]) for r in rows])

    def dense(picked) -> np.ndarray:
        out = np.zeros((len(picked), BUCKETS), np.float32)
        for k, i in enumerate(picked):
            out[k, np.frombuffer(rows[i]["buckets"], np.uint16)] = np.frombuffer(rows[i]["counts"], np.float32)
        return out

    embed = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    size, steps, step = 16, epochs * (len(fitted) // 16 + 1), 0
    for _ in range(epochs):
        for start in range(0, len(fitted), size):
            picked = rng.permutation(fitted)[:size] if start == 0 else fitted[start : start + size]
            x = dense(picked)
            x /= np.maximum(x.sum(1, keepdims=True), 1)
            hidden = x @ embed
            logits = hidden @ weights + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(picked)), target[picked]] -= 1
            rate = np.float32(4.0 * (1 - step / steps) / len(picked))
            back = p @ weights.T
            weights -= rate * hidden.T @ p
            bias -= rate * np.float32(0.1) * p.sum(0)
            # A subword's share of a text is small, so its embedding needs the larger step.
            embed -= rate * np.float32(50) * (x.T @ back)
            step += 1
    model = LanguageModel(languages, (embed @ weights).astype(np.float64), bias.astype(np.float64))
    if len(held):
        _calibrate(model, dense(held).astype(np.float64), target[held], reject_rate)
    return model


def _calibrate(model: LanguageModel, counts: np.ndarray, target: np.ndarray, reject_rate: float) -> None:
    """Set the temperature of least log loss, then the rejection threshold."""
    losses = {}
    for temperature in np.geomspace(0.1, 5, 25):
        model.temperature = float(temperature)
        p = model.probabilities(counts)[np.arange(len(target)), target]
        losses[model.temperature] = -np.log(np.maximum(p, 1e-12)).mean()
    model.temperature = min(losses, key=losses.get)
    p = model.probabilities(counts)
    right = p.max(1)[p.argmax(1) == target]
    chance = 1.0 / len(model.languages)
    if len(right):
        # A quarter of the way from chance: the quantile of a small sample is itself uncertain.
        model.reject_below = chance + (min(float(np.quantile(right, reject_rate)), 0.9) - chance) / 4


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the calibrated probability)
    and ``rejected``. A text that is null, empty or has no letter, and any text when
    there is no model, gets ``und``, score 0 and is rejected. Equal texts get
    equal results; other columns of the input are ignored.
    """

    def predict(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                lettered = batch["lettered"].slice(first, len(offsets) - 1).to_pylist()
                names, scores = [], []
                for known, counts in zip(lettered, subword_counts(data, offsets)):
                    if not known or model is None:
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    p = model.probabilities(counts)
                    names.append(model.languages[int(p.argmax())])
                    scores.append(float(p.max()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(names)),
                        "text_key": batch["text_key"].slice(first, len(names)),
                        "lang_pred": pa.array(names, pa.string()),
                        "score": pa.array(scores, pa.float64()),
                    }
                )

    rows = documents.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        "text",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    floor = model.reject_below if model else 0.0
    return rows.mapInArrow(predict, "doc_id long, text_key long, lang_pred string, score double").withColumn(
        "rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < floor)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is never learned from."""
    documents = read_table(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = fold(F.col("doc_id"), 2, 4)
    predicted = identify_language(documents, train(documents.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
