import numpy as np
import pytest

from pacsloom.llm import quality

from .rows import ODD_TEXTS, documents, sentence

# Made-up poor passage: a shouted advertisement that repeats itself.
POOR = "BUY NOW!!! best price >>> click click click $$$ " * 12


def bag(i, poor):
    """A document of ordinary passages, one of them poor where asked."""
    parts = [sentence(50 * i + k, 70) for k in range(2 + i % 4)]
    if poor:
        parts.insert(i % len(parts), POOR)
    return " ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    texts = [bag(i, i % 2) for i in range(240)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(240)], "doc_id long, quality int")
    return quality.train(documents(spark, texts), labels)


def test_held_out_accuracy_on_documents_with_one_poor_passage(spark, model):
    texts = [bag(i, i % 2) for i in range(1000, 1100)]
    rows = quality.score_quality(documents(spark, texts), model).collect()
    right = sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in rows)
    assert len(rows) == 100 and right >= 95


def test_attention_falls_on_the_poor_passage(model):
    text = " ".join([sentence(1, 200), POOR, sentence(2, 200)]).encode()
    data = np.frombuffer(text, np.uint8)
    h, scores = model.passages(quality.passage_features(data, np.array([0, len(data)])))
    weight, _ = model.pool(h, scores, np.array([0]), np.array([len(h)]))
    where = int(weight.argmax()) * quality.PASSAGE_BYTES
    start = text.index(b"BUY NOW")
    assert start - quality.PASSAGE_BYTES < where < start + len(POOR)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x, sizes, labels = rng.normal(size=(7, 5)), np.array([3, 1, 3]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel.start(5, 4, 3)
    share = np.full(3, 1 / 3)

    def loss():
        h, scores = model.passages(x)
        _, pooled = model.pool(h, scores, np.cumsum(sizes) - sizes, sizes)
        p = 1 / (1 + np.exp(-(pooled @ model.weigh + model.bias)))
        return -(share * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum()

    slopes = model.gradients(x, sizes, labels, share)
    for name in ("encode", "encode_bias", "content", "gate", "attend", "weigh", "bias"):
        values = getattr(model, name).reshape(-1)
        for at in (0, len(values) - 1):
            values[at] += 1e-5
            above = loss()
            values[at] -= 2e-5
            below = loss()
            values[at] += 1e-5
            assert getattr(slopes, name).reshape(-1)[at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_odd_texts_repeats_and_missing_model(spark, model):
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    rows = quality.score_quality(documents(spark, texts, [None, *range(1, len(texts))]), model).collect()
    assert len(rows) == len(texts)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert scores[1] == pytest.approx(scores[1 + len(ODD_TEXTS)])
    assert quality.score_quality(documents(spark, []), model).count() == 0
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality.train(documents(spark, texts), none) is None
    assert {r["score"] for r in quality.score_quality(documents(spark, texts), None).collect()} == {0.5}


def test_a_long_text_scores_the_same_in_blocks(model, monkeypatch):
    data = np.frombuffer(bag(3, True).encode() * 5, np.uint8)
    offsets = np.array([0, len(data)])
    whole = quality._score_slice(model, data, offsets)
    monkeypatch.setattr(quality, "BLOCK", 2)
    assert quality._score_slice(model, data, offsets) == pytest.approx(whole, abs=1e-6)
