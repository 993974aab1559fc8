import random

import pytest
from pyspark.sql import functions as F

from pacsloom.llm import language_id

from .rows import ODD_TEXTS, documents

# Common words of three languages, strung together at random.
WORDS = {
    "de": "der die das und nicht mit ein eine ist auch sich werden über nach schon wieder straße".split(),
    "en": "the and of that with this have from they would there which their about other after".split(),
    "fr": "le la les et des une est pas que pour dans avec sur mais nous vous être déjà après".split(),
}


def text(lang, seed, words=40):
    pick = random.Random(f"{lang}{seed}")
    return " ".join(pick.choice(WORDS[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(lang, i), lang) for i in range(120) for lang in WORDS]
    rows += [(1, None, "en"), (2, "some words", None), (3, "123", "fr"), (None, text("en", -1), "en")]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_accuracy(spark, model):
    known = [(lang, i) for i in range(1000, 1040) for lang in WORDS]
    texts = [text(lang, i) for lang, i in known]
    rows = language_id.identify_language(documents(spark, texts), model).collect()
    right = sum(r["lang_pred"] == known[r["doc_id"]][0] for r in rows)
    assert right >= 118
    assert not any(r["rejected"] for r in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*ODD_TEXTS, "12 34 !?", "Ж"]
    rows = {r["doc_id"]: r for r in language_id.identify_language(documents(spark, texts), model).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        lettered = any(c.isalpha() for c in t or "")
        assert (rows[i]["lang_pred"] == "und") == (not lettered), t
        assert rows[i]["rejected"] or lettered
        assert 0 <= rows[i]["score"] <= 1


def test_no_labels_and_empty_tables(spark, model):
    nothing = documents(spark, [])
    assert language_id.identify_language(nothing, model).count() == 0
    assert language_id.train(nothing) is None
    unlabelled = documents(spark, ["a b"]).withColumn("lang", F.lit(None).cast("string"))
    assert language_id.train(unlabelled) is None
    row = language_id.identify_language(unlabelled, None).first()
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0.0, True)
