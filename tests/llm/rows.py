"""Made-up rows for the corpus tests: ordinary texts and awkward ones."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string, score double"

WORDS = "harbour lantern the of a stone river quiet winter paper and market green in to engine north salt window".split()


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


def documents(spark, texts, ids=None):
    """Rows of ``documents`` with two extra columns whose names clash with results."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", "s", None if t is None else len(t), "x", 9.0) for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "One", "...", "é", "a b", "A  b", "\x00x", "日本語 テキスト", "w" * 5000, "9 " * 3000]
