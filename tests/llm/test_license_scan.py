import random
import re

from pacsloom.llm.license_scan import NOTICES, PHRASES, scan_licenses

from .rows import ODD_TEXTS, documents, sentence


def by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for label, phrase in PHRASES:
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_brute_force(spark):
    pick = random.Random(4)
    parts = ["cc", "by", "CC-BY", "general", "public license", "Public", "all rights", "reserved.", "rights reserved", "é", "the"]
    texts = [" ".join(pick.choice(parts) for _ in range(12)) for _ in range(200)] + ["cc by " * 400, *ODD_TEXTS]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts):
        assert tuple(r)[1:6] == by_hand(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert 0 <= r["score"] <= 1


def test_changed_notices_are_found(spark):
    texts = []
    for _, notice in NOTICES:
        words = notice.split()
        changed = words[: len(words) // 2] + ["indeed"] + words[len(words) // 2 :]
        texts.append(f"{sentence(1, 30)} {' '.join(changed)} {sentence(2, 30)}")
    rows = scan_licenses(documents(spark, [*texts, sentence(5, 300)])).orderBy("doc_id").collect()
    assert all(label in r["labels"].split(",") for r, (label, _) in zip(rows, NOTICES))
    assert rows[-1]["labels"] == ""


def test_short_notices_with_a_changed_word(spark):
    expected = {
        "licensed under CC BY-NC 3.0": "cc-by,cc-by-nc",
        "available under CC BY-NC 2.5": "cc-by,cc-by-nc",
        "released under an MIT license": "mit",
        "released with the MIT license": "mit",
        "licensed under CC BY-SA 4.0": "cc-by",
        "released under the zlib license": "",
        "under the MIT roof": "",
    }
    texts = [f"{sentence(1, 9)} {text}, {sentence(2, 9)}" for text in expected]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(expected.values())


def test_repeated_rows_and_empty_table(spark):
    rows = scan_licenses(documents(spark, ["cc by x", "cc by x", None, None], [3, 3, None, None])).collect()
    assert sorted((r["n_words"], r["n_base"]) for r in rows) == [(0, 0), (0, 0), (3, 1), (3, 1)]
    assert scan_licenses(documents(spark, [])).count() == 0
