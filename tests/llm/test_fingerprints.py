import hashlib

from pacsloom.llm.fingerprints import GRAM, WINDOW, fingerprint_documents

from .rows import ODD_TEXTS, documents, sentence


def test_edited_text_and_likeness(spark):
    texts = [sentence(i, 80 + i) for i in range(30)] + ODD_TEXTS + [sentence(3, 83)]
    rows = fingerprint_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    whole = [t or "" for t in texts]
    for i, r in enumerate(rows):
        text, following = whole[i], whole[(i + 1) % len(whole)]
        changed = len(text) // 4
        edited = text[: len(text) - changed] + following[:changed]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_next"] <= 1
        if i < 30:
            assert 0.3 < r["near_edited"] < 1
    assert 0.5 < sum(r["near_edited"] for r in rows[:30]) / 30 < 0.7
    assert rows[3]["fingerprint"] == rows[-1]["fingerprint"]
    assert all(r["near_next"] < 0.1 for r in rows[:29])


def test_shared_run_always_shares_an_entry(spark):
    run = sentence(99, GRAM + WINDOW - 1)
    texts = [f"{sentence(i, 20 + i)} {run} {sentence(1000 + i, 31)}" for i in range(12)]
    rows = fingerprint_documents(documents(spark, texts)).collect()
    sets = [{e.split(":")[0] for e in r["fingerprint"].split()} for r in rows]
    assert all(a & b for a in sets for b in sets)


def test_entries_are_rightmost_least_hashes(spark):
    text = "tick " * 40
    (row,) = fingerprint_documents(documents(spark, [text.strip()])).collect()
    positions = [int(e.split(":")[1]) for e in row["fingerprint"].split()]
    grams = 40 - GRAM + 1
    assert positions == list(range(WINDOW - 1, grams))


def test_single_empty_and_unordered_ids(spark):
    (only,) = fingerprint_documents(documents(spark, ["abcdefgh"])).collect()
    assert only["edited_sha256"] == hashlib.sha256(b"abcdefab").hexdigest()
    assert fingerprint_documents(documents(spark, [])).count() == 0
    repeated = documents(spark, ["aaaa bbbb", "aaaa bbbb", "cccc dddd", "eeee"], [7, 7, None, None])
    assert fingerprint_documents(repeated).count() == 4
