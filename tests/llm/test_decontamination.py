import re

from pacsloom.llm.decontamination import WINDOW, find_contamination

from .rows import ODD_TEXTS, documents, sentence


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text, items):
    mine = words(text)
    hit, found = set(), set()
    for item, other in items:
        theirs = words(other)
        size = min(WINDOW, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(mine) - size + 1 if size else 0):
            if tuple(mine[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                if item is not None:
                    found.add(item)
    return len(mine), len(hit), sorted(found)


def test_matches_brute_force(spark):
    items = [(f"q{i}", sentence(500 + i, 14 + i)) for i in range(8)]
    items += [("short", "Quiet river"), ("one", "zebra"), ("none", "..."), ("null", None), (None, sentence(900, 20)), ("again", items[0][1])]
    texts = []
    for i in range(8):
        passage = items[i][1].upper().replace(" ", ", ")
        texts += [
            f"{sentence(i, 40)} {passage} {sentence(i + 50, 30)}",
            f"{sentence(i, 400)}! {passage}",
            " ".join(items[i][1].split()[:12]) + " " + sentence(i, 5),
            f"{passage} {passage}",
        ]
    texts += ["a quiet RIVER, quiet river", "zebra", "zebras", sentence(900, 20), items[0][1] * 3, *ODD_TEXTS]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, doc_id int")
    rows = find_contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, r in zip(texts, rows):
        n, hit, found = by_hand(text, items)
        assert (r["n_words"], r["n_hit"], r["items"]) == (n, hit, found), text
        assert r["contaminated"] == (hit > 0 and 20 * hit >= n)


def test_repeated_rows_and_empty_tables(spark):
    benchmark = spark.createDataFrame([("q", "green market")], "item_id string, text string")
    docs = documents(spark, ["the green market"] * 3, [None, None, 4])
    assert [r["n_hit"] for r in find_contamination(docs, benchmark).collect()] == [2, 2, 2]
    assert [r["n_hit"] for r in find_contamination(docs, benchmark.limit(0)).collect()] == [0, 0, 0]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
