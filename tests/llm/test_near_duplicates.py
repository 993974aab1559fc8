import random
import re

import numpy as np

from pacsloom.llm import near_duplicates as nd
from pacsloom.llm.graph import connected_components

from .rows import ODD_TEXTS, documents, sentence


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < 2:
        return {tuple(words)} if words else set()
    return set(zip(words, words[1:]))


def components_by_hand(ids, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [min(x for x, h in zip(ids, group) if h == g) for g in group], [len(s) for s in sets]


def near_copy(text, seed, changes):
    pick = random.Random(seed)
    words = text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_matches_brute_force(spark):
    texts = []
    for i in range(25):
        base = sentence(i, 60 + 5 * i)
        texts += [base, base.upper(), near_copy(base, i, 2), near_copy(base, i + 100, 4 + i % 5), near_copy(base, i + 200, 30)]
    texts += ODD_TEXTS
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = {r["doc_id"]: r for r in nd.near_duplicates(documents(spark, texts, ids)).collect()}
    expected, sizes = components_by_hand(ids, texts)
    assert len(rows) == len(texts)
    for i, component, size in zip(ids, expected, sizes):
        assert (rows[i]["component_id"], rows[i]["n_shingles"]) == (component, size)
        assert rows[i]["kept"] == (i == component)


def test_large_group_is_split_and_stays_whole(spark, monkeypatch):
    base = sentence(1, 100)
    texts = [near_copy(base, i, 1) for i in range(700)] + [sentence(i, 50) for i in range(2, 40)]
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 20_000)
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    assert sum(r["kept"] for r in rows) == 1 + 38
    assert {r["component_id"] for r in rows if r["doc_id"] < 700} == {0}


def test_pairs_at_the_threshold_are_found_after_the_last_level(spark, monkeypatch):
    texts = []
    for i in range(600):
        words = [f"w{i}x{j}" for j in range(91)]
        texts += [" ".join(words), " ".join(words[:73])]
    monkeypatch.setattr(nd, "SMALL_NODE", 1)
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    assert [r["doc_id"] for r in rows if r["component_id"] != r["doc_id"] // 2 * 2] == []


def test_walk_finds_chains():
    chain = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 100, 10)]
    apart = [np.arange(1000, 1100, dtype=np.uint64)]
    links = nd.linked_sets(chain + apart)
    assert len(links) == len(chain) - 1
    assert all(10 not in pair for pair in links)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {found[i] for i in range(41)} == {0}
    assert {found[i] for i in range(100, 140)} == {100}
    assert found[201] == 200


def test_repeated_rows_and_empty_table(spark):
    rows = nd.near_duplicates(documents(spark, ["x y z", "x y z", "x y z", None], [5, 5, None, None])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert nd.near_duplicates(documents(spark, [])).count() == 0


def test_documents_travel_narrow_through_the_trees(spark, monkeypatch):
    widths = []
    branch = nd._branch
    monkeypatch.setattr(nd, "_branch", lambda active, nodes: widths.append(active.dtypes) or branch(active, nodes))
    nd.near_duplicates(documents(spark, [sentence(i, 50) for i in range(5)])).count()
    assert widths and all(kind == "bigint" for columns in widths for _, kind in columns)
