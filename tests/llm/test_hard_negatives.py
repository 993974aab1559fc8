import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacsloom.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score double, rank string"


def brute_force(rows, every, positives=5, negatives=10):
    usable = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        usable.setdefault(vec_id, (label, whole))
    out = set()
    for anchor, (label, own) in usable.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -30 * minus <= -100 * r[0] <= -90 * minus]
            out.update((anchor, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(fits[:negatives], 1))
    return out


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, 1.0, "x") for r in rows], SCHEMA).repartition(3)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()]
    assert len(found) == len(set(found))
    return set(found)


def vectors(seed, count, width=24):
    pick = np.random.default_rng(seed)
    return [(i, int(pick.integers(3)), (pick.normal(size=width) / 4).tolist()) for i in range(count)]


def test_same_as_scoring_all_pairs(spark):
    rows = vectors(1, 900)
    rows += [(900 + i, i % 4, rows[7][2]) for i in range(150)]  # a vector that many rows share
    rows += [(2000, None, rows[0][2]), (2020, 1, None), (2040, 1, [None] * 24), (2060, 1, [math.nan] * 24)]
    rows += [(2080, 1, [math.inf] * 24), (2100, 2, []), (2120, 1, [0.5] * 5), (None, 1, rows[3][2]), rows[20], rows[21]]
    expected = brute_force(rows, 20)
    assert len(expected) > 1000
    assert mined(spark, rows, 20) == expected


def test_groups_of_anchors_and_large_components(spark, monkeypatch):
    rows = [(i, label, [2.0**14 * x for x in v]) for i, label, v in vectors(2, 200)]
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    assert mined(spark, rows, 10) == brute_force(rows, 10)


def test_no_rows_and_no_partners(spark):
    assert mined(spark, [], 10) == set()
    assert mined(spark, [(0, 1, [1.0, 2.0]), (1, 2, [1.0, 2.0])], 10) == set()


@pytest.mark.parametrize("width", [1, 7, 64])
def test_bounds_never_lose_a_pair(width):
    pick = np.random.default_rng(width)
    a, r = (np.floor(pick.normal(size=(n, width)) * 100) for n in (40, 300))
    exact = a @ r.T
    floor = np.sort(exact, axis=1)[:, -random.Random(width).randrange(2, 9)]
    ceiling = np.sort(exact, axis=1)[:, -2]
    i, j, scores = hard_negatives.scored_pairs(
        hard_negatives.Summaries(a), hard_negatives.Summaries(r), np.ones(exact.shape, bool), floor, ceiling
    )
    wanted = (exact >= floor[:, None]) & (exact <= ceiling[:, None])
    assert set(zip(i, j)) == set(zip(*np.nonzero(wanted)))
    assert (scores == exact[i, j]).all()
