"""Hot-key joins return exactly the rows of a plain join."""

from __future__ import annotations

from pacsloom.operators import skew

from conftest import rows_of


def _tables(spark):
    rows = [("HOT", i) for i in range(3000)] + [(f"k{i % 40}", i) for i in range(400)] + [(None, i) for i in range(50)]
    rows += [("lonely", 1)]
    big = spark.createDataFrame(rows, "k string, v bigint")
    lookup = spark.createDataFrame(
        [("HOT", 1)] + [(f"k{i}", i) for i in range(0, 40, 2)] + [(None, 99)], "k string, id bigint"
    )
    return big, lookup


def test_hot_keys_are_bounded_and_heaviest_first(spark):
    big, _ = _tables(spark)
    assert skew.hot_keys(big, "k", min_rows=1000) == ["HOT"]
    assert skew.hot_keys(big, "k", min_rows=5, max_keys=3)[0] == "HOT"
    assert len(skew.hot_keys(big, "k", min_rows=5, max_keys=3)) == 3


def test_left_and_inner_match_a_plain_join(spark):
    big, lookup = _tables(spark)
    for how in ("left", "inner"):
        for min_rows in (1000, 5, 10**9):
            got = skew.lookup_join(big, lookup, "k", how, min_rows=min_rows)
            want = big.join(lookup, "k", how)
            assert got.columns == want.columns
            assert rows_of(got.collect()) == rows_of(want.collect()), (how, min_rows)


def test_hot_rows_meet_a_broadcast(spark):
    big, lookup = _tables(spark)
    plan = skew.lookup_join(big, lookup, "k", "left", min_rows=1000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
