"""Global ordinals: how often rows are shuffled, and how evenly they are dealt."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pacsloom.operators import ordering


@pytest.fixture(scope="module")
def visits(spark):
    """Rows of which a third share one key."""
    key = F.when(F.col("id") % 3 == 0, F.lit("same")).otherwise(F.format_string("k%05d", F.col("id") * 7919 % 20_000))
    return spark.range(0, 20_000, 1, 6).select("id", key.alias("k"))


@pytest.fixture
def checkpointed_plans(monkeypatch):
    """Physical plans of the rows written during a test."""
    from pyspark.sql.classic.dataframe import DataFrame

    plans = []
    write = DataFrame.checkpoint

    def keep(df, eager=True):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, eager)

    monkeypatch.setattr(DataFrame, "checkpoint", keep)
    return plans


def exchanges(plan):
    return [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]


@pytest.mark.parametrize("sums", [False, True])
def test_rows_are_shuffled_once(spark, visits, checkpointed_plans, sums):
    if sums:
        out = ordering.running_totals(visits, ["k"], {"n": F.col("id")}, partitions=16)
    else:
        out = ordering.with_ordinal(visits, ["k"], "n", partitions=16)
    assert len(checkpointed_plans) == 1 and len(exchanges(checkpointed_plans[0])) == 1
    # What follows moves only the totals of the partitions: their rows reach an exchange aggregated.
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(lines):
        if "Exchange" in line and "Broadcast" not in line:
            assert "HashAggregate" in lines[i + 1], line


def test_largest_task_is_near_the_mean(visits):
    ranged = ordering._ranged(visits, ["k"], 16, tie_break=True)
    sizes = [r["count"] for r in ranged.groupBy("_ord_part").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 1.5 * 20_000 / 16


def test_equal_keys_and_clashing_names(spark):
    rows = [("b", 1), (None, 2), ("a", None), ("a", 4), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, value long")
    got = ordering.running_totals(df, ["k"], {"total": F.col("value")}, partitions=3, grand_totals=True)
    assert got.columns == ["k", "value", "total_total", "total"]
    found = sorted(got.collect(), key=lambda r: (r["total"], r["k"] or ""))
    assert [r["total"] for r in found][-1] == 8 and {r["total_total"] for r in found} == {8}
    assert ordering.with_ordinal(df.limit(0), ["k"], "n").count() == 0
