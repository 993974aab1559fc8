"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0, as the column ``name``.

    The rows of a group are dealt into buckets by the ``order`` columns. Buckets
    are numbered apart and then moved up by the sizes of the buckets before them,
    so a group that holds most rows is not sorted in one task.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    own = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        dealt.join(shifts, [group, "_bucket"])
        .withColumn(name, F.col("_shift") + F.row_number().over(own) - 1)
        .drop("_bucket", "_shift")
    )
