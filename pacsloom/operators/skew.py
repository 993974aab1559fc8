"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a placeholder
patient or a re-sent study holds a third of all rows, that task does a third
of the work. ``lookup_join`` finds such hot keys first (one aggregation over
the key column, combined map-side) and joins their rows against a broadcast
of just their lookup rows; all other keys take the ordinary shuffle join.
The hot-key list is bounded: a key is hot only above ``min_rows`` rows, so
there are at most ``rows / min_rows`` of them, and at most ``max_keys`` are
taken (the heaviest); any others stay on the shuffle path, which adaptive
execution can still split. Results are the same rows as a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A key with at least this many rows is joined by broadcast instead of shuffle.
DEFAULT_HOT_ROWS = 1_000_000
# Most hot keys taken off the shuffle path.
DEFAULT_MAX_HOT_KEYS = 10_000


def hot_keys(df: DataFrame, key: str, min_rows: int = DEFAULT_HOT_ROWS, max_keys: int = DEFAULT_MAX_HOT_KEYS) -> list:
    """Non-null values of ``key`` with at least ``min_rows`` rows, heaviest first."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") >= min_rows)
    )
    return [r[0] for r in counts.orderBy(F.col("_rows").desc()).limit(max_keys).collect()]


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    min_rows: int = DEFAULT_HOT_ROWS,
    max_keys: int = DEFAULT_MAX_HOT_KEYS,
    hot: list | None = None,
) -> DataFrame:
    """``big.join(lookup, key, how)`` with hot keys of ``big`` split off.

    ``how`` is ``left`` or ``inner``. A caller that knows the hot keys passes
    them as ``hot``, which saves counting the rows of ``big``. Rows whose key is null never match, so
    they skip the join (kept with null lookup columns for a left join)
    rather than meeting in one task.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    if hot is None:
        hot = hot_keys(big, key, min_rows, max_keys)
    has_key = F.col(key).isNotNull()
    extra = [f for f in lookup.schema.fields if f.name != key]
    no_key = big.filter(~has_key).select(*big.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    keyed = big.filter(has_key)
    if not hot:
        joined = keyed.join(lookup, key, how)
    else:
        spark = big.sparkSession
        key_field = T.StructField(key, big.schema[key].dataType)
        hot_df = F.broadcast(spark.createDataFrame([(k,) for k in hot], T.StructType([key_field])))
        hot_lookup = F.broadcast(lookup.join(hot_df, key, "left_semi"))
        hot_rows = keyed.join(hot_df, key, "left_semi").join(hot_lookup, key, how)
        cold_rows = keyed.join(hot_df, key, "left_anti").join(lookup, key, how)
        joined = hot_rows.unionByName(cold_rows)
    if how == "inner":
        return joined
    return joined.unionByName(no_key.select(*joined.columns))
