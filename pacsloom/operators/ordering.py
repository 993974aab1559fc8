"""Global ordinals and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead the rows are range-partitioned on the ordering and sorted within
their partitions: the only time that they are shuffled. Each row then carries
its partition and its place there, and the result is checkpointed, so neither can change
between the passes. One small row per partition says how much comes before it.
An ordinal is that offset plus the place; a running sum is accumulated along
the sorted rows of each partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir

_PART = "_ord_part"
_PLACE = "_ord_place"
_TIE = "_ord_tie"
# The low bits of a monotonically increasing id count the rows of a partition.
_PLACE_BITS = (1 << 33) - 1


def _partition_count(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_by: Sequence[Column | str], partitions: int | None, tie_break: bool) -> DataFrame:
    """The rows in global order, each with its partition and its place (from 1) there."""
    ensure_checkpoint_dir(df.sparkSession)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if tie_break:
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        order = [*order, F.col(_TIE)]
    return (
        df.repartitionByRange(_partition_count(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_PLACE, F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE_BITS)) + 1)
        .drop(_TIE)
        .checkpoint(eager=True)
    )


def _offsets(ranged: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """For each partition, ``<name>_off`` of all before it and ``<name>_all`` of all partitions."""
    per_part = ranged.groupBy(_PART).agg(*[total.alias(name) for name, total in totals.items()])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return per_part.select(
        _PART,
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_off") for name in totals],
        *[F.sum(name).over(everything).alias(f"{name}_all") for name in totals],
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    partitions: int | None = None,
    tie_break: bool = True,
    grand_totals: bool = False,
) -> DataFrame:
    """Add one inclusive running sum per entry of ``sums`` in ``order_by`` order.

    The summed values are whole numbers; a null counts as 0. Rows equal on
    every ordering column are summed in an arbitrary but fixed order. With
    ``tie_break`` a per-row id is appended to the ordering, so a large group of
    equal keys is still spread over several partitions. With ``grand_totals``
    each sum also gets a ``<name>_total`` column holding the sum over all rows.
    """
    values = {f"_ord_v{i}": F.coalesce(col.cast("long"), F.lit(0)) for i, col in enumerate(sums.values())}
    staged = df.select("*", *[col.alias(name) for name, col in values.items()])
    ranged = _ranged(staged, order_by, partitions, tie_break)
    # One row per partition, so the broadcast is bounded by the partition count.
    joined = ranged.join(F.broadcast(_offsets(ranged, {v: F.sum(v) for v in values})), _PART)
    kept = joined.select(
        *df.columns,
        *[F.col(f"{v}_all").alias(f"{name}_total") for name, v in zip(sums, values) if grand_totals],
        *[F.struct(F.col(v).alias("value"), F.col(f"{v}_off").alias("before")).alias(name) for name, v in zip(sums, values)],
    )
    names = list(sums)

    def accumulate(batches):
        reached = dict.fromkeys(names, 0)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in names:
                value, before = (np.asarray(part, np.int64) for part in columns[name].flatten())
                along = reached[name] + np.cumsum(value)
                reached[name] = int(along[-1]) if len(along) else reached[name]
                columns[name] = pa.array(before + along)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    fields = [T.StructField(f.name, T.LongType()) if f.name in names else f for f in kept.schema.fields]
    return kept.mapInArrow(accumulate, T.StructType(fields))


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    partitions: int | None = None,
    tie_break: bool = True,
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order (a global ``row_number``)."""
    ranged = _ranged(df, order_by, partitions, tie_break)
    offsets = F.broadcast(_offsets(ranged, {"_ord_n": F.count(F.lit(1))}))
    return ranged.join(offsets, _PART).select(*df.columns, (F.col("_ord_n_off") + F.col(_PLACE)).alias(name))
