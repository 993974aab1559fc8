"""Streaming reads of a table, idempotent batch sinks and snapshots.

A maintained table is a log of micro-batch folders ``_batch_id=<n>``. A
snapshot ``upto=<n>`` holds the current state as of batch ``n``, written in
one job; readers take the newest complete snapshot and only the batches
after it, so reading cost stays bounded however long the stream runs.
Nothing is deleted: old batches and snapshots stay until an operator
chooses to remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import table_path

BATCH_COLUMN = "_batch_id"


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a table with the table's declared schema.

    A table stored as a folder streams every file in it; a table stored as a
    single file streams that file from its folder through a name filter.
    New files that appear later are picked up by the next trigger.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def write_batch(batch: DataFrame, batch_id: int, root: str, partition: str | None = None) -> None:
    """Write one micro-batch under ``root/_batch_id=<id>``, replacing a retry.

    Re-running a batch after a failure rewrites the same folder, so the
    table never holds a batch twice.
    """
    _write(batch, f"{root}/{BATCH_COLUMN}={batch_id}", partition)


def _write(rows: DataFrame, path: str, partition: str | None) -> None:
    """Replace ``path``; with a ``partition`` column, rows of one value go to one sub-folder."""
    if partition:
        rows.repartition(partition).write.mode("overwrite").partitionBy(partition).parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All written batches, with their batch id column; empty if none yet.

    The declared schema is used, so a folder that a killed write left without
    data reads as empty.
    """
    if not is_directory(spark, root):
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(root)


def latest_per_key(updates: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row of the highest batch for each key: an upsert resolved on read.

    Each batch writes only the keys it changed, so the table is an
    append-only log; the current state of a key is its latest row. This is
    one aggregation that combines map-side.
    """
    latest = updates.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(BATCH_COLUMN)).alias("_s"))
    return latest.select(key, *[F.col(f"_s.{c}").alias(c) for c in columns])


SNAPSHOT_PREFIX = "upto="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """Batch id of the newest snapshot whose write completed, if any."""
    fs, hpath = _fs_and_path(spark, snapshots)
    if not fs.exists(hpath):
        return None
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name[len(SNAPSHOT_PREFIX):]))
    return max(done) if done else None


def read_log(spark: SparkSession, root: str, snapshots: str, schema=None) -> DataFrame:
    """Rows of the newest snapshot plus every batch written after it.

    Snapshot rows carry the snapshot's batch id, so a per-key "latest
    batch wins" rule still holds across the two parts.
    """
    upto = latest_snapshot(spark, snapshots)
    updates = spark.read.parquet(root) if schema is None else read_batches(spark, root, schema)
    if upto is None:
        return updates
    base = spark.read.parquet(f"{snapshots}/{SNAPSHOT_PREFIX}{upto}")
    return base.unionByName(updates.filter(F.col(BATCH_COLUMN) > upto))


def write_snapshot(
    spark: SparkSession, current: DataFrame, snapshots: str, partition: str | None = None
) -> int | None:
    """Write ``current`` (with its batch ids) as the snapshot of its newest batch.

    Returns that batch id, or None when there is nothing to write or a
    complete snapshot of that batch exists already.
    """
    upto = current.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None or upto == latest_snapshot(spark, snapshots):
        return None
    target = f"{snapshots}/{SNAPSHOT_PREFIX}{upto}"
    _write(current.withColumn(BATCH_COLUMN, F.lit(upto).cast("long")), target, partition)
    return int(upto)
