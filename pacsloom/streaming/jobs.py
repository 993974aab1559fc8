"""Incremental jobs with Structured Streaming.

Each job reads a table folder as a file stream, so files added later are
picked up by the next trigger, and keeps its result table current under an
output folder:

* ``<output>/_checkpoint`` holds the stream's offsets (files already read)
  and, for aggregations, the state store. A restart resumes from it.
* ``<output>/table`` holds one sub-folder per micro-batch. A batch that is
  re-run after a failure overwrites its own folder, so nothing is counted
  twice, and readers resolve the current row of each key on read.
* ``<output>/snapshots`` holds compacted states (``compact_*``); readers
  start from the newest one and read only the batches after it.

Run with ``available_now=True`` to process everything present and stop,
which is how a scheduled job keeps a table current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import elements as el
from .sources import (
    BATCH_COLUMN,
    latest_per_key,
    read_log,
    table_stream,
    write_batch,
    write_snapshot,
)

# Attributes the incrementally maintained file index carries.
STREAM_INDEX_KEYWORDS = (
    "StudyInstanceUID",
    "SeriesInstanceUID",
    "SOPInstanceUID",
    "StudyDate",
    "SeriesNumber",
    "InstanceNumber",
)

REGISTRY_COLUMNS = ["responses", "max_series", "max_instances", "first_file", "patient_ids"]
SERIES_INDEX_COLUMNS = [
    "StudyInstanceUID",
    "Modality",
    "SeriesDescription",
    "NumberOfSeriesRelatedInstances",
    "filename",
    "n_responses",
]


def _table_dir(output: str) -> str:
    return f"{output.rstrip('/')}/table"


def _checkpoint_dir(output: str) -> str:
    return f"{output.rstrip('/')}/_checkpoint"


def _snapshot_dir(output: str) -> str:
    return f"{output.rstrip('/')}/snapshots"


def _log(spark: SparkSession, output: str) -> DataFrame:
    return read_log(spark, _table_dir(output), _snapshot_dir(output))


def _run(query_writer, available_now: bool, timeout_s: float | None):
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    query = query_writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError("stream did not finish within the time allowed")
        if query.exception() is not None:
            raise query.exception()
    return query


# ---------------------------------------------------------------- file index


# Most distinct new paths of one batch that are broadcast to probe the index.
BATCH_PATHS_BROADCAST_MAX = 1_000_000


# The file index is stored in this many sub-folders by a hash of each file's folder.
# The number is part of the stored layout.
FOLDER_BUCKETS = 32
BUCKET_COLUMN = "folder_bucket"


def with_folder_bucket(files: DataFrame) -> DataFrame:
    """Add the index sub-folder of each file; all files of a folder share one."""
    bucket = F.pmod(F.xxhash64(el.directory_of(F.col("dicom_filepath"))), F.lit(FOLDER_BUCKETS))
    return files.withColumn(BUCKET_COLUMN, bucket.cast("int"))


def in_same_folders(index: DataFrame, elements: DataFrame) -> DataFrame:
    """The stored sub-folders of ``index`` that can hold files of ``elements``; others are not read."""
    buckets = with_folder_bucket(elements.select("dicom_filepath")).select(BUCKET_COLUMN).distinct().collect()
    return index.filter(F.col(BUCKET_COLUMN).isin([row[0] for row in buckets]))


def index_new_files(
    elements: DataFrame,
    index: DataFrame,
    keywords: Sequence[str],
    broadcast_max: int = BATCH_PATHS_BROADCAST_MAX,
) -> DataFrame:
    """Index rows for the files of ``elements`` that ``index`` does not hold yet.

    The index grows without end while a batch is small, so the batch's
    distinct paths (when a count shows at most ``broadcast_max``) are
    broadcast and the index's path column is probed with them: the index is
    scanned but never shuffled, and only its paths that are also in the
    batch meet the batch rows. A larger batch falls back to a shuffle
    anti-join against the whole index.
    """
    known = index.select("dicom_filepath")
    paths = elements.select("dicom_filepath").distinct()
    if paths.limit(broadcast_max + 1).count() <= broadcast_max:
        known = known.join(F.broadcast(paths), "dicom_filepath", "left_semi")
    fresh = elements.join(known, "dicom_filepath", "left_anti")
    return el.build_index(fresh, keywords)


def start_file_index_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    keywords: Sequence[str] = STREAM_INDEX_KEYWORDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Keep a file index under ``output`` current with the header elements of ``folder``.

    Every element row of a file sits in one input file, so a file's rows
    arrive in one micro-batch. Each batch indexes only files the index does
    not hold from earlier batches and writes them as that batch's folder. To find
    those, it reads only the parts of the index with files of the same folders.
    """
    keywords = el.check_keywords(keywords)
    root = _table_dir(output)
    stream = table_stream(spark, folder, "header_elements", max_files_per_trigger)
    schema = with_folder_bucket(el.build_index(spark.createDataFrame([], stream.schema), keywords)).schema

    def index_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = read_log(spark, root, _snapshot_dir(output), schema)
        earlier = in_same_folders(earlier.filter(F.col(BATCH_COLUMN) != batch_id), batch)
        write_batch(with_folder_bucket(index_new_files(batch, earlier, keywords)), batch_id, root, BUCKET_COLUMN)

    writer = stream.writeStream.foreachBatch(index_batch).option("checkpointLocation", _checkpoint_dir(output))
    return _run(writer, available_now, timeout_s)


def read_file_index(spark: SparkSession, output: str, keywords: Sequence[str] = STREAM_INDEX_KEYWORDS) -> DataFrame:
    """The current file index under ``output``."""
    columns = [*el.META_COLUMNS, *keywords]
    return _log(spark, output).select(*columns)


def compact_file_index(spark: SparkSession, output: str) -> int | None:
    """Snapshot the file index, so later reads skip the batches before it."""
    return write_snapshot(spark, _log(spark, output), _snapshot_dir(output), BUCKET_COLUMN)


# ------------------------------------------------------------ study registry


def study_registry_updates(responses: DataFrame) -> DataFrame:
    """Per study UID: responses seen, largest counts, least file and patient IDs.

    Every aggregate merges partial results, so a study spread over many
    batches (or holding a large share of all rows) is combined map-side.
    """
    uid = F.col("StudyInstanceUID")
    return (
        responses.filter(uid.isNotNull() & (uid != ""))
        .groupBy("StudyInstanceUID")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.max("NumberOfStudyRelatedSeries").cast("long").alias("max_series"),
            F.max("NumberOfStudyRelatedInstances").cast("long").alias("max_instances"),
            F.min("filename").alias("first_file"),
            F.array_sort(F.collect_set("PatientID")).alias("patient_ids"),
        )
    )


def start_study_registry_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Keep a registry of harvested studies under ``output`` current.

    The aggregation state lives in the checkpoint; each batch emits the
    studies it changed with their whole current state (update mode).
    """
    stream = table_stream(spark, folder, "study_responses", max_files_per_trigger)
    root = _table_dir(output)
    writer = (
        study_registry_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, root))
        .option("checkpointLocation", _checkpoint_dir(output))
    )
    return _run(writer, available_now, timeout_s)


def read_study_registry(spark: SparkSession, output: str) -> DataFrame:
    """The current registry: the latest state of each study UID."""
    return latest_per_key(_log(spark, output), "StudyInstanceUID", REGISTRY_COLUMNS)


def compact_study_registry(spark: SparkSession, output: str) -> int | None:
    """Snapshot the registry's current state; returns the batch id it covers."""
    current = latest_per_key(_log(spark, output), "StudyInstanceUID", [*REGISTRY_COLUMNS, BATCH_COLUMN])
    return write_snapshot(spark, current, _snapshot_dir(output))


# -------------------------------------------------------------- series index


def series_index_updates(responses: DataFrame) -> DataFrame:
    """Per series UID: its preferred response and how many responses were seen.

    The preferred response has the least ``filename``, then the most
    instances (a missing count last), then the least description (a missing
    one last). It is a ``min`` over a struct whose leading fields encode
    that order, which merges partial results like any other aggregate.
    """
    uid = F.col("SeriesInstanceUID")
    instances = F.col("NumberOfSeriesRelatedInstances").cast("long")
    description = F.col("SeriesDescription")
    preference = F.struct(
        F.col("filename").alias("k1"),
        instances.isNull().alias("k2"),
        (-instances).alias("k3"),
        description.isNull().alias("k4"),
        description.alias("k5"),
        F.col("StudyInstanceUID").alias("StudyInstanceUID"),
        F.col("Modality").alias("Modality"),
        description.alias("SeriesDescription"),
        instances.alias("NumberOfSeriesRelatedInstances"),
        F.col("filename").alias("filename"),
    )
    best = (
        responses.filter(uid.isNotNull())
        .groupBy("SeriesInstanceUID")
        .agg(F.min(preference).alias("_best"), F.count(F.lit(1)).alias("n_responses"))
    )
    return best.select(
        "SeriesInstanceUID",
        *[F.col(f"_best.{c}").alias(c) for c in SERIES_INDEX_COLUMNS if c != "n_responses"],
        "n_responses",
    )


def start_series_index_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Keep a de-duplicated series index under ``output`` current."""
    stream = table_stream(spark, folder, "series_responses", max_files_per_trigger)
    root = _table_dir(output)
    writer = (
        series_index_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, root))
        .option("checkpointLocation", _checkpoint_dir(output))
    )
    return _run(writer, available_now, timeout_s)


def read_series_index(spark: SparkSession, output: str) -> DataFrame:
    """The current series index: the latest state of each series UID."""
    return latest_per_key(_log(spark, output), "SeriesInstanceUID", SERIES_INDEX_COLUMNS)


def compact_series_index(spark: SparkSession, output: str) -> int | None:
    """Snapshot the series index's current state; returns the batch id it covers."""
    current = latest_per_key(_log(spark, output), "SeriesInstanceUID", [*SERIES_INDEX_COLUMNS, BATCH_COLUMN])
    return write_snapshot(spark, current, _snapshot_dir(output))
