"""Incremental jobs run to completion over a table folder.

Each function streams the whole table into a new output folder under the
session's checkpoint folder with an ``availableNow`` trigger and returns the
maintained table as it stands afterwards. Scheduled runs would pass the
same output folder every time and pick up only new input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..streaming import jobs
from .indexing import index_sql


def index_new_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """File index kept current from streamed header elements, each file indexed once."""
    output = work_path(spark, "file-index-stream")
    jobs.start_file_index_stream(spark, folder, output)
    return jobs.read_file_index(spark, output)


def study_registry_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Registry of harvested studies kept current from streamed study responses."""
    output = work_path(spark, "study-registry-stream")
    jobs.start_study_registry_stream(spark, folder, output)
    return jobs.read_study_registry(spark, output)


def series_stream_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated series index kept current from streamed series responses."""
    output = work_path(spark, "series-index-stream")
    jobs.start_series_index_stream(spark, folder, output)
    return jobs.read_series_index(spark, output)


# SQL stating each result, over tables registered as views under their names: what the
# maintained tables hold once every input row has been read.

INDEX_NEW_FILES_STREAM_SQL = index_sql(jobs.STREAM_INDEX_KEYWORDS, "header_elements")

STUDY_REGISTRY_STREAM_SQL = """
SELECT StudyInstanceUID, CAST(count(*) AS BIGINT) AS responses,
       CAST(max(NumberOfStudyRelatedSeries) AS BIGINT) AS max_series,
       CAST(max(NumberOfStudyRelatedInstances) AS BIGINT) AS max_instances,
       min(filename) AS first_file,
       list_sort(list_distinct(list(PatientID))) AS patient_ids
FROM study_responses
WHERE StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> ''
GROUP BY StudyInstanceUID
"""

SERIES_STREAM_TO_INDEX_SQL = """
SELECT SeriesInstanceUID, StudyInstanceUID, Modality, SeriesDescription,
       CAST(NumberOfSeriesRelatedInstances AS BIGINT) AS NumberOfSeriesRelatedInstances,
       filename, n_responses
FROM (
    SELECT *,
           CAST(count(*) OVER (PARTITION BY SeriesInstanceUID) AS BIGINT) AS n_responses,
           row_number() OVER (
               PARTITION BY SeriesInstanceUID
               ORDER BY filename, NumberOfSeriesRelatedInstances DESC NULLS LAST,
                        SeriesDescription NULLS LAST, StudyInstanceUID NULLS FIRST, Modality NULLS FIRST
           ) AS rn
    FROM series_responses
    WHERE SeriesInstanceUID IS NOT NULL
)
WHERE rn = 1
"""
