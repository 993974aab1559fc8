"""Data quality and cohort jobs over the harvested responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as ql
from ..operators.harvest import one_image_per_series
from ..operators.studies import with_study_datetime
from ..sources.tables import read_table
from .sql_fragments import USABLE_STUDIES_CTE, study_date_sql, study_datetime_sql


def _studies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_responses")


def study_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed study date and timestamp of every row with a study UID."""
    rows = _studies(spark, folder).filter(F.col("StudyInstanceUID").isNotNull())
    return with_study_datetime(rows).select("StudyInstanceUID", "StudyDate", "StudyTime", "study_date", "study_datetime")


def late_study_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses dated outside the request window named by their shard."""
    return ql.late_study_responses(_studies(spark, folder))


def conflicting_study_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Study UIDs whose repeated responses disagree on an attribute."""
    return ql.conflicting_study_responses(_studies(spark, folder))


def accession_uid_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Accession numbers shared by several study UIDs."""
    return ql.accession_uid_conflicts(_studies(spark, folder))


def series_per_study_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Studies whose series-level instance totals disagree with the study level."""
    return ql.series_per_study_mismatch(_studies(spark, folder), read_table(spark, folder, "series_responses"))


def patient_study_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's studies in time order with gaps in days."""
    return ql.patient_study_timeline(_studies(spark, folder))


def studies_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of distinct studies per patient."""
    return ql.studies_per_patient(_studies(spark, folder))


def distinct_patients_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows and distinct patients per study month."""
    return ql.distinct_patients_per_month(_studies(spark, folder))


def request_failures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate and mean duration of requests by starting hour."""
    return ql.request_failures_by_hour(read_table(spark, folder, "request_log"))


def image_parameter_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate echo and repetition time quantiles per MR series description."""
    images = read_table(spark, folder, "image_responses")
    reps = one_image_per_series(
        images, ["SeriesInstanceUID", "SOPInstanceUID", "Modality", "SeriesDescription", "EchoTime", "RepetitionTime"]
    )
    return ql.image_parameter_percentiles(reps)



def modality_set_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Studies whose listed modalities differ from the modalities of their series."""
    studies = read_table(spark, folder, "study_responses").select("StudyInstanceUID", "ModalitiesInStudy")
    series = read_table(spark, folder, "series_responses").select("StudyInstanceUID", "Modality")
    return ql.modality_set_mismatch(studies, series)

# SQL stating each result, over tables registered as views under their names.

_DATE = study_date_sql("StudyDate")

STUDY_DATETIME_SQL = f"""
SELECT StudyInstanceUID, StudyDate, StudyTime, {_DATE} AS study_date,
       {study_datetime_sql(_DATE, 'StudyTime')} AS study_datetime
FROM study_responses WHERE StudyInstanceUID IS NOT NULL
"""

LATE_STUDY_RESPONSES_SQL = f"""
WITH w AS (
    SELECT *, regexp_extract(filename, '([0-9]{{8}})_([0-9]{{6}})-([0-9]{{6}})[.]parquet$', 1) AS wd,
           regexp_extract(filename, '([0-9]{{8}})_([0-9]{{6}})-([0-9]{{6}})[.]parquet$', 2) AS ws,
           regexp_extract(filename, '([0-9]{{8}})_([0-9]{{6}})-([0-9]{{6}})[.]parquet$', 3) AS we,
           rpad(substr(regexp_extract(StudyTime, '^[0-9]+', 0), 1, 6), 6, '0') AS t6,
           {_DATE} AS sd
    FROM study_responses
)
SELECT StudyInstanceUID, StudyDate, StudyTime, filename,
       CAST(date_diff('day', sd, CAST(try_strptime(wd, '%Y%m%d') AS DATE)) AS BIGINT) AS days_late
FROM w
WHERE sd IS NOT NULL AND regexp_matches(StudyTime, '^[0-9]{{4}}') AND try_strptime(wd, '%Y%m%d') IS NOT NULL
  AND NOT (StudyDate = wd AND t6 >= ws AND t6 <= we)
"""

CONFLICTING_STUDY_RESPONSES_SQL = """
WITH keyed AS (SELECT * FROM study_responses WHERE StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> ''),
long AS (
    SELECT StudyInstanceUID, 'PatientID' AS attribute, PatientID AS value FROM keyed
    UNION ALL SELECT StudyInstanceUID, 'AccessionNumber', AccessionNumber FROM keyed
    UNION ALL SELECT StudyInstanceUID, 'StudyDate', StudyDate FROM keyed
    UNION ALL SELECT StudyInstanceUID, 'StudyDescription', StudyDescription FROM keyed
    UNION ALL SELECT StudyInstanceUID, 'ModalitiesInStudy', CAST(to_json(ModalitiesInStudy) AS VARCHAR) FROM keyed
)
SELECT StudyInstanceUID, attribute,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values,
       CAST(count(*) AS BIGINT) AS n_rows
FROM long GROUP BY 1, 2
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""

ACCESSION_UID_CONFLICTS_SQL = """
WITH pairs AS (
    SELECT DISTINCT AccessionNumber, StudyInstanceUID FROM study_responses
    WHERE AccessionNumber IS NOT NULL AND AccessionNumber <> '' AND StudyInstanceUID IS NOT NULL
      AND StudyInstanceUID <> ''
)
SELECT AccessionNumber, CAST(count(*) AS BIGINT) AS n_uids, list(StudyInstanceUID ORDER BY StudyInstanceUID) AS uids
FROM pairs GROUP BY 1 HAVING count(*) >= 2
"""

SERIES_PER_STUDY_MISMATCH_SQL = """
WITH per_series AS (
    SELECT DISTINCT StudyInstanceUID, SeriesInstanceUID, NumberOfSeriesRelatedInstances FROM series_responses
),
totals AS (
    SELECT StudyInstanceUID, CAST(sum(coalesce(NumberOfSeriesRelatedInstances, 0)) AS BIGINT) AS instances_series
    FROM per_series GROUP BY 1
),
study_max AS (
    SELECT StudyInstanceUID, max(NumberOfStudyRelatedInstances) AS instances_study FROM study_responses GROUP BY 1
)
SELECT t.StudyInstanceUID, t.instances_series, s.instances_study
FROM totals t LEFT JOIN study_max s ON t.StudyInstanceUID = s.StudyInstanceUID
WHERE s.instances_study IS NULL OR t.instances_series <> s.instances_study
"""

PATIENT_STUDY_TIMELINE_SQL = f"""
WITH {USABLE_STUDIES_CTE},
firsts AS (
    SELECT PatientID, StudyInstanceUID, min({_DATE}) AS study_date FROM usable
    WHERE {_DATE} IS NOT NULL GROUP BY 1, 2
)
SELECT PatientID, StudyInstanceUID, study_date,
       CAST(row_number() OVER w AS BIGINT) AS seq,
       CAST(date_diff('day', lag(study_date) OVER w, study_date) AS BIGINT) AS gap_days
FROM firsts
WINDOW w AS (PARTITION BY PatientID ORDER BY study_date, StudyInstanceUID)
"""

STUDIES_PER_PATIENT_SQL = f"""
WITH {USABLE_STUDIES_CTE},
per_patient AS (SELECT PatientID, count(DISTINCT StudyInstanceUID) AS n_studies FROM usable GROUP BY 1)
SELECT CAST(n_studies AS BIGINT) AS n_studies, CAST(count(*) AS BIGINT) AS patients FROM per_patient GROUP BY 1
"""

REQUEST_FAILURES_BY_HOUR_SQL = """
SELECT TRY_CAST(substr(start_time, 12, 2) AS BIGINT) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE NOT coalesce(lower(status) = 'success', false)) AS BIGINT) AS failures,
       count(*) FILTER (WHERE NOT coalesce(lower(status) = 'success', false)) / count(*) AS failure_rate,
       avg(duration) AS mean_duration
FROM request_log GROUP BY 1
"""

MODALITY_SET_MISMATCH_SQL = """
WITH study_sets AS (
    SELECT StudyInstanceUID, list_sort(list_distinct(flatten(list(ModalitiesInStudy)))) AS study_modalities
    FROM study_responses WHERE StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> ''
    GROUP BY 1
),
series_sets AS (
    SELECT StudyInstanceUID, list_sort(list_distinct(list(Modality))) AS series_modalities
    FROM series_responses
    WHERE StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> '' AND Modality IS NOT NULL
    GROUP BY 1
),
joined AS (
    SELECT s.StudyInstanceUID, coalesce(t.study_modalities, []::VARCHAR[]) AS study_modalities, s.series_modalities
    FROM series_sets s LEFT JOIN study_sets t USING (StudyInstanceUID)
)
SELECT StudyInstanceUID, study_modalities, series_modalities,
       list_filter(study_modalities, lambda x: NOT list_contains(series_modalities, x)) AS only_in_study,
       list_filter(series_modalities, lambda x: NOT list_contains(study_modalities, x)) AS only_in_series
FROM joined WHERE study_modalities <> series_modalities
"""

DISTINCT_PATIENTS_PER_MONTH_SQL = f"""
WITH {USABLE_STUDIES_CTE},
dated AS (SELECT {study_date_sql()} AS d, PatientID FROM usable)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT PatientID) AS BIGINT) AS patients
FROM dated WHERE d IS NOT NULL GROUP BY 1
"""
