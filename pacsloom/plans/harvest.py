"""Archive harvest jobs: worklists, request batches, ledgers, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import harvest as hv
from ..operators import levels
from ..session import work_path
from ..sources.sinks import write_table
from ..sources.tables import read_table
from .sql_fragments import study_date_sql, study_datetime_sql

# Parameters of the default series-level pass.
DEFAULT_BATCH_SIZE = 300
DEFAULT_MIN_STUDIES = 10
# Batch size used when splitting instances into retrieval requests.
IMAGE_BATCH_SIZE = 50

IMAGE_COLUMNS = [
    "SeriesInstanceUID",
    "SOPInstanceUID",
    "StudyInstanceUID",
    "Modality",
    "SeriesDescription",
    "InstanceNumber",
    "EchoTime",
    "RepetitionTime",
]


def _studies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_responses")


def study_worklist(spark: SparkSession, folder: str, level: str = "series") -> DataFrame:
    """Studies to query at series level with their summed related counts."""
    return hv.study_worklist(_studies(spark, folder), level)


def weighted_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Series-level worklist assigned to request chunks for pass 0."""
    batches = hv.weighted_batches(study_worklist(spark, folder), "series", DEFAULT_BATCH_SIZE, 0)
    return batches.select("StudyInstanceUID", "target_count", "running", "chunk")


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of pass 0: one per chunk, or one per study for thin chunks."""
    batches = hv.weighted_batches(study_worklist(spark, folder), "series", DEFAULT_BATCH_SIZE, 0)
    return hv.batch_manifest(batches, DEFAULT_MIN_STUDIES)


def update_study_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of pass 0 at series level after its logged requests."""
    batches = hv.weighted_batches(study_worklist(spark, folder), "series", DEFAULT_BATCH_SIZE, 0)
    return hv.update_ledger(batches, read_table(spark, folder, "request_log"), "series", 0)


def series_harvest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Series promised per study against the series actually returned."""
    return hv.series_reconciliation(study_worklist(spark, folder), read_table(spark, folder, "series_responses"))


def harvest_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per level and pass: requests, studies queried and found, statuses."""
    return hv.harvest_progress(read_table(spark, folder, "request_log"))


def retry_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute windows to request again after failed hourly requests."""
    return hv.retry_windows(read_table(spark, folder, "request_log"))


def one_image_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """One representative instance per series, the lowest SOP UID."""
    return hv.one_image_per_series(read_table(spark, folder, "image_responses"), IMAGE_COLUMNS)


def image_request_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct SOP UIDs in consecutive retrieval batches of fifty."""
    return hv.fixed_batches(read_table(spark, folder, "image_responses"), IMAGE_BATCH_SIZE)


def storage_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Storage path of every received instance."""
    return hv.storage_layout(read_table(spark, folder, "image_responses"))


def next_pass_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Pass-1 request plan: the studies still pending after pass 0, at half the size."""
    ledger = update_study_ledger(spark, folder)
    pending = ledger.filter(~F.col("queried"))
    batches = hv.weighted_batches(pending, "series", DEFAULT_BATCH_SIZE, 1)
    return batches.select("StudyInstanceUID", "target_count", "running", "chunk")


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk of the pass-0 series plan: studies and series asked for and found."""
    batches = hv.weighted_batches(study_worklist(spark, folder), "series", DEFAULT_BATCH_SIZE, 0)
    return hv.reconcile_batches(batches, read_table(spark, folder, "series_responses"))


def unrequested_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the harvested period that no by-date request covered."""
    return hv.unrequested_windows(read_table(spark, folder, "request_log"))


def replay_date_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged by-date request answered from the harvested tables instead of the archive."""
    tables = [read_table(spark, folder, f"{name}_responses") for name in ("study", "series", "image")]
    return hv.replay_requests(read_table(spark, folder, "request_log"), *tables)


def request_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each by-study request logged as queried and found against the shard it wrote."""
    tables = [read_table(spark, folder, name) for name in ("study_request_log", "series_responses", "image_responses")]
    return hv.reconcile_request_log(*tables)


def write_image_harvest(
    spark: SparkSession,
    folder: str,
    output: str,
    size: int = DEFAULT_BATCH_SIZE,
    pass_num: int = 0,
    min_studies: int = DEFAULT_MIN_STUDIES,
    mode: str = "error",
) -> DataFrame:
    """Plan the image-level requests and compare them with what was found.

    Writes the request plan (``requests``) and the image index with one image per
    series (``images``) under ``output``. The comparison uses all images, before
    they are reduced to one per series.
    """
    images = read_table(spark, folder, "image_responses")
    batches = hv.weighted_batches(study_worklist(spark, folder, "image"), "image", size, pass_num).checkpoint()
    write_table(hv.batch_manifest(batches, min_studies), f"{output}/requests", formats=("parquet",), mode=mode)
    write_table(hv.one_image_per_series(images, images.columns), f"{output}/images", formats=("parquet",), mode=mode)
    return hv.reconcile_image_requests(spark.read.parquet(f"{output}/requests"), images)


def image_harvest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The image-level harvest job, writing into a new folder under the checkpoint folder."""
    return write_image_harvest(spark, folder, work_path(spark, "image-harvest"))


def flat_study_index(spark: SparkSession, folder: str) -> DataFrame:
    """Study responses at the study query level, one row per other patient ID.

    The study template's attributes in order, typed, and the source shard. A
    study with several other patient IDs has a row for each, numbered by
    ``OtherPatientIDsSequence.Item``; one without has a single row.
    """
    studies = read_table(spark, folder, "study_responses")
    projected = levels.project_level(studies, "STUDY", [*levels.STUDY_LEVEL, "filename"])
    return levels.sequence_rows(projected, "OtherPatientIDsSequence")


# SQL stating each result, over tables registered as views under their names.

_WORKLIST_CTE = """worklist AS (
    SELECT StudyInstanceUID,
           CAST(coalesce(sum(NumberOfStudyRelatedSeries), 0) AS BIGINT) AS NumberOfStudyRelatedSeries,
           CAST(coalesce(sum(NumberOfStudyRelatedInstances), 0) AS BIGINT) AS NumberOfStudyRelatedInstances
    FROM study_responses
    WHERE StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> '' AND NumberOfStudyRelatedSeries > 0
    GROUP BY StudyInstanceUID
)"""

STUDY_WORKLIST_SQL = f"""
WITH {_WORKLIST_CTE}
SELECT StudyInstanceUID, NumberOfStudyRelatedSeries, NumberOfStudyRelatedInstances,
       false AS queried, 'pending' AS status
FROM worklist
"""

_BATCHES_CTE = f"""{_WORKLIST_CTE},
batches AS (
    SELECT StudyInstanceUID, NumberOfStudyRelatedSeries, NumberOfStudyRelatedInstances,
           NumberOfStudyRelatedSeries AS target_count,
           CAST(sum(NumberOfStudyRelatedSeries) OVER (ORDER BY StudyInstanceUID
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
    FROM worklist
)"""

WEIGHTED_BATCHES_SQL = f"""
WITH {_BATCHES_CTE}
SELECT StudyInstanceUID, target_count, running, CAST(running // 300 AS BIGINT) AS chunk FROM batches
"""

BATCH_MANIFEST_SQL = f"""
WITH {_BATCHES_CTE},
chunked AS (SELECT *, CAST(running // 300 AS BIGINT) AS chunk FROM batches),
mean AS (SELECT count(*) / count(DISTINCT chunk) AS m FROM chunked)
SELECT chunk, string_agg(StudyInstanceUID, '\\' ORDER BY StudyInstanceUID) AS StudyInstanceUID,
       CAST(count(*) AS BIGINT) AS n_studies,
       CAST(sum(NumberOfStudyRelatedSeries) AS BIGINT) AS NumberOfStudyRelatedSeries,
       CAST(sum(NumberOfStudyRelatedInstances) AS BIGINT) AS NumberOfStudyRelatedInstances,
       min(StudyInstanceUID) AS first_study_id, max(StudyInstanceUID) AS last_study_id
FROM chunked WHERE (SELECT m FROM mean) >= 10 GROUP BY chunk
UNION ALL
SELECT chunk, StudyInstanceUID, CAST(1 AS BIGINT), NumberOfStudyRelatedSeries, NumberOfStudyRelatedInstances,
       StudyInstanceUID, StudyInstanceUID
FROM chunked WHERE (SELECT m FROM mean) < 10
"""

SERIES_HARVEST_RECONCILIATION_SQL = f"""
WITH {_WORKLIST_CTE},
found AS (
    SELECT StudyInstanceUID, count(DISTINCT SeriesInstanceUID) AS found, count(*) AS found_rows
    FROM series_responses WHERE SeriesInstanceUID IS NOT NULL AND SeriesInstanceUID <> ''
    GROUP BY StudyInstanceUID
)
SELECT w.StudyInstanceUID, w.NumberOfStudyRelatedSeries AS expected,
       CAST(coalesce(f.found, 0) AS BIGINT) AS found, CAST(coalesce(f.found_rows, 0) AS BIGINT) AS found_rows,
       CASE WHEN coalesce(f.found, 0) = w.NumberOfStudyRelatedSeries THEN 'complete'
            WHEN coalesce(f.found, 0) = 0 THEN 'missing'
            WHEN coalesce(f.found, 0) < w.NumberOfStudyRelatedSeries THEN 'partial'
            ELSE 'excess' END AS state
FROM worklist w LEFT JOIN found f USING (StudyInstanceUID)
"""

HARVEST_PROGRESS_SQL = """
WITH per_pass AS (
    SELECT split_part(stats_file, '/', 2) AS level, pass, CAST(count(*) AS BIGINT) AS requests,
           CAST(sum(num_queried_studies) AS BIGINT) AS studies_queried,
           CAST(sum(coalesce(num_found_studies, 0)) AS BIGINT) AS studies_found,
           CAST(count(*) FILTER (WHERE lower(status) = 'success') AS BIGINT) AS successes
    FROM request_log WHERE pass IS NOT NULL GROUP BY 1, 2
)
SELECT level, pass, requests, studies_queried, studies_found, successes, requests - successes AS failures,
       sum(studies_found) OVER (PARTITION BY level ORDER BY pass ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(studies_queried) OVER (PARTITION BY level) AS cum_found_share
FROM per_pass
"""

RETRY_WINDOWS_SQL = """
WITH failed AS (
    SELECT DISTINCT query_name, substr(query_name, 1, 8) AS d, substr(query_name, 10, 2) AS hh
    FROM request_log
    WHERE regexp_full_match(query_name, '[0-9]{8}_[0-9]{2}0000-[0-9]{2}5959')
      AND substr(query_name, 10, 2) = substr(query_name, 17, 2)
      AND NOT coalesce(lower(status) IN ('success', 'association rejected', 'skipped'), false)
),
m AS (SELECT range AS m FROM range(6))
SELECT d || '_' || hh || m || '000-' || hh || m || '959' AS query_name, query_name AS source_query_name,
       hh || m || '000-' || hh || m || '959' AS time_range
FROM failed, m
"""

ONE_IMAGE_PER_SERIES_SQL = """
SELECT SeriesInstanceUID, SOPInstanceUID, StudyInstanceUID, Modality, SeriesDescription, InstanceNumber,
       EchoTime, RepetitionTime
FROM (
    SELECT *, row_number() OVER (PARTITION BY SeriesInstanceUID ORDER BY SOPInstanceUID NULLS LAST,
           StudyInstanceUID NULLS FIRST, Modality NULLS FIRST, SeriesDescription NULLS FIRST,
           InstanceNumber NULLS FIRST, EchoTime NULLS FIRST, RepetitionTime NULLS FIRST) AS rn
    FROM image_responses WHERE SeriesInstanceUID IS NOT NULL
)
WHERE rn = 1
"""

IMAGE_REQUEST_BATCHES_SQL = """
WITH u AS (SELECT DISTINCT SOPInstanceUID FROM image_responses WHERE SOPInstanceUID IS NOT NULL),
n AS (SELECT SOPInstanceUID, row_number() OVER (ORDER BY SOPInstanceUID) AS k FROM u)
SELECT CAST((k - 1) // 50 AS BIGINT) AS batch, list(SOPInstanceUID ORDER BY k) AS sop_uids,
       CAST(count(*) AS BIGINT) AS n_uids
FROM n GROUP BY 1
"""

STORAGE_LAYOUT_SQL = """
SELECT SOPInstanceUID, StudyInstanceUID, SeriesInstanceUID,
       CASE WHEN StudyInstanceUID IS NULL OR StudyInstanceUID = ''
            THEN 'unknown_' || sha256(coalesce(SOPInstanceUID, '')) ELSE StudyInstanceUID END || '/' ||
       CASE WHEN SeriesInstanceUID IS NULL OR SeriesInstanceUID = ''
            THEN 'unknown_' || sha256(coalesce(SOPInstanceUID, '')) ELSE SeriesInstanceUID END || '/' ||
       CASE WHEN SOPInstanceUID IS NULL OR SOPInstanceUID = ''
            THEN 'unknown_' || sha256(coalesce(SOPInstanceUID, '')) ELSE SOPInstanceUID END
       || '.dcm' AS target_path
FROM image_responses
"""

UNREQUESTED_WINDOWS_SQL = """
WITH by_date AS (
    SELECT query_name FROM request_log WHERE regexp_full_match(query_name, '[0-9]{8}_[0-9]{6}-[0-9]{6}')
),
span AS (
    SELECT min(strptime(substr(query_name, 1, 8), '%Y%m%d')) AS f,
           max(strptime(substr(query_name, 1, 8), '%Y%m%d')) AS l
    FROM by_date
),
hours AS (
    SELECT unnest(generate_series(f, l + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS t FROM span WHERE f IS NOT NULL
),
windows AS (
    SELECT strftime(t, '%Y%m%d') || '_' || strftime(t, '%H') || '0000-' || strftime(t, '%H') || '5959' AS query_name,
           CAST(t AS DATE) AS window_date, CAST(hour(t) AS INTEGER) AS window_hour
    FROM hours
)
SELECT * FROM windows
WHERE substr(query_name, 1, 11) NOT IN (SELECT substr(query_name, 1, 11) FROM by_date)
"""

BATCH_RECONCILIATION_SQL = f"""
WITH {_BATCHES_CTE},
plan AS (SELECT StudyInstanceUID, NumberOfStudyRelatedSeries, CAST(running // 300 AS BIGINT) AS chunk FROM batches),
requested AS (
    SELECT chunk, CAST(count(*) AS BIGINT) AS requested_studies,
           CAST(sum(NumberOfStudyRelatedSeries) AS BIGINT) AS requested_series
    FROM plan GROUP BY chunk
),
pairs AS (
    SELECT StudyInstanceUID, SeriesInstanceUID, count(*) AS n FROM series_responses
    WHERE StudyInstanceUID IS NOT NULL AND StudyInstanceUID <> ''
      AND SeriesInstanceUID IS NOT NULL AND SeriesInstanceUID <> ''
    GROUP BY 1, 2
),
found AS (
    SELECT p.chunk, count(DISTINCT r.StudyInstanceUID) AS found_studies, count(*) AS found_series,
           sum(r.n) AS found_rows
    FROM pairs r JOIN plan p USING (StudyInstanceUID) GROUP BY p.chunk
)
SELECT q.chunk, q.requested_studies, q.requested_series,
       CAST(coalesce(f.found_studies, 0) AS BIGINT) AS found_studies,
       CAST(coalesce(f.found_series, 0) AS BIGINT) AS found_series,
       CAST(coalesce(f.found_rows, 0) AS BIGINT) AS found_rows,
       CASE WHEN coalesce(f.found_series, 0) = q.requested_series THEN 'complete'
            WHEN coalesce(f.found_series, 0) = 0 THEN 'missing'
            WHEN coalesce(f.found_series, 0) < q.requested_series THEN 'partial'
            ELSE 'excess' END AS state
FROM requested q LEFT JOIN found f USING (chunk)
"""

_LEDGER_CTE = f"""{_BATCHES_CTE},
plan AS (
    SELECT StudyInstanceUID, NumberOfStudyRelatedSeries, NumberOfStudyRelatedInstances,
           CAST(running // 300 AS BIGINT) AS chunk
    FROM batches
),
reqs AS (
    SELECT chunk, first_study_id, status, end_time FROM request_log
    WHERE split_part(stats_file, '/', 2) = 'series' AND pass = 0
),
chunk_reqs AS (
    SELECT TRY_CAST(chunk AS BIGINT) AS chunk,
           coalesce(max(CASE WHEN lower(status) = 'success' THEN status END), arg_max(status, (end_time, status))) AS chunk_status
    FROM reqs
    WHERE chunk <> 'study' GROUP BY 1
),
study_reqs AS (
    SELECT first_study_id AS StudyInstanceUID,
           coalesce(max(CASE WHEN lower(status) = 'success' THEN status END), arg_max(status, (end_time, status))) AS study_status
    FROM reqs
    WHERE chunk = 'study' GROUP BY 1
),
ledger AS (
    SELECT p.*, c.chunk_status, s.study_status,
           coalesce(lower(c.chunk_status) = 'success', false) AS chunk_ok,
           coalesce(lower(c.chunk_status) = 'success', false)
               OR coalesce(lower(s.study_status) = 'success', false) AS queried
    FROM plan p LEFT JOIN chunk_reqs c USING (chunk) LEFT JOIN study_reqs s USING (StudyInstanceUID)
)"""

UPDATE_STUDY_LEDGER_SQL = f"""
WITH {_LEDGER_CTE}
SELECT StudyInstanceUID, NumberOfStudyRelatedSeries, NumberOfStudyRelatedInstances, queried,
       CASE WHEN queried THEN CAST(0 AS BIGINT) END AS query_pass,
       CASE WHEN queried THEN chunk END AS query_chunk,
       CASE WHEN lower(study_status) = 'success' THEN study_status
            WHEN chunk_ok THEN chunk_status ELSE coalesce(study_status, 'pending') END AS status,
       chunk_status
FROM ledger
"""

NEXT_PASS_BATCHES_SQL = f"""
WITH {_LEDGER_CTE},
rerun AS (
    SELECT StudyInstanceUID, NumberOfStudyRelatedSeries AS target_count,
           CAST(sum(NumberOfStudyRelatedSeries) OVER (ORDER BY StudyInstanceUID
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
    FROM ledger WHERE NOT queried
)
SELECT StudyInstanceUID, target_count, running, CAST(running // 150 AS BIGINT) AS chunk FROM rerun
"""

REPLAY_DATE_REQUESTS_SQL = f"""
WITH requests AS (
    SELECT DISTINCT query_name FROM request_log WHERE regexp_full_match(query_name, '[0-9]{{8}}_[0-9]{{6}}-[0-9]{{6}}')
),
timed AS (
    SELECT StudyInstanceUID, date_trunc('second', {study_datetime_sql(study_date_sql())}) AS t
    FROM study_responses WHERE StudyInstanceUID <> ''
),
answers AS (
    SELECT DISTINCT query_name, StudyInstanceUID FROM requests JOIN timed
    ON strftime(t, '%Y%m%d') = substr(query_name, 1, 8)
       AND strftime(t, '%H%M%S') BETWEEN substr(query_name, 10, 6) AND substr(query_name, 17, 6)
),
s AS (SELECT StudyInstanceUID, count(DISTINCT SeriesInstanceUID) AS n FROM series_responses GROUP BY 1),
i AS (SELECT StudyInstanceUID, count(DISTINCT SOPInstanceUID) AS n FROM image_responses GROUP BY 1)
SELECT query_name, StudyInstanceUID, coalesce(s.n, 0) AS n_series, coalesce(i.n, 0) AS n_images
FROM answers LEFT JOIN s USING (StudyInstanceUID) LEFT JOIN i USING (StudyInstanceUID)
"""

REQUEST_LOG_RECONCILIATION_SQL = """
WITH held AS (
    SELECT filename, coalesce('=' || StudyInstanceUID, '') AS study, NULL AS series, 1 AS s, 0 AS i FROM series_responses
    UNION ALL
    SELECT filename, coalesce('=' || StudyInstanceUID, ''), SeriesInstanceUID, 0, 1 FROM image_responses
),
shards AS (
    SELECT regexp_replace(filename, '[.]parquet$', '') || '_stats.json' AS stats_file,
           count(DISTINCT study) AS studies, CAST(sum(s) + count(DISTINCT series) AS BIGINT) AS series,
           CAST(sum(i) AS BIGINT) AS instances
    FROM held GROUP BY 1
)
SELECT stats_file, l.status, num_queried_studies AS queried_studies, num_queried_series AS queried_series,
       num_queried_instances AS queried_instances, num_found_studies AS logged_studies,
       num_found_series AS logged_series, num_found_instances AS logged_instances,
       coalesce(h.studies, 0) AS shard_studies, coalesce(h.series, 0) AS shard_series,
       coalesce(h.instances, 0) AS shard_instances,
       CASE WHEN l.start_time IS NULL THEN 'unlogged'
            WHEN coalesce(num_found_studies, 0) = coalesce(h.studies, 0) AND coalesce(num_found_series, 0) = coalesce(h.series, 0)
                 AND coalesce(num_found_instances, 0) = coalesce(h.instances, 0) THEN 'match'
            WHEN h.studies IS NULL THEN 'no shard' ELSE 'differs' END AS state
FROM study_request_log l FULL JOIN shards h USING (stats_file)
"""
