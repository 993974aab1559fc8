"""Profiling jobs over the harvested study and series responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling as prof
from ..operators.studies import usable_funnel
from ..session import ensure_checkpoint_dir, work_path
from ..sources.sinks import write_table
from ..sources.tables import read_table

SERIES_FIELDS = ("Modality", "BodyPartExamined", "SeriesDescription", "StudyDescription", "SeriesNumber")


def _studies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "study_responses")


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_responses")


def column_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty values and null-like text per study response column."""
    return prof.missingness(_studies(spark, folder), exclude=("OtherPatientIDsSequence",))


def series_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the main series attributes with explicit blank labels."""
    return prof.value_counts(_series(spark, folder), SERIES_FIELDS)


def series_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joint frequencies of modality, description and body part per series row."""
    return prof.group_counts(_series(spark, folder))


def study_content_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows by whether they report series and instances."""
    return prof.content_crosstab(_studies(spark, folder))


def studies_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows with instances per year of the date text."""
    return prof.studies_per_year(_studies(spark, folder))


def escaped_study_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display-safe study description and body part labels."""
    return prof.escaped_study_labels(_studies(spark, folder))


def modality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows per whole modality token."""
    return prof.modality_counts(_studies(spark, folder))


def modality_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Body part and description labels per common modality."""
    return prof.modality_breakdown(_studies(spark, folder))


def modality_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Study rows holding each pair of modality tokens."""
    return prof.modality_cooccurrence(_studies(spark, folder))


def usable_studies_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by each step of the usable-study filter."""
    return usable_funnel(_studies(spark, folder))


def write_study_profile(
    spark: SparkSession, folder: str, output: str, ctmr: bool = False, mode: str = "error"
) -> DataFrame:
    """Write every study report as its own table under ``output``.

    Returns one row per report with its name and path; each report is a
    separate Parquet table that a spreadsheet or notebook can open.
    """
    # All reports but the first come from the same counts, which are worked out once.
    ensure_checkpoint_dir(spark)
    reports = prof.profile(_studies(spark, folder), "study", ctmr)
    reports.counts = reports.counts.checkpoint()
    rows = []
    for name, df in reports.tables().items():
        write_table(df, f"{output}/{name}", formats=("parquet",), mode=mode)
        rows.append((name, f"{output}/{name}"))
    return spark.createDataFrame(rows, "report string, path string")


def study_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The study report set stacked into one long table (report, key, n)."""
    return prof.profile(_studies(spark, folder), "study").rows()


def series_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The series report set over the series responses, stacked (report, key, n)."""
    return prof.profile(_series(spark, folder), "series").rows()


def image_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The image report set over the image responses, stacked (report, key, n)."""
    images = read_table(spark, folder, "image_responses")
    return prof.profile(images, "image").rows()


# SQL stating each result, over tables registered as views under their names.

_STUDY_COLUMNS = (
    ("StudyInstanceUID", "text"), ("QueryRetrieveLevel", "text"), ("AccessionNumber", "text"),
    ("StudyDate", "text"), ("StudyTime", "text"), ("StudyDescription", "text"),
    ("BodyPartExamined", "text"), ("ModalitiesInStudy", "list"), ("PatientID", "text"),
    ("IssuerOfPatientID", "text"), ("TypeOfPatientID", "text"),
    ("NumberOfStudyRelatedSeries", "number"), ("NumberOfStudyRelatedInstances", "number"), ("filename", "text"),
)


def _missing_select(name: str, kind: str) -> str:
    empty = {"text": f"{name} = ''", "list": f"len({name}) = 0", "number": f"{name} = 0"}[kind]
    null_like = (
        f"count(*) FILTER (WHERE lower({name}) IN ('none', 'null', 'nan', 'n/a', 'na'))" if kind == "text" else "0"
    )
    return (
        f"SELECT '{name}' AS \"column\", CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS isna, "
        f"CAST(count(*) FILTER (WHERE {empty}) AS BIGINT) AS empty, CAST({null_like} AS BIGINT) AS null_string, "
        f"CAST(count(*) AS BIGINT) AS total FROM study_responses"
    )


COLUMN_MISSINGNESS_SQL = "\nUNION ALL\n".join(_missing_select(n, k) for n, k in _STUDY_COLUMNS)


def _series_label(name: str, numeric: bool = False) -> str:
    if numeric:
        return f"coalesce(CAST({name} AS VARCHAR), 'NaN')"
    return f"coalesce(CASE WHEN {name} = '' THEN '_EMPTY_' ELSE {name} END, 'NaN')"


SERIES_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, {_series_label(f, f == 'SeriesNumber')} AS value, CAST(count(*) AS BIGINT) AS n "
    f"FROM series_responses GROUP BY 2"
    for f in SERIES_FIELDS
)

SERIES_GROUP_COUNTS_SQL = f"""
SELECT 'ModDescPart' AS grouping, {_series_label('Modality')} AS Modality,
       {_series_label('SeriesDescription')} AS SeriesDescription,
       {_series_label('BodyPartExamined')} AS BodyPartExamined, CAST(count(*) AS BIGINT) AS n
FROM series_responses GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'DescPart', NULL, {_series_label('SeriesDescription')}, {_series_label('BodyPartExamined')},
       CAST(count(*) AS BIGINT) FROM series_responses GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'PartDesc', NULL, {_series_label('SeriesDescription')}, {_series_label('BodyPartExamined')},
       CAST(count(*) AS BIGINT) FROM series_responses GROUP BY 1, 2, 3, 4
"""

STUDY_CONTENT_CROSSTAB_SQL = """
SELECT coalesce(NumberOfStudyRelatedSeries > 0, false) AS has_series,
       coalesce(NumberOfStudyRelatedInstances > 0, false) AS has_instances,
       CAST(count(*) AS BIGINT) AS n
FROM study_responses GROUP BY 1, 2
"""

STUDIES_PER_YEAR_SQL = """
SELECT substr(StudyDate, 1, 4) AS year, CAST(count(*) AS BIGINT) AS n
FROM study_responses WHERE NumberOfStudyRelatedInstances > 0 GROUP BY 1
"""


def _escape_sql(col: str) -> str:
    char = (
        "CASE WHEN regexp_full_match(c, '[\\x20-\\x7e]') THEN c "
        "WHEN c = chr(9) THEN '\\t' WHEN c = chr(10) THEN '\\n' WHEN c = chr(13) THEN '\\r' "
        "WHEN unicode(c) < 256 THEN printf('\\x%02x', unicode(c)) "
        "WHEN unicode(c) < 65536 THEN printf('\\u%04x', unicode(c)) "
        "ELSE printf('\\U%08x', unicode(c)) END"
    )
    escaped = f"array_to_string(list_transform(regexp_extract_all({col}, '(?s).'), lambda c: {char}), '')"
    return (
        f"(CASE WHEN {col} IS NULL THEN '_missing_' WHEN {col} = '' THEN '_empty_' "
        f"WHEN regexp_matches({col}, '[^\\x20-\\x7e]') THEN {escaped} ELSE {col} END)"
    )


ESCAPED_STUDY_LABELS_SQL = f"""
SELECT StudyInstanceUID, {_escape_sql('StudyDescription')} AS description_label,
       {_escape_sql('BodyPartExamined')} AS body_part_label
FROM study_responses WHERE NumberOfStudyRelatedInstances > 0
"""

MODALITY_COUNTS_SQL = """
WITH tokens AS (
    SELECT unnest(CASE WHEN ModalitiesInStudy IS NULL THEN ['_missing_']
                       WHEN len(ModalitiesInStudy) = 0 THEN ['_empty_']
                       ELSE list_distinct(ModalitiesInStudy) END) AS modality
    FROM study_responses WHERE NumberOfStudyRelatedInstances > 0
)
SELECT modality, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY 1
"""

MODALITY_BREAKDOWN_SQL = f"""
WITH rows AS (
    SELECT unnest(list_intersect(list_distinct(ModalitiesInStudy), ['DX', 'CR', 'US', 'CT', 'MR'])) AS modality,
           {_escape_sql('BodyPartExamined')} AS body_part_label,
           {_escape_sql('StudyDescription')} AS description_label
    FROM study_responses WHERE NumberOfStudyRelatedInstances > 0
)
SELECT modality, body_part_label, description_label, CAST(count(*) AS BIGINT) AS n FROM rows GROUP BY 1, 2, 3
"""

MODALITY_COOCCURRENCE_SQL = """
WITH t AS (
    SELECT row_number() OVER () AS rid, unnest(list_distinct(ModalitiesInStudy)) AS tok
    FROM study_responses WHERE NumberOfStudyRelatedInstances > 0
)
SELECT a.tok AS modality_a, b.tok AS modality_b, CAST(count(*) AS BIGINT) AS n
FROM t a JOIN t b ON a.rid = b.rid AND a.tok < b.tok
GROUP BY 1, 2
"""

USABLE_STUDIES_FUNNEL_SQL = """
WITH k AS (
    SELECT count(*) AS k0,
           count(*) FILTER (WHERE NumberOfStudyRelatedInstances > 0) AS k1,
           count(*) FILTER (WHERE NumberOfStudyRelatedInstances > 0 AND StudyInstanceUID <> '') AS k2,
           count(*) FILTER (WHERE NumberOfStudyRelatedInstances > 0 AND StudyInstanceUID <> ''
                            AND PatientID <> '') AS k3
    FROM study_responses
)
SELECT CAST(1 AS BIGINT) AS step, 'instances' AS name, CAST(k0 AS BIGINT) AS rows_in, CAST(k1 AS BIGINT) AS rows_kept,
       CASE WHEN k0 > 0 THEN 100.0 * k1 / k0 END AS pct_kept FROM k
UNION ALL
SELECT 2, 'study_uid', k1, k2, CASE WHEN k1 > 0 THEN 100.0 * k2 / k1 END FROM k
UNION ALL
SELECT 3, 'patient_id', k2, k3, CASE WHEN k2 > 0 THEN 100.0 * k3 / k2 END FROM k
"""
