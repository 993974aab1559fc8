"""Patient identifier jobs: expand, check, pick one number per study, link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import identifiers as ids
from ..operators.studies import usable_studies
from ..session import work_path
from ..sources.sinks import write_table
from ..sources.tables import read_table
from .sql_fragments import USABLE_STUDIES_CTE

ID_COLUMNS = (
    "StudyInstanceUID",
    "PatientID",
    "IssuerOfPatientID",
    "OtherPatientIDsSequence",
    "NumberOfStudyRelatedInstances",
)


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    studies = read_table(spark, folder, "study_responses", required=ID_COLUMNS)
    return usable_studies(studies.select(*ID_COLUMNS))


def expand_patient_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every identifier a usable study carries, with issuer and least slot."""
    return ids.expand_patient_ids(_usable(spark, folder))


def flag_nhs_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded identifiers with their national health number check."""
    return ids.flag_nhs_numbers(expand_patient_ids(spark, folder))


def nhs_number_per_study(spark: SparkSession, folder: str) -> DataFrame:
    """One valid national health number per study, from the earliest slot."""
    return ids.nhs_number_per_study(flag_nhs_numbers(spark, folder))


def nhs_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of studies by count of valid national health numbers."""
    return ids.nhs_coverage(flag_nhs_numbers(spark, folder))


def patient_linkage_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Local IDs with several numbers and numbers with several local IDs."""
    return ids.patient_linkage_conflicts(_usable(spark, folder), nhs_number_per_study(spark, folder))


def patient_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The patient each study belongs to, resolved across local identifiers and health numbers."""
    return ids.patient_identity_groups(_usable(spark, folder))


def write_identifier_tables(
    spark: SparkSession, folder: str, output: str, mode: str = "error"
) -> DataFrame:
    """Write ``patient_ids`` and ``study_nhs_numbers`` under ``output``.

    The identifier table is checkpointed once and both outputs are written
    from it; the returned frame is the study table read back.
    """
    flagged = ids.flag_nhs_numbers(ids.expand_patient_ids(_usable(spark, folder))).checkpoint(eager=True)
    write_table(flagged, f"{output}/patient_ids", formats=("parquet",), mode=mode)
    write_table(ids.nhs_number_per_study(flagged), f"{output}/study_nhs_numbers", formats=("parquet",), mode=mode)
    return spark.read.parquet(f"{output}/study_nhs_numbers")


def patient_identifier_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The identifier job writing into a new folder under the checkpoint folder."""
    return write_identifier_tables(spark, folder, work_path(spark, "identifiers"))


# SQL stating each result, over tables registered as views under their names.

_WEIGHTED = " + ".join(f"TRY_CAST(substr(digits, {i}, 1) AS INT) * {11 - i}" for i in range(1, 10))

_EXPANDED_CTE = f"""{USABLE_STUDIES_CTE},
entries AS (
    SELECT StudyInstanceUID, PatientID AS patient_id, IssuerOfPatientID AS issuer, 0 AS n FROM usable
    UNION ALL
    SELECT StudyInstanceUID, o.PatientID, o.IssuerOfPatientID, n
    FROM (SELECT StudyInstanceUID, unnest(OtherPatientIDsSequence) AS o,
                 generate_subscripts(OtherPatientIDsSequence, 1) AS n FROM usable)
),
expanded AS (
    SELECT StudyInstanceUID, patient_id, issuer, CAST(min(n) AS BIGINT) AS n
    FROM entries WHERE patient_id IS NOT NULL AND issuer IS NOT NULL
    GROUP BY StudyInstanceUID, patient_id, issuer
),
digits AS (SELECT *, regexp_replace(patient_id, '[^0-9]', '', 'g') AS digits FROM expanded),
checked AS (
    SELECT *, CASE WHEN length(digits) = 10 THEN 11 - (({_WEIGHTED}) % 11) END AS c FROM digits
),
flagged AS (
    SELECT StudyInstanceUID, patient_id, issuer, n,
           coalesce(issuer IN ('NHS', '2.16.840.1.113883.2.1.4.1') AND length(digits) = 10 AND c <> 10
                    AND (CASE WHEN c = 11 THEN 0 ELSE c END) = TRY_CAST(substr(digits, 10, 1) AS INT), false) AS valid,
           digits
    FROM checked
)"""

EXPAND_PATIENT_IDS_SQL = f"""
WITH {_EXPANDED_CTE}
SELECT StudyInstanceUID, patient_id, issuer, n FROM expanded
"""

FLAG_NHS_NUMBERS_SQL = f"""
WITH {_EXPANDED_CTE}
SELECT StudyInstanceUID, patient_id, issuer, n, valid,
       CASE WHEN valid THEN CAST(digits AS BIGINT) END AS nhs_number
FROM flagged
"""

NHS_NUMBER_PER_STUDY_SQL = f"""
WITH {_EXPANDED_CTE}
SELECT StudyInstanceUID, CAST(arg_min(CAST(digits AS BIGINT), n * 100000000000 + CAST(digits AS BIGINT)) AS BIGINT) AS nhs_number
FROM flagged WHERE valid GROUP BY StudyInstanceUID
"""

NHS_COVERAGE_SQL = f"""
WITH {_EXPANDED_CTE},
per_study AS (SELECT StudyInstanceUID, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS n_valid
              FROM flagged GROUP BY StudyInstanceUID)
SELECT n_valid, CAST(count(*) AS BIGINT) AS studies, count(*) / sum(count(*)) OVER () AS share
FROM per_study GROUP BY n_valid
"""

PATIENT_LINKAGE_CONFLICTS_SQL = f"""
WITH {_EXPANDED_CTE},
per_study AS (
    SELECT StudyInstanceUID, arg_min(CAST(digits AS BIGINT), n * 100000000000 + CAST(digits AS BIGINT)) AS nhs_number
    FROM flagged WHERE valid GROUP BY StudyInstanceUID
),
pairs AS (
    SELECT DISTINCT u.PatientID, s.nhs_number FROM usable u JOIN per_study s USING (StudyInstanceUID)
)
SELECT 'local_to_many' AS kind, PatientID AS value, CAST(count(*) AS BIGINT) AS n_links
FROM pairs GROUP BY PatientID HAVING count(*) >= 2
UNION ALL
SELECT 'number_to_many' AS kind, CAST(nhs_number AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_links
FROM pairs GROUP BY nhs_number HAVING count(*) >= 2
"""

PATIENT_IDENTIFIER_TABLES_SQL = NHS_NUMBER_PER_STUDY_SQL
