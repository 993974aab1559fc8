"""Series classification by ordered rules, and picking series for conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import elements as el
from ..operators import rules as rl
from ..operators.harvest import one_image_per_series
from ..session import work_path
from ..sources.sinks import write_once
from ..sources.tables import read_table
from .indexing import index_sql

REPRESENTATIVE_COLUMNS = [
    "SeriesInstanceUID",
    "SOPInstanceUID",
    "SeriesDescription",
    "ContrastBolusAgent",
]

# Attributes the picking step reads on top of the file index.
PICK_KEYWORDS = el.FILE_KEYWORDS + ("Modality", "DiffusionBValue", "ContrastBolusAgent", "ContrastBolusRoute")


def _representatives(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_responses")
    return one_image_per_series(images, REPRESENTATIVE_COLUMNS).drop("SOPInstanceUID")


def classify_series(spark: SparkSession, folder: str) -> DataFrame:
    """Scan-type labels of each image series from the default rules."""
    labelled = rl.apply_rules(_representatives(spark, folder), rl.DEFAULT_RULES)
    return labelled.select(
        "SeriesInstanceUID", "SeriesDescription", "suffix", "acquisition", "reconstruction", "contrast_enhancement"
    )


def classify_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Series matched by each default rule."""
    return rl.rule_hits(_representatives(spark, folder), rl.DEFAULT_RULES)


def picks(spark: SparkSession, folder: str) -> DataFrame:
    """All pick columns for every readable file of the header elements."""
    elements = read_table(spark, folder, "header_elements")
    index = el.build_index(elements, PICK_KEYWORDS).filter(F.col("error").isNull())
    return rl.pick_series(index)


def pick_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: valid flag, first failing reason and scan labels.

    The whole picks table and its counts per reason are written into a new
    folder under the checkpoint folder; ``write_picks`` takes a folder of the
    caller's choice.
    """
    table, _ = write_picks(spark, folder, work_path(spark, "picks"))
    return table.select(
        "dicom_filepath", "valid", "reason", "suffix", "reconstruction", "contrast_enhancement", "diffusion_weighted"
    )


def pick_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files per pick reason, to review why series were or were not chosen."""
    return rl.reason_counts(picks(spark, folder))


def write_picks(spark: SparkSession, folder: str, output: str, mode: str = "error") -> tuple[DataFrame, DataFrame]:
    """Write the picks and their counts per reason as Parquet and CSV; returns both tables."""
    table = write_once(picks(spark, folder), output, mode)
    return table, write_once(rl.reason_counts(table), f"{output}_reasons", mode)


# SQL stating each result, over tables registered as views under their names.

_CONTRAST_SQL = "(NOT regexp_full_match({c}, '\\s*') AND upper({c}) <> 'NONE' AND regexp_matches({c}, '.'))"


def _match_sql(column: str, pattern: str) -> str:
    if pattern == rl.CONTRAST_GIVEN:
        return f"coalesce({_CONTRAST_SQL.format(c=column)}, false)"
    return f"coalesce(regexp_matches(CAST({column} AS VARCHAR), '(?i){pattern}'), false)"


def _entity_sql(rules, entity: str, present: set[str]) -> str:
    cases = [
        f"WHEN {_match_sql(c, p)} THEN '{v}'"
        for c, p, writes in reversed(rules)
        if c in present
        for e, v in writes
        if e == entity
    ]
    return f"CASE {' '.join(cases)} ELSE '' END" if cases else "''"


_REP_CTE = """reps AS (
    SELECT SeriesInstanceUID, SeriesDescription, ContrastBolusAgent FROM (
        SELECT *, row_number() OVER (PARTITION BY SeriesInstanceUID ORDER BY SOPInstanceUID NULLS LAST,
               SeriesDescription NULLS FIRST, ContrastBolusAgent NULLS FIRST) AS rn
        FROM image_responses WHERE SeriesInstanceUID IS NOT NULL
    ) WHERE rn = 1
)"""

_REP_COLUMNS = {"SeriesInstanceUID", "SeriesDescription", "ContrastBolusAgent"}

CLASSIFY_SERIES_SQL = f"""
WITH {_REP_CTE},
labelled AS (
    SELECT SeriesInstanceUID, SeriesDescription,
           {_entity_sql(rl.DEFAULT_RULES, 'suffix', _REP_COLUMNS)} AS suffix,
           {_entity_sql(rl.DEFAULT_RULES, 'acquisition', _REP_COLUMNS)} AS acquisition,
           {_entity_sql(rl.DEFAULT_RULES, 'reconstruction', _REP_COLUMNS)} AS reconstruction,
           {_entity_sql(rl.DEFAULT_RULES, 'contrast_enhancement', _REP_COLUMNS)} AS contrast_enhancement
    FROM reps
)
SELECT SeriesInstanceUID, SeriesDescription, CASE WHEN suffix = '' THEN 'unknown' ELSE suffix END AS suffix,
       acquisition, reconstruction, contrast_enhancement
FROM labelled
"""

CLASSIFY_RULE_HITS_SQL = f"WITH {_REP_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS BIGINT) AS rule, "
    + (f"CAST(count(*) FILTER (WHERE {_match_sql(c, p)}) AS BIGINT)" if c in _REP_COLUMNS else "CAST(count(*) FILTER (WHERE false) AS BIGINT)")
    + " AS hits FROM reps"
    for i, (c, p, _) in enumerate(rl.DEFAULT_RULES)
)

_PICK_COLUMNS = set(PICK_KEYWORDS) | {"diffusion_weighted"}

PICK_SERIES_SQL = f"""
WITH idx AS ({index_sql(PICK_KEYWORDS, "header_elements")}),
base AS (
    SELECT *,
           CASE WHEN Modality IS DISTINCT FROM 'MR' THEN 'Not MR'
                WHEN SeriesDescription IS NULL THEN 'No SeriesDescription' END AS early_reason,
           coalesce(NOT isnan(DiffusionBValue) AND DiffusionBValue > 0, false) AS diffusion_weighted
    FROM idx WHERE error IS NULL
),
labelled AS (
    SELECT *,
           {_entity_sql(rl.PICK_RULES, 'suffix', _PICK_COLUMNS)} AS suffix0,
           {_entity_sql(rl.PICK_RULES, 'reconstruction', _PICK_COLUMNS)} AS reconstruction,
           {_entity_sql(rl.PICK_RULES, 'contrast_enhancement', _PICK_COLUMNS)} AS contrast_enhancement
    FROM base
),
named AS (SELECT *, CASE WHEN suffix0 = '' THEN 'unknown' ELSE suffix0 END AS suffix FROM labelled)
SELECT dicom_filepath,
       early_reason IS NULL AND suffix IN ('T1w', 'FLAIR', 'dwi') AS valid,
       coalesce(early_reason, CASE WHEN suffix IN ('T1w', 'FLAIR', 'dwi') THEN 'Valid'
                                   ELSE 'Not T1, FLAIR, or DWI' END) AS reason,
       suffix, reconstruction, contrast_enhancement, diffusion_weighted
FROM named
"""

PICK_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS n FROM ({PICK_SERIES_SQL}) GROUP BY reason
"""
