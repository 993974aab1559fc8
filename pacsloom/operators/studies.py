"""Study-level filters and derived study columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import dicom_date, dicom_datetime


def _filled(name: str):
    col = F.col(name)
    return col.isNotNull() & (col != "")


def usable_steps():
    """The usable-study funnel: named steps in order, each a row predicate.

    The predicates are plain comparisons so that the Parquet scan can skip
    row groups with them. A null result drops the row in a filter and is
    not counted by ``count_if``, the same as false.
    """
    return (
        ("instances", F.col("NumberOfStudyRelatedInstances") > 0),
        ("study_uid", _filled("StudyInstanceUID")),
        ("patient_id", _filled("PatientID")),
    )


def usable_studies(studies: DataFrame) -> DataFrame:
    """Rows with instances, a study UID and a patient ID; repeats are kept.

    A value of white space only counts as filled.
    """
    cond = F.lit(True)
    for _, pred in usable_steps():
        cond = cond & pred
    return studies.filter(cond)


def usable_funnel(studies: DataFrame) -> DataFrame:
    """Rows entering and kept by each funnel step, from one scan of the input."""
    steps = usable_steps()
    cumulative = []
    cond = F.lit(True)
    for _, pred in usable_steps():
        cond = cond & pred
        cumulative.append(cond)
    counts = studies.agg(
        F.count(F.lit(1)).alias("k0"),
        *[F.count_if(c).alias(f"k{i + 1}") for i, c in enumerate(cumulative)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("long").alias("step"),
            F.lit(name).alias("name"),
            F.col(f"k{i}").cast("long").alias("rows_in"),
            F.col(f"k{i + 1}").cast("long").alias("rows_kept"),
        )
        for i, (name, _) in enumerate(steps)
    ]
    return counts.select(F.inline(F.array(*rows))).withColumn(
        "pct_kept",
        F.when(F.col("rows_in") > 0, F.col("rows_kept") * 100.0 / F.col("rows_in")),
    )


def with_study_datetime(studies: DataFrame) -> DataFrame:
    """Add ``study_date`` (date) and ``study_datetime`` (timestamp_ntz)."""
    date = dicom_date(F.col("StudyDate"))
    return studies.withColumn("study_date", date).withColumn(
        "study_datetime", dicom_datetime(F.col("study_date"), F.col("StudyTime"))
    )
