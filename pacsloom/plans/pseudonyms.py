"""A research index that can be shared: studies under pseudonyms, the keys written apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pseudonyms import pseudonym
from ..operators import concepts
from ..operators.skew import lookup_join
from ..operators.studies import usable_studies, with_study_datetime
from ..sources.sinks import write_table
from ..sources.tables import read_table

# Columns that are shared as they are. None of them names a patient, a study or a date.
SHARED_COLUMNS = ("ModalitiesInStudy", "BodyPartExamined", "procedure_id", "NumberOfStudyRelatedSeries", "NumberOfStudyRelatedInstances")
# What gets a pseudonym, and the name of the pseudonym.
PSEUDONYMS = {"PatientID": "subject", "StudyInstanceUID": "study"}


def pseudonymised_index(usable: DataFrame, procedure_map: DataFrame, secret: str) -> DataFrame:
    """One row per usable study row, without identifiers, free text or dates.

    ``days_since_first`` counts from the patient's earliest study date; it is null
    where the row has no valid date.
    """
    names = [pseudonym(column, secret, name).alias(name) for column, name in PSEUDONYMS.items()]
    dated = with_study_datetime(concepts.map_procedure(usable, procedure_map))
    first = dated.groupBy("PatientID").agg(F.min("study_date").alias("_first"))
    days = F.datediff("study_date", "_first").cast("long").alias("days_since_first")
    return lookup_join(dated, first, "PatientID").select(*names, days, *SHARED_COLUMNS)


def key_table(usable: DataFrame, column: str, secret: str) -> DataFrame:
    """Each distinct value of an identifier with its pseudonym."""
    name = PSEUDONYMS[column]
    return usable.select(column).distinct().select(column, pseudonym(column, secret, name).alias(name))


def write_pseudonymised_index(
    spark: SparkSession, folder: str, output: str, keys: str, secret: str, mode: str = "error"
) -> DataFrame:
    """Write the shareable index to ``output`` and the key tables under ``keys``.

    The same secret gives the same pseudonyms in any run. ``keys`` must lie outside
    ``output``, so that sharing one folder never shares the other. Returns the index.
    """
    inner, outer = (f"{path.rstrip('/')}/" for path in (keys, output))
    if inner.startswith(outer) or outer.startswith(inner):
        raise ValueError("the key tables and the index need separate folders")
    usable = usable_studies(read_table(spark, folder, "study_responses"))
    index = pseudonymised_index(usable, read_table(spark, folder, "procedure_map"), secret)
    write_table(index, output, formats=("parquet",), mode=mode)
    for column, name in PSEUDONYMS.items():
        write_table(key_table(usable, column, secret), f"{inner}{name}", formats=("parquet",), mode=mode)
    return spark.read.parquet(output)
