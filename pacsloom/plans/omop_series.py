"""Series-level OMOP imaging tables: occurrences, measurements and the features that link them.

Every series of a converted study becomes an image occurrence of its own. The
acquisition parameters of its representative image become measurements, and an
image feature ties each measurement to its series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import concepts
from ..operators.harvest import one_image_per_series
from ..operators.omop import EHR_RECORD_TYPE
from ..operators.ordering import with_ordinal
from ..operators.skew import lookup_join
from ..session import ensure_checkpoint_dir, work_path
from ..sources.sinks import write_table
from ..sources.tables import read_table
from ..streaming.jobs import series_index_updates
from .omop import OMOP_IMAGE_OCCURRENCE_SQL, omop_image_occurrence
from .streams import SERIES_STREAM_TO_INDEX_SQL

# Acquisition parameters that become measurements, with their units.
PARAMETERS = {"SliceThickness": "mm", "RepetitionTime": "ms", "EchoTime": "ms", "FlipAngle": "deg"}
# What a series takes from its study's occurrence.
STUDY_COLUMNS = (
    "person_id",
    "procedure_occurrence_id",
    "visit_occurrence_id",
    "anatomic_site_concept_id",
    "image_occurrence_date",
    "accession_id",
)
KEYS = ("image_occurrence_id", "person_id", "procedure_occurrence_id", "visit_occurrence_id")


def series_occurrences(series: DataFrame, studies: DataFrame, modality_map: DataFrame) -> DataFrame:
    """One image occurrence per series of a converted study, numbered in the order of series UIDs.

    ``studies`` are study-level occurrences; of several for one study the first
    counts. The modality concept is that of the series' own modality.
    """
    first = studies.groupBy(F.col("image_study_UID").alias("StudyInstanceUID")).agg(
        F.min(F.struct("image_occurrence_id", *STUDY_COLUMNS)).alias("study")
    )
    own = series.filter("SeriesInstanceUID != ''").select("SeriesInstanceUID", "StudyInstanceUID", "Modality")
    placed = lookup_join(own, first, "StudyInstanceUID", "inner")
    single = F.when(F.col("Modality").isNotNull(), F.array("Modality")).alias("ModalitiesInStudy")
    mapped = concepts.map_modality(placed.select("*", single), modality_map)
    numbered = with_ordinal(mapped, ["SeriesInstanceUID"], "image_occurrence_id", tie_break=False)
    return numbered.select(
        "image_occurrence_id",
        *[F.col(f"study.{c}").alias(c) for c in STUDY_COLUMNS[:-1]],
        F.col("StudyInstanceUID").alias("image_study_UID"),
        F.col("SeriesInstanceUID").alias("image_series_UID"),
        F.col("modality_id").alias("modality_concept_id"),
        "study.accession_id",
    )


def series_measurements(occurrences: DataFrame, images: DataFrame) -> DataFrame:
    """One measurement per series and acquisition parameter that its image has."""
    chosen = one_image_per_series(images, ["SeriesInstanceUID", "SOPInstanceUID", *PARAMETERS])
    values = F.inline(
        F.array(
            *[
                F.struct(F.lit(p).alias("parameter"), F.col(p).cast("double").alias("value"), F.lit(unit).alias("unit"))
                for p, unit in PARAMETERS.items()
            ]
        )
    )
    long = chosen.select(F.col("SeriesInstanceUID").alias("image_series_UID"), values).filter("value is not null")
    joined = long.join(occurrences, "image_series_UID")
    numbered = with_ordinal(joined, ["image_occurrence_id", "parameter"], "measurement_id", tie_break=False)
    zero = F.lit(0).cast("long")
    return numbered.select(
        "measurement_id",
        "person_id",
        zero.alias("measurement_concept_id"),
        F.col("image_occurrence_date").alias("measurement_date"),
        F.lit(EHR_RECORD_TYPE).cast("long").alias("measurement_type_concept_id"),
        F.col("value").alias("value_as_number"),
        zero.alias("unit_concept_id"),
        "visit_occurrence_id",
        F.col("parameter").alias("measurement_source_value"),
        F.col("unit").alias("unit_source_value"),
        "image_occurrence_id",
        "anatomic_site_concept_id",
    )


def measurement_features(measurements: DataFrame, measurement_field_concept: int = 0) -> DataFrame:
    """The image feature of each measurement, with the measurement's number as its own.

    ``measurement_field_concept`` is the vocabulary's concept for the measurement
    table's key; 0 leaves it open.
    """
    return measurements.select(
        F.col("measurement_id").alias("image_feature_id"),
        "person_id",
        "image_occurrence_id",
        F.lit(measurement_field_concept).cast("long").alias("image_feature_event_field_concept_id"),
        F.col("measurement_id").alias("image_feature_event_id"),
        F.lit(0).cast("long").alias("image_feature_concept_id"),
        F.lit(EHR_RECORD_TYPE).cast("long").alias("image_feature_type_concept_id"),
        "anatomic_site_concept_id",
    )


def check_links(occurrences: DataFrame) -> None:
    """Fail when an occurrence lacks a key."""
    missing = occurrences.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in KEYS]).first().asDict()
    if any(missing.values()):
        raise ValueError(f"image occurrences without a key: {({k: n for k, n in missing.items() if n})}")


def convert_series_to_omop(
    spark: SparkSession, folder: str, output: str, mode: str = "error", measurement_field_concept: int = 0
) -> DataFrame:
    """Write ``image_occurrence``, ``measurement`` and ``image_feature`` under ``output``.

    Nothing is written when a key is null. Each table is made from the written
    one before it, so their keys always fit. Returns the image occurrences.
    """
    ensure_checkpoint_dir(spark)
    series = series_index_updates(read_table(spark, folder, "series_responses"))
    studies = omop_image_occurrence(spark, folder)
    occurrences = series_occurrences(series, studies, read_table(spark, folder, "modality_map")).checkpoint()
    check_links(occurrences)
    write_table(occurrences, f"{output}/image_occurrence", formats=("parquet",), mode=mode)
    occurrences = spark.read.parquet(f"{output}/image_occurrence")
    measured = series_measurements(occurrences, read_table(spark, folder, "image_responses")).checkpoint()
    table = measured.drop("image_occurrence_id", "anatomic_site_concept_id")
    write_table(table, f"{output}/measurement", formats=("parquet",), mode=mode)
    features = measurement_features(measured, measurement_field_concept)
    write_table(features, f"{output}/image_feature", formats=("parquet",), mode=mode)
    return occurrences


def omop_series_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The series-level conversion, writing into a new folder under the checkpoint folder."""
    return convert_series_to_omop(spark, folder, work_path(spark, "omop-series"))


# SQL stating the result, over tables registered as views under their names.

OMOP_SERIES_CONVERSION_SQL = f"""
WITH studies AS ({OMOP_IMAGE_OCCURRENCE_SQL}),
series AS ({SERIES_STREAM_TO_INDEX_SQL}),
first AS (SELECT * FROM studies QUALIFY row_number() OVER (PARTITION BY image_study_UID ORDER BY image_occurrence_id) = 1),
codes AS (SELECT ModalitiesInStudy AS code, CAST(json(min(concept_ids)) AS BIGINT[]) AS ids FROM modality_map GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY s.SeriesInstanceUID) AS BIGINT) AS image_occurrence_id, person_id,
       procedure_occurrence_id, visit_occurrence_id, anatomic_site_concept_id, image_occurrence_date, image_study_UID,
       s.SeriesInstanceUID AS image_series_UID,
       CAST(CASE WHEN len(codes.ids) = 1 THEN codes.ids[1] ELSE 0 END AS BIGINT) AS modality_concept_id, accession_id
FROM series s JOIN first ON s.StudyInstanceUID = image_study_UID LEFT JOIN codes ON s.Modality = code
WHERE s.SeriesInstanceUID <> ''
"""
