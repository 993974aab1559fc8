"""Reading the files a harvest and an indexer leave behind.

* DICOM file listings: paths and sizes only, never file contents.
* Request statistics documents (``*_stats.json``), one row per document.
* JSON Lines exports, converted to CSV over the union of their keys.
* Hand-made mapping CSVs and tab-separated vocabulary exports.

Every reader declares its schema, so no job infers types from a sample and
two runs over the same files always agree on column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import csv_ready


def any_case_glob(suffix: str) -> str:
    """``*.[dD][cC][mM]`` for ``.dcm``: a suffix in any letter case."""
    parts = "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)
    return f"*{parts}"


def list_files(spark: SparkSession, root: str, suffix: str = ".dcm") -> DataFrame:
    """Every file under ``root`` (recursively) whose name ends in ``suffix``.

    Columns ``path``, ``is_dir`` (false), ``size_bytes`` and
    ``modified``. Only file metadata is read: the content column of the
    binary file source is never selected, so no file is opened. Spark skips
    empty files and names starting with ``_`` or ``.``. No match is an
    error, as an empty listing almost always means a wrong root.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", any_case_glob(suffix))
        .load(root)
        .select(
            F.col("path"),
            F.lit(False).alias("is_dir"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified"),
        )
    )
    if listing.isEmpty():
        raise FileNotFoundError(f"no {suffix} files under {root}")
    return listing


def directories_of(listing: DataFrame) -> DataFrame:
    """Distinct parent folders of a file listing, as directory rows."""
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return listing.select(parent.alias("path")).distinct().select(
        "path", F.lit(True).alias("is_dir"), F.lit(None).cast("long").alias("size_bytes")
    )


# Fields of a request statistics document. By-date requests carry
# query_name; by-study requests carry pass, chunk and the study range and
# counts. chunk is text because single-study requests write 'study'.
REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("responses", T.LongType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("timeouts", T.LongType()),
        T.StructField("rejections", T.LongType()),
        T.StructField("pass", T.LongType()),
        T.StructField("chunk", T.StringType()),
        T.StructField("first_study_id", T.StringType()),
        T.StructField("last_study_id", T.StringType()),
        *[
            T.StructField(f"num_{kind}_{level}", T.LongType())
            for kind in ("queried", "found")
            for level in ("studies", "series", "instances")
        ],
    ]
)


def read_request_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per ``*_stats.json`` document under ``root``, with its path.

    Each document is a single JSON object, possibly over several lines.
    Fields a document lacks are null; ``stats_file`` is the document path.
    """
    docs = (
        spark.read.schema(REQUEST_LOG_SCHEMA)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*_stats.json")
        .json(root)
    )
    return docs.select(F.col("_metadata.file_path").alias("stats_file"), *REQUEST_LOG_SCHEMA.fieldNames())


def jsonl_to_csv(spark: SparkSession, source: str, target: str, mode: str = "error") -> DataFrame:
    """Convert JSON Lines under ``source`` to a headed CSV at ``target``.

    The columns are the union of the keys of all records (a record lacking
    a key gets an empty cell); nested values are written as JSON text.
    Returns the records as read.
    """
    records = spark.read.json(source)
    csv_ready(records).write.mode(mode).option("header", True).csv(target)
    return records


# A null marker that never occurs in text, so that only empty cells are null.
NO_NULL_MARKER = "\u0001"


def read_mapping(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A hand-made mapping CSV with a header, in the declared schema.

    A quoted empty cell stays ``''`` and only an unquoted empty cell is
    null, so a map key of ``''`` (an empty body part) still matches. (No
    text is taken as a null marker: the marker is a control character that
    does not occur in a mapping file.)
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", NO_NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )


CONCEPT_SCHEMA = T.StructType(
    [
        T.StructField("concept_id", T.LongType()),
        T.StructField("concept_name", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("concept_class_id", T.StringType()),
        T.StructField("standard_concept", T.StringType()),
        T.StructField("concept_code", T.StringType()),
        T.StructField("valid_start_date", T.StringType()),
        T.StructField("valid_end_date", T.StringType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)

CONCEPT_RELATIONSHIP_SCHEMA = T.StructType(
    [
        T.StructField("concept_id_1", T.LongType()),
        T.StructField("concept_id_2", T.LongType()),
        T.StructField("relationship_id", T.StringType()),
        T.StructField("valid_start_date", T.StringType()),
        T.StructField("valid_end_date", T.StringType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)


def read_vocabulary(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``CONCEPT.csv`` and ``CONCEPT_RELATIONSHIP.csv`` of a vocabulary export.

    The export is tab separated with a header and no quoting; an empty
    field is null.
    """

    def read(name: str, schema: T.StructType) -> DataFrame:
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("sep", "\t")
            .option("quote", "\u0000")
            .csv(f"{folder.rstrip('/')}/{name}")
        )

    return read("CONCEPT.csv", CONCEPT_SCHEMA), read("CONCEPT_RELATIONSHIP.csv", CONCEPT_RELATIONSHIP_SCHEMA)
