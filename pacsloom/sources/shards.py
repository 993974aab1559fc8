"""Merging response shards whose schemas drifted apart.

A harvest writes one Parquet shard per request. Shards written by different
runs or tools disagree: a count column that held a null is written as a
double instead of a bigint, a list arrives as list text, a column is
missing. Parquet's ``mergeSchema`` fails on such conflicts, while
``unionByName`` can widen them. So shards are grouped by their schema,
each group is read in one scan and cast to the declared target schema, and
the groups are unioned. Shards that cannot be read are skipped and
reported, never silently dropped.

When every shard agrees, one ``mergeSchema`` read (its footers are read by
a Spark job, in parallel) does it all; the per-shard grouping only runs
when that read fails, and reads footers from a small thread pool.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_path
from .sinks import write_table
from .tables import table_path

# Columns of the merged study index and their declared types.
STUDY_SHARD_SCHEMA = T.StructType(
    [
        T.StructField("StudyInstanceUID", T.StringType()),
        T.StructField("QueryRetrieveLevel", T.StringType()),
        T.StructField("AccessionNumber", T.StringType()),
        T.StructField("StudyDate", T.StringType()),
        T.StructField("StudyTime", T.StringType()),
        T.StructField("StudyDescription", T.StringType()),
        T.StructField("BodyPartExamined", T.StringType()),
        T.StructField("ModalitiesInStudy", T.ArrayType(T.StringType())),
        T.StructField("PatientID", T.StringType()),
        T.StructField("IssuerOfPatientID", T.StringType()),
        T.StructField("TypeOfPatientID", T.StringType()),
        T.StructField(
            "OtherPatientIDsSequence",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("PatientID", T.StringType()),
                        T.StructField("IssuerOfPatientID", T.StringType()),
                        T.StructField("TypeOfPatientID", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("NumberOfStudyRelatedSeries", T.LongType()),
        T.StructField("NumberOfStudyRelatedInstances", T.LongType()),
        T.StructField("filename", T.StringType()),
    ]
)

REPORT_SCHEMA = "shard string, problem string"


@dataclass
class MergedShards:
    """The merged rows and one report row per shard that was skipped or missing."""

    rows: DataFrame
    report: DataFrame


def list_shards(spark: SparkSession, root: str, suffix: str = ".parquet") -> list[str]:
    """Paths of the shard files under ``root``, recursively, in name order.

    Names starting with ``_`` or ``.`` (commit markers, checksums) are not
    shards. Only file metadata is listed; no file is opened.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(hadoop_conf)
    found = []
    files = fs.listFiles(base, True)
    while files.hasNext():
        path = files.next().getPath()
        name = path.getName()
        if name.startswith(("_", ".")) or not name.lower().endswith(suffix):
            continue
        found.append(path.toString())
    return sorted(found)


def _list_text_to_array(text: Column) -> Column:
    """``['CT', 'PR']`` or ``CT`` to an array of codes, in stored order."""
    body = F.regexp_replace(F.trim(text), r"^\[|\]$", "")
    items = F.split(body, r"\s*,\s*")
    cleaned = F.transform(items, lambda x: F.regexp_replace(x, r"^'|'$", ""))
    return F.when(text.isNull(), F.lit(None)).when(F.trim(text).isin("[]", ""), F.array().cast("array<string>")).otherwise(
        cleaned
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to their declared types.

    An absent column is null; a missing ``filename`` is the shard's own file
    name. A value is only cast when that keeps it: 3.0 series become 3, but 3.7
    become null, which ``lost_values`` reports. List text becomes an array.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        name, target = field.name, field.dataType
        if name not in present:
            if name == "filename":
                col = F.col("_metadata.file_name")
            else:
                col = F.lit(None).cast(target)
        elif name == "filename":
            # Null also where only some of the shards read together lack the column.
            col = F.coalesce(F.col(name), F.nullif(F.col("_metadata.file_name"), F.lit("")))
        elif present[name] == target:
            col = F.col(name)
        elif isinstance(target, T.ArrayType) and isinstance(present[name], T.StringType):
            col = _list_text_to_array(F.col(name))
        else:
            col = _cast_whole(F.col(name), target)
        cols.append(col.alias(name))
    return df.select(*cols)


def _cast_whole(col: Column, target: T.DataType) -> Column:
    """The value in the declared type, or null where the cast would change it."""
    cast = col.try_cast(target)
    return F.when(cast.try_cast("double") == col.try_cast("double"), cast) if isinstance(target, T.LongType) else cast


def lost_values(df: DataFrame, schema: T.StructType) -> DataFrame | None:
    """How many values of each shard and column do not fit the declared type.

    Only columns that are stored in another type are read; None without such columns.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    retyped = [
        f for f in schema.fields if not isinstance(f.dataType, (T.ArrayType, T.StringType)) and stored.get(f.name, f.dataType) != f.dataType
    ]
    if not retyped:
        return None
    counts = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.count_if(F.col(f.name).isNotNull() & _cast_whole(F.col(f.name), f.dataType).isNull()).alias("n"),
            F.lit(f.dataType.simpleString()).alias("type"),
        )
        for f in retyped
    ]
    per_shard = df.groupBy(F.col("_metadata.file_path").alias("shard")).agg(F.array(*counts).alias("lost"))
    return per_shard.select("shard", F.inline("lost")).filter("n > 0").select(
        "shard", F.format_string("%s: %d values are not %s and were left out", "column", "n", "type").alias("problem")
    )


def read_shards(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType = STUDY_SHARD_SCHEMA,
    dedupe: bool = False,
    expected: Iterable[str] = (),
) -> MergedShards:
    """Union of the shards at ``paths`` in ``schema``.

    With ``dedupe`` exactly repeated rows (nulls equal) are kept once.
    ``expected`` names shard paths that should exist; those not among
    ``paths`` are reported as missing.
    """
    problems: list[tuple[str, str]] = []
    present = set(paths)
    problems += [(p, "missing") for p in expected if p not in present]
    groups: list[DataFrame] = []
    if paths:
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(*paths)
            groups.append(merged)
        except Exception:
            groups, unreadable = _read_by_schema(spark, paths)
            problems += [(p, f"unreadable: {why}") for p, why in unreadable]
    rows = reduce(DataFrame.unionByName, [conform(g, schema) for g in groups], spark.createDataFrame([], schema))
    if dedupe:
        rows = rows.dropDuplicates()
    lost = [found for g in groups if (found := lost_values(g, schema)) is not None]
    report = reduce(DataFrame.unionByName, lost, spark.createDataFrame(problems, REPORT_SCHEMA))
    return MergedShards(rows, report)


# Shard footers read at once when grouping shards by schema.
SCHEMA_READ_THREADS = 16


def _schema_of(spark: SparkSession, path: str) -> tuple[str, T.StructType | None, str | None]:
    try:
        return path, spark.read.parquet(path).schema, None
    except Exception as exc:
        return path, None, type(exc).__name__


def _read_by_schema(spark: SparkSession, paths: Sequence[str]) -> tuple[list[DataFrame], list[tuple[str, str]]]:
    """One scan per distinct shard schema; unreadable shards apart.

    Only footers are read, several at a time from a small thread pool, and
    shards keep their listed order within each group.
    """
    with ThreadPoolExecutor(max_workers=SCHEMA_READ_THREADS) as pool:
        found = list(pool.map(lambda p: _schema_of(spark, p), paths))
    by_schema: dict[str, list[str]] = {}
    unreadable = []
    for path, shard_schema, problem in found:
        if shard_schema is None:
            unreadable.append((path, problem))
        else:
            by_schema.setdefault(shard_schema.json(), []).append(path)
    groups = [spark.read.parquet(*group) for group in by_schema.values()]
    return groups, unreadable


def merge_study_shards(
    spark: SparkSession,
    root: str,
    dedupe: bool = False,
    expected: Iterable[str] = (),
) -> MergedShards:
    """All study response shards under ``root`` as one typed study index."""
    return read_shards(spark, list_shards(spark, root), STUDY_SHARD_SCHEMA, dedupe, expected)


def write_merged_shards(merged: MergedShards, output: str, mode: str = "error") -> list[str]:
    """Write the merged index (Parquet and CSV) and its shard report beside it."""
    written = write_table(merged.rows, output, mode=mode)
    written += write_table(merged.report, f"{output}_report", formats=("csv",), mode=mode)
    return written


def merged_study_index(spark: SparkSession, folder: str, dedupe: bool = False) -> DataFrame:
    """Merge the study response files of a table folder into one written index.

    The index and the report of unreadable files go to a new folder under the
    checkpoint folder; each unreadable file is also named in a warning.
    Returns the index as read back.
    """
    merged = merge_study_shards(spark, table_path(folder, "study_responses"), dedupe)
    written = write_merged_shards(merged, work_path(spark, "study-index"))
    for row in merged.report.toLocalIterator():
        warnings.warn(f"{row['shard']}: {row['problem']}", stacklevel=2)
    return spark.read.schema(STUDY_SHARD_SCHEMA).parquet(written[0])


MERGED_STUDY_INDEX_SQL = f"""
SELECT {", ".join(STUDY_SHARD_SCHEMA.fieldNames())} FROM study_responses
"""
