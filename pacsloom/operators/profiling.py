"""Profiling reports over an index: missingness, frequencies, breakdowns.

Each report is one scan and one aggregation. Several per-column reports
are fused by unpivoting the columns into (field, value) rows first, so a
table with many fields is still read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import blank_label, is_null_like

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Modalities that get their own body part and description breakdown.
COMMON_MODALITIES = ("DX", "CR", "US", "CT", "MR")

# Labels for missing and empty values in series and image frequency reports.
SERIES_NULL_LABEL = "NaN"
SERIES_EMPTY_LABEL = "_EMPTY_"


def missingness(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: nulls, empty values, null-like text and the row count.

    Empty is '' for text, [] for lists, 0 for numbers and false for flags.
    Null-like text is an exact, lower-cased 'none', 'null', 'nan', 'n/a' or
    'na'. All counts come from one aggregation.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            empty, null_like = c == "", is_null_like(c)
        elif isinstance(f.dataType, T.ArrayType):
            empty, null_like = F.size(c) == 0, F.lit(False)
        elif isinstance(f.dataType, NUMERIC_TYPES):
            empty, null_like = c == 0, F.lit(False)
        elif isinstance(f.dataType, T.BooleanType):
            empty, null_like = ~c, F.lit(False)
        else:
            empty, null_like = F.lit(False), F.lit(False)
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.count_if(F.coalesce(empty, F.lit(False))).alias(f"_e{i}"),
            F.count_if(F.coalesce(null_like, F.lit(False))).alias(f"_s{i}"),
        ]
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"_n{i}").cast("long").alias("isna"),
                F.col(f"_e{i}").cast("long").alias("empty"),
                F.col(f"_s{i}").cast("long").alias("null_string"),
                F.col("_total").cast("long").alias("total"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def series_label(col: Column, dtype: T.DataType) -> Column:
    """Value as text with explicit labels: null 'NaN', '' and [] '_EMPTY_'."""
    if isinstance(dtype, T.ArrayType):
        text = F.when(F.size(col) == 0, F.lit(SERIES_EMPTY_LABEL)).otherwise(F.to_json(col))
    elif isinstance(dtype, T.StringType):
        text = F.when(col == "", F.lit(SERIES_EMPTY_LABEL)).otherwise(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(SERIES_NULL_LABEL))


def value_counts(df: DataFrame, fields: Sequence[str], label=series_label) -> DataFrame:
    """Descending frequencies of each labelled value of each present field.

    Absent fields are skipped. The fields are unpivoted so the table is
    scanned once; the counts combine map-side before the shuffle.
    """
    present = [f for f in df.schema.fields if f.name in fields]
    present.sort(key=lambda f: list(fields).index(f.name))
    pairs = F.array(
        *[F.struct(F.lit(f.name).alias("field"), label(F.col(f"`{f.name}`"), f.dataType).alias("value")) for f in present]
    )
    long_form = df.select(F.inline(pairs))
    counts = long_form.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("field", F.col("n").desc())


# Joint frequency groupings: (name, columns in grouping order).
SERIES_GROUPINGS = (
    ("ModDescPart", ("Modality", "SeriesDescription", "BodyPartExamined")),
    ("DescPart", ("SeriesDescription", "BodyPartExamined")),
    ("PartDesc", ("BodyPartExamined", "SeriesDescription")),
)


def group_counts(
    df: DataFrame,
    groupings=SERIES_GROUPINGS,
    columns: Sequence[str] = ("Modality", "SeriesDescription", "BodyPartExamined"),
    label=series_label,
) -> DataFrame:
    """Joint frequencies per grouping; columns outside a grouping are null.

    All groupings share one scan: each row is emitted once per grouping
    with its labelled values, then counted.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    usable = [(name, cols) for name, cols in groupings if all(c in types for c in cols)]
    structs = []
    for name, cols in usable:
        values = [
            (label(F.col(c), types[c]) if c in cols else F.lit(None).cast("string")).alias(c) for c in columns
        ]
        structs.append(F.struct(F.lit(name).alias("grouping"), *values))
    long_form = df.select(F.inline(F.array(*structs)))
    return long_form.groupBy("grouping", *columns).agg(F.count(F.lit(1)).alias("n"))


def content_crosstab(studies: DataFrame) -> DataFrame:
    """Rows by (has series, has instances); a null count is false."""
    flags = studies.select(
        F.coalesce(F.col("NumberOfStudyRelatedSeries") > 0, F.lit(False)).alias("has_series"),
        F.coalesce(F.col("NumberOfStudyRelatedInstances") > 0, F.lit(False)).alias("has_instances"),
    )
    return flags.groupBy("has_series", "has_instances").agg(F.count(F.lit(1)).alias("n"))


def with_instances(studies: DataFrame) -> DataFrame:
    return studies.filter(F.col("NumberOfStudyRelatedInstances") > 0)


def studies_per_year(studies: DataFrame) -> DataFrame:
    """Rows with instances per first four characters of the date text."""
    years = with_instances(studies).select(F.substring("StudyDate", 1, 4).alias("year"))
    return years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def label_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its display label (missing, empty, escaped)."""
    return df.select(*[blank_label(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def escaped_study_labels(studies: DataFrame) -> DataFrame:
    """Display-safe description and body part labels of rows with instances."""
    return with_instances(studies).select(
        "StudyInstanceUID",
        blank_label(F.col("StudyDescription")).alias("description_label"),
        blank_label(F.col("BodyPartExamined")).alias("body_part_label"),
    )


def modality_tokens(col: Column) -> Column:
    """Distinct whole tokens of a modality set; null and [] become labels."""
    return (
        F.when(col.isNull(), F.array(F.lit("_missing_")))
        .when(F.size(col) == 0, F.array(F.lit("_empty_")))
        .otherwise(F.array_distinct(col))
    )


def modality_counts(studies: DataFrame) -> DataFrame:
    """Rows with instances per modality token, each row once per token."""
    tokens = with_instances(studies).select(F.explode(modality_tokens(F.col("ModalitiesInStudy"))).alias("modality"))
    return tokens.groupBy("modality").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc())


def modality_breakdown(studies: DataFrame, modalities: Sequence[str] = COMMON_MODALITIES) -> DataFrame:
    """(body part, description) label counts for each listed modality.

    One scan: each row is emitted once per listed modality its set holds.
    """
    wanted = F.array(*[F.lit(m) for m in modalities])
    rows = with_instances(studies).select(
        F.explode(F.array_intersect(F.array_distinct("ModalitiesInStudy"), wanted)).alias("modality"),
        blank_label(F.col("BodyPartExamined")).alias("body_part_label"),
        blank_label(F.col("StudyDescription")).alias("description_label"),
    )
    return rows.groupBy("modality", "body_part_label", "description_label").agg(F.count(F.lit(1)).alias("n"))


def modality_cooccurrence(studies: DataFrame) -> DataFrame:
    """Rows holding both tokens, per unordered pair of modality tokens.

    The pairs are formed inside each row from its sorted distinct tokens,
    a handful per study, so no join or group-wide pairing is involved.
    """
    tokens = F.array_sort(F.array_distinct(F.filter("ModalitiesInStudy", lambda x: x.isNotNull())))
    pairs = F.flatten(
        F.transform(
            tokens,
            lambda a, i: F.transform(
                F.slice(tokens, i + 2, F.greatest(F.size(tokens) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("modality_a"), b.alias("modality_b")),
            ),
        )
    )
    rows = with_instances(studies).select(F.inline(pairs))
    return rows.groupBy("modality_a", "modality_b").agg(F.count(F.lit(1)).alias("n"))


def _study_label(col: Column, dtype: T.DataType) -> Column:
    """Display label of a study attribute; a modality set stays one value."""
    if isinstance(dtype, T.ArrayType):
        label = F.when(col.isNull(), F.lit("_missing_")).when(F.size(col) == 0, F.lit("_empty_"))
        return label.otherwise(F.to_json(col))
    return blank_label(col) if isinstance(dtype, T.StringType) else col.cast("string")


def _labels(df: DataFrame, columns: Sequence[str], label) -> list[Column]:
    return [label(F.col(c), df.schema[c].dataType).alias(c) for c in columns]


def _field_values(df: DataFrame, fields: Sequence[str], label) -> Column:
    """A ``(field, value)`` pair for each of the fields that the table has."""
    present = [f for f in fields if f in df.columns]
    return F.array(*[F.struct(F.lit(f).alias("field"), c.alias("value")) for f, c in zip(present, _labels(df, present, label))])


def _joint_values(df: DataFrame, name: str, columns: Sequence[str], label) -> Column:
    """The columns' values together, as one value of the grouping ``name``."""
    return F.array(F.struct(F.lit(name).alias("grouping"), *_labels(df, columns, label)))


# Each report set names its frequency reports. A report is an array of the values that
# one row adds to it, so that all reports of a set are counted together in one scan.


def _study_reports(studies: DataFrame) -> dict[str, Column]:
    fields = ("StudyDate", "ModalitiesInStudy", "StudyDescription", "IssuerOfPatientID", "BodyPartExamined")
    part, description = blank_label(F.col("BodyPartExamined")), blank_label(F.col("StudyDescription"))
    common = F.array_intersect(F.array_distinct("ModalitiesInStudy"), F.array(*[F.lit(m) for m in COMMON_MODALITIES]))
    has = [F.coalesce(F.col(f"NumberOfStudyRelated{x}") > 0, F.lit(False)) for x in ("Series", "Instances")]
    with_instances_only = {
        "year": F.array(F.struct(F.substring("StudyDate", 1, 4).alias("year"))),
        "fields": _field_values(studies, fields, _study_label),
        "PartDesc": _joint_values(studies, "PartDesc", ("BodyPartExamined", "StudyDescription"), _study_label),
        "Modality": F.transform(modality_tokens(F.col("ModalitiesInStudy")), lambda m: F.struct(m.alias("modality"))),
        "PartDesc_by_modality": F.transform(
            common,
            lambda m: F.struct(m.alias("modality"), part.alias("body_part_label"), description.alias("description_label")),
        ),
    }
    content = F.array(F.struct(has[0].alias("has_series"), has[1].alias("has_instances")))
    return {"has": content} | {name: F.when(has[1], values) for name, values in with_instances_only.items()}


# Fields counted one by one and the joint groupings of the series and
# image report sets.
LEVEL_FIELDS = ("Modality", "StudyDescription", "SeriesDescription", "BodyPartExamined")
SERIES_REPORT_GROUPINGS = (("ModDescPart", ("Modality", "StudyDescription", "SeriesDescription", "BodyPartExamined")),)
IMAGE_REPORT_GROUPINGS = (("DescPart", ("StudyDescription", "SeriesDescription", "BodyPartExamined")),)


def _level_reports(df: DataFrame, groupings) -> dict[str, Column]:
    reports = {}
    if "error" in df.columns and "warnings" in df.columns:
        reports = {name: F.array(F.struct(F.col(c).alias("value"))) for name, c in (("errors", "error"), ("warnings", "warnings"))}
    reports["fields"] = _field_values(df, LEVEL_FIELDS, series_label)
    for name, columns in groupings:
        if all(c in df.columns for c in columns):
            reports[name] = _joint_values(df, name, columns, series_label)
    return reports


@dataclass
class Profile:
    """The report set of one table: how full its columns are, and how often values occur.

    ``counts`` holds all frequency reports: ``report``, the columns of all reports
    (null where a report lacks them) and ``n``. ``columns`` names those of each report.
    """

    missing: DataFrame
    counts: DataFrame
    columns: dict[str, list[str]]

    def tables(self) -> dict[str, DataFrame]:
        """Every report as its own table, most frequent values first."""
        counts = {
            name: self.counts.filter(F.col("report") == name).select(*columns, "n").orderBy(F.desc("n"))
            for name, columns in self.columns.items()
        }
        return {"missing": self.missing, **counts}

    def rows(self) -> DataFrame:
        """All reports in one long table: report, key (JSON) and n.

        The key holds the columns of the report that are not null; for the
        missingness report n is the number of nulls.
        """
        keys = [c for c in self.counts.columns if c not in ("report", "n")]
        missing = self.missing.select(
            F.lit("missing").alias("report"), F.to_json(F.struct(*self.missing.columns)).alias("key"), F.col("isna").alias("n")
        )
        return missing.unionByName(self.counts.select("report", F.to_json(F.struct(*keys)).alias("key"), "n"))


def _count_together(df: DataFrame, reports: dict[str, Column]) -> tuple[DataFrame, dict[str, list[str]]]:
    """Count the values of all reports in one scan and one aggregation."""
    types = df.select(*[values.alias(name) for name, values in reports.items()]).schema
    columns = {f.name: {c.name: c.dataType for c in f.dataType.elementType.fields} for f in types.fields}
    every = {c: dtype for report in columns.values() for c, dtype in report.items()}

    def widened(name: str) -> Column:
        own = columns[name]
        return F.transform(
            reports[name],
            lambda v: F.struct(
                F.lit(name).alias("report"),
                *[(v[c] if c in own else F.lit(None).cast(dtype)).alias(c) for c, dtype in every.items()],
            ),
        )

    values = F.flatten(F.array_compact(F.array(*[widened(name) for name in reports])))
    counts = df.select(F.inline(values)).groupBy("report", *every).agg(F.count(F.lit(1)).alias("n"))
    return counts, {name: list(own) for name, own in columns.items()}


def profile(df: DataFrame, level: str, ctmr: bool = False) -> Profile:
    """The report set of ``level``: 'study', 'series' or 'image'.

    All have the missingness of every column, labelled frequencies of single
    attributes and joint ones of descriptions and body parts. Studies add their
    content, years and modalities, all but the content for studies with instances
    only. Image indexes add read errors and warnings, when they have them. With
    ``ctmr`` only CT and MR are profiled. The whole set takes two scans.
    """
    key = level.lower()
    if key == "study":
        if ctmr:
            df = df.filter(F.coalesce(F.arrays_overlap("ModalitiesInStudy", F.array(F.lit("CT"), F.lit("MR"))), F.lit(False)))
        return Profile(missingness(df, exclude=("OtherPatientIDsSequence",)), *_count_together(df, _study_reports(df)))
    groupings = {"series": SERIES_REPORT_GROUPINGS, "image": IMAGE_REPORT_GROUPINGS}
    if key not in groupings:
        raise ValueError(f"level must be 'study', 'series' or 'image', not {level!r}")
    if ctmr:
        df = df.filter(F.col("Modality").isin("CT", "MR"))
    return Profile(missingness(df), *_count_together(df, _level_reports(df, groupings[key])))


def study_profile(studies: DataFrame, ctmr: bool = False) -> dict[str, DataFrame]:
    """The study-level report set as named tables."""
    return profile(studies, "study", ctmr).tables()


def series_profile(series: DataFrame, ctmr: bool = False) -> dict[str, DataFrame]:
    """The series-level report set as named tables."""
    return profile(series, "series", ctmr).tables()


def image_profile(images: DataFrame, ctmr: bool = False) -> dict[str, DataFrame]:
    """The image-level report set as named tables."""
    return profile(images, "image", ctmr).tables()
