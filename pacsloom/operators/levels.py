"""Query-level attribute sets and flat layouts of nested attributes.

An archive answers a query at the STUDY, SERIES or IMAGE level with the
attributes the query template asked for. ``project_level`` gives any index
exactly those columns, in template order, with declared types; a column
the index lacks is a typed null, so indexes from different sources union
cleanly.

Sequence attributes (lists of items) are kept nested as
``array<struct>``. ``flatten_sequences`` produces the flat layout used by
index files, one column per item and child: ``<Sequence>.<i>.<Child>``,
zero-based. The widest sequence decides the column count; one small
aggregation finds it and a single projection builds the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .elements import DEFAULT_MAX_COLUMNS, KEYWORDS, column_type

# Attributes of the standard query at each level, in template order. By-date
# study queries also send the study date and time.
STUDY_LEVEL = (
    "QueryRetrieveLevel",
    "AccessionNumber",
    "StudyDate",
    "StudyTime",
    "ModalitiesInStudy",
    "StudyDescription",
    "PatientID",
    "IssuerOfPatientID",
    "TypeOfPatientID",
    "OtherPatientIDsSequence",
    "BodyPartExamined",
    "StudyInstanceUID",
    "NumberOfStudyRelatedSeries",
    "NumberOfStudyRelatedInstances",
)
SERIES_LEVEL = (
    "QueryRetrieveLevel",
    "StudyInstanceUID",
    "AccessionNumber",
    "StudyDescription",
    "StudyDate",
    "StudyTime",
    "BodyPartExamined",
    "SeriesInstanceUID",
    "Modality",
    "SeriesDescription",
    "SeriesNumber",
    "SeriesDate",
    "SeriesTime",
    "NumberOfSeriesRelatedInstances",
)
IMAGE_LEVEL = (
    "QueryRetrieveLevel",
    "StudyDate",
    "StudyTime",
    "AccessionNumber",
    "StudyDescription",
    "StudyInstanceUID",
    "SeriesDate",
    "SeriesTime",
    "Modality",
    "SeriesDescription",
    "BodyPartExamined",
    "ProtocolName",
    "SeriesInstanceUID",
    "SeriesNumber",
    "ImageType",
    "InstanceNumber",
    "ScanOptions",
    "KVP",
    "ExposureTime",
    "ScanningSequence",
    "RepetitionTime",
    "EchoTime",
    "FlipAngle",
    "SliceThickness",
    "Rows",
    "Columns",
    "ContrastBolusAgent",
    "InstanceCreationDate",
    "InstanceCreationTime",
    "SOPInstanceUID",
)
LEVELS = {"STUDY": STUDY_LEVEL, "SERIES": SERIES_LEVEL, "IMAGE": IMAGE_LEVEL}

# Items of the other patient IDs sequence.
PATIENT_ID_ITEM = T.StructType(
    [
        T.StructField("PatientID", T.StringType()),
        T.StructField("IssuerOfPatientID", T.StringType()),
        T.StructField("TypeOfPatientID", T.StringType()),
    ]
)
SEQUENCE_ITEMS = {"OtherPatientIDsSequence": PATIENT_ID_ITEM}


def attribute_type(keyword: str) -> T.DataType:
    """Declared column type of an attribute, sequences as lists of items.

    A name that is not a known DICOM keyword (such as a source file column)
    is text.
    """
    if keyword in SEQUENCE_ITEMS:
        return T.ArrayType(SEQUENCE_ITEMS[keyword])
    if keyword == "ModalitiesInStudy":
        return T.ArrayType(T.StringType())
    if keyword not in KEYWORDS:
        return T.StringType()
    return column_type(keyword)


def project_level(df: DataFrame, level: str, attributes: Sequence[str] | None = None) -> DataFrame:
    """The attributes of ``level`` (or a custom list), typed, in order.

    Absent attributes are typed nulls; an absent ``QueryRetrieveLevel`` is
    the level itself. Present attributes of another type are cast, and a
    value that does not fit becomes null.
    """
    level = level.upper()
    if attributes is None:
        if level not in LEVELS:
            raise ValueError(f"level must be one of {sorted(LEVELS)}, not {level!r}")
        attributes = LEVELS[level]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in attributes:
        if name not in KEYWORDS and name in present and name not in SEQUENCE_ITEMS:
            target: T.DataType = present[name]
        else:
            target = attribute_type(name)
        if name not in present:
            value = F.lit(level) if name == "QueryRetrieveLevel" else F.lit(None).cast(target)
        elif present[name] == target:
            value = F.col(f"`{name}`")
        else:
            value = F.col(f"`{name}`").try_cast(target)
        cols.append(value.alias(name))
    return df.select(*cols)


def _sequence_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType)
    ]


def flatten_sequences(df: DataFrame, max_columns: int = DEFAULT_MAX_COLUMNS) -> DataFrame:
    """Sequence columns spread into ``<Sequence>.<i>.<Child>`` columns.

    Item ``i`` of a sequence fills the columns of index ``i`` (zero-based);
    a row with fewer items has nulls there. A sequence that is empty or null
    on every row adds no column. Nested sequences are flattened in turn.
    Fails when the result would be wider than ``max_columns``.
    """
    while True:
        sequences = _sequence_columns(df)
        if not sequences:
            return df
        widths = df.agg(
            *[F.coalesce(F.max(F.size(F.col(f"`{s}`"))), F.lit(0)).alias(f"w{i}") for i, s in enumerate(sequences)]
        ).first()
        cols = []
        for f in df.schema.fields:
            if f.name not in sequences:
                cols.append(F.col(f"`{f.name}`"))
                continue
            width = max(int(widths[f"w{sequences.index(f.name)}"]), 0)
            children = f.dataType.elementType.fieldNames()
            for i in range(width):
                item = F.get(F.col(f"`{f.name}`"), i)
                cols.extend(item[c].alias(f"{f.name}.{i}.{c}") for c in children)
        if len(cols) > max_columns:
            raise ValueError(f"flattened index would have {len(cols)} columns, more than {max_columns}")
        df = df.select(*cols)


def sequence_rows(df: DataFrame, sequence: str) -> DataFrame:
    """One row per item of a sequence column; a row without items stays as one.

    In place of the sequence come ``<Sequence>.Item`` (zero-based, null without
    items) and ``<Sequence>.<Child>`` columns, so the width does not depend on the
    data. Nested sequences stay as they are.
    """
    rows = df.select("*", F.posexplode_outer(F.col(f"`{sequence}`")).alias("_item_at", "_item"))
    children = df.schema[sequence].dataType.elementType.fieldNames()
    cols = []
    for name in df.columns:
        if name != sequence:
            cols.append(F.col(f"`{name}`"))
            continue
        cols.append(F.col("_item_at").alias(f"{sequence}.Item"))
        cols.extend(F.col("_item")[c].alias(f"{sequence}.{c}") for c in children)
    return rows.select(*cols)
