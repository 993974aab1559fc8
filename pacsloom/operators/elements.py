"""DICOM header elements to typed values and to a wide file index.

Header elements arrive in long form, one row per element and file:
``(dicom_filepath, path, keyword, tag, vr, vm, values, message)``. A file
that could not be read has one row with a null tag and an ``ERROR:``
message. Values are raw text lists; this module types and cleans them and
pivots the requested attributes into one row per file with a single
aggregation keyed on the file path.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text, strip_whitespace

# Keyword -> (tag, VR, VM) for the attributes the jobs know by name, from
# the public DICOM data dictionary (PS3.6).
KEYWORDS = {
    "SpecificCharacterSet": (0x00080005, "CS", "1-n"),
    "ImageType": (0x00080008, "CS", "2-n"),
    "InstanceCreationDate": (0x00080012, "DA", "1"),
    "InstanceCreationTime": (0x00080013, "TM", "1"),
    "SOPClassUID": (0x00080016, "UI", "1"),
    "SOPInstanceUID": (0x00080018, "UI", "1"),
    "StudyDate": (0x00080020, "DA", "1"),
    "SeriesDate": (0x00080021, "DA", "1"),
    "AcquisitionDate": (0x00080022, "DA", "1"),
    "ContentDate": (0x00080023, "DA", "1"),
    "AcquisitionDateTime": (0x0008002A, "DT", "1"),
    "StudyTime": (0x00080030, "TM", "1"),
    "SeriesTime": (0x00080031, "TM", "1"),
    "AcquisitionTime": (0x00080032, "TM", "1"),
    "ContentTime": (0x00080033, "TM", "1"),
    "AccessionNumber": (0x00080050, "SH", "1"),
    "QueryRetrieveLevel": (0x00080052, "CS", "1"),
    "Modality": (0x00080060, "CS", "1"),
    "ModalitiesInStudy": (0x00080061, "CS", "1-n"),
    "ConversionType": (0x00080064, "CS", "1"),
    "Manufacturer": (0x00080070, "LO", "1"),
    "InstitutionName": (0x00080080, "LO", "1"),
    "InstitutionAddress": (0x00080081, "ST", "1"),
    "ReferringPhysicianName": (0x00080090, "PN", "1"),
    "StationName": (0x00081010, "SH", "1"),
    "StudyDescription": (0x00081030, "LO", "1"),
    "SeriesDescription": (0x0008103E, "LO", "1"),
    "InstitutionalDepartmentName": (0x00081040, "LO", "1"),
    "PerformingPhysicianName": (0x00081050, "PN", "1-n"),
    "OperatorsName": (0x00081070, "PN", "1-n"),
    "ManufacturerModelName": (0x00081090, "LO", "1"),
    "ReferencedStudySequence": (0x00081110, "SQ", "1"),
    "ReferencedSeriesSequence": (0x00081115, "SQ", "1"),
    "ReferencedImageSequence": (0x00081140, "SQ", "1"),
    "ReferencedSOPClassUID": (0x00081150, "UI", "1"),
    "ReferencedSOPInstanceUID": (0x00081155, "UI", "1"),
    "DerivationDescription": (0x00082111, "ST", "1"),
    "SourceImageSequence": (0x00082112, "SQ", "1"),
    "PatientName": (0x00100010, "PN", "1"),
    "PatientID": (0x00100020, "LO", "1"),
    "IssuerOfPatientID": (0x00100021, "LO", "1"),
    "TypeOfPatientID": (0x00100022, "CS", "1"),
    "PatientBirthDate": (0x00100030, "DA", "1"),
    "PatientSex": (0x00100040, "CS", "1"),
    "OtherPatientIDsSequence": (0x00101002, "SQ", "1"),
    "PatientAge": (0x00101010, "AS", "1"),
    "PatientSize": (0x00101020, "DS", "1"),
    "PatientWeight": (0x00101030, "DS", "1"),
    "PregnancyStatus": (0x001021C0, "US", "1"),
    "PatientComments": (0x00104000, "LT", "1"),
    "ContrastBolusAgent": (0x00180010, "LO", "1"),
    "BodyPartExamined": (0x00180015, "CS", "1"),
    "ScanningSequence": (0x00180020, "CS", "1-n"),
    "SequenceVariant": (0x00180021, "CS", "1-n"),
    "ScanOptions": (0x00180022, "CS", "1-n"),
    "MRAcquisitionType": (0x00180023, "CS", "1"),
    "SequenceName": (0x00180024, "SH", "1"),
    "AngioFlag": (0x00180025, "CS", "1"),
    "SliceThickness": (0x00180050, "DS", "1"),
    "KVP": (0x00180060, "DS", "1"),
    "RepetitionTime": (0x00180080, "DS", "1"),
    "EchoTime": (0x00180081, "DS", "1"),
    "InversionTime": (0x00180082, "DS", "1"),
    "NumberOfAverages": (0x00180083, "DS", "1"),
    "ImagingFrequency": (0x00180084, "DS", "1"),
    "ImagedNucleus": (0x00180085, "SH", "1"),
    "EchoNumbers": (0x00180086, "IS", "1-n"),
    "MagneticFieldStrength": (0x00180087, "DS", "1"),
    "SpacingBetweenSlices": (0x00180088, "DS", "1"),
    "EchoTrainLength": (0x00180091, "IS", "1"),
    "PercentSampling": (0x00180093, "DS", "1"),
    "PixelBandwidth": (0x00180095, "DS", "1"),
    "DeviceSerialNumber": (0x00181000, "LO", "1"),
    "SoftwareVersions": (0x00181020, "LO", "1-n"),
    "ProtocolName": (0x00181030, "LO", "1"),
    "ContrastBolusRoute": (0x00181040, "LO", "1"),
    "DistanceSourceToDetector": (0x00181110, "DS", "1"),
    "GantryDetectorTilt": (0x00181120, "DS", "1"),
    "TableHeight": (0x00181130, "DS", "1"),
    "ExposureTime": (0x00181150, "IS", "1"),
    "XRayTubeCurrent": (0x00181151, "IS", "1"),
    "Exposure": (0x00181152, "IS", "1"),
    "FilterType": (0x00181160, "SH", "1"),
    "ConvolutionKernel": (0x00181210, "SH", "1-n"),
    "ReceiveCoilName": (0x00181250, "SH", "1"),
    "TransmitCoilName": (0x00181251, "SH", "1"),
    "AcquisitionMatrix": (0x00181310, "US", "4"),
    "InPlanePhaseEncodingDirection": (0x00181312, "CS", "1"),
    "FlipAngle": (0x00181314, "DS", "1"),
    "SAR": (0x00181316, "DS", "1"),
    "PatientPosition": (0x00185100, "CS", "1"),
    "DiffusionBValue": (0x00189087, "FD", "1"),
    "StudyInstanceUID": (0x0020000D, "UI", "1"),
    "SeriesInstanceUID": (0x0020000E, "UI", "1"),
    "StudyID": (0x00200010, "SH", "1"),
    "SeriesNumber": (0x00200011, "IS", "1"),
    "AcquisitionNumber": (0x00200012, "IS", "1"),
    "InstanceNumber": (0x00200013, "IS", "1"),
    "ImagePositionPatient": (0x00200032, "DS", "3"),
    "ImageOrientationPatient": (0x00200037, "DS", "6"),
    "FrameOfReferenceUID": (0x00200052, "UI", "1"),
    "Laterality": (0x00200060, "CS", "1"),
    "ImagesInAcquisition": (0x00201002, "IS", "1"),
    "SliceLocation": (0x00201041, "DS", "1"),
    "NumberOfStudyRelatedSeries": (0x00201206, "IS", "1"),
    "NumberOfStudyRelatedInstances": (0x00201208, "IS", "1"),
    "NumberOfSeriesRelatedInstances": (0x00201209, "IS", "1"),
    "ImageComments": (0x00204000, "LT", "1"),
    "SamplesPerPixel": (0x00280002, "US", "1"),
    "PhotometricInterpretation": (0x00280004, "CS", "1"),
    "NumberOfFrames": (0x00280008, "IS", "1"),
    "Rows": (0x00280010, "US", "1"),
    "Columns": (0x00280011, "US", "1"),
    "PixelSpacing": (0x00280030, "DS", "2"),
    "BitsAllocated": (0x00280100, "US", "1"),
    "BitsStored": (0x00280101, "US", "1"),
    "HighBit": (0x00280102, "US", "1"),
    "PixelRepresentation": (0x00280103, "US", "1"),
    "WindowCenter": (0x00281050, "DS", "1-n"),
    "WindowWidth": (0x00281051, "DS", "1-n"),
    "RescaleIntercept": (0x00281052, "DS", "1"),
    "RescaleSlope": (0x00281053, "DS", "1"),
    "RequestingPhysician": (0x00321032, "PN", "1"),
    "RequestedProcedureDescription": (0x00321060, "LO", "1"),
    "PerformedProcedureStepStartDate": (0x00400244, "DA", "1"),
    "PerformedProcedureStepDescription": (0x00400254, "LO", "1"),
    "RequestAttributesSequence": (0x00400275, "SQ", "1"),
}

# Attributes of the directory (series) index and of the file index.
SERIES_KEYWORDS = (
    "PatientID",
    "PatientSex",
    "PatientBirthDate",
    "StudyInstanceUID",
    "AccessionNumber",
    "StudyDate",
    "StudyTime",
    "StudyDescription",
    "SeriesInstanceUID",
    "SeriesNumber",
    "SeriesDate",
    "SeriesTime",
    "SeriesDescription",
)
FILE_KEYWORDS = SERIES_KEYWORDS + ("SOPInstanceUID", "InstanceNumber", "AcquisitionDate", "AcquisitionTime")

# Columns every index carries before its attributes.
META_COLUMNS = ("dicom_filepath", "error", "warnings")
DEFAULT_MAX_COLUMNS = 256

INTEGER_VRS = ("IS", "SL", "SS", "UL", "US", "SV", "UV")
FLOAT_VRS = ("DS", "FD", "FL")
NUMERIC_VRS = INTEGER_VRS + FLOAT_VRS

MULTI_VALUE_WARNING = "Value of VM 1 expected but several values found"
ERROR_PREFIX = "ERROR: "


ALL_KEYWORDS = "*"
_PRIVATE = re.compile(r"0x[0-9a-f]{8}")


def attribute(name: str, dictionary: Mapping[str, tuple] = KEYWORDS) -> tuple | None:
    """``(tag, VR, VM)`` of a keyword, an element path or a private tag; None if unknown.

    The last part of a path such as ``ReferencedImageSequence.0.ReferencedSOPClassUID``
    says what it holds. Private tags (``0x0019104c``) are lists of text unless the
    dictionary has them.
    """
    last = name.rsplit(".", 1)[-1]
    if name in dictionary:
        return dictionary[name]
    if last in dictionary:
        return dictionary[last]
    return (int(last, 16), "UN", "1-n") if _PRIVATE.fullmatch(last) else None


def found_attributes(elements: DataFrame, max_columns: int = DEFAULT_MAX_COLUMNS) -> dict[str, tuple]:
    """``(tag, VR, VM)`` of every element path in the data, nested and private ones too.

    No more than one path above ``max_columns`` is gathered, since a wider index is
    refused. Files that disagree on a VR or VM give the least one.
    """
    paths = (
        elements.filter(F.col("tag").isNotNull() & F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.min("tag").alias("tag"), F.min("vr").alias("vr"), F.min("vm").alias("vm"))
    )
    rows = paths.limit(max_columns + 1).collect()
    return {r["path"]: (r["tag"], r["vr"] or "UN", r["vm"] or "1-n") for r in sorted(rows)}


def check_keywords(
    keywords: Sequence[str], max_columns: int = DEFAULT_MAX_COLUMNS, dictionary: Mapping[str, tuple] = KEYWORDS
) -> list[str]:
    """Validate requested keywords and the resulting width of the index."""
    unknown = [k for k in keywords if attribute(k, dictionary) is None]
    if unknown:
        raise ValueError(f"unknown DICOM keywords: {', '.join(unknown)}")
    width = len(META_COLUMNS) + len(keywords)
    if width > max_columns:
        raise ValueError(f"index would have {width} columns, more than the limit of {max_columns}")
    return list(dict.fromkeys(keywords))


def column_type(keyword: str, dictionary: Mapping[str, tuple] = KEYWORDS) -> T.DataType:
    """Index column type of a keyword: by VR for single values, else a list."""
    _, vr, vm = attribute(keyword, dictionary)
    if vm != "1":
        return T.ArrayType(T.StringType())
    if vr in INTEGER_VRS:
        return T.LongType()
    if vr in FLOAT_VRS:
        return T.DoubleType()
    return T.StringType()


def _values() -> Column:
    return F.coalesce(F.col("values"), F.array().cast("array<string>"))


def _split_items(values: Column, split_slash: bool = False) -> Column:
    """Each value holding a backslash becomes its parts; items are cleaned.

    With ``split_slash`` a value without a backslash is split on '/'
    instead, for sources that joined several values that way.
    """

    def parts_of(v: Column) -> Column:
        by_backslash = F.split(v, "\\\\")
        if not split_slash:
            return F.coalesce(by_backslash, F.array(v))
        return F.coalesce(F.when(v.contains("\\"), by_backslash).otherwise(F.split(v, "/")), F.array(v))

    return F.transform(F.flatten(F.transform(values, parts_of)), clean_text)


def normalise_elements(elements: DataFrame, split_slash: bool = False) -> DataFrame:
    """Typed, cleaned value of every element row (error rows excluded).

    ``text_value`` for single-valued text elements ('' when empty, values
    joined by backslash when several); ``list_value`` for multi-valued
    elements ([] when empty); ``number_value`` for a single numeric value;
    ``multi_value_warning`` when a single-valued element has several values.
    With ``split_slash`` list items without a backslash are split on '/'.
    """
    rows = elements.filter(F.col("tag").isNotNull())
    values = _values()
    n = F.size(values)
    vm1 = F.coalesce(F.col("vm") == "1", F.lit(False))
    numeric = F.coalesce(F.col("vr").isin(*NUMERIC_VRS), F.lit(False))
    return rows.select(
        "dicom_filepath",
        "path",
        "tag",
        "vr",
        F.when(vm1 & ~numeric, F.when(n == 0, F.lit("")).otherwise(clean_text(F.array_join(values, "\\"))))
        .alias("text_value"),
        F.when(~vm1, _split_items(values, split_slash)).alias("list_value"),
        F.when(vm1 & numeric & (n == 1), strip_whitespace(F.get(values, 0)).try_cast("double")).alias("number_value"),
        (vm1 & (n > 1)).alias("multi_value_warning"),
    )


def _typed_value(keyword: str, dictionary: Mapping[str, tuple]) -> Column:
    """Value of one element row typed as the index column of ``keyword``.

    The element's own VR and VM are used when present, the dictionary's
    otherwise. Several values under VM 1 give text joined by backslash, or
    null for a numeric column.
    """
    dtype = column_type(keyword, dictionary)
    _, _, dict_vm = attribute(keyword, dictionary)
    values = _values()
    n = F.size(values)
    vm1 = F.coalesce(F.col("vm"), F.lit(dict_vm)) == "1"
    if isinstance(dtype, T.ArrayType):
        return F.when(vm1, F.array(clean_text(F.array_join(values, "\\")))).otherwise(_split_items(values))
    if isinstance(dtype, (T.LongType, T.DoubleType)):
        return F.when(n == 1, strip_whitespace(F.get(values, 0)).try_cast(dtype))
    return F.when(n == 0, F.lit("")).otherwise(clean_text(F.array_join(values, "\\")))


def build_index(
    elements: DataFrame,
    keywords: Sequence[str] = FILE_KEYWORDS,
    max_columns: int = DEFAULT_MAX_COLUMNS,
    dictionary: Mapping[str, tuple] = KEYWORDS,
) -> DataFrame:
    """One row per file: ``dicom_filepath``, ``error``, ``warnings``, attributes.

    ``keywords`` names attributes of ``dictionary`` (keyword to tag, VR and VM),
    element paths within sequences, or private tags; ``["*"]`` takes all that the
    data hold. Keywords stand for top-level elements (path equal to keyword); an
    absent attribute is null. A file with an error row has its error text
    and null attributes. Warnings are the distinct element messages, cut
    before their first ':' and joined by newlines in path order, including
    the multi-value warning of any single-valued element with several
    values. All of it is one aggregation grouped by file path.
    """
    if list(keywords) == [ALL_KEYWORDS]:
        found = found_attributes(elements, max_columns)
        # The dictionary's own types hold where it knows the attribute.
        dictionary = {**found, **dictionary}
        keywords = list(found)
    keywords = check_keywords(keywords, max_columns, dictionary)
    top = F.col("path") == F.col("keyword")
    known_vm = F.create_map(*[F.lit(x) for k, (_, _, vm) in dictionary.items() for x in (k, vm)])
    vm = F.coalesce(F.col("vm"), F.try_element_at(known_vm, F.col("keyword")))
    many = top & (vm == "1") & (F.size(_values()) > 1)
    message = F.when(F.col("tag").isNotNull() & F.col("message").isNotNull(), F.substring_index("message", ":", 1))
    generated = F.when(F.col("tag").isNotNull() & F.coalesce(many, F.lit(False)), F.lit(MULTI_VALUE_WARNING))
    aggs = [
        F.max(F.when(F.col("tag").isNull(), F.regexp_replace("message", f"^{ERROR_PREFIX}", ""))).alias("error"),
        F.max(F.col("tag").isNull()).alias("_failed"),
        F.array_sort(
            F.collect_set(F.when(message.isNotNull(), F.struct(F.col("path"), message.alias("m"))))
        ).alias("_msgs"),
        F.array_sort(
            F.collect_set(F.when(generated.isNotNull(), F.struct(F.col("path"), generated.alias("m"))))
        ).alias("_gen"),
    ]
    for k in keywords:
        here = (F.col("path") == k) & (F.lit(True) if "." in k else top)
        aggs.append(F.max(F.when(here, _typed_value(k, dictionary))).alias(k))
    per_file = elements.groupBy("dicom_filepath").agg(*aggs)
    notes = F.array_sort(F.concat(F.col("_msgs"), F.col("_gen")))
    texts = F.array_distinct(F.transform(notes, lambda s: s["m"]))
    warnings = F.when(F.size(texts) > 0, F.array_join(texts, "\n"))
    failed = F.coalesce(F.col("_failed"), F.lit(False))
    return per_file.select(
        "dicom_filepath",
        "error",
        warnings.alias("warnings"),
        *[F.when(~failed, F.col(f"`{k}`")).cast(column_type(k, dictionary)).alias(k) for k in keywords],
    )


def directory_of(path: Column) -> Column:
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def first_file_per_directory(elements: DataFrame) -> DataFrame:
    """The alphabetically first ``.dcm`` file (any case) of each directory.

    Only paths are read: distinct paths are reduced to the least file name
    per directory before any value is touched.
    """
    paths = elements.select("dicom_filepath").distinct()
    named = paths.select(
        directory_of(F.col("dicom_filepath")).alias("_dir"),
        F.substring_index("dicom_filepath", "/", -1).alias("_name"),
    ).filter(F.lower("_name").endswith(".dcm"))
    chosen = named.groupBy("_dir").agg(F.min("_name").alias("_name"))
    return chosen.select(F.concat(F.col("_dir"), F.lit("/"), F.col("_name")).alias("dicom_filepath"))


def build_series_index(
    elements: DataFrame,
    keywords: Sequence[str] = SERIES_KEYWORDS,
    max_columns: int = DEFAULT_MAX_COLUMNS,
    dictionary: Mapping[str, tuple] = KEYWORDS,
) -> DataFrame:
    """Directory-level index: the first file of each directory stands for its series."""
    chosen = first_file_per_directory(elements)
    picked = elements.join(chosen, "dicom_filepath", "left_semi")
    return build_index(picked, keywords, max_columns, dictionary)


def error_counts(index: DataFrame) -> DataFrame:
    """Files per error text and per warnings text, nulls counted as a value."""
    pairs = index.select(
        F.inline(
            F.array(
                F.struct(F.lit("error").alias("field"), F.col("error").alias("value")),
                F.struct(F.lit("warnings").alias("field"), F.col("warnings").alias("value")),
            )
        )
    )
    counts = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("field", F.col("n").desc())
