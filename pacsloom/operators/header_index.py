"""Wide file indexes of any header attributes, nested and private ones too.

The columns follow the data: a sequence brings every element of its items, and
``*`` brings all that the files hold. Values are gathered into one map per file
before they become columns, so a wide index costs no more aggregation than a
narrow one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import remove_nul, strip_whitespace
from .elements import ALL_KEYWORDS, FLOAT_VRS, INTEGER_VRS, KEYWORDS, attribute, build_index, normalise_elements

PIXEL_DATA = 0x7FE00010


def read_dictionary(spark: SparkSession, path: str) -> dict[str, tuple]:
    """A data dictionary from a CSV file with ``keyword``, ``tag``, ``vr`` and ``vm``.

    Tags are eight hexadecimal digits, written as ``00080070``, ``0x00080070`` or
    ``(0008,0070)``. An export of the whole public dictionary has some 5,000 rows.
    """
    rows = spark.read.option("header", True).csv(path).select("keyword", "tag", "vr", "vm").collect()
    digits = str.maketrans("", "", "(), ")
    return {r["keyword"]: (int(r["tag"].translate(digits), 16), r["vr"], r["vm"]) for r in rows}


def attributes_of(elements: DataFrame) -> DataFrame:
    """The element rows that give an attribute: with a path and a tag, and no pixel data."""
    return elements.filter(F.col("path").isNotNull() & F.col("tag").isNotNull() & (F.col("tag") != PIXEL_DATA))


def describe_attributes(elements: DataFrame) -> DataFrame:
    """Per element path, the files that have it and the files where it holds a value.

    A value is anything but null or text that is blank without its NUL characters.
    """
    filled = F.exists("values", lambda v: F.coalesce(strip_whitespace(remove_nul(v)) != "", F.lit(False)))
    per_file = (
        attributes_of(elements).groupBy("path", "dicom_filepath").agg(F.max(F.coalesce(filled, F.lit(False))).alias("filled"))
    )
    return per_file.groupBy(F.col("path").alias("attribute")).agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if("filled").alias("n_filled")
    )


def chosen_attributes(
    elements: DataFrame, wanted: Sequence[str] | str, dictionary: Mapping[str, tuple], max_columns: int | None
) -> dict[str, tuple]:
    """``(tag, VR, VM)`` of every column of an index, by path."""
    paths = attributes_of(elements).groupBy("path").agg(*[F.min(c).alias(c) for c in ("tag", "vr", "vm")])
    if wanted != ALL_KEYWORDS:
        asked = F.array(*map(F.lit, wanted))
        paths = paths.filter(F.exists(asked, lambda w: (F.col("path") == w) | F.startswith("path", F.concat(w, F.lit(".")))))
    if max_columns is not None:
        paths = paths.limit(max_columns + 1)
    held = {r["path"]: (r["tag"], r["vr"] or "UN", r["vm"] or "1-n") for r in paths.collect()}
    if wanted == ALL_KEYWORDS:
        chosen = {path: held[path] for path in sorted(held)}
    else:
        chosen, unknown = {}, []
        for name in dict.fromkeys(wanted):
            own = {path: held[path] for path in sorted(held) if path == name or path.startswith(f"{name}.")}
            known = attribute(name, dictionary)
            if not own and known is None:
                unknown.append(name)
            chosen |= own or {name: known}
        if unknown:
            raise ValueError(f"unknown DICOM attributes: {', '.join(unknown)}")
    if max_columns is not None and len(chosen) > max_columns:
        raise ValueError(f"the index would have more than {max_columns} attributes")
    return chosen


def wide_index(
    elements: DataFrame,
    attributes: Sequence[str] | str = ALL_KEYWORDS,
    dictionary: Mapping[str, tuple] | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """One row per file with its error, its warnings and the attributes asked for.

    ``attributes`` are keywords, element paths or private tags (``0x00191010``), or
    ``*`` for all. ``dictionary`` adds keywords to the known ones. A name known to
    neither the dictionaries nor the data is refused, and so is an index of over
    ``max_columns`` attributes when a limit is set. Columns are named by path; where two
    paths differ in case only, the second one's name ends in ``~2``. An absent
    attribute is null.
    """
    chosen = chosen_attributes(elements, attributes, {**KEYWORDS, **(dictionary or {})}, max_columns)
    # Repeated rows of one element count once; of different ones the greatest value stays.
    value = F.max(F.struct("list_value", "text_value", "number_value")).alias("value")
    typed = normalise_elements(attributes_of(elements)).groupBy("dicom_filepath", "path").agg(value)
    held = typed.groupBy("dicom_filepath").agg(F.map_from_entries(F.collect_list(F.struct("path", "value"))).alias("held"))
    columns, names = [], {}
    for path, (_, vr, vm) in chosen.items():
        same = names[path.lower()] = names.get(path.lower(), 0) + 1
        found = F.try_element_at("held", F.lit(path))
        if vm != "1":
            column = found["list_value"]
        elif vr in INTEGER_VRS:
            column = found["number_value"].cast("long")
        else:
            column = found["number_value" if vr in FLOAT_VRS else "text_value"]
        columns.append(column.alias(path if same == 1 else f"{path}~{same}"))
    files = build_index(elements, ())
    return files.join(held, "dicom_filepath", "left").select("dicom_filepath", "error", "warnings", *columns)
