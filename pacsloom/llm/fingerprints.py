"""Winnowed fingerprints of texts, in SQL expressions alone.

Every run of ``GRAM`` consecutive words is hashed. Of each window of ``WINDOW``
consecutive hashes the smallest is kept, the rightmost of equal ones, with the
position of its first word. Two texts that share ``GRAM + WINDOW - 1``
consecutive words therefore always share a fingerprint entry, wherever the run
stands in either text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

GRAM = 4
WINDOW = 8
_LAST = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def _ahead(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values), F.lit(1)))


def _whole(values: Column, length: int) -> Column:
    """Only starts with ``length`` entries after them; the first one always stays."""
    return F.slice(values, 1, F.greatest(F.size(values) - (length - 1), F.lit(1)))


def _joined(values: Column, by: int) -> Column:
    return F.zip_with(values, _ahead(values, by), lambda a, b: F.xxhash64(a, b))


def _lowest(values: Column, by: int) -> Column:
    return F.zip_with(values, _ahead(values, by), lambda a, b: F.least(a, b))


def winnow(text: Column) -> Column:
    """The selected entries of a text, in text order.

    An entry holds 30 bits of hash above 31 bits that fall with the position,
    so that the least entry of a window is the rightmost of its least hashes.
    A text of fewer than ``GRAM`` words has one entry.
    """
    entries = F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))
    by = 1
    while by < GRAM:
        entries = _step(entries, _joined, by)
        by *= 2
    entries = _let(entries, lambda v: _whole(v, GRAM))
    entries = F.transform(
        entries,
        lambda h, i: h.bitwiseAND(F.lit(((1 << 30) - 1) << 32)).bitwiseOR(F.lit(_LAST).cast("long") - i),
    )
    by = 1
    while by < WINDOW:
        entries = _step(entries, _lowest, by)
        by *= 2
    return F.array_distinct(_let(entries, lambda v: _whole(v, WINDOW)))


def _step(values: Column, combine: Callable[[Column, int], Column], by: int) -> Column:
    """One doubling step: entry i takes in entry i + by."""
    return _let(values, lambda v: combine(v, by))


def as_text(entries: Column) -> Column:
    """``hash:position`` of every entry, separated by spaces."""
    return F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(
                F.hex(F.shiftright(e, 32)),
                F.lit(":"),
                (F.lit(_LAST) - e.bitwiseAND(F.lit(_LAST).cast("long"))).cast("string"),
            ),
        ),
        " ",
    )


def hashes(entries: Column) -> Column:
    return F.array_distinct(F.transform(entries, lambda e: F.shiftright(e, 32)))


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of two hash sets."""
    shared = F.size(F.array_intersect(left, right))
    return _let(shared, lambda s: s / (F.size(left) + F.size(right) - s))


def with_next_text(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Add the text and entries of the next document in ascending id order.

    The id range is cut at ids taken from the table. The document that opens a
    range is also sent to the range before it, so that a window inside each
    range sees the successor of every document and texts move only once. The
    first document of all follows the last. Equal ids are ordered by text;
    null ids come first.
    """
    spark = documents.sparkSession
    ranges = ranges or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.withColumn("_order", F.coalesce(F.col("doc_id"), F.lit(-(2**63))))
    cuts = [i / ranges for i in range(1, ranges)] or [0.5]
    found = ordered.agg(
        F.min("_order").alias("least"), F.percentile_approx("_order", cuts, 20 * ranges).alias("cuts")
    ).first()
    if found["least"] is None:
        cut_ids = [0]
    else:
        cut_ids = sorted({found["least"], *found["cuts"]})
    bounds = F.lit(cut_ids).cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b <= F.col("_order"))) - 1
    home = F.struct(own.alias("range"), F.lit(0).alias("wrapped"), F.lit(True).alias("home"))
    before = F.struct(
        F.when(own == 0, len(cut_ids) - 1).otherwise(own - 1).alias("range"),
        (own == 0).cast("int").alias("wrapped"),
        F.lit(False).alias("home"),
    )
    opens = F.array_contains(bounds, F.col("_order"))
    placed = ordered.withColumn("_at", F.explode(F.when(opens, F.array(home, before)).otherwise(F.array(home))))
    order = Window.partitionBy("_at.range").orderBy("_at.wrapped", "_order", "text", F.desc("_at.home"))
    following = F.lead(F.struct("text", "entries")).over(order)
    return (
        placed.withColumn("_next", following)
        .filter("_at.home")
        .select("doc_id", "text", "entries", F.col("_next.text").alias("next_text"), F.col("_next.entries").alias("next_entries"))
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the same text with a changed ending.

    The edited text has the last quarter of its characters replaced by the
    first as many of the next document. ``near_edited`` and ``near_next``
    compare the fingerprint with that of the edited text and of the next
    document. A null text reads as empty; repeated rows each return a row;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next_text(texts.withColumn("entries", winnow(F.col("text"))))
    length = F.char_length("text")
    changed = F.floor(length / 4).cast("int")
    edited = paired.select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        "entries",
        "next_entries",
        F.concat(
            F.substring("text", F.lit(1), length - changed), F.substring("next_text", F.lit(1), changed)
        ).alias("edited"),
    ).withColumn("edited_entries", winnow(F.col("edited")))
    compared = edited.select(
        "*",
        hashes(F.col("entries")).alias("_own"),
        hashes(F.col("edited_entries")).alias("_edited"),
        hashes(F.col("next_entries")).alias("_next"),
    )
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("entries")).alias("fingerprint"),
        as_text(F.col("edited_entries")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edited text and its neighbour."""
    return fingerprint_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))
