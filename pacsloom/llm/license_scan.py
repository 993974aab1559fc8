"""License notices in documents, by diagonal voting.

Every run of two consecutive words of a document is joined with the places
where it stands in known notices. Matches of one copied notice share the
difference of the two positions, their diagonal; a word added or left out
moves the rest to a neighbouring one. Votes are gathered on each diagonal,
neighbours are merged, and a span counts when enough of the notice is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text import text_key

# Label and words of short phrases that must stand exactly.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Label and opening words of common notices, found also with small changes.
# Short ones name the license in capitals: those words must stand together, and
# one of the others may be changed.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under cc BY NC"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mit", "released under the MIT LICENSE"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]
COVERAGE = 0.7
# A changed word within a notice costs the two pairs it stands in.
CHANGED_PAIRS = 2
DRIFT = 2
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_pairs(text: Column) -> Column:
    """A hash per word and the word after it; null for the last word.

    Lower-casing letters outside A-Z as well changes no word boundary.
    """
    words = F.filter(F.split(F.lower(text), _NOT_WORD), lambda w: w != "")
    return F.transform(
        F.array(words),
        lambda ws: F.zip_with(
            ws, F.slice(ws, 2, F.greatest(F.size(ws), F.lit(1))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))
        ),
    )[0]


def _name_pairs(text: str) -> int:
    """The places of the pairs of two words in capitals, as bits."""
    words = text.split()
    return sum(1 << i for i, (a, b) in enumerate(zip(words, words[1:])) if a.isupper() and b.isupper())


def notice_places(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Where each word pair stands in the phrases and notices."""
    rows = [(i, label, i < len(phrases), text, _name_pairs(text)) for i, (label, text) in enumerate([*phrases, *notices])]
    if any(not 2 <= len(r[3].split()) <= 64 for r in rows):
        raise ValueError("a phrase or notice must have 2 to 64 words")
    known = spark.createDataFrame(rows, "notice int, label string, exact boolean, text string, name long")
    return known.select(
        "notice", "label", "exact", "name", (F.size(F.split("text", " ")) - 1).alias("pairs"), F.posexplode(word_pairs(F.col("text"))).alias("place", "pair")
    ).filter("pair is not null")


def scan_licenses(
    documents: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their least and greatest start, else
    null), ``base_labels``, ``labels`` (notices too) and ``score`` (the
    largest share of a phrase or notice found). A null text has no words.
    Every input row returns a row; other columns are ignored.
    """
    row = ["doc_id", "text_key"]
    pairs = documents.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), F.posexplode_outer(word_pairs(F.col("text"))).alias("at", "pair")
    )
    # The table of notices is a constant of this job: a few hundred pairs at most.
    known = F.broadcast(notice_places(documents.sparkSession, phrases, notices))
    # The last word of a text, or the lack of words, stands for the row itself.
    votes = (
        pairs.join(known, "pair", "left")
        .filter("notice is not null or pair is null")
        .groupBy(*row, "notice", "label", "exact", "name", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(
            F.expr("bit_or(shiftleft(1L, place))").alias("found"),
            F.count("*").alias("copies"),
            F.max(F.coalesce(F.col("at") + 1, F.lit(0))).alias("n_words"),
        )
    )
    along = Window.partitionBy(*row, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True)) | F.col("exact")
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*row, "notice", "label", "exact", "name", "pairs", "span")
        .agg(
            F.expr("bit_or(found)").alias("found"),
            F.min("diagonal").alias("start"),
            F.max("copies").alias("copies"),
            F.max("n_words").alias("n_words"),
        )
        .withColumn("share", F.bit_count("found") / F.col("pairs"))
    )
    itself = F.col("notice").isNull()
    base = F.col("exact") & (F.col("share") == 1)
    named = (F.col("found").bitwiseAND(F.col("name")) == F.col("name")) & (
        F.bit_count("found") >= F.col("pairs") - CHANGED_PAIRS
    )
    notice = base | (~F.col("exact") & F.when(F.col("name") == 0, F.col("share") >= COVERAGE).otherwise(named))
    found = spans.groupBy(*row).agg(
        F.max(F.when(itself, F.col("copies"))).alias("copies"),
        F.max(F.when(itself, F.col("n_words"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set(F.when(notice, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop(
        "copy", "copies", "text_key"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]))
