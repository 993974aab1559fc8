"""Dealing documents into shards of equal load by vector bin packing.

A shard costs storage by its bytes, training by its tokens and bookkeeping by
its rows, so all three are balanced at once. Equal texts form a group, which
stays together. Groups are gathered by hash into a bounded number of parcels, and
the parcels are placed one by one, the largest first, each in the shard where
the dot product of its load and the shard's remaining room is highest.

Only a group that would take a good part of a shard by itself is split, into
pieces that go into different parcels. That keeps the shards equal when a third
of all rows are copies of one text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .numbering import numbered_within
from .text import text_key

SHARDS = 16
PARCELS = 65_536
# A group is split when it is over a quarter of a shard, into pieces of about a 64th.
WHOLE_GROUP, PIECE = 1 / 4, 1 / 64
LOADS = ("size", "tokens", "rows")


def document_loads(documents: DataFrame) -> DataFrame:
    """Each row's bytes (with one for the end of the text), tokens and place in the table.

    Tokens are counted as words between white space. A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id",
        text_key().alias("text_key"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )


def place_parcels(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each parcel, given a row of loads for each."""
    share = np.maximum(loads.sum(axis=0) / shards, 1)
    needs = loads / share
    room = np.ones((shards, loads.shape[1]))
    placed = np.zeros(len(loads), np.int64)
    for parcel in np.argsort(-needs.max(axis=1), kind="stable"):
        shard = int(np.argmax(room @ needs[parcel]))
        room[shard] -= needs[parcel]
        placed[parcel] = shard
    return placed


def _split_groups(rows: DataFrame, shards: int) -> DataFrame:
    """``(text_key, pieces)`` of the groups that are too large for one shard.

    There are at most ``shards / WHOLE_GROUP`` such groups for each kind of load.
    """
    groups = rows.groupBy("text_key").agg(*[F.sum(c).alias(c) for c in LOADS])
    total = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in LOADS]).first()
    part = F.greatest(*[F.col(c) * shards / max(total[c], 1) for c in LOADS])
    large = groups.select("text_key", part.alias("part")).filter(F.col("part") > WHOLE_GROUP)
    return large.select("text_key", F.ceil(F.col("part") / PIECE).alias("pieces"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every row of ``documents`` into one of ``shards`` shards.

    Returns ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``, the row's
    gapless place in its shard. Every input row is placed, repeated ones and ones
    without an id or a text too; other columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    rows = document_loads(documents).checkpoint()
    split = F.broadcast(_split_groups(rows, shards))
    piece = F.pmod("row", F.coalesce("pieces", F.lit(1)))
    rows = rows.join(split, "text_key", "left").withColumn(
        "parcel", F.pmod(F.xxhash64("text_key", piece), F.lit(PARCELS)).cast("int")
    )
    parcels = rows.groupBy("parcel").agg(*[F.sum(c).alias(c) for c in LOADS]).toPandas().sort_values("parcel")
    parcels["shard"] = place_parcels(parcels[list(LOADS)].to_numpy(np.float64), shards)
    placed = spark.createDataFrame(parcels[["parcel", "shard"]].values.tolist(), "parcel int, shard int")
    dealt = rows.join(F.broadcast(placed), "parcel")
    return numbered_within(dealt, "shard", ["row"], "slot").select(
        "doc_id", "size", "tokens", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; the shards are equal in bytes (``law``)."""
    found = shard_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )
