"""Benchmark passages in training documents, by a prefix-filtered set join.

A benchmark item is a set of windows of ``WINDOW`` consecutive words (a shorter
item is one window). A document contains a window only if it contains every
shingle of it, so one necessary shingle is enough to find it: the rarest in the
corpus, which the fewest documents share. Documents are joined with windows on
that shingle; the length and the position within the window bound where an
occurrence could lie, and the words there are then compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .text import hash_words, shingles, text_key, text_slices, word_codes

WINDOW = 13
SHINGLE = 3

_OTHER = bytes(b for b in range(128) if not chr(b).isalnum())
_CODES = word_codes(_OTHER)
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _OTHER, bytes(range(97, 123)) + b" " * len(_OTHER))
_PROBES = (0, 21, 36)


def _windows(batches):
    """The distinct windows of every benchmark item, with their shingle hashes."""
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            hashes, rows, _, _ = hash_words(data, offsets, _CODES)
            spans = np.searchsorted(rows, np.arange(len(offsets)))
            items, windows, lengths, parts = [], [], [], []
            for i, (start, stop) in enumerate(zip(spans[:-1], spans[1:])):
                words = data[offsets[i] : offsets[i + 1]].tobytes().translate(_PLAIN).split()
                length = min(WINDOW, len(words))
                if not length:
                    continue
                size = min(SHINGLE, length)
                tokens = shingles(hashes[start:stop], rows[start:stop], size)[0].view(np.int64)
                for at in range(len(words) - length + 1):
                    items.append(batch["item_id"][first + i].as_py())
                    windows.append(b" ".join(words[at : at + length]).decode())
                    lengths.append(length)
                    parts.append(tokens[at : at + length - size + 1])
            yield pa.RecordBatch.from_pydict(
                {
                    "item_id": pa.array(items, pa.string()),
                    "window": pa.array(windows, pa.string()),
                    "length": pa.array(lengths, pa.int32()),
                    "shingles": pa.array(parts, pa.list_(pa.int64())),
                }
            )


def _shingle_filter(tokens: DataFrame) -> np.ndarray:
    """A Bloom filter of a column of shingle hashes.

    It has 64 bits or more for each shingle up to two million shingles and
    never more than 16 MB; a fuller filter only lets more candidates through.
    """
    bits = min(max(math.ceil(math.log2(64 * tokens.count() + 1)), 16), 27)
    slots = F.array(*[F.shiftrightunsigned("shingle", p).bitwiseAND(F.lit((1 << bits) - 1)) for p in _PROBES])
    rows = (
        tokens.select(F.explode(slots).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .collect()
    )
    out = np.zeros(1 << (bits - 6), np.int64)
    for r in rows:
        out[r["word"]] = r["bits"]
    return out.view(np.uint64)


def _passing(tokens: np.ndarray, usable: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Positions of usable shingles that the filter lets through."""
    at = None
    mask = np.uint64(64 * len(bloom) - 1)
    for probe in _PROBES:
        slot = (tokens if at is None else tokens[at]) >> np.uint64(probe) & mask
        hit = (bloom[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
        at = np.flatnonzero(hit & usable) if at is None else at[hit]
    return at


def shingle_frequencies(documents: DataFrame, bloom: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle that passes the filter occurs in all documents."""

    def count(batches):
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                hashes, rows, _, _ = hash_words(data, offsets, _CODES)
                for size in sizes:
                    tokens, usable = shingles(hashes, rows, size)
                    found, counts = np.unique(tokens[_passing(tokens, usable, bloom)], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"shingle": pa.array(found.view(np.int64)), "n": pa.array(counts.astype(np.int64))}
                    )

    counted = documents.select("text").mapInArrow(count, "shingle long, n long")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n"))


def _candidates(documents: DataFrame, bloom: np.ndarray, sizes: list[int]) -> DataFrame:
    """Each document with its word count and the places where a necessary shingle may stand."""

    def scan(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                hashes, rows, starts, stops = hash_words(data, offsets, _CODES)
                spans = np.searchsorted(rows, np.arange(len(offsets)))
                places: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
                for size in sizes:
                    tokens, usable = shingles(hashes, rows, size)
                    for at in _passing(tokens, usable, bloom):
                        row = rows[at]
                        low = max(at - WINDOW + 1, spans[row])
                        high = min(at + WINDOW, spans[row + 1])
                        near = data[starts[low] : stops[high - 1]].tobytes().translate(_PLAIN).split()
                        places[row].append(
                            {
                                "shingle": int(tokens[at].view(np.int64)),
                                "position": int(at - spans[row]),
                                "before": int(at - low),
                                "near": [w.decode() for w in near],
                            }
                        )
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(places)),
                        "text_key": batch["text_key"].slice(first, len(places)),
                        "n_words": pa.array(np.diff(spans).astype(np.int64)),
                        "places": pa.array(places, places_type),
                    }
                )

    places_type = pa.list_(
        pa.struct(
            [("shingle", pa.int64()), ("position", pa.int32()), ("before", pa.int32()), ("near", pa.list_(pa.string()))]
        )
    )
    return documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        scan,
        "doc_id long, text_key long, n_words long, "
        "places array<struct<shingle:long,position:int,before:int,near:array<string>>>",
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark windows in every whole document.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``items`` (sorted ids of the items found) and
    ``contaminated`` (at least a twentieth of the words is hit). A null text
    has no words and a null item id is not listed. Every input row returns a row; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    windows = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInArrow(_windows, "item_id string, window string, length int, shingles array<long>")
        .distinct()
        .checkpoint()
    )
    distinct = windows.dropDuplicates(["window"]).select("window", "length", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = sorted({min(SHINGLE, r["length"]) for r in windows.select("length").distinct().collect()})
    counts = shingle_frequencies(documents, _shingle_filter(distinct.select("shingle").distinct()), sizes)
    rarest = (
        distinct.join(counts, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("key"))
        .select("window", "length", "key.shingle", "key.offset")
        .checkpoint()
    )
    bloom = _shingle_filter(rarest.select("shingle").distinct())
    scanned = _candidates(documents, bloom, sizes).checkpoint()
    places = scanned.select("doc_id", "text_key", F.explode("places").alias("place")).select("doc_id", "text_key", "place.*")
    fits = (F.col("before") >= F.col("offset")) & (F.col("before") - F.col("offset") + F.col("length") <= F.size("near"))
    words = F.when(fits, F.array_join(F.slice("near", F.col("before") - F.col("offset") + 1, F.col("length")), " "))
    start = F.col("position") - F.col("offset")
    hits = (
        places.join(rarest, "shingle")
        .filter(words == F.col("window"))
        .select("doc_id", "text_key", "window", start.alias("start"), (start + F.col("length")).alias("stop"))
        .distinct()
    )
    row = ["doc_id", "text_key"]
    before = Window.partitionBy(*row).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0)))
    hit_words = (
        hits.withColumn("fresh", F.greatest(covered, F.lit(0))).groupBy(*row).agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        hits.select(*row, "window")
        .distinct()
        .join(windows.select("window", "item_id").distinct(), "window")
        .groupBy(*row)
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    out = scanned.select(*row, "n_words")
    for side in (hit_words, items):
        side = side.withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
        same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
        out = out.join(side, same, "left").drop("_doc", "_key")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return out.select(
        *row,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = find_contamination(
        read_table(spark, folder, "documents", ["doc_id", "text"]),
        read_table(spark, folder, "benchmark", ["item_id", "text"]),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
