"""Hard negatives for contrastive training of embeddings.

For every anchor vector the best rows of its own label are its positives. For
each positive, the hard negatives are the best rows of other labels whose score
lies within a given share of the positive's score.

Scores are inner products of whole numbers, so they are exact. Before a pair is
scored, its score is bounded from summaries: with the mean and the deviation of
every segment of both vectors, the products of the means plus or minus the
products of the deviations hold the inner product between them. Segments are
refined step by step, and only pairs that can still enter an anchor's list are
scored.

Anchors are searched in groups of bounded size against all rows. The rows stay
where they are; a group's anchors travel to them, and each task returns no more
than a short list for each anchor. The work is the number of anchors times the
number of rows, so anchors should be a thin sample of a very large table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, work_path

SCALE = 256
# Anchors that are searched, and so broadcast, at a time.
GROUP_ANCHORS = 32_768
# Anchors and rows that meet in one matrix.
ANCHOR_BLOCK, ROW_BLOCK = 1024, 4096
SEGMENT_LENGTHS = (16, 4, 2)
# Pairs are followed one by one when at most this share of a matrix is left.
SPARSE = 1 / 16

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, embedding)`` of the rows that take part, one for each id.

    Rows without an id, a label or a vector, or with a component that is null or
    not finite, are left out. Where an id is repeated, the row of the least label
    and vector stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    one = F.min(F.struct("label", "embedding")).alias("one")
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(one)
        .select("vec_id", F.col("one.label").cast("long").alias("label"), "one.embedding")
    )


def whole_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors times ``SCALE``, rounded down, as a matrix.

    Shorter vectors are filled up with zeros to ``width`` (default: the longest
    one). Components beyond it would only meet zeros and are left out.
    """
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    longest = int(lengths.max(initial=0))
    if len(lengths) and (lengths == longest).all():
        matrix = values.reshape(len(lengths), longest)
    else:
        matrix = np.zeros((len(lengths), longest))
        matrix[np.arange(longest) < lengths[:, None]] = values
    width = longest if width is None else width
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - longest))))


class Summaries:
    """Vectors with the means and deviations of their segments, coarse to fine."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norm = float(np.sqrt((vectors**2).sum(axis=1)).max(initial=0))
        self.levels = []
        width = vectors.shape[1]
        for length in SEGMENT_LENGTHS:
            parts = np.pad(vectors, ((0, 0), (0, -width % length))).reshape(len(vectors), -1, length)
            mean = parts.mean(axis=2)
            spread = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
            self.levels.append(((mean * length**0.5).astype(np.float32), spread.astype(np.float32)))


def scored_pairs(anchors: Summaries, rows: Summaries, allowed: np.ndarray, floor: np.ndarray, ceiling: np.ndarray):
    """The allowed pairs whose score lies between the anchor's floor and ceiling.

    Returns the anchors' places, the rows' places and the exact scores.
    """
    size = anchors.norm * rows.norm
    slack = 1e-5 * size + 1e-3
    low, high = (floor - slack).astype(np.float32), (ceiling + slack).astype(np.float32)
    i = j = None
    for (a_mean, a_spread), (r_mean, r_spread) in zip(anchors.levels, rows.levels):
        if i is None:
            middle, reach = a_mean @ r_mean.T, a_spread @ r_spread.T
            allowed = allowed & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
            if np.count_nonzero(allowed) <= SPARSE * allowed.size:
                i, j = np.nonzero(allowed)
        else:
            middle = np.einsum("ij,ij->i", a_mean[i], r_mean[j])
            reach = np.einsum("ij,ij->i", a_spread[i], r_spread[j])
            kept = (middle + reach >= low[i]) & (middle - reach <= high[i])
            i, j = i[kept], j[kept]
    # Sums of whole numbers below 2^24 and 2^53 are exact in 32 and 64 bit floats.
    kind = np.float32 if size < 2**24 else np.float64 if size < 2**53 else np.int64
    a, r = anchors.vectors.astype(kind), rows.vectors.astype(kind)
    if i is None:
        scores = a @ r.T
        i, j = np.nonzero(allowed & (scores >= floor[:, None]) & (scores <= ceiling[:, None]))
        return i, j, scores[i, j].astype(np.int64)
    scores = np.einsum("ij,ij->i", a[i], r[j]).astype(np.int64)
    kept = (scores >= floor[i]) & (scores <= ceiling[i])
    return i[kept], j[kept], scores[kept]


class Searches:
    """Searches for the best rows, several for each anchor.

    Search ``s`` of anchor ``i`` accepts scores from ``least[i, s]`` to
    ``most[i, s]``; where ``least`` is above ``most`` there is no such search.
    """

    def __init__(self, ids, labels, vectors, keys, least, most, same_label: bool, wanted: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.keys, self.least, self.most = keys, least, most
        self.same_label, self.wanted = same_label, wanted

    def start_from(self, sample: pa.Table) -> None:
        """Raise the least scores to what the best of a sample of the rows reach.

        This loses nothing, and a task then only returns rows that beat the sample,
        however many tasks there are.
        """
        floor = self.least.copy()
        self._best(sample.to_batches(), floor)
        self.least = floor

    def best_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows that a task has for each search."""
        best = self._best(batches, self.least.copy())
        anchor, s = np.divmod(best[0], self.least.shape[1])
        columns = [self.ids[anchor], *(k[anchor, s] for k in self.keys), best[2], -best[1]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], FOUND)

    def _best(self, batches: Iterable[pa.RecordBatch], floor: np.ndarray) -> np.ndarray:
        """Search, negative score and id of the best rows; raises the floors of full lists."""
        best = np.zeros((3, 0), np.int64)
        blocks = [slice(n, n + ANCHOR_BLOCK) for n in range(0, len(self.ids), ANCHOR_BLOCK)]
        anchors = [Summaries(self.vectors[b]) for b in blocks]
        size = 256
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                # The first blocks are small, so that the floors rise before most rows come.
                part = batch.slice(first, size)
                first, size = first + size, min(2 * size, ROW_BLOCK)
                ids, labels = (part[c].to_numpy() for c in ("vec_id", "label"))
                rows = Summaries(whole_vectors(part["embedding"], self.vectors.shape[1]))
                found = [best]
                for block, own in zip(blocks, anchors):
                    allowed = (self.labels[block, None] == labels) == self.same_label
                    allowed &= self.ids[block, None] != ids
                    least, most = floor[block], self.most[block]
                    ceiling = np.where(least <= most, most, np.iinfo(np.int64).min).max(axis=1)
                    i, j, scores = scored_pairs(own, rows, allowed, least.min(axis=1), ceiling)
                    for s in range(least.shape[1]):
                        fits = (scores >= least[i, s]) & (scores <= most[i, s])
                        search = (i[fits] + block.start) * least.shape[1] + s
                        found.append(np.stack([search, -scores[fits], ids[j[fits]]]))
                best = self._shortened(np.concatenate(found, axis=1), floor)
        return best

    def _shortened(self, found: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Only the best of each search; a full list raises the search's floor."""
        found = found[:, np.lexsort(found[::-1])]
        starts = np.flatnonzero(np.diff(found[0], prepend=-1))
        place = np.arange(found.shape[1]) - np.repeat(starts, np.diff(starts, append=found.shape[1]))
        last = found[:, place == self.wanted - 1]
        floor.reshape(-1)[last[0]] = -last[1]
        return found[:, place < self.wanted]


FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _search(rows: DataFrame, searches: Searches) -> DataFrame:
    """The best rows of every search, with their ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)
    found = rows.mapInArrow(lambda batches: shared.value.best_rows(batches), ", ".join(f"{c} long" for c in FOUND))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= searches.wanted)


def _with_positives(anchors: Searches, found: pa.Table, negatives: int, least: int, most: int) -> Searches:
    """A search for negatives for every positive found."""
    anchor, positive, score, rank = (found[c].to_numpy() for c in ("anchor_id", "vec_id", "score", "rank"))
    order = np.argsort(anchors.ids)
    at = (order[np.searchsorted(anchors.ids, anchor, sorter=order)], rank - 1)
    shape = (len(anchors.ids), anchors.wanted)
    keys = np.zeros((2, *shape), np.int64)
    keys[0][at], keys[1][at] = positive, score
    lower, upper = np.full(shape, np.iinfo(np.int64).max), np.full(shape, np.iinfo(np.int64).min)
    lower[at], upper[at] = -(-least * score // 100), most * score // 100
    return Searches(anchors.ids, anchors.labels, anchors.vectors, keys, lower, upper, False, negatives)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Hard negatives for every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored, and ``usable_vectors`` says which rows take part. ``is_anchor`` is a
    condition on ``vec_id`` and ``label``. An anchor's positives are the
    ``positives`` best other rows of its label; a positive's negatives are the
    ``negatives`` best rows of other labels that score ``least`` to ``most``
    percent of what it scores. Equal scores are ordered by ``vec_id``. A positive
    without such rows gives none. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = usable_vectors(vectors).repartition(tasks, "vec_id").checkpoint()
    anchors = rows.filter(is_anchor)
    groups = -(-anchors.count() // GROUP_ANCHORS)
    if not groups:
        return spark.createDataFrame([], RESULT)
    path = work_path(spark, "hard-negatives")
    for group in range(groups):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        ids, labels = (own[c].to_numpy() for c in ("vec_id", "label"))
        embeddings = own["embedding"].combine_chunks()
        none = np.zeros((2, len(ids), 1), np.int64)
        lower, upper = np.full((len(ids), 1), -(2**62)), np.full((len(ids), 1), 2**62)
        search = Searches(ids, labels, whole_vectors(embeddings), none, lower, upper, True, positives)
        sample = own.slice(0, ROW_BLOCK)
        search.start_from(sample)
        search = _with_positives(search, _search(rows, search).toArrow(), negatives, least, most)
        search.start_from(sample)
        _search(rows, search).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
