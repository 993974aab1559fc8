"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked when the sets of their 2-word shingles have a Jaccard
similarity of at least 0.8. Candidates come from trees: at each level a
document follows the branch named by its minwise shingle under that level's
hash, so alike documents tend to stay together. Branching stops where a node
is small; its documents are then compared exhaustively by short sketches.
Several independent trees reach the target recall: a pair at the threshold
stays together for three levels with probability 0.51, so sixteen trees miss
it with probability 0.00001. Documents in larger nodes branch on for up to six
levels, which a pair survives with probability 0.26 only; they go through
twenty-two further trees, and all thirty-eight miss a pair no more often.

Documents with the same shingle set are one node of the graph from the start.
Candidate groups are compared once more on their full sets, so only real links
count; groups too large for one task are compared in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .graph import connected_components
from .text import hash_words, mix, shingles, text_key, text_slices, word_codes

SHINGLE_WORDS = 2
THRESHOLD_PERCENT = 80
TREES = 16
FURTHER_TREES = 22
FIRST_LEVELS = 3
LEVELS = 4
SMALL_NODE = 256
TURN_BITS = 16
SKETCH_BYTES = 64
# A pair at the threshold agrees in 51 of 64 sketch bytes, give or take 3.
SKETCH_AGREEMENT = 34
BLOCK_SHINGLES = 2_000_000

_WORDS = word_codes(b" \t\n\v\f\r")
_ALL_TREES = TREES + FURTHER_TREES
_FUNCTIONS = np.random.default_rng(5).integers(
    1, 2**63, _ALL_TREES * (FIRST_LEVELS + LEVELS - 1), dtype=np.uint64
) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice.

    A text of fewer words than a shingle has its whole word sequence as one.
    """
    words, rows, _, _ = hash_words(data, offsets, _WORDS)
    pairs, whole = shingles(words, rows, SHINGLE_WORDS)
    first = np.searchsorted(rows, np.arange(len(offsets)))
    out = []
    for start, stop in zip(first[:-1], first[1:]):
        if stop - start >= SHINGLE_WORDS:
            out.append(np.unique(pairs[start : stop - SHINGLE_WORDS + 1]))
        else:
            out.append(mix(words[start:stop]))
    return out


def _lists(values: np.ndarray) -> pa.ListArray:
    """A list per row of a matrix."""
    heads = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(heads), pa.array(values.reshape(-1)))


def _signatures(batches):
    """Set digest, size, sketch and way through the trees of every document.

    A key names the tree node that a document reaches after the first levels;
    the turns hold the branches it takes at the later ones.
    """
    for batch in batches:
        for first, data, offsets in text_slices(batch["text"]):
            sets = shingle_sets(data, offsets)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            nodes = np.zeros((len(sets), 2), np.uint64)
            ids = batch["doc_id"].slice(first, len(sets))
            # Texts without words are linked with nothing: the id, or its lack, makes them distinct.
            nodes[:, 0] = 2 * np.array(ids.is_null(), np.uint64)
            nodes[:, 1] = np.array(ids.fill_null(-1), np.int64).view(np.uint64)
            keys = np.zeros((len(sets), _ALL_TREES), np.int64)
            turns = np.zeros((len(sets), _ALL_TREES), np.uint64)
            sketches = np.zeros((len(sets), SKETCH_BYTES), np.uint8)
            if len(filled):
                values = np.concatenate([sets[i] for i in filled])
                heads = np.cumsum(sizes[filled]) - sizes[filled]
                tokens = np.stack([np.minimum.reduceat(values * f, heads) for f in _FUNCTIONS], 1)
                nodes[filled, 0] = np.add.reduceat(mix(values), heads) | np.uint64(1)
                nodes[filled, 1] = np.add.reduceat(mix(values * _FUNCTIONS[0]), heads)
                tokens = mix(tokens)
                sketches[filled] = (tokens[:, :SKETCH_BYTES] & np.uint64(255)).astype(np.uint8)
                branch = tokens.reshape(len(filled), _ALL_TREES, -1)
                path = np.broadcast_to(np.arange(1, _ALL_TREES + 1, dtype=np.uint64), branch.shape[:2])
                for level in range(FIRST_LEVELS):
                    path = mix(path * np.uint64(0x9E3779B97F4A7C15) + branch[:, :, level])
                keys[filled] = path.view(np.int64)
                for level in range(LEVELS - 1):
                    turn = branch[:, :, FIRST_LEVELS + level] >> np.uint64(64 - TURN_BITS)
                    turns[filled] |= turn << np.uint64(TURN_BITS * level)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": ids,
                    "text_key": batch["text_key"].slice(first, len(sets)),
                    "n_shingles": pa.array(sizes.astype(np.int64)),
                    "node": pa.array([n.tobytes() for n in nodes], pa.binary()),
                    "keys": _lists(keys[:, :TREES]),
                    "turns": _lists(turns[:, :TREES].view(np.int64)),
                    "further_keys": _lists(keys[:, TREES:]),
                    "further_turns": _lists(turns[:, TREES:].view(np.int64)),
                    "sketch": pa.array([s.tobytes() for s in sketches], pa.binary()),
                }
            )


def stars(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from the first member of each component to its others, given a link matrix."""
    out = []
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        group = np.zeros(len(linked), bool)
        front = np.array([root])
        while len(front):
            group[front] = True
            front = np.flatnonzero(linked[front].any(0) & ~group)
        left &= ~group
        out += [(root, int(i)) for i in np.flatnonzero(group) if i != root]
    return out


def _edges(pairs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())}
    )


def _compare_small_nodes(batches):
    """Exhaustive sketch comparison within each small tree node."""
    for batch in batches:
        pairs = []
        for members in batch["members"]:
            rows = np.frombuffer(b"".join(members.as_py()), np.uint8).reshape(-1, 16 + SKETCH_BYTES)
            sketches = rows[:, 16:]
            if len(rows) == 2:
                if (sketches[0] == sketches[1]).sum() >= SKETCH_AGREEMENT:
                    pairs.append((rows[0, :16].tobytes(), rows[1, :16].tobytes()))
                continue
            agree = np.stack([(sketches == s).sum(1) for s in sketches]) >= SKETCH_AGREEMENT
            pairs += [(rows[a, :16].tobytes(), rows[b, :16].tobytes()) for a, b in stars(agree)]
        yield _edges(pairs)


def _places(nodes: DataFrame, keys: str, turns: str) -> DataFrame:
    """A narrow row for each tree that a document goes through."""
    return nodes.select("short", F.inline(F.arrays_zip(keys, turns)).alias("at", "turns"))


def _branch(active: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links within the small tree nodes, and the places in the large ones.

    Sketches are fetched only for documents that share a tree node.
    """
    company = active.groupBy("at").agg(F.count("*").alias("members")).filter("members > 1")
    here = active.join(company, "at").checkpoint()
    small = (
        here.filter(F.col("members") <= SMALL_NODE)
        .join(nodes.select("short", "node", "sketch"), "short")
        .groupBy("at")
        .agg(F.collect_list(F.concat("node", "sketch")).alias("members"))
        .select("members")
        .mapInArrow(_compare_small_nodes, "a binary, b binary")
    )
    return small, here.filter(F.col("members") > SMALL_NODE).drop("members")


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all documents which may be near duplicates.

    A pair that meets in a large node has both its documents there, so both
    go through the further trees. A node still large after the last level
    holds documents that agreed in every minwise shingle so far; they are
    linked without comparison.
    """
    # Two documents of one short name would both be fetched, and compared like any others.
    nodes = nodes.withColumn("short", F.xxhash64("node"))
    links, large = _branch(_places(nodes, "keys", "turns"), nodes)
    if large.isEmpty():
        return links
    deep = nodes.join(large.select("short").distinct(), "short", "left_semi")
    small, more = _branch(_places(deep, "further_keys", "further_turns"), nodes)
    links, large = links.union(small), large.unionByName(more)
    for level in range(LEVELS - 1):
        turn = F.shiftright("turns", TURN_BITS * level).bitwiseAND(F.lit((1 << TURN_BITS) - 1))
        small, large = _branch(large.withColumn("at", F.xxhash64("at", turn)), nodes)
        links = links.union(small)
        if large.isEmpty():
            return links
    large = large.join(nodes.select("short", "node"), "short")
    least = large.groupBy("at").agg(F.min("node").alias("b"))
    return links.union(large.join(least, "at").select(F.col("node").alias("a"), "b"))


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect exactly the sets joined by chains of similarity at the threshold.

    A breadth-first walk compares each set it reaches with all sets not yet
    reached, so a tight group costs one comparison per set.
    """
    sizes = np.array([len(s) for s in sets])
    _, ranks = np.unique(np.concatenate(sets), return_inverse=True)
    owned = np.split(ranks, np.cumsum(sizes)[:-1])
    left = np.arange(len(sets))
    mark = np.zeros(int(ranks.max()) + 1, bool)
    found = []
    queue: list[int] = []
    tokens, heads = ranks, np.cumsum(sizes) - sizes
    while len(left) > 0:
        if not queue:
            queue, keep = [int(left[0])], np.arange(len(left)) != 0
        else:
            at = queue.pop()
            mark[owned[at]] = True
            shared = np.add.reduceat(mark[tokens].astype(np.int64), heads)
            mark[owned[at]] = False
            near = 100 * shared >= THRESHOLD_PERCENT * (sizes[at] + sizes[left] - shared)
            found += [(at, int(i)) for i in left[near]]
            queue += [int(i) for i in left[near]]
            keep = ~near
        if not keep.all():
            left = left[keep]
            if len(left):
                tokens = np.concatenate([owned[i] for i in left])
                heads = np.cumsum(sizes[left]) - sizes[left]
    return found


def _compare_groups(batches):
    """Exact comparison of the full shingle sets within each candidate group."""
    for batch in batches:
        pairs = []
        for members in batch["members"]:
            members = members.values
            ids = members.field("node").to_pylist()
            sets = [s for _, data, offsets in text_slices(members.field("text")) for s in shingle_sets(data, offsets)]
            pairs += [(ids[a], ids[b]) for a, b in linked_sets(sets)]
        yield _edges(pairs)


def confirmed_links(documents: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Links that hold on the full shingle sets, among the members of each group.

    A group of more than ``BLOCK_SHINGLES`` shingles is dealt into blocks and
    every pair of blocks is compared in a task of its own.
    """
    members = groups.join(nodes.select("node", "doc_id", "text_key", "n_shingles"), "node")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "root").select(
        "root", "node", "blocks", F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")
    )
    texts = documents.select("doc_id", text_key().alias("text_key"), "text")
    full = (
        texts.join(members, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
        .groupBy("root", "node", "blocks")
        .agg(F.first("text").alias("text"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        full.withColumn("block", block)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .groupBy("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(F.collect_list(F.struct("node", "text")).alias("members"))
        .select("members")
        .mapInArrow(_compare_groups, "a binary, b binary")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least id
    reachable over links, its own included), ``kept`` (the document has that
    id), ``text_key`` and ``group_key``, which is shared by exactly the rows of one
    group, also where ids are null or name several texts. Null, empty and blank texts have no shingles and are
    linked with nothing. Every input row returns a row; rows with equal id and
    text are equal in the result. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = (
        documents.select("doc_id", text_key().alias("text_key"), "text")
        .mapInArrow(
            _signatures,
            "doc_id long, text_key long, n_shingles long, node binary, keys array<long>, turns array<long>, "
            "further_keys array<long>, further_turns array<long>, sketch binary",
        )
        .checkpoint()
    )
    nodes = signed.filter("n_shingles > 0").dropDuplicates(["node"])
    groups = connected_components(candidate_links(nodes))
    joined = connected_components(confirmed_links(documents, nodes, groups))
    placed = (
        signed.select("doc_id", "text_key", "n_shingles", "node")
        .join(joined, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "root").select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
        "text_key",
        F.col("root").alias("group_key"),
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    grouped = near_duplicates(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")
