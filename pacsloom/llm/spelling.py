"""Grouping of spelling variants over the whole vocabulary of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Words are not compared with each other: all edits of a word are
generated and looked up in Bloom filters of the vocabulary, one for each word
length, that every task holds. Only edits that a filter knows are sent to a
join with the vocabulary, which removes the filter's false positives.

The filters have a fixed greatest size. A larger vocabulary is looked up in
several passes, each with the filters of its own part of the words.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, work_path
from .text import mix

LEAST_LETTERS, LEAST_COUNT = 7, 2
# A word's form has to be so many times as frequent as the word.
FORM_RATIO = 10
# A filter has 16 bits for each of its words, dealt into 64-bit blocks.
BLOCK_WORDS = 4
PASS_WORDS = 8_000_000
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_CODES = np.random.default_rng(41).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 2**64))


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in the texts.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case, of at least ``LEAST_LETTERS`` letters and ``LEAST_COUNT`` occurrences.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")

    def count(batches):
        counts = Counter()

        def counted():
            entries = iter(counts.items())
            while part := list(islice(entries, 10_000)):
                yield pa.RecordBatch.from_pydict({"word": [w for w, _ in part], "n": [n for _, n in part]})
            counts.clear()

        for batch in batches:
            for text in batch["text"]:
                # Only A-Z change case in bytes.
                counts.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield from counted()
        yield from counted()

    parts = documents.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _by_length(words: pa.Array):
    """Yield the places and the letters, as a matrix, of the words of each length."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths).tolist():
        same = np.flatnonzero(lengths == length)
        step = max(1, (1 << 20) // length)
        for at in (same[n : n + step] for n in range(0, len(same), step)):
            letters = "".join([texts[i] for i in at]).encode("latin-1")
            yield at, np.frombuffer(letters, np.uint8).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.full(length, _STEP, np.uint64))


class VocabularyFilter:
    """Blocked Bloom filters of words, one for each word length, in one array."""

    def __init__(self, lengths: dict[int, int], passes: int, number: int):
        self.passes, self.number = np.uint64(passes), np.uint64(number)
        self.places = {}
        total = 0
        for length, words in sorted(lengths.items()):
            size = 64 + words // (passes * BLOCK_WORDS)
            self.places[length] = (total, np.uint64(size))
            total += size
        self.blocks = np.zeros(total, np.uint64)

    def own(self, hashes: np.ndarray) -> np.ndarray:
        """Which hashes belong to this pass."""
        return hashes % self.passes == self.number

    def bits(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and its five bits there."""
        first, size = self.places[length]
        low, six = mix(hashes), np.uint64(63)
        block = ((low >> np.uint64(32)) * size) >> np.uint64(32)
        bits = np.zeros(len(low), np.uint64)
        for shift in range(0, 30, 6):
            bits |= np.uint64(1) << ((low >> np.uint64(shift)) & six)
        return block.astype(np.int64) + first, bits

    def known(self, hashes: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Places in the matrix ``hashes`` that are wanted and may be words of this length."""
        if length not in self.places:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.nonzero(wanted & self.own(hashes)) if self.passes > 1 else np.nonzero(wanted)
        block, bits = self.bits(hashes[at], length)
        hit = self.blocks[block] & bits == bits
        return at[0][hit], at[1][hit]


def _filter_blocks(words: DataFrame, plan: VocabularyFilter) -> VocabularyFilter:
    """Fill the filters with the words of their pass."""

    def blocks(batches):
        for batch in batches:
            for _, letters in _by_length(batch["word"]):
                hashes = (_CODES[letters] * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = plan.bits(hashes[plan.own(hashes)], letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    found = words.select("word").mapInArrow(blocks, "block long, bits long")
    table = found.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    plan.blocks[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return plan


def _edits(words: DataFrame, filters: Broadcast) -> DataFrame:
    """``(word, n, edit)`` for every edit of a word that the filters know.

    Each pair of near words is found from one side: a longer word by what it
    becomes without one letter, and of two words of one length the one with the
    lesser letter. In a run of equal letters only the first is left out.
    """

    def look_up(batches):
        known = filters.value
        for batch in batches:
            texts, counts = batch["word"], batch["n"]
            found = []
            for at, letters in _by_length(texts):
                length = letters.shape[1]
                powers = _powers(length)
                terms = _CODES[letters] * powers
                upto = np.cumsum(terms, axis=1, dtype=np.uint64)
                whole = upto[:, -1:]
                shorter = upto - terms + (whole - upto) * _BACK
                first = np.ones(letters.shape, bool)
                first[:, 1:] = letters[:, 1:] != letters[:, :-1]
                found += [(at[w], i, "") for w, i in zip(*known.known(shorter, first, length - 1))]
                without = whole - terms
                for letter in _LETTERS:
                    changed = without + _CODES[letter] * powers
                    found += [(at[w], i, chr(letter)) for w, i in zip(*known.known(changed, letters < letter, length))]
            for n in range(0, len(found), 10_000):
                part = found[n : n + 10_000]
                rows = pa.array([w for w, _, _ in part], pa.int64())
                own = texts.take(rows)
                edits = [w[:i] + letter + w[i + 1 :] for w, (_, i, letter) in zip(own.to_pylist(), part)]
                yield pa.RecordBatch.from_arrays([own, counts.take(rows), pa.array(edits)], ["word", "n", "edit"])

    return words.mapInArrow(look_up, "word string, n long, edit string")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of near words of a vocabulary, both ways round."""
    spark = words.sparkSession
    lengths = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    passes = max(1, -(-sum(lengths.values()) // PASS_WORDS))
    path = work_path(spark, "near-words")
    for number in range(passes):
        filters = spark.sparkContext.broadcast(_filter_blocks(words, VocabularyFilter(lengths, passes, number)))
        _edits(words, filters).write.mode("append").parquet(path)
        filters.unpersist()
    edits = spark.read.schema("word string, n long, edit string").parquet(path)
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    there = pairs.select("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n"))
    back = pairs.select(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return there.union(back)


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: where the forms lead in the end.

    Every form is at least ``FORM_RATIO`` times as frequent as its word, so there
    are no circles and chains are short. Each step doubles the distance covered.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(onward, "root", "left")
        if longer.filter(F.col("next").isNotNull()).isEmpty():
            return links
        links = longer.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Group the words of all texts by spelling.

    Returns a row per word (see ``word_counts``): ``word``; ``form``, its most
    frequent near word (of equally frequent ones the first in code-point order),
    if that is ``FORM_RATIO`` times as frequent, else null; ``root``, the last word
    when forms are followed from the word, itself if it has none; ``n``
    occurrences; ``n_near`` near words; and ``form_n``, the form's occurrences.
    Only ``text`` is read; null texts have no words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = word_counts(documents).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.first("n").alias("n"), F.count("*").alias("n_near"), best)
    fits = -F.col("best.minus") >= FORM_RATIO * F.col("n")
    near = near.select(
        "word",
        "n_near",
        F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.minus")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(near.filter(F.col("form").isNotNull()))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
