"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into whole sequences and a rest. The
plan is made on the histogram of piece lengths alone: combinations of lengths
that fill a sequence exactly, the gap looked up among single lengths and sums of
two and three, are used as often as their pieces last. What remains is placed best-fit,
longest first. Pieces are then numbered within their length on the cluster and
take the places that the plan has for that length.
"""

from __future__ import annotations

import os
import re
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .numbering import numbered_within

SEQUENCE_TOKENS = 2048
END_OF_TEXT = (0).to_bytes(4, "little")
# Words whose ids a worker remembers, at about 200 bytes each.
CACHED_WORDS = 250_000
# Letters of Latin-1 beyond ASCII: their only normalisation is to lower case.
_ACCENTED = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
# Marks, letters, marks. Apostrophes are left out, since they start contractions.
_MARKS = r"([!-&(-/:-@\[-`{-~]*)"
_PLAIN_WORD = re.compile(f"{_MARKS}([a-z{_ACCENTED}]*){_MARKS}")


class WordTokenizer:
    """Token ids of texts, remembering the ids of words already seen.

    The tokenizer splits at white space, then between letters and marks, before
    anything else. So the ids of a text are those of its words in a row, and a
    word of plain letters between marks is made of three parts whose ids follow
    from the tokenizer's model alone. Any other word goes through the whole
    tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {ord(c): spelled.pre_tokenize_str(c.lower())[0][0] for c in _ACCENTED}
        self.known: dict[bytes, bytes] = {}

    def _part(self, part: str) -> bytes:
        seen = self.known.get(part.encode())
        if seen is None:
            spelled = part if part.isascii() else part.translate(self.spelling)
            seen = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        return seen

    def _encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        found, others = {}, []
        parts = {"": b""}
        for word in words:
            plain = None if b"<|" in word else _PLAIN_WORD.fullmatch(word.decode())
            if plain is None:
                others.append(word)
                continue
            before, letters, after = plain.groups()
            for part in (before, letters, after):
                if part not in parts:
                    parts[part] = self._part(part)
            found[word] = parts[before] + parts[letters] + parts[after]
        whole = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
        found.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, whole))
        return found

    def batch_ids(self, texts: list[str]) -> list[bytes]:
        """The little-endian 32-bit ids of each text."""
        split = []
        for text in texts:
            raw = text.encode()
            # The tokenizer lower-cases too, but after it has found special tokens
            # and joined letters with accents that follow them (U+0300 to U+033F).
            split.append((raw if b"<|" in raw or b"\xcc" in raw else raw.lower()).split())
        known = self.known
        fresh = self._encode(set().union(*split).difference(known))
        if len(known) + len(fresh) <= CACHED_WORDS:
            known.update(fresh)
            return [b"".join(map(known.__getitem__, words)) for words in split]
        # Common words come early, so the first ones stay and later ones serve their batch.
        known.update(islice(fresh.items(), CACHED_WORDS - len(known)))
        return [b"".join([known[w] if w in known else fresh[w] for w in words]) for words in split]


_LOADED: dict[str, WordTokenizer] = {}


def _loaded(path: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def tokenised_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every tokenised document, with an end-of-text id, into pieces that fit a sequence."""

    def cut(batches):
        tokenizer = _loaded(tokenizer_file)
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            for first in range(0, len(ids), 64):
                rows = []
                part = [t or "" for t in texts.slice(first, 64).to_pylist()]
                for doc_id, tokens in zip(ids[first : first + 64], tokenizer.batch_ids(part)):
                    tokens += END_OF_TEXT
                    for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                        own = tokens[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


class PackingPlan:
    """Places for pieces, by length.

    A place row ``(length, first, count, sequence, offset)`` puts the pieces
    numbered ``first`` to ``first + count - 1`` of that length at ``offset`` in
    ``count`` consecutive sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int = SEQUENCE_TOKENS):
        self.capacity = capacity
        self.left = [counts.get(length, 0) for length in range(capacity + 1)]
        self.used = [0] * (capacity + 1)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int]] = []
        self._fill_exactly()
        self._fit_rest()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.places.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _use(self, lengths: list[int]) -> None:
        """Fill as many sequences with this combination as there are pieces for."""
        count = min(self.left[n] // lengths.count(n) for n in lengths)
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def _has(self, *lengths: int) -> bool:
        return all(self.left[n] >= lengths.count(n) for n in lengths)

    def _pair(self, gap: int, *taken: int) -> tuple[int, int] | None:
        """Two available lengths that add up to ``gap`` beside those taken."""
        a = self.pair_index[gap]
        while a and not (self.left[a] and self.left[gap - a]):
            a -= 1
        self.pair_index[gap] = a
        while a and not self._has(a, gap - a, *taken):
            a -= 1
        return (gap - a, a) if a else None

    def _triple(self, gap: int, *taken: int) -> tuple[int, int, int] | None:
        """Three available lengths that add up to ``gap`` beside those taken."""
        a = self.triple_index[gap]
        while a and not (self.left[a] and self._pair(gap - a)):
            a -= 1
        self.triple_index[gap] = a
        while a:
            if self._has(a, *taken) and (pair := self._pair(gap - a, a, *taken)):
                return (a, *pair)
            a -= 1
        return None

    def _complement(self, length: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap beside ``length``."""
        gap = self.capacity - length
        if gap == 0:
            return ()
        if self._has(gap, length):
            return (gap,)
        return self._pair(gap, length) or self._triple(gap, length)

    def _fill_exactly(self) -> None:
        """Use combinations that fill a sequence, found by the sum they have to reach.

        For every sum the indexes name the greatest part of a pair's lesser
        length, and of a triple's first, that may still be available. Lengths
        only run out, so an entry only ever moves down.
        """
        self.pair_index = [total // 2 for total in range(self.capacity + 1)]
        self.triple_index = [max(total - 2, 0) for total in range(self.capacity + 1)]
        for length in range(self.capacity, 0, -1):
            while self.left[length] and (others := self._complement(length)) is not None:
                self._use([length, *others])

    def _fit_rest(self) -> None:
        """Best fit, longest first, for all pieces of one length at a time."""
        open_: dict[int, list[tuple[int, int]]] = {}
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                room = min((r for r in open_ if r >= length), default=None)
                if room is None:
                    each = self.capacity // length
                    count = -(-self.left[length] // each)
                    sequence, room = self.sequences, self.capacity
                    self.sequences += count
                else:
                    sequence, count = open_[room].pop()
                    if not open_[room]:
                        del open_[room]
                placed = min(count, self.left[length])
                self._place(length, placed, sequence, self.capacity - room)
                if placed < count:
                    open_.setdefault(room, []).append((sequence + placed, count - placed))
                if room > length:
                    open_.setdefault(room - length, []).append((sequence, placed))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text is its
    end-of-text id alone. Every input row is packed, repeated ones too; other
    columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    pieces = tokenised_pieces(documents, tokenizer_file, capacity).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = np.array(sorted(PackingPlan(counts, capacity).places), np.int64).reshape(-1, 5)
    keys = (places[:, 0] << 44) + places[:, 1]

    def place(batches):
        for batch in batches:
            length, number = (np.asarray(batch[c]) for c in ("length", "number"))
            at = np.searchsorted(keys, (length << 44) + number, "right") - 1
            batch = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[at, 3] + number - places[at, 1]), pa.array(places[at, 4])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return (
        numbered_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
        .select(*columns, "number")
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), default_tokenizer())
