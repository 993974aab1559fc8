"""Vectorised reading of text columns inside tasks, and keys for documents.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The helpers
here read that buffer with numpy, in slices of bounded size, so no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21

_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_key(column: str = "text") -> Column:
    """A 64-bit hash of a text; with the document id it names a document row."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")), F.col(column).isNull())


def fold(column: Column, remainder: int, folds: int) -> Column:
    """True for rows whose id falls in the given fold of a crc32 split."""
    crc = F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary"))
    return crc % folds == remainder


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of bounded size.

    Nulls read as empty texts. A text longer than ``max_bytes`` is a slice of
    its own, never cut.
    """
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_codes(separators: bytes) -> np.ndarray:
    """A code per byte for ``hash_words``: 0 ends a word, A-Z count as a-z."""
    codes = _BYTE_VALUES.copy()
    codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray):
    """Hash every word of a slice.

    Returns the 64-bit hashes, the row of each word within the slice, and the
    first byte and the end of each word. A word never spans two texts.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none
    code = codes[data]
    inside = code != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    ends[heads[1:] - 1] = inside[heads[1:] - 1]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(ends) + 1
    if len(starts) == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none
    spans = np.diff(starts, append=n)
    powers = np.cumprod(np.full(int((stops - starts).max()) + 1, _STEP))
    place = np.arange(starts[0], n) - np.repeat(starts, spans)
    np.minimum(place, len(powers) - 1, out=place)
    hashes = np.add.reduceat(code[starts[0] :] * powers[place], starts - starts[0])
    rows = np.searchsorted(offsets, starts, "right") - 1
    return mix(hashes), rows, starts, stops


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and whether each stays in one text.

    Both arrays have one entry per word that has ``size - 1`` words after it.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(2 * size + 1)
    for i in range(size):
        total = total * _STEP + hashes[i : i + n] * factor
    return mix(total), rows[:n] == rows[size - 1 :]
