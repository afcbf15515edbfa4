"""Hash the words of whole Arrow text columns with numpy, inside Spark tasks.

All texts of a batch are handled at once on their UTF-8 bytes, so the cost
is a few machine operations per byte and no Python object per word.

The hash of a word is a polynomial over random 64-bit byte values, taken
modulo 2**64 and then mixed. Two different words share one with a chance of
about 2**-64, so sets of hashes stand for sets of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one go; a longer text is hashed in one go by itself. The arrays
#: made for a block take some fifty times its size.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64)
_TABLES = {"n": 0}


class Alphabet:
    """Which bytes separate words, and which bytes count as the same letter."""

    def __init__(self, separators: bytes, same: dict[str, str] | None = None):
        self.separates = np.zeros(256, bool)
        self.separates[list(separators)] = True
        self.values = _BYTE_VALUES.copy()
        for byte, like in (same or {}).items():
            self.values[ord(byte)] = _BYTE_VALUES[ord(like)]
        self.values[self.separates] = 0

    def hash_word(self, word: str) -> int:
        data = np.frombuffer(word.encode(), np.uint8)
        return int(segment_hashes(data, np.zeros(1, np.int64), self)[0])


SPACES = bytes([9, 10, 11, 12, 13, 32])
LOWER = {chr(c): chr(c + 32) for c in range(65, 91)}
#: Words as written, and words with A to Z lower-cased.
AS_WRITTEN = Alphabet(SPACES)
CASELESS = Alphabet(SPACES, LOWER)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if _TABLES["n"] < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        _TABLES.update(n=size, up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _TABLES["up"], _TABLES["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (an invertible map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray | list) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column: text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``.

    A null is an empty text.
    """
    if isinstance(texts, list):
        texts = pa.array(texts, pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, to keep a task's memory low.

    What Arrow has freed goes back to the system after each batch, since workers outlive their tasks.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        for first, last in blocks(offsets, size):
            yield batch.slice(first, last - first)
        pa.default_memory_pool().release_unused()


def segment_hashes(data: np.ndarray, starts: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Hash of each piece of ``data`` from one start to the next.

    Separators count by the distance they put between words, except at the end.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(data))
    sums = np.add.reduceat(alphabet.values[data] * up[:len(data)], starts)
    return mix(sums * down[starts])


def word_starts(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """Positions where a word begins; a word never spans two texts."""
    separates = alphabet.separates[data]
    begins = np.empty(len(data), bool)
    begins[:1] = True
    begins[1:] = separates[:-1]
    inner = offsets[:-1]
    begins[inner[inner < len(data)]] = True
    begins &= ~separates
    return np.flatnonzero(begins)


def words_of(data: np.ndarray, offsets: np.ndarray,
             alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the word hashes ``hashes[bounds[i]:bounds[i + 1]]``."""
    starts = word_starts(data, offsets, alphabet)
    return segment_hashes(data, starts, alphabet), np.searchsorted(starts, offsets)


def shingles_of(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)`` of the runs of ``size`` words of each text.

    A text with fewer words has its whole word sequence as its one shingle,
    and a text without words has none.
    """
    n_words = np.diff(bounds)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(out_bounds[-1])
    steps = np.array([((2 * k + 1) * 0xD6E8FEB86659FD93) % (1 << 64) for k in range(size)], np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total += padded[first + k] * steps[k]
    for i in np.flatnonzero((n_words < size) & (n_words > 0)):  # shorter than one shingle
        own = words[bounds[i]:bounds[i + 1]]
        total[out_bounds[i]] = (own * steps[:len(own)]).sum() + np.uint64(len(own))
    return mix(total), out_bounds


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range."""
    sums = np.concatenate([np.zeros(1, np.float64), np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
