"""Measure texts in whole batches, with or without passing their rows on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .wordhash import AS_WRITTEN, blocks, per_text, segment_hashes, small_batches, text_bytes, word_starts

#: ``measure(bytes, offsets)`` gives one row of numbers per text.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def byte_class(members: str | bytes) -> np.ndarray:
    """Which bytes are in ``members``, as a table of 256."""
    table = np.zeros(256, bool)
    table[list(members.encode() if isinstance(members, str) else members)] = True
    return table


UPPER = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = UPPER | byte_class("abcdefghijklmnopqrstuvwxyz") | byte_class(bytes(range(128, 256)))
DIGIT = byte_class("0123456789")
SENTENCE = byte_class(".,;:?'\"()-")
SYMBOL = ~(LETTER | DIGIT | SENTENCE | byte_class(bytes(range(33))))


def share(table: np.ndarray, data: np.ndarray, offsets: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Bytes of a class in each text, divided by ``of``."""
    return per_text(table[data], offsets) / np.maximum(of, 1)


def with_measures(docs: DataFrame, measure: Measure, keep: Sequence[str], name: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and an array column ``name`` measured on ``text``.

    A null text counts as empty. Text leaves the task only if it is kept.
    """
    read = [*keep] if "text" in keep else [*keep, "text"]
    text = read.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column(text))
            rows = np.concatenate([measure(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                                   for a, b in blocks(offsets)]).astype(np.float64)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], lists], [*keep, name])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, T.ArrayType(T.DoubleType()))])
    return docs.select(read).mapInArrow(run, schema)


def quality_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: words, and shares of symbols, capitals, words like the one before, and words
    with a symbol; then the mean word length."""
    starts = word_starts(data, offsets, AS_WRITTEN)
    bounds = np.searchsorted(starts, offsets)
    words = np.diff(bounds)
    hashes = segment_hashes(data, starts, AS_WRITTEN)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][words > 0]] = False
    symbols = SYMBOL[data]
    marked = np.add.reduceat(symbols, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    visible = per_text(~AS_WRITTEN.separates[data], offsets)
    return np.stack([words, per_text(symbols, offsets) / np.maximum(visible, 1),
                     share(UPPER, data, offsets, visible), per_text(again, bounds) / np.maximum(words, 1),
                     per_text(marked, bounds) / np.maximum(words, 1), visible / np.maximum(words, 1)], 1)
