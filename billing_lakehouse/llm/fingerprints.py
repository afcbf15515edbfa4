"""Fingerprint documents so that two versions tell which paragraphs differ.

A fingerprint is an invertible Bloom lookup table over the digests of a
text's paragraphs. Subtracting two tables leaves only the digests that
differ; peeling cells that hold a single digest recovers them. When a table
is too small for the difference, both texts' tables are made again four
times larger, until peeling ends with nothing left.

Paragraphs are lines. A long line is cut further after words whose hash ends
in three zero bits, so an edit disturbs only the pieces next to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import AS_WRITTEN, blocks, mix, segment_hashes, text_bytes, word_starts

#: Cells of a stored fingerprint; three hash functions own a third each.
CELLS = 24
_SEEDS = np.array([0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)


def paragraph_digests(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct 64-bit paragraph digests of each text; none if it has no words."""
    out: list[np.ndarray] = []
    data, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts = word_starts(part, own, AS_WRITTEN)
        if not len(starts):
            out += [np.empty(0, np.uint64)] * (last - first)
            continue
        bounds = np.searchsorted(starts, own)
        begins = np.zeros(len(starts) + 1, bool)
        begins[bounds] = True
        begins[np.searchsorted(starts, np.flatnonzero(part == 10))] = True
        begins[1:] |= (segment_hashes(part, starts, AS_WRITTEN) & np.uint64(7)) == 0
        heads = np.flatnonzero(begins[:-1])
        digests = segment_hashes(part, starts[heads], AS_WRITTEN)
        cuts = np.searchsorted(heads, bounds)
        out += [np.unique(digests[cuts[i]:cuts[i + 1]]) for i in range(last - first)]
    return out


def _cells_of(keys: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each key: one in each third of its owner's table."""
    third = np.uint64(cells // 3)
    at = [mix(keys ^ (seed + np.uint64(cells))) % third for seed in _SEEDS]
    return np.stack([owner * cells + j * (cells // 3) + x.astype(np.int64) for j, x in enumerate(at)])


class _Tables:
    """Invertible lookup tables of one size, side by side, that add and remove keys."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, np.int64)
        self.keys = np.zeros(n * cells, np.uint64)
        self.checks = np.zeros(n * cells, np.uint64)

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), keys.shape)
        factor = sign.astype(np.uint64)  # -1 wraps round to the modulus less 1
        signed, checks = keys * factor, mix(keys + np.uint64(1)) * factor
        for at in _cells_of(keys, owner, self.cells):
            np.add.at(self.count, at, sign)
            np.add.at(self.keys, at, signed)
            np.add.at(self.checks, at, checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """``(recovered, complete)`` per table: keys recovered, and whether none is left."""
        recovered, third, idle = np.zeros(self.n, np.int64), self.cells // 3, 0
        thirds = np.arange(self.n * self.cells).reshape(self.n, 3, third)
        j = 0
        while idle < 3:
            at = thirds[:, j].ravel()
            at = at[np.abs(self.count[at]) == 1]
            sign = self.count[at]
            keys = self.keys[at] * sign.astype(np.uint64)
            single = self.checks[at] == mix(keys + np.uint64(1)) * sign.astype(np.uint64)
            at, sign, keys = at[single], sign[single], keys[single]
            idle = 0 if len(at) else idle + 1
            owner = at // self.cells
            recovered += np.bincount(owner, minlength=self.n)
            self.add(keys, owner, -sign)
            j = (j + 1) % 3
        left = (self.count != 0) | (self.keys != 0) | (self.checks != 0)
        return recovered, ~left.reshape(self.n, self.cells).any(1)


def _owned(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = [len(s) for s in sets]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)


def fingerprint_strings(sets: list[np.ndarray]) -> list[str]:
    """Each set's table as text: per cell a 4-byte count, an 8-byte key sum and a 4-byte check sum."""
    tables = _Tables(len(sets), CELLS)
    tables.add(*_owned(sets), 1)
    rows = np.empty(len(sets) * CELLS, [("count", "<i4"), ("keys", "<u8"), ("checks", "<u4")])
    rows["count"], rows["keys"] = tables.count, tables.keys
    rows["checks"] = (tables.checks & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    raw, size = rows.tobytes(), rows.itemsize * CELLS
    return [base64.b64encode(raw[i * size:(i + 1) * size]).decode() for i in range(len(sets))]


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Share of paragraphs in common, from the digests that peeling recovers; two empty texts: 1."""
    sizes = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    differ, open_, cells = np.zeros(len(left), np.int64), np.arange(len(left)), CELLS
    while len(open_):
        tables = _Tables(len(open_), cells)
        tables.add(*_owned([left[i] for i in open_]), 1)
        tables.add(*_owned([right[i] for i in open_]), -1)
        recovered, complete = tables.peel()
        differ[open_[complete]] = recovered[complete]
        open_, cells = open_[~complete], cells * 4
    return np.where(sizes + differ > 0, (sizes - differ) / np.maximum(sizes + differ, 1), 1.0)


def _edited(text: str, other: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Results for every row but the last; each is compared with the row after it."""
    texts = [r[2] for r in rows]
    keep = [i for i in range(len(rows) - 1) if not rows[i][0]]
    edited = [_edited(texts[i], texts[i + 1]) for i in keep]
    sets, edited_sets = paragraph_digests(texts), paragraph_digests(edited)
    own = [sets[i] for i in keep]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array([rows[i][1] for i in keep], pa.int64()),
        "n_chars": pa.array([len(texts[i]) for i in keep], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array(fingerprint_strings(own), pa.string()),
        "edited_fingerprint": pa.array(fingerprint_strings(edited_sets), pa.string()),
        "near_edited": likeness(own, edited_sets),
        "near_next": likeness(own, [sets[i + 1] for i in keep]),
    })


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("borrowed", "doc_id", "text"))):
            rows.append(row)
            size += len(row[2])
            if size > 1 << 20 and len(rows) > 1:
                yield _compare(rows)
                rows, size = rows[-1:], len(row[2])
    if len(rows) > 1:
        yield _compare(rows)


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version that ends with the next document's beginning.

    Documents follow each other by descending ``doc_id``, the first after the
    last; a null id comes last, and rows with equal ids follow by text. A null
    text is empty; the only document of a table is its own next. Other columns
    are ignored.

    The table is cut at existing ids into slices that are sorted on their own.
    Each slice borrows the row that follows it, so no task needs the others.
    """
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    cuts, largest = rows.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [1.0], 20 * n),
                                F.max("doc_id")).first()
    no_id = -2**63
    heads = np.unique(np.array([*(cuts or []), no_id if largest is None else largest], np.int64))
    last = len(heads) - 1

    @F.pandas_udf("array<int>")
    def slices(doc_id: pd.Series) -> pd.Series:
        """A row's own slice and, for the head of a slice, also the slice that ends before it."""
        at = np.searchsorted(heads, doc_id)
        return pd.Series([[i, i + 1 if i < last else 0] if heads[i] == v else [i]
                          for i, v in zip(at.tolist(), doc_id)])

    own = slices(F.coalesce("doc_id", F.lit(no_id)))
    return (rows.select("doc_id", "text", F.posexplode(own).alias("borrowed", "slice"))
            .repartition(n, "slice")
            .sortWithinPartitions("slice", "borrowed", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(_compare_neighbours, SCHEMA))
