"""Join texts whose sets of word runs are nearly equal, without loss.

Sets with a Jaccard similarity of at least t have sizes within a factor t and
differ in a bounded number of elements. Sizes are cut into bands, so similar
sets lie in one band or in two that touch. For each such pair of bands the
space of elements is cut into parts, and each part into three cells. There are
enough parts that two similar sets differ at most once in some part; they
then agree on all of that part but one cell. A signature is a hash of a set's
elements in a part without one of its cells, so similar sets share one.

Equal sets are joined first and go on as one. Sets that share a signature are
compared exactly: first each with the smallest of its signature, which joins
large groups of near copies in a linear number of comparisons, and then only
those pairs that are not yet connected.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .storage import stored
from .wordhash import CASELESS, blocks, mix, shingles_of, small_batches, text_bytes, words_of

_CELLS_PER_PART = 3
#: Sets of one signature that are compared with each other in one go.
_BLOCK = 1000


def text_sets(texts, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A to Z lower-cased."""
    data, offsets = text_bytes(texts)
    for a, b in blocks(offsets):
        words, bounds = words_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], CASELESS)
        hashes, ends = shingles_of(words, bounds, shingle_words)
        for i in range(b - a):
            yield np.unique(hashes[ends[i]:ends[i + 1]])


class Signatures:
    """The signatures of sets for a similarity of at least ``percent`` in a hundred."""

    def __init__(self, percent: int):
        self.percent, self.largest = percent, [0]
        self.plans: dict[int, tuple] = {}

    def band(self, size: int) -> int:
        """Number of the size band; a band ends where its smallest set has no larger partner."""
        while self.largest[-1] < size:
            self.largest.append((self.largest[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.largest, size))

    def _plan(self, band: int) -> tuple[np.ndarray, np.ndarray, bool]:
        """Cell edges and part labels for sets of ``band`` and the band before it."""
        if band not in self.plans:
            while len(self.largest) <= band:
                self.band(self.largest[-1] + 1)
            differ = 2 * self.largest[band] * (100 - self.percent) // (100 + self.percent)
            parts = differ // 2 + 1
            cells = parts * _CELLS_PER_PART
            edges = np.arange(cells, dtype=np.uint64) * np.uint64((1 << 64) // cells)
            labels = mix(np.arange(cells, dtype=np.uint64) + np.uint64(band << 32))
            self.plans[band] = edges, labels, differ > 0
        return self.plans[band]

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Signatures of one set of sorted distinct hashes; an empty set has none."""
        if not len(elements):
            return np.empty(0, np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(1)))])
        own, out = self.band(len(elements)), []
        for band in (own, own + 1):
            edges, labels, may_differ = self._plan(band)
            if may_differ:
                at = np.append(np.searchsorted(elements, edges), len(elements))
                cells = (sums[at[1:]] - sums[at[:-1]]).reshape(-1, _CELLS_PER_PART)
                out.append(mix((cells.sum(1, keepdims=True) - cells).ravel() + labels))
            else:
                out.append(mix(sums[-1:] + labels[:1]))
        return np.concatenate(out)


def _described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each document's set: its size, its digest, and a fine and a coarse sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(text_sets(batch.column("text"), shingle_words))
            sketches = [_sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.binary()), pa.array(sketches, pa.binary()),
                 pa.array([_folded(s, max(8, len(s) // 2)).tobytes() for s in sketches], pa.binary())],
                ["doc_id", "size", "digest", "sketch", "coarse"])

    return docs.mapInArrow(describe, "doc_id long, size long, digest binary, sketch binary, coarse binary")


def _signed(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(set_id, signature)`` of every distinct set, named by its smallest ``doc_id``.

    Equal sets become one before and while they are shuffled.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for batch in small_batches(batches):
            sets = list(text_sets(batch.column("text"), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.array([signatures.of(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "digest", "signatures"])

    return (docs.where(F.col("doc_id").isNotNull())
            .mapInArrow(sign, "doc_id long, digest binary, signatures array<long>").groupBy("digest")
            .agg(F.min("doc_id").alias("set_id"), F.first("signatures").alias("signatures"))
            .select(F.explode("signatures").alias("signature"), "set_id"))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted stream whose signature occurs again, and those at either end.

    A signature may go on in the next task, so the ends are passed on unseen.
    """
    first, held = None, None
    for batch in batches:
        if not len(batch):
            continue
        table = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        first = table[0, 0] if first is None else first
        if held is not None:
            table = np.concatenate([held, table], 1)
        again = np.zeros(table.shape[1] + 1, bool)
        again[1:-1] = table[0, 1:] == table[0, :-1]
        again[0] = held is not None and held_again
        keep = again[:-1] | again[1:] | (table[0] == first)
        held, held_again = table[:, -1:], again[-2]
        yield pa.RecordBatch.from_arrays(list(table[:, :-1][:, keep[:-1]]), ["signature", "set_id"])
    if held is not None:
        yield pa.RecordBatch.from_arrays(list(held), ["signature", "set_id"])


def _components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``(set_id, component)`` of every set in ``members``, from links ``(a, b)``."""
    ends = links.select(F.col("a").alias("set_id"), "a").union(links.select("b", "a"))
    return connected_components(members.select("set_id").distinct(), ends, "set_id", "a")


def _digest(elements: np.ndarray) -> bytes:
    return np.array([mix(elements).sum(), mix(elements ^ np.uint64(7)).sum()], np.uint64).tobytes()


def _sketch(elements: np.ndarray) -> bytes:
    """Whether each of 2**k cells holds an odd number of elements, as bits; there are 4 to 8 cells per element."""
    bits = max(6, len(elements).bit_length() + 2)
    cells = (elements & np.uint64((1 << bits) - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=1 << bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def _folded(sketch: bytes | memoryview, size: int) -> np.ndarray:
    """A sketch made as coarse as one of ``size`` bytes: cells whose numbers end alike become one."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), 0)


def _close(rows: dict[str, list], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one signature's sets that are not connected yet and may be similar.

    Two sets differ in at least as many elements as their sketches do in bits.
    """
    coarsest = min(len(s) for s in rows["sketch"])
    odd = np.stack([_folded(s, coarsest) for s in rows["sketch"]])
    ids, label, size, block = (np.array(rows[c], np.int64) for c in ("set_id", "component", "size", "block"))
    left, right = [], []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        other = np.flatnonzero((label[rest] != label[i])
                               & ((block[rest] != block[i]) | (rows["low"][i] == rows["high"][i]))) + i + 1
        apart = np.bitwise_count(odd[other] ^ odd[i]).sum(1, dtype=np.int64)
        other = other[apart * (100 + percent) <= (size[other] + size[i]) * (100 - percent)]
        left.append(np.minimum(ids[other], ids[i]))
        right.append(np.maximum(ids[other], ids[i]))
    return np.concatenate(left), np.concatenate(right)


def _open_pairs(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` that share a signature, may be similar and are not connected.

    Near copies share many signatures, so of all signatures with the same sets one is enough. Its
    sets are dealt into blocks of about ``_BLOCK``, and each pair of blocks is compared by itself.
    """
    labelled = members.join(labels, "set_id")
    same = {f"_same{i}": F.bit_xor(F.xxhash64("set_id", F.lit(i))) for i in (0, 1)}
    open_ = (labelled.groupBy("signature").agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                                               F.count("*").alias("_n"), *[c.alias(name) for name, c in same.items()])
             .where(F.col("_low") < F.col("_high"))
             .groupBy("_n", *same).agg(F.min("signature").alias("signature"))
             .select("signature", F.ceil(F.col("_n") / _BLOCK).alias("blocks")))
    rows = (labelled.join(open_, "signature").join(sets.select("set_id", "size", "sketch"), "set_id")
            .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("signature", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "set_id", "component", "size", "sketch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] | None = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = batch.to_pydict()
                held = new if held is None else {c: held[c] + new[c] for c in new}
            if not held or not held["signature"]:
                continue
            keys = np.array([held[c] for c in ("signature", "low", "high")], np.int64)
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            cuts = [0, *cuts.tolist(), *([keys.shape[1]] if batch is None else [])]
            pairs = [_close({c: v[a:b] for c, v in held.items()}, percent)
                     for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            held = {c: v[cuts[-1]:] for c, v in held.items()}
            if pairs:
                found = np.unique(np.concatenate([np.stack(p) for p in pairs], 1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(n, "signature", "low", "high").sortWithinPartitions("signature", "low", "high")
            .mapInArrow(compare, "a long, b long").distinct())


def _pairwise(pairs: DataFrame, sets: DataFrame, column: str, keep: Callable) -> DataFrame:
    """The pairs ``(a, b)`` for which ``keep(column of a, column of b, size of a, size of b)`` holds."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("left"), batch.column("right"), batch.column("n").to_pylist(),
                       batch.column("m").to_pylist())
            kept = [keep(memoryview(x.as_buffer()), memoryview(y.as_buffer()), n, m) for x, y, n, m in rows]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(kept, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col(column).alias("left"), F.col("size").alias("n"))
    right = sets.select(F.col("set_id").alias("b"), F.col(column).alias("right"), F.col("size").alias("m"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", "n", "m")
            .mapInArrow(compare, "a long, b long"))


def _may_be_similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that their coarse sketches do not rule out. Most pairs are far apart, so these are enough."""
    def keep(x: memoryview, y: memoryview, n: int, m: int) -> bool:
        coarsest = min(len(x), len(y))
        apart = np.bitwise_count(_folded(x, coarsest) ^ _folded(y, coarsest)).sum(dtype=np.int64)
        return int(apart) * (100 + percent) <= (n + m) * (100 - percent)

    return _pairwise(pairs, sets, "coarse", keep)


def _similar(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough; only their documents are read again."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(text_sets(batch.column("text"), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "size", "elements"])

    def keep(x: memoryview, y: memoryview, n: int, m: int) -> bool:
        both = np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True).size
        return 100 * both >= percent * (n + m - both)

    pairs = stored(pairs)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    read = docs.join(ids, "doc_id", "left_semi").mapInArrow(contents, "set_id long, size long, elements binary")
    return stored(_pairwise(pairs, stored(read), "elements", keep))


def link_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Two documents are linked when their sets of ``shingle_words``-word runs have a Jaccard similarity of
    at least ``percent`` in a hundred; a component's id is its smallest ``doc_id``. A text with fewer
    words is one run, and a text without words, or null, has no set and no links. Equal ids are one
    document if their texts are equal. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(_described(docs, shingle_words))
    sets = stored(described.where((F.col("size") > 0) & F.col("doc_id").isNotNull()).groupBy("digest")
                  .agg(F.min_by(F.struct("doc_id", "size", "sketch", "coarse"), "doc_id").alias("first"))
                  .select("digest", F.col("first.doc_id").alias("set_id"), "first.size", "first.sketch", "first.coarse"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = stored(_signed(docs, shingle_words, percent)
                     .repartitionByRange(n, "signature", "set_id").sortWithinPartitions("signature", "set_id")
                     .mapInArrow(_shared, "signature long, set_id long"))
    smallest = (members.groupBy("signature").agg(F.min("set_id").alias("a"), F.max("set_id").alias("_last"))
                .where(F.col("a") < F.col("_last")).drop("_last"))
    others = stored(members.join(smallest, "signature").where(F.col("a") < F.col("set_id")))
    stars = others.select("a", F.col("set_id").alias("b")).distinct()
    links = _similar(_may_be_similar(stars, sets, percent), docs, shingle_words, percent)
    # The smallest set of each signature has been compared with all others of it.
    open_pairs = _open_pairs(others.select("signature", "set_id"), _components(members, links), sets, percent)
    links = links.union(_similar(open_pairs, docs, shingle_words, percent))
    classes = (sets.select(F.col("digest").alias("_digest"), "set_id")
               .join(_components(members, links), "set_id", "left"))
    return (described.join(classes, F.col("digest") == F.col("_digest"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "set_id", "doc_id").alias("component_id")))
