"""Identify the language of texts by naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a space. Runs of two
and three characters are hashed into a fixed number of columns. Training
counts them per language; the logarithms of their shares form a small matrix
(languages x columns) that every task receives, and a text's score is the sum
of the matrix rows of its n-grams.
"""

from __future__ import annotations

import dataclasses
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import text_bytes

#: Columns for n-grams of two characters, and as many for three.
COLUMNS = 1 << 15
UNKNOWN = "und"
#: Characters scored in one go; a longer text is scored in several pieces.
_PIECE = 1 << 20


def _fold_table() -> np.ndarray:
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter((32 if not c.isalpha() else ord(c.lower()) if len(c.lower()) == 1 else ord(c)
                        for c in chars), np.uint32)


_FOLD = _fold_table()


def _characters(data: np.ndarray) -> np.ndarray:
    return _FOLD[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]


def _columns(chars: np.ndarray) -> Iterator[np.ndarray]:
    """Column of the n-gram that starts at each character, for n = 2 and 3."""
    bits = np.uint32(32 - 15)
    two = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    yield (two * np.uint32(0xC2B2AE3D)) >> bits
    three = two[:-1] + chars[2:] * np.uint32(0x27D4EB2F)
    yield ((three * np.uint32(0x165667B1)) >> bits) + np.uint32(COLUMNS)


def _pieces(texts) -> Iterator[tuple[int, np.ndarray]]:
    """``(text number, characters)`` in pieces of bounded length."""
    data, offsets = text_bytes(texts)
    for i in range(len(offsets) - 1):
        at, end = int(offsets[i]), int(offsets[i + 1])
        while at < end:
            stop = min(end, at + _PIECE)
            while stop < end and data[stop] & 0xC0 == 0x80:  # not inside a character
                stop += 1
            yield i, _characters(data[at:stop])
            at = stop


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_shares: np.ndarray  # n-gram columns x languages
    log_priors: np.ndarray

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        n = len(texts)
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        totals, letters = np.tile(self.log_priors, (n, 1)), np.zeros(n, bool)
        for i, chars in _pieces(texts):
            letters[i] |= bool((chars != 32).any())
            for columns in _columns(chars):
                totals[i] += self.log_shares[columns].sum(0)
        best = totals.argmax(1)
        odds = np.exp(totals - totals.max(1, keepdims=True))
        score = np.where(letters, 1 / odds.sum(1), 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)], score


def train(labelled: DataFrame, texts_per_language: int = 4000) -> LanguageModel:
    """Fit on ``(doc_id, text, lang)``; rows without a text or language are left out.

    A language with more than ``texts_per_language`` rows gives about that
    many, chosen by a hash of ``doc_id``; the model's size is fixed. The
    number of languages is taken to be small. Without any row, every text is ``und``.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.empty((2 * COLUMNS, 0)), np.empty(0))
    limit = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for i, chars in _pieces(batch.column("text")):
                own = totals.setdefault(langs[i], np.zeros(2 * COLUMNS, np.int64))
                for columns in _columns(chars):
                    own += np.bincount(columns, minlength=2 * COLUMNS)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()),
                                              "gram": at, "n": own[at]})

    counted = (labelled.where(draw < limit[F.col("lang")]).select("lang", "text")
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    shares = np.full((2 * COLUMNS, len(languages)), 0.5)
    np.add.at(shares, (counted["gram"].to_numpy(np.int64),
                       np.searchsorted(languages, counted["lang"].to_numpy(str))), counted["n"].to_numpy(float))
    for part in (slice(0, COLUMNS), slice(COLUMNS, None)):
        shares[part] /= shares[part].sum(0)
    priors = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(shares).astype(np.float32), np.log(priors / priors.sum()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs``, from its text alone.

    A null text, or one without a letter, is ``und`` with score 0. Rows with
    equal texts get equal results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, score = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "lang_pred": pa.array(langs, pa.string()), "score": score})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
