"""Score texts for toxicity with gradient-boosted trees over a few dense measures.

The measures are densities of insults (from a given list, and from words and
word beginnings that training finds far more often in toxic texts), insults
close to a word of address, capitals, punctuation and disguised words. The trees' probability is
calibrated by isotonic regression on labelled texts that the trees never saw.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .measures import DIGIT, LETTER, SENTENCE, SYMBOL, UPPER, Measure, share, with_measures
from .storage import stored
from .wordhash import (AS_WRITTEN, BLOCK_BYTES, LOWER, Alphabet, mix, per_text, segment_hashes, shingles_of,
                       small_batches, text_bytes, word_starts)

INSULTS = ("bastard", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk", "loser",
           "moron", "pathetic", "pig", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
SECOND_PERSON = ("you", "your", "yours", "u", "ur", "yourself", "du", "dich", "dir", "dein", "ihr", "euch",
                 "tu", "toi", "te", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros")
#: Digits that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Runs of letters and digits, caseless, with lookalikes read as letters.
TOKENS = Alphabet(bytes(np.flatnonzero(~(LETTER | DIGIT)).tolist()), LOWER | LOOKALIKES)
#: Bytes of a word's beginning, which inflected forms share.
STEM = 5
#: Words between an insult and a word of address that still count as close.
NEAR = 5
#: Uses of a word that count in one training text, so that no text decides alone.
_MOST_TIMES = 5


def _sorted_hashes(words: Sequence[str]) -> np.ndarray:
    return np.unique(np.array([TOKENS.hash_word(w) for w in words], np.uint64))


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _words_and_stems(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, stems, bounds)``: hashes of all tokens and of their beginnings, by text."""
    starts = word_starts(data, offsets, TOKENS)
    bounds = np.searchsorted(starts, offsets)
    ends = np.repeat(offsets[1:], np.diff(bounds))
    inside, stems = np.ones(len(starts), bool), np.full(len(starts), STEM, np.uint64)
    for j in range(STEM):
        byte = data[np.minimum(starts + j, max(len(data) - 1, 0))]
        inside &= (starts + j < ends) & ~TOKENS.separates[byte]
        stems = np.where(inside, mix(stems + TOKENS.values[byte]), stems)
    return segment_hashes(data, starts, TOKENS), stems, bounds


def toxicity_measures(learned: np.ndarray, insults: Sequence[str] = INSULTS) -> Measure:
    """The measure function for a sorted array of ``learned`` word hashes."""
    listed, address = _sorted_hashes(insults), _sorted_hashes(SECOND_PERSON)

    def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        tokens, stems, bounds = _words_and_stems(data, offsets)
        n = np.maximum(np.diff(bounds), 1)
        known, you = _among(tokens, listed), _among(tokens, address)
        found = _among(tokens, learned) | _among(stems, learned)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        at, close = np.flatnonzero(known | found), np.zeros(len(tokens), bool)
        for step in range(-NEAR, NEAR + 1):
            to = np.clip(at + step, 0, max(len(tokens) - 1, 0))
            close[at] |= you[to] & (text_of[to] == text_of[at])
        starts = word_starts(data, offsets, AS_WRITTEN)
        words = np.searchsorted(starts, offsets)
        between = np.zeros(len(data), bool)  # a digit or symbol with a letter on both sides
        letter = LETTER[data]
        between[1:-1] = (SYMBOL | DIGIT)[data[1:-1]] & letter[:-2] & letter[2:]
        visible = per_text(~AS_WRITTEN.separates[data], offsets)
        return np.stack([
            per_text(known, bounds) / n, np.minimum(per_text(known, bounds), 10),
            per_text(found, bounds) / n, np.minimum(per_text(found, bounds), 10),
            per_text(close, bounds) / n, share(UPPER, data, offsets, visible),
            share(SENTENCE, data, offsets, visible), share(SYMBOL, data, offsets, visible),
            per_text(between, offsets) / np.maximum(np.diff(words), 1), np.log1p(np.diff(bounds))], 1)

    return measure


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words and word beginnings with their counts, and one key for nearly equal texts."""
    for batch in small_batches(batches, size=BLOCK_BYTES):
        tokens, stems, bounds = _words_and_stems(*text_bytes(batch.column("text")))
        shingles, ends = shingles_of(tokens, bounds, 3)
        counted = [np.unique(np.concatenate([tokens[a:b], stems[a:b]]), return_counts=True)
                   for a, b in zip(bounds[:-1], bounds[1:])]
        rows = {"like": [int(shingles[a:b].min().view(np.int64)) if b > a else 0 for a, b in zip(ends[:-1], ends[1:])],
                "toxic": batch.column("toxic").cast(pa.int32()),
                "words": pa.array([w.view(np.int64) for w, _ in counted], pa.list_(pa.int64())),
                "times": pa.array([np.minimum(n, _MOST_TIMES) for _, n in counted], pa.list_(pa.int64()))}
        yield pa.RecordBatch.from_pydict(rows)


def learn_insults(labelled: DataFrame, most: int = 400) -> np.ndarray:
    """Hashes of the up to ``most`` words and word beginnings that mark toxic texts best.

    Nearly equal texts count once. A word needs three toxic texts, a hundredth of them, and
    ten times the uses per text that it has elsewhere.
    """
    texts = stored(labelled.select("text", "toxic").mapInArrow(
        _training_words, "like long, toxic int, words array<long>, times array<long>")
        .dropDuplicates(["like", "toxic"]))
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    bad, good = F.col("toxic"), 1 - F.col("toxic")
    ratio = (F.col("bad_uses") / max(toxic, 1)) / ((F.col("good_uses") + 1) / (clean + 1))
    rows = (texts.select("toxic", F.explode(F.arrays_zip("words", "times")).alias("word"))
            .groupBy(F.col("word.words").alias("word"))
            .agg(F.sum("toxic").alias("texts"), F.sum(bad * F.col("word.times")).alias("bad_uses"),
                 F.sum(good * F.col("word.times")).alias("good_uses"))
            .where((F.col("texts") >= max(3, toxic / 100)) & (ratio >= 10))
            .orderBy(F.desc("texts"), "word").limit(most).collect())
    return np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64))


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    learned: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _probability(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    return (trees.transform(measured.withColumn("_features", array_to_vector("_measures")))
            .withColumn("_chance", vector_to_array("_probability")[1]))


def train(labelled: DataFrame, trees: int = 20) -> ToxicityModel:
    """Fit on a bounded sample ``(doc_id, text, toxic)``.

    With labels of one kind only, every score is that kind's rate; so it is with so few
    labels that the trees or the calibration would see one kind.
    """
    learned = learn_insults(labelled)
    measured = stored(with_measures(labelled, toxicity_measures(learned), ["doc_id", "toxic"], "_measures")
                      .withColumn("toxic", F.col("toxic").cast("double"))).coalesce(4).cache()
    for_calibration = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    rate, *kinds = measured.agg(F.avg("toxic"), *[F.countDistinct(F.when(part, F.col("toxic")))
                                                  for part in (for_calibration, ~for_calibration)]).first()
    if min(kinds) < 2:
        measured.unpersist()
        return ToxicityModel(learned, None, None, rate or 0.0)
    booster = (GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_kind",
                             maxIter=trees, maxDepth=3, stepSize=0.2, seed=7)
               .setRawPredictionCol("_raw").setProbabilityCol("_probability"))
    fitted = booster.fit(measured.where(~for_calibration).withColumn("_features", array_to_vector("_measures")))
    calibration = IsotonicRegression(featuresCol="_chance", labelCol="toxic", predictionCol="_score").fit(
        _probability(fitted, measured.where(for_calibration)))
    measured.unpersist()
    return ToxicityModel(learned, fitted, calibration, rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Only the text is read; a null text scores as an empty one, and equal texts score alike.
    """
    if model.trees is None:
        scored = docs.select(*keep, F.lit(model.base_rate).alias("score"))
    else:
        measured = with_measures(docs, toxicity_measures(model.learned), keep, "_measures")
        scored = (model.calibration.transform(_probability(model.trees, measured))
                  .select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_score")).alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
