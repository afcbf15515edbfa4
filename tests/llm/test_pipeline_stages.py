"""The five stages that turn documents into training sequences, on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from billing_lakehouse.llm import language, similar_sets, site_quality

#: Beyond the usual columns, some with names that the stages use themselves.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, score double, size string, draw int, taken int, "
        "evidence string, predicted string, _copy int, _row int")


def _folder(spark, path, rows, labels):
    spark.createDataFrame([(*r, 0.5, "s", 1, 2, "e", "p", 3, 4) for r in rows], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up texts: 200 clean and good, 100 with insults, 100 of symbols, 10 near copies, nulls and blanks."""
    rnd = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("ba", "do", "mi") for b in ("ren", "sol", "tak") for c in ("a", "e", "us", "om")]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n)) + "."
    rows = [(i, text(60), "en", "a", 9) for i in range(200)]
    rows += [(i, " ".join(f"{text(6)} You stupid IDIOT, you scum!!" for _ in range(8)), "en", "b", 9) for i in range(200, 300)]
    rows += [(i, " ".join(rnd.choice(("#", "$$", "||", "%1", ">>")) for _ in range(60)), None, "c", 9) for i in range(300, 400)]
    rows += [(i, rows[0][1] + f" end{i}", "en", None, None) for i in range(400, 410)]
    labels = [(i, int(i < 300), int(200 <= i < 300)) for i in range(400)]
    return _folder(spark, tmp_path_factory.mktemp("made_up"), rows + [(500, None, None, None, None), (501, " \n", None, "a", 0)], labels)


def test_each_stage_does_its_part(spark, made_up):
    docs = spark.read.parquet(f"{made_up}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, made_up))
        assert after.columns == docs.columns and after.subtract(docs).isEmpty()
        kept[name], docs = ids(after), after
    clean = set(range(200))
    assert clean <= kept["toxicity"] and not kept["toxicity"] & set(range(200, 300))
    assert len(kept["quality"] & clean) >= 195 and not kept["quality"] & set(range(300, 400))
    assert len(kept["near_copies"] & {0, *range(400, 410)}) == 1 and len(kept["near_copies"] & clean) >= 195
    assert kept["mixture"] <= kept["near_copies"] and len(kept["mixture"]) > 50
    packed = corpus_pipeline.pack(spark, docs, made_up)
    assert ids(packed) == kept["mixture"]


def test_pipeline_of_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).count() == 0


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "one two", None, "a"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    assert {(r.lang_pred, r.score) for r in language.identify(docs, language.train(docs)).collect()} == {("und", 0.0)}
    model = site_quality.train(docs.select("text", F.lit(1).alias("quality")).where("false"))
    assert {round(r.score, 6) for r in site_quality.judge_quality(docs, model).collect()} == {0.5}


def test_near_misses_give_few_pairs(spark):
    """Made-up copies of one text that are all a little less than four fifths alike: no pair is worth comparing."""
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(600)]
    texts = []
    for i in range(400):
        words = list(base)
        for at in rnd.sample(range(600), 17):
            words[at] = f"x{i}-{at}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sets = similar_sets._described(docs, 5).withColumnRenamed("doc_id", "set_id")
    rows = sets.limit(400).toPandas().to_dict("list")
    rows |= {"component": rows["set_id"], "block": [0] * 400, "low": [0] * 400, "high": [0] * 400}
    elements = [next(similar_sets.text_sets([t], 5)) for _, t in texts[:40]]
    alike = [len(set(a) & set(b)) / len(set(a) | set(b)) for a in map(list, elements[:5]) for b in map(list, elements[5:])]
    assert 0.5 < max(alike) < 0.8
    left, _ = similar_sets._close(rows, 80)
    assert len(left) < 400
