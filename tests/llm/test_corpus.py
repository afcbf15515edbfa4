"""Corpus operations against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from billing_lakehouse.llm import (exact_search, fingerprints, language, main_text, mixing, packing, similar_sets,
                                   site_quality, toxicity, url_filter)
from billing_lakehouse.llm import queries as q

DOCS = "doc_id long, text string, lang string, source string, size string"


def _words(rnd: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rnd.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, blanks, ties, a long text, and a column that operators name themselves."""
    rnd = random.Random(3)
    long_text = " ".join(_words(rnd, 60_000))
    rows = [(1, None, None, None, "x"), (2, "", "en", "a", None), (3, " \t\n", None, "a", "x"), (4, "Ünï ©od€ 🙂", "de", None, "x"),
            (5, "one two", "en", "b", "x"), (6, "one two", "en", "b", "x"), (7, long_text, "en", "b", "x"),
            (8, long_text + " more", "en", None, "x"), (9, "<|endoftext|> it's 12 x", "en", "c", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_fingerprints_follow_edits(spark, odd_docs):
    rows = {r.doc_id: r for r in fingerprints.version_fingerprints(odd_docs).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert sorted(rows) == sorted(texts)
    ids = sorted(texts, reverse=True)
    for doc, after in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[doc]) // 2
        edited = texts[doc][:len(texts[doc]) - half] + texts[after][:half]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc].n_chars == len(texts[doc])
    assert rows[5].fingerprint == rows[6].fingerprint != rows[7].fingerprint
    assert rows[6].near_next == 1 and rows[8].near_next > 0.99 and rows[7].near_next == 0


def test_peeling_recovers_every_difference():
    rnd = np.random.default_rng(5)
    keys = np.unique(rnd.integers(1, 1 << 63, 3000, dtype=np.uint64))
    left = [keys[:n] for n in (0, 1, 5, 800, 2000)]
    right = [keys[m:m + 900] for m in (0, 0, 3, 0, 1500)]
    want = [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a, b in zip(left, right)]
    assert np.allclose(fingerprints.likeness(left, right), want)


def test_languages_of_unseen_texts(spark, sf001, odd_docs):
    got = q.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    odd = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and len(odd) == 9
    langs, score = model.predict(["🙂🙂", "１２３", "「」。", "𝟙 🙂", "漢字"])
    assert langs[:4] == ["und"] * 4 and not score[:4].any() and langs[4] != "und"


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(spark, words, percent):
    rnd = random.Random(percent)
    texts = [" ".join(_words(rnd, rnd.choice((1, 2, 4, 12, 40, 150)))) for _ in range(60)] + [None, " "]
    for _ in range(240):  # chains of copies, each with a few words changed
        copy = (rnd.choice(texts) or "x").split(" ")
        for _ in range(rnd.randrange(0, 1 + len(copy) // 40 + rnd.randrange(2))):
            copy[rnd.randrange(len(copy))] = rnd.choice(("NEW", "other", "w1"))
        texts.append(" ".join(copy))
    rows = {r.doc_id: r for r in similar_sets.link_similar(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words, percent).collect()}

    def shingles(text):
        tokens = (text or "").lower().split()
        return {tuple(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))} if tokens else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((parent[i], parent[j]))
                parent = [a if p == b else p for p in parent]
    assert [rows[i].component_id for i in range(len(texts))] == parent
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_search_equals_brute_force(spark):
    rnd = np.random.default_rng(2)
    vectors = rnd.integers(-40, 40, (700, 16))
    vectors[5:40] = vectors[4]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = exact_search.top_matches(df.where("vec_id % 20 = 0"), df, k=7).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    scores = vectors @ vectors.T
    for query in range(0, 700, 20):
        order = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[query, i], i))[:7]
        assert [found[query, k + 1] for k in range(7)] == [(i, scores[query, i]) for i in order]
    assert len(got) == 35 * 7


def test_search_of_large_components(spark):
    """Scores near 2**62 that differ by one."""
    big = 3 * 10 ** 9
    rows = [(0, [big, 1, 0]), *[(i, [4 * 10 ** 8, i, 0]) for i in range(1, 60)]]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = exact_search.top_matches(df.where("vec_id = 0"), df, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, big * 4 * 10 ** 8 + i) for i in (59, 58, 57)]


def test_words_are_encoded_like_whole_texts(spark, sf001):
    """Made-up mixtures of white space, marks, letters and added tokens, then every document."""
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    reference, words = Tokenizer.from_file(path), packing.WordTokens(path)
    parts = [" ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "\u200b", "a", "it", "'s", "'", "12", "é", "e\u0301",
             "漢", "🙂", "_", "...", "<|endoftext|>", "<|endof"]
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(12))) for _ in range(20_000)]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_words_are_encoded_once_at_line_breaks():
    words = packing.WordTokens(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    words.encode("one red blue.\nGreen")
    known = set(words)
    words.encode("one blue. red\nGreen")
    assert set(words) == known


def test_packing_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    # Made-up texts: an added token between words, and runs of white space too long for a backtracking search.
    docs = odd_docs.union(spark.createDataFrame(
        [(10, "one <|endoftext|> two", None, None, None), (11, " " * 1_200_000 + "x", None, None, None),
         (12, "\n" * 1_200_000 + "x", None, None, None)], DOCS))
    pieces = packing.pack(docs.coalesce(1), f"{folder}/byte_bpe_50k.json", open_windows=2).collect()
    assert {p.doc_tokens for p in pieces if p.doc_id == 10} == {5}
    for row in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*reference.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= 2048 and total & (total - 1) == 0


def test_toxicity_and_quality_of_labelled_texts(spark, sf001, odd_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = q.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in held_out) >= 0.93 * len(held_out)
    good = q.document_quality(spark, sf001).join(labels, "doc_id").collect()
    assert sum(r.good == r.quality for r in good) >= 0.95 * len(good)
    docs = odd_docs.withColumnRenamed("size", "quality").selectExpr("*", "1 toxic", "cast(doc_id % 2 as int) label")
    assert toxicity.score_toxicity(docs, toxicity.train(docs)).where("score = 1").count() == 9
    model = site_quality.train(docs.selectExpr("text", "label quality"))
    assert site_quality.judge_quality(docs, model).count() == 9


def test_mixture_meets_its_targets(spark, sf001, odd_docs):
    assert mixing.targets([10, 1000, 1000], [1, 1, 2]).tolist() == pytest.approx([30, 660, 1320])
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source")
    rows = q.source_mixture(spark, sf001).join(docs, "doc_id").collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 3 * r["size"] for r in own)
    odd = {r.doc_id: r for r in mixing.mix_sources(odd_docs).collect()}
    assert len(odd) == 9 and odd[1]["size"] == odd[3]["size"] == odd[1].taken == 0


def test_documents_of_low_weight_can_be_drawn(spark):
    draws = spark.range(20_000).withColumnRenamed("id", "doc_id").select(mixing._draw(F.lit(0.1)).alias("draw"))
    assert draws.where("draw >= 0 and draw < 1").distinct().count() == 20_000


def test_url_rules_and_list(spark):
    urls = [None, "no scheme", "http://WWW.Example.com/en/1?x#y", "http://a.example.com/en/1", "http://a.com", "x://b.com/?q",
            "http://m.x.net/es/1", "http://spam.org/a/", "https://www.spam.org/a?b=1", "http://ok.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("spam.org/a",), ("other.org/",), (None,)], "url string")
    rows = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, q.URL_RULES, listed).collect()}
    assert rows[0] == rows[1] == ("", "", None, "allow")
    assert rows[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert rows[3][2:] == ("example.com/en/", "block") and rows[4][1:] == ("", None, "allow")
    assert rows[5][2:] == ("com/", "allow") and rows[6][2:] == ("net/es/", "block")
    assert [rows[i][3] for i in (7, 8, 9)] == ["block", "block", "allow"]
    # Every listed URL passes the filter, and few others do.
    many = spark.range(20_000).selectExpr("concat('u', id) url")
    passed = {r.url for r in url_filter.possible_hits(many, many.limit(5000)).collect()}
    assert {r.url for r in many.limit(5000).collect()} <= passed and len(passed) < 6500


def test_page_text_without_template(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><div class="top">Site {0}</div>'
            '<div>Same words</div><article><h1>He&amp;ad</h1><p>One\n  <b>tw</b>o<br>three<p>Same words<div class="ad">buy</div>'
            '<section id="comments"><p>nice!</section></article><footer>f</footer></body>')
    assert main_text.main_text(page) == "He&ad One two three Same words"
    plain = "<body><div>Same words</div><p>Text {0} &lt;b&gt;</p><nav>menu</nav>"
    rows = [(i, f"http://h.org/{i}", plain.format(i)) for i in range(9)]
    rows += [(20, None, None), (21, "http://h.org/x", ""), (22, "http://i.org/", "<p>a < b <i>c</i><p")]
    got = {r.page_id: r for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(9)] == [f"Text {i} <b>" for i in range(9)]
    assert got[20].text == got[21].text == "" and got[22].text == "a < b c" and got[22].n_chars == 7


@pytest.mark.parametrize("name", ["no-sidebar", "content-sidebar-wrap", "has-header", "sidebar"])
def test_layout_wrappers_keep_their_article(name):
    page = f'<body><div class="{name}"><p>Menu</p><article><p>Text</p><div class="x share">Share</div></article></div>'
    assert main_text.main_text(page) == "Text"
    assert main_text.main_text('<article>Text<div id="comments"><article>Nice!</article></div></article>') == "Text"


def _texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://h.org/{i}", page) for i, page in enumerate(pages)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_template_inside_articles(spark):
    # Made-up pages: a box that ends every article, and a passage that they quote in different places.
    pages, want = [], []
    for i in range(12):
        own = [f"Own {i} {k}" for k in range(14)]
        own.insert(i + 1, "Quoted")
        pages.append("<article>" + "".join(f"<p>{x}</p>" for x in own) + "<div>Sign up <b>now</b></div></article>")
        want.append(" ".join(own))
    assert _texts(spark, pages) == want


def test_articles_keep_sentences_that_the_site_repeats(spark):
    """Made-up articles that all end with the same sentence and the same box."""
    end = "<p>See you next week.</p><div><a href=x>More</a> <a href=y>Less</a></div>"
    pages = [f"<article><h1>Day {i}</h1><p>It was day {i}.</p>{end}</article>" for i in range(12)]
    assert _texts(spark, pages) == [f"Day {i} It was day {i}. See you next week." for i in range(12)]


def test_template_of_pages_without_article(spark):
    copy = "<html><body><div>Only text</div><p>of a page</p></body></html>"
    assert _texts(spark, [copy] * 6) == ["Only text of a page"] * 6
    page = "<body><div>Menu</div><p><b>Note:</b> text {0}</p><table><tr><td>1</td><td>{0}</td></tr></table></body>"
    many = [page.format(i) for i in range(6)] + [f"<body><p>Other {i}</p></body>" for i in range(60)]
    assert _texts(spark, many)[:6] == [f"Note: text {i} 1 {i}" for i in range(6)]


def test_operations_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (fingerprints.version_fingerprints(docs), similar_sets.link_similar(docs), packing.pack(docs, tokenizer),
                   mixing.mix_sources(docs), main_text.extract_main_text(pages),
                   url_filter.judge_urls(pages, q.URL_RULES, pages.select("url"))):
        assert result.count() == 0


def test_folds_follow_the_checksum(spark):
    row = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", q._fold(4).alias("fold")).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 4 for r in row)
