"""The corpus operations over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds
``documents``, ``pages``, ``embeddings`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, run_id
from . import (exact_search, fingerprints, language, main_text, mixing, packing, similar_sets, site_quality,
               toxicity, url_filter, web_archive)
from .storage import labelled_texts

URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version of it."""
    return fingerprints.version_fingerprints(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter is held out from training."""
    docs, held_out = _table(spark, root, "documents"), _fold(4) == 2
    model = language.train(docs.where(~held_out))
    return (language.identify(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word runs."""
    return similar_sets.link_similar(_table(spark, root, "documents"), shingle_words=3, percent=90)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector, in 64ths."""
    x = F.col("embedding")
    unfit = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    whole = (_table(spark, root, "embeddings").where(x.isNotNull() & ~F.coalesce(unfit, F.lit(False)))
             .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("vector")))
    return exact_search.top_matches(whole.where(F.col("vec_id") % 20 == 0), whole, k=20)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens.

    ``tokenizers`` is the folder of the tokenizer's file, by default ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (packing.pack(_table(spark, root, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance of being good, from its text and its source's record."""
    docs = _table(spark, root, "documents")
    model = site_quality.train(labelled_texts(docs, _table(spark, root, "labels"), "quality"))
    return site_quality.judge_quality(docs, model)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth is held out from training."""
    docs, held_out = _table(spark, root, "documents"), _fold(5) == 0
    model = toxicity.train(labelled_texts(docs, _table(spark, root, "labels").where(~held_out), "toxic"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mixture of all sources takes of every document."""
    return mixing.mix_sources(_table(spark, root, "documents"), weights=(1, 2, 3))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules, else by the list of spam sites' URLs."""
    pages = _table(spark, root, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.spam_urls(pages))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, equal pages once, and read the archives back."""
    pages = _table(spark, root, "pages").select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    records = web_archive.with_revisits(pages).select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), "url", "payload",
        F.concat(F.lit("urn:page:"), F.col("refers_to").cast("string")).alias("refers_to"))
    folder = f"{checkpoint_dir(spark)}/archives-{run_id()}"
    web_archive.write_archives(records, folder, date="1970-01-01T00:00:00Z")

    def page(record_id: str) -> Column:
        return F.substring_index(record_id, ":", -1).try_cast("long")
    read = web_archive.read_archives(spark, folder)
    whole = F.coalesce("problem", F.when(F.col("record_id").isNull(), F.lit("record without id")))
    return (read.where(F.when(whole.isNotNull(), F.raise_error(whole)).otherwise(F.lit(True)).cast("boolean"))
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
