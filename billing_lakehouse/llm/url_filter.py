"""Judge URLs by host and path rules and by a list of blocked URLs.

The list is tested with a blocked Bloom filter: each listed URL sets a few
bits in one block of 256, and a URL whose bits are not all set in its block
is not listed. The few that pass are joined to the list itself, which removes
false hits. Everything is a DataFrame expression or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``(host, path, verdict)``; see :func:`rule_for`.
Rule = tuple[str, str, str]
#: Listed URLs that share a block, on average.
URLS_PER_BLOCK = 16
#: Each block is four words of 64 bits, and each URL sets one or two bits in every word.
_WORDS = 4
#: Words that hosts of spam trades carry in their names.
SPAM_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty if the url has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, query or closing slash."""
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    A rule fits its own host and all subdomains, when the path starts with the rule's.
    """
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
               for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _block(url: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(n_blocks))


def _bits(url: Column) -> list[Column]:
    """The bits a URL sets in each word of its block."""
    def bit(i: int) -> Column:
        place = F.pmod(F.shiftright(mixed, 6 * i), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    mixed = F.xxhash64(url, F.lit("bits"))
    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(_WORDS)]


def bloom_blocks(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter as rows ``(block, word0, ...)``, built from a column ``url``."""
    words = [b.alias(f"word{w}") for w, b in enumerate(_bits(F.col("url")))]
    return (listed.select(_block(F.col("url"), n_blocks).alias("block"), *words)
            .groupBy("block").agg(*(F.bit_or(f"word{w}").alias(f"word{w}") for w in range(_WORDS))))


def possible_hits(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The distinct values of ``urls.url`` that may be listed; every listed one is among them."""
    n_blocks = listed.select(F.approx_count_distinct("url")).first()[0] // URLS_PER_BLOCK + 1
    blocks = bloom_blocks(listed, n_blocks)
    hit = F.lit(True)
    for w, bits in enumerate(_bits(F.col("url"))):
        hit &= F.col(f"word{w}").bitwiseAND(bits) == bits
    return (urls.select("url").distinct().withColumn("block", _block(F.col("url"), n_blocks))
            .join(blocks, "block").where(hit).select("url"))


def spam_urls(pages: DataFrame, host_words: Sequence[str] = SPAM_HOST_WORDS) -> DataFrame:
    """The canonical URLs, as ``url``, of pages whose host is named after a spam trade."""
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    return (pages.where(host.rlike(rf"(^|[.-])({'|'.join(host_words)})([.-]|$)"))
            .select(canonical_url(host, path).alias("url")).distinct())


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page.

    The longest fitting rule decides. Without one, a page is blocked if its
    canonical URL is in ``listed.url`` and allowed if not. A null url, or one
    without ``://``, has an empty host and path, fits no rule and is allowed.
    Rows may repeat; other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("_fit", rule_for(F.col("host"), F.col("path"), rules))
              .withColumn("_url", F.when(F.col("_fit").isNull() & (F.col("host") != ""),
                                         canonical_url(F.col("host"), F.col("path")))))
    listed = listed.select("url").where(F.col("url").isNotNull())
    open_urls = judged.where(F.col("_url").isNotNull()).select(F.col("_url").alias("url"))
    blocked = (possible_hits(open_urls, listed).join(listed, "url", "left_semi")
               .select(F.col("url").alias("_url"), F.lit("block").alias("_listed")))
    return (judged.join(blocked, "_url", "left")
            .select("page_id", "host", "path", F.col("_fit.rule").alias("rule"),
                    F.coalesce("_fit.verdict", "_listed", F.lit("allow")).alias("verdict")))
