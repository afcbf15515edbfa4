"""A Merkle manifest of a table of documents: one root digest, and a proof for every document.

Documents of a source are the leaves of a tree, by ascending id; the roots of all sources are the
leaves of one more tree. Every 16 consecutive nodes have one parent. Conditional aggregates spread a
parent's children into 16 columns. All columns joined and hashed give the parent's digest; all but a
child's own column are its siblings, from which a proof leads up to the root.

Digests are SHA-256 in lower-case hex, and a parent hashes its children's hex text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .places import placed_in_groups
from .storage import stored

FANOUT = 16
_SLOTS = [f"slot{i}" for i in range(FANOUT)]


def record_digest(*values: Column | str) -> Column:
    """The digest of a record: each value as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climbed(digest: Column | str, steps: Column | str) -> Column:
    """The root that follows from a leaf's digest and the steps of its proof."""
    def parent(below: Column, step: Column) -> Column:
        left = step["slot"] * 64
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), left), below,
                               F.substring(step["siblings"], left + 1, F.lit(FANOUT * 64))), 256)
    return F.aggregate(steps, F.col(digest) if isinstance(digest, str) else digest, parent)


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per parent of ``(tree, at, run, digest)``, its children in 16 columns.

    ``at`` numbers a tree's nodes of one level and ``run`` is how many there are. A tree with one node has no parent.
    """
    slot = F.col("at") % FANOUT
    return (nodes.where("run > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"))
            .agg(F.ceil(F.max("run") / FANOUT).alias("run"),
                 *[F.max(F.when(slot == i, F.col("digest"))).alias(s) for i, s in enumerate(_SLOTS)])
            .withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256)))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The parents of each level above ``leaves``, stored, from the lowest level up."""
    most = leaves.agg(F.max("run")).first()[0] or 0
    levels, below = [], leaves
    while most > 1:
        below = stored(_parents(below))
        levels.append(below)
        most = -(-most // FANOUT)
    return levels


def _tops(leaves: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of every tree's root."""
    found = [level.where("run = 1").select("tree", "digest") for level in (leaves, *levels)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _with_steps(nodes: DataFrame, parents: DataFrame | None, tops: DataFrame) -> DataFrame:
    """``nodes`` with ``subroot``, ``root`` and the ``steps`` from each node to the root.

    ``parents`` already has them, as has ``tops`` for every tree's root.
    """
    above = ("steps", "subroot", "root")
    done = nodes.where("run = 1").join(tops, "tree").select(*nodes.columns, *above)
    if parents is None:
        return done
    slot = (F.col("at") % FANOUT).cast("int")
    siblings = F.concat_ws("", *[F.when(slot != i, F.col(s)) for i, s in enumerate(f"_{s}" for s in _SLOTS)])
    step = F.struct(slot.alias("slot"), siblings.alias("siblings"))
    parents = parents.select("tree", F.col("at").alias("_above"), *[F.col(s).alias(f"_{s}") for s in _SLOTS], *above)
    return (nodes.where("run > 1").withColumn("_above", F.floor(F.col("at") / FANOUT)).join(parents, ["tree", "_above"])
            .withColumn("steps", F.concat(F.array(step), "steps")).select(*nodes.columns, *above).unionByName(done))


def _proved(leaves: DataFrame, levels: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with their proofs, made from the highest level down."""
    parents = None
    for level in reversed(levels):
        parents = stored(_with_steps(level, parents, tops))
    return _with_steps(leaves, parents, tops)


def prove_documents(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                    also: dict[str, Column] | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, steps)`` per document, and the columns of ``also``.

    ``leaf`` digests the document's ``fields``, ``subroot`` all documents of its source and ``root`` the
    table. ``steps`` leads from the leaf to the root: per level the node's slot among its siblings, and
    their digests joined. :func:`climbed` follows it. ``also`` adds columns computed from ``docs``.

    A null source is a source of its own and comes first; sources follow by their UTF-8 bytes. A null
    ``doc_id`` comes first in its source, and rows with equal ids follow by their digests. Repeated rows
    are leaves of their own. A table without rows gives none. Other columns are ignored.
    """
    also = also or {}
    rows = docs.select("doc_id", "source", record_digest(*fields).alias("leaf"), *[c.alias(n) for n, c in also.items()])
    leaves = placed_in_groups(rows, ["source"], ["doc_id", "leaf"])
    # A source's text may be long, so trees are named by a digest; null has a name that is no digest.
    leaves = stored(leaves.select("doc_id", "source", *also, F.coalesce(F.sha2("source", 256), F.lit("-")).alias("tree"),
                                  F.col("place").alias("at"), F.col("group_size").alias("run"), F.col("leaf").alias("digest")))
    levels = _levels(leaves)

    sources = leaves.where("at = 0").select("tree", "source").join(_tops(leaves, levels), "tree")
    sources = placed_in_groups(sources.select(F.col("tree").alias("of"), "source", "digest", F.lit("all").alias("tree")),
                               ["tree"], ["source"])
    sources = stored(sources.select("of", "tree", F.col("place").alias("at"), F.col("group_size").alias("run"), "digest"))
    upper = _levels(sources)
    no_steps = F.array().cast("array<struct<slot: int, siblings: string>>").alias("steps")
    end = _tops(sources, upper).select("tree", F.col("digest").alias("root"), no_steps,
                                       F.lit(None).cast("string").alias("subroot"))
    tops = stored(_proved(sources, upper, end).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"),
                                                      "root", "steps"))
    return (_proved(leaves, levels, tops)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "steps", *also))


def proof_digest(steps: Column | str) -> Column:
    """One digest of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: s["siblings"]), ""), 256)
