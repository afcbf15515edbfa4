"""The tree of shared beginnings of conversations, and what training on each beginning once would save.

A node stands for a sequence of first turns that at least one conversation begins with. Totals over a
node's subtree come from an Euler tour: every node is entered and left once, the tour's arcs form a
linked list, and once the arcs are placed a subtree's total is the difference of two running sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .places import placed_in_groups, running_sums
from .storage import stored
from .tour import SHORT_LIST, places_from_end

#: Conversation ids that are joined to one piece of text before hashing, and children that meet one copy of their parent.
PIECE = 4096


def _node(depth: str, low: str, high: str):
    """The name of a node: its depth and two sums over hashes of its turns and their places."""
    return F.md5(F.concat_ws("|", depth, low, high).cast("binary"))


def _beginnings(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``(members, ends)``: every beginning of every conversation, and the node that each one ends at."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = placed_in_groups(rows, ["conv_id"], ["turn", "role", "text"]).withColumn("depth", F.col("place") + 1)
    parts = {name: F.xxhash64(F.lit(name), "depth", "role", "text").cast("decimal(20,0)") for name in ("low", "high")}
    rows = rows.select("conv_id", "depth", "place", "group_size", F.octet_length("text").cast("long").alias("last_bytes"),
                       *[part.alias(f"own_{name}") for name, part in parts.items()])
    sums = running_sums(rows, ["conv_id"], "place", {name: F.col(f"own_{name}") for name in parts})
    before = {name: F.col(name) - F.col(f"own_{name}") for name in parts}
    zero = F.lit(0).cast("decimal(31,0)")
    members = (sums.withColumns({name: F.col(name).cast("decimal(31,0)") for name in parts})
               .withColumns({f"before_{name}": c.cast("decimal(31,0)") for name, c in before.items()})
               .select("conv_id", "depth", "last_bytes", _node("depth", "low", "high").alias("node"),
                       _node("place", "before_low", "before_high").alias("parent"),
                       (F.col("depth") == F.col("group_size")).alias("ends")))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    spoken = members.where("depth = 1").select("conv_id", F.lit(False).alias("silent"))
    roots = (ids.join(spoken, "conv_id", "left")
             .withColumns({"depth": F.lit(0).cast("long"), "low": zero, "high": zero})
             .select("conv_id", "depth", F.lit(0).cast("long").alias("last_bytes"), _node("depth", "low", "high").alias("node"),
                     F.lit(None).cast("string").alias("parent"), F.coalesce("silent", F.lit(True)).alias("ends")))
    members = stored(members.unionByName(roots))
    return members, members.where("ends").select("node", "conv_id")


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's pieces of text, which follow each other, with commas between them."""
    node, state = None, None
    for batch in batches:
        done: dict[str, list[str]] = {"node": [], "ends_sha256": []}
        for name, piece in zip(batch["node"].to_pylist(), batch["piece"].to_pylist()):
            if name == node:
                state.update(b",")
            else:
                if node is not None:
                    done["node"].append(node)
                    done["ends_sha256"].append(state.hexdigest())
                node, state = name, hashlib.sha256()
            state.update(piece.encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema({"node": pa.string(), "ends_sha256": pa.string()}))
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: a digest of the ids of all conversations that end at a node.

    One digest can only be computed in order. Ids are therefore joined to long pieces first, which all
    tasks do, and the task that hashes a node's pieces holds one at a time.
    """
    piece = F.floor(F.col("place") / PIECE).alias("at")
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = placed_in_groups(ends, ["node"], ["conv_id"]).groupBy("node", piece).agg(text.alias("piece"))
    return (pieces.repartition("node").sortWithinPartitions("node", "at").select("node", "piece")
            .mapInArrow(_hash_pieces, "node string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, short_list: int = SHORT_LIST) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``: ``(conv_id, turn, role, text)``.

    A conversation's turns ascend by ``turn`` (null first), then role and text. A null role or text is
    empty; a repeated row is one more turn; rows without ``conv_id`` and other columns are ignored.
    ``conversations`` names ids that count even if they have no turns. Without any id there are no rows.

    Columns: ``conv_id``, the smallest id that begins so; ``depth``, the number of turns (the root has none);
    ``parent_conv_id``; ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``, the childless
    nodes of its subtree; ``saved_tokens``, summed over the subtree, the bytes of a node's last text
    times the conversations that repeat it; ``ends_sha256``, a digest of the ids that end here, ascending
    and joined by commas.
    """
    members, ends = _beginnings(turns, conversations)
    nodes = members.groupBy("node").agg(F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
                                        F.count("*").alias("n_convs"), F.max("last_bytes").alias("last_bytes"))
    nodes = stored(placed_in_groups(nodes, ["parent"], ["conv_id", "node"]).drop("group_last"))
    children = nodes.where("depth > 0")
    firsts = children.where("place = 0").select(F.col("parent").alias("node"), F.col("node").alias("child"),
                                                F.col("group_size").alias("n_children"))
    nodes = stored(nodes.join(firsts, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # Each node is entered ("+") and left ("-"). From entering a node the tour goes on to its first child,
    # from leaving it to its next sibling, else it leaves the parent.
    def enter(node):
        return F.concat(F.lit("+"), node)

    def leave(node):
        return F.concat(F.lit("-"), node)

    following = children.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    node = F.col("node")
    links = (nodes.select(enter(node).alias("item"), F.coalesce(enter(F.col("child")), leave(node)).alias("next"))
             .unionByName(nodes.join(following, ["parent", "place"], "left")
                          .select(leave(node).alias("item"), F.coalesce(enter(F.col("sibling")), leave(F.col("parent"))).alias("next"))))
    places = places_from_end(links, short_list)

    # Running sums from the tour's end: what a node's entering has more than its leaving lies in its subtree.
    entered = F.col("item").startswith("+")
    own = nodes.select(enter(node).alias("item"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("last_bytes")).alias("saved"))
    arcs = places.join(own, "item", "left").withColumn("tour", F.lit(0))
    sums = running_sums(arcs, ["tour"], "left", {name: F.coalesce(name, F.lit(0)) for name in ("leaf", "saved")})
    signed = {name: F.sum(F.when(entered, F.col(name)).otherwise(-F.col(name))) for name in ("leaf", "saved")}
    totals = (sums.groupBy(F.substring("item", 2, 32).alias("node"))
              .agg(signed["leaf"].alias("n_leaves"), signed["saved"].alias("saved_tokens")))

    # A parent with many children is copied once per block of them, so that no task gets them all.
    block = F.floor(F.col("place") / PIECE)
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_children") - 1) / PIECE)))
    parents = (nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                    copies.alias("block")))
    return (nodes.withColumn("block", block).join(parents, ["parent", "block"], "left")
            .join(totals, "node").join(_end_digests(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
