"""Connected components of a membership graph, as Spark joins.

Nodes are linked when they share a group (an SSN, an identity hash). The
graph is kept bipartite, node to group, so a group of a million members is
one million edges, never the million squared pairs.

Every node points to a smaller or equal node, at first to itself. In each
round a node and the node it points to are hooked onto the smallest target
seen in the node's groups, and every pointer jumps to its target's target.
Trees therefore merge and flatten together, and the rounds grow with the
logarithm of the longest chain. Each round's pointers are checkpointed, so
the plan never grows with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         group: str = "group") -> DataFrame:
    """``(node, component)``: the smallest node id of each node's component.

    ``nodes`` has one column ``node``; ``memberships`` has ``(node, group)``
    pairs over these nodes. A node in no group is its own component. All
    aggregates combine map-side, and a hot group only meets the adaptive
    skew handling of one join.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = memberships.select(node, group).distinct().checkpoint(eager=True)
    pointers = nodes.select(node).distinct().select(F.col(node), F.col(node).alias("target"))
    pointers = pointers.checkpoint(eager=True)
    while True:
        ahead = pointers.select(F.col(node).alias("target"), F.col("target").alias("_beyond"))
        seen = pointers.join(ahead, "target")
        lowest = edges.join(seen, node).groupBy(group).agg(F.min("_beyond").alias("_lowest"))
        hooks = (edges.join(lowest, group).groupBy(node).agg(F.min("_lowest").alias("_lowest"))
                 .join(pointers, node))
        offers = (seen.select(node, F.col("_beyond").alias("_offer"))
                  .unionByName(hooks.select(node, F.col("_lowest").alias("_offer")))
                  .unionByName(hooks.select(F.col("target").alias(node), F.col("_lowest").alias("_offer"))))
        updated = (pointers.join(offers.groupBy(node).agg(F.min("_offer").alias("_offer")), node)
                   .select(node, F.least("target", "_offer").alias("target"),
                           (F.col("_offer") < F.col("target")).alias("_moved"))
                   .checkpoint(eager=True))
        settled = updated.where("_moved").isEmpty()
        pointers = updated.drop("_moved")
        if settled:
            return pointers.withColumnRenamed("target", "component")
