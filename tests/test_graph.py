"""Connected components against a union-find brute force."""

from __future__ import annotations

import random

from billing_lakehouse.operators.graph import connected_components


def _union_find(nodes, members):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for n, g in members:
        groups.setdefault(g, []).append(n)
    for ns in groups.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(ns) for ns in comp.values() for n in ns}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(300)]
    members = [(rnd.choice(nodes), f"g{rnd.randrange(200)}") for _ in range(260)]
    # a long chain and one hot group holding a third of the nodes
    members += [(nodes[i], f"chain{i}") for i in range(40)] + [(nodes[i + 1], f"chain{i}") for i in range(40)]
    members += [(n, "hot") for n in nodes[::3]]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(members, "node string, group string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(nodes, members)


def test_isolated_nodes_are_their_own_component(spark):
    got = connected_components(spark.createDataFrame([("b",), ("a",)], "node string"),
                               spark.createDataFrame([], "node string, group string"))
    assert {r.node: r.component for r in got.collect()} == {"a": "a", "b": "b"}


def test_long_chain_settles(spark):
    nodes = [f"n{i * 7919 % 1000:03d}" for i in range(1000)]
    members = [(nodes[i + j], f"link{i}") for i in range(999) for j in (0, 1)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(members, "node string, group string"))
    assert {r.component for r in got.collect()} == {"n000"} and got.count() == 1000
