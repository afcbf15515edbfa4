"""The dataset manifest and the tree of conversations against plain versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billing_lakehouse.llm.conversation_tree import prefix_tree
from billing_lakehouse.llm.dataset_manifest import climbed, proof_digest, prove_documents, record_digest
from billing_lakehouse.llm.places import placed_in_groups, running_sums
from billing_lakehouse.llm.tour import places_from_end

DOCS = "doc_id long, text string, lang string, source string, n_chars long, at string, tree int"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _climb(level: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of digests, and each one's siblings from the bottom up."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, p in enumerate(at):
            first = p // 16 * 16
            proofs[i].append("".join(d for j, d in enumerate(level[first:first + 16], first) if j != p))
            at[i] = p // 16
        level = [_h(*level[i:i + 16]) for i in range(0, len(level), 16)]
    return level[0], proofs


def _plain_manifest(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[3]].append((r[0] is not None, r[0] or 0, _h(*map(_field, (r[0], r[3], r[2], r[4], r[1])))))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _climb([d for *_, d in sorted(by_source[s])]) for s in sources}
    root, upper = _climb([trees[s][0] for s in sources])
    return [(i if known else None, leaf, trees[s][0], root, _h(*proof, *upper[k]))
            for k, s in enumerate(sources)
            for (known, i, leaf), proof in zip(sorted(by_source[s]), trees[s][1], strict=True)]


def _made_up_documents():
    """Sources of 300, 17, 16, 1 and 2 documents, nulls, an empty text and repeated rows."""
    rows = [(i, f"Text {i} é", "en", "hot", i, "x", 1) for i in range(300)]
    rows += [(1000 + i, None if i == 3 else "", None, "b", None, "x", 1) for i in range(17)]
    rows += [(2000 + i, "One", "fr", None, 3, None, None) for i in range(16)]
    rows += [(3000, "Z" * 100_000, "de", "Ω", 5, "x", 1), (None, "A", "en", "a", 1, "x", 1), (7, "A", "en", "a", 1, "x", 1)]
    return rows + [rows[5], rows[5]]


def test_manifest_equals_plain_trees(spark):
    rows = _made_up_documents()
    got = [tuple(r) for r in prove_documents(spark.createDataFrame(rows, DOCS)).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("steps")).collect()]
    assert sorted(got, key=str) == sorted(_plain_manifest(rows), key=str)


def test_only_unchanged_documents_climb_to_the_root(spark):
    docs = spark.createDataFrame(_made_up_documents(), DOCS)
    text = F.when(F.col("doc_id") < 10, F.lower("text")).otherwise(F.col("text"))
    proved = prove_documents(docs, also={"found": record_digest("doc_id", "source", "lang", "n_chars", text)})
    rows = proved.select("doc_id", (climbed("found", "steps") == F.col("root")).alias("same")).collect()
    assert {r.doc_id for r in rows if not r.same} == set(range(10))


def test_manifest_of_few_documents(spark):
    assert prove_documents(spark.createDataFrame([], DOCS)).count() == 0
    one = prove_documents(spark.createDataFrame([(1, None, None, None, None, None, None)], DOCS)).first()
    assert one.leaf == one.subroot == one.root == _h("1:1", "-", "-", "-", "-") and one.steps == []


def _plain_tree(conversations: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for child in children[node]:
            more = totals(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    rows = []
    for node, ids in list(members.items()):
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("short_list", [4, 1 << 16])
def test_conversation_tree_equals_plain_tree(spark, short_list):
    """Made-up chats: many copies, shared beginnings, nulls, repeated turns and one long chat."""
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", f"turn {t} of {c % (t + 1)} é") for c in range(60) for t in range(c % 7)]
    rows += [(100 + i, 0, "user", "Hello") for i in range(40)]
    rows += [(200, None, None, "x"), (200, 1, "user", None), (200, 1, "user", None), (201, 5, "", "x"), (None, 0, "user", "lost")]
    rows += [(300, t, "user", str(t)) for t in range(200)]
    spoken = defaultdict(list)
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        spoken[c].append((role or "", text or ""))
    for silent in (0, 7, 400):
        spoken[silent] = spoken[silent]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string")
    silent = spark.createDataFrame([(c,) for c in spoken], "conv_id long")
    got = prefix_tree(turns, silent, short_list=short_list)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _plain_tree(spoken)


def test_tree_of_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_places_and_sums_of_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [(None, i) for i in range(20)] + [("b", 3), ("b", 3)]
    placed = placed_in_groups(spark.createDataFrame(rows, "g string, v long").repartition(8), ["g"], ["v"])
    for r in placed.where("g is null or g = 'hot'").collect():
        assert (r.place, r.group_size, r.group_last.v) == ((r.v, 500, 499) if r.g else (r.v, 20, 19))
    assert sorted(r.place for r in placed.where("g = 'b'").collect()) == [0, 1]
    sums = running_sums(placed.where("g = 'hot'"), ["g"], "place", {"total": F.col("v")}, block=16)
    assert all(r.total == r.v * (r.v + 1) // 2 for r in sums.collect()) and sums.count() == 500


@pytest.mark.parametrize("length", [1, 2, 300])
def test_list_places_are_distances_to_the_end(spark, length):
    links = spark.createDataFrame([(f"i{i}", f"i{i + 1}" if i + 1 < length else None) for i in range(length)], "item string, next string")
    got = {r.item: r.left for r in places_from_end(links.repartition(4), short=8).collect()}
    assert got == {f"i{i}": length - 1 - i for i in range(length)}
