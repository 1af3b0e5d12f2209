"""The dataset manifest, URL rules and conversation trie against brute force, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from paddock.llm import merkle, turn_trie, url_rules


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha("".join(last[k:k + 8])) for k in range(0, len(last), 8)])
    return levels


def _path(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    pairs = []
    for level in levels[:-1]:
        run = place - place % 8
        pairs.append(("".join(level[run:place]), "".join(level[place + 1:run + 8])))
        place //= 8
    return pairs


def test_leaf_tells_missing_from_written_values(spark):
    row = spark.createDataFrame([(None, "-", "é", 12)], "a string, b string, c string, d long")
    assert row.select(merkle.leaf_digest(*map(F.col, "abcd"))).first()[0] == _sha("-1:-2:é2:12")


@pytest.mark.parametrize("sizes", [{"a": 5000, None: 1, "b": 9}, {"a": 1}, {"a": 4096, "é": 8}])
def test_proofs_equal_brute_force_and_find_changes(spark, sizes):
    """More leaves than one partition holds, a group of one, and a tree that fills its partition."""
    rows = [(k * 7 % 10_007, group, f"{group}{k}", 1, 2) for group, size in sizes.items() for k in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place int, digest int").repartition(7)
    now = F.when(F.col("doc_id") % 3 == 0, "changed").otherwise(F.col("text"))
    got = merkle.prove(docs, merkle.leaf_digest(F.col("text")), "lang", carried=merkle.leaf_digest(now)).withColumn(
        "folded", merkle.fold(F.col("proof"), F.col("carried"))).collect()
    leaf = lambda row: _sha(f"{len(row[2].encode())}:{row[2]}")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r[0], leaf(r)) for r in rows if r[1] == g) for g in groups}
    trees = {g: _levels([digest for _, digest in members[g]]) for g in groups}
    top = _levels([trees[g][-1][0] for g in groups])
    want = {digest: (doc, trees[g][-1][0], _path(trees[g], k) + _path(top, groups.index(g)))
            for g in groups for k, (doc, digest) in enumerate(members[g])}
    assert len(got) == len(rows)
    for row in got:
        doc, subroot, path = want[row["leaf"]]
        assert (row["doc_id"], row["subroot"], row["root"]) == (doc, subroot, top[-1][0])
        assert [tuple(p) for p in row["proof"]] == path
        assert (row["folded"] == row["root"]) == (doc % 3 != 0)


def test_repeated_rows_and_empty_tables_in_a_manifest(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", None)], "doc_id long, lang string, text string")
    proofs = merkle.prove(docs, merkle.leaf_digest(F.col("text")), "lang")
    assert proofs.where(merkle.fold(F.col("proof"), F.col("leaf")) == F.col("root")).count() == 3
    assert merkle.prove(docs.limit(0), merkle.leaf_digest(F.col("text")), "lang").count() == 0


def test_longest_rule_decides(spark):
    rules = [("example.com", "/", "block"), ("Example.com", "/a/", "allow"), ("sub.example.com", "/a/b", "block"), ("com", "/a/bcdefgh", "allow"),
             ("same.org", "/", "allow"), ("same.org", "/", "block"), ("all.net", None, "block"), ("", "/", "block"), (None, None, "block")]
    cases = {"http://example.com/": "block", "http://EXAMPLE.com/a/x?q": "allow", "http://x.sub.example.com/a/bc#d": "block",
             "http://badexample.com/": "allow", "http://example.com": "allow", "x://same.org/a": "block", "http://all.net": "block",
             "http://x.com/a/bcdefgh/i": "allow", "no address": "allow", "": "allow", None: "allow", "http://a.b.c/" + "d/" * 20_000: "allow"}
    pages = spark.createDataFrame([(k, url, "x", "y") for k, url in enumerate([*cases, *cases])], "page_id long, url string, host string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: r for r in url_rules.judge_urls(pages, table).collect()}
    assert [got[k]["verdict"] for k in range(2 * len(cases))] == [*cases.values(), *cases.values()]
    assert got[1]["rule"] == "example.com/a/" and got[8]["rule"] is None and (got[1]["host"], got[1]["path"]) == ("example.com", "/a/x")
    assert {r["verdict"] for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_trie_equals_brute_force(spark):
    """Copies, common openings, early ends, a very long conversation and one without turns."""
    draw = random.Random(4)
    talks = {c: [(draw.choice(["user", None]), draw.choice("ab")) for _ in range(draw.randint(1, 7))] for c in range(90)}
    talks |= {c: talks[5] for c in range(100, 4000, 3)} | {4001: [("user", "a")] * 700, 4002: [("user", "a")] * 600 + [("user", "é" * 9)], 4003: []}
    rows = [(c, None if k == 0 else k, role, text, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, node string").repartition(5)
    members: dict = {}
    for c, turns in talks.items():
        way = [(role or "", text) for role, text in turns]
        for depth in range(len(way) + 1):
            members.setdefault(tuple(way[:depth]), []).append(c)
    children: dict = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below, want = {}, []
    for node in sorted(members, key=len, reverse=True):
        under = [below[child] for child in children.get(node, ())]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (sum(n for n, _ in under) or 1, own + sum(s for _, s in under))
        ends = sorted(c for c in members[node] if len(talks[c]) == len(node))
        want.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(under), *below[node],
                     _sha(",".join(map(str, ends)))))
    got = turn_trie.build_trie(table, spark.createDataFrame([(4003,)], "conv_id long"))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert turn_trie.build_trie(table.limit(0)).count() == 0
