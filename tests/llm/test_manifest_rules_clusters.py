"""Merkle proofs, URL rules and clusters against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_panel.llm import centroids, merkle, url_rules


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings from the leaf up."""
    nodes, proofs, place = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            proofs[i] += run[:at % 16] + run[at % 16 + 1:]
            place[i] = at // 16
        nodes = [sha(*nodes[at:at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0], proofs


def rows_with(sizes):
    """Sources of the given sizes: null, empty, and ordinary names, with ids in random order."""
    names = [None, "", "é", "a", "Z", *[f"s{i}" for i in range(len(sizes))]]
    rows = [(None if i == 3 else i, source, f"text {i} é" if i % 7 else None, "clash")
            for i, source in enumerate(s for s, n in zip(names, sizes) for _ in range(n))]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("digits, sizes", [(3, [1, 16, 17, 300, 2]), (1, [1, 16, 17, 300, 2]), (1, [5000]), (1, [1] * 40), (3, [1]), (3, [0])])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, digits, sizes):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", 16 ** digits)
    rows = rows_with(sizes)
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    leaves = table.withColumn("leaf", merkle.row_digest([F.col("doc_id"), F.col("text")]))
    found = merkle.merkle_proofs(leaves, "source", "doc_id").withColumn("proof", merkle.proof_text(F.col("path")))
    got = {(r.doc_id, r.source): r for r in found.withColumn("again", merkle.folded(F.col("leaf"), F.col("path")))
           .withColumn("wrong", merkle.folded(F.sha2("leaf", 256), F.col("path"))).collect()}
    assert len(got) == len(rows)

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    by_source = defaultdict(list)
    for doc_id, source, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source[source].append((doc_id, sha(field(doc_id), field(text))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in by_source[s]]) for s in order}
    root, upper = tree([trees[s][0] for s in order]) if order else (None, [])
    for s, above in zip(order, upper):
        for (doc_id, leaf), proof in zip(by_source[s], trees[s][1]):
            row = got[doc_id, s]
            assert (row.leaf, row.subroot, row.root) == (leaf, trees[s][0], root)
            assert row.proof == "".join(proof + above)
            assert row.again == root != row.wrong


def test_repeated_rows_are_leaves_of_their_own(spark):
    leaves = spark.createDataFrame([(1, "a", "x")] * 20, "doc_id long, source string, leaf string")
    rows = merkle.merkle_proofs(leaves, "source", "doc_id").collect()
    assert len(rows) == 20 and {r.root for r in rows} == {tree(["x"] * 20)[0]}


URLS = [
    "http://net/", "https://a.b.NET/x", "http://xnet/", "http://example.net/en/", "http://w.example.net/en/a?b#c", "http://example.net/en",
    "http://example.com/de/1", "http://example.com/fr/", "https://www.org/fr/x", "no url", "", None, "://", "http://?q=net/", "http://net", "http://net?/",
    "http://a.net:80/", "x://y://z.net/", "http://" + "a." * 5000 + "net/" + "d/" * 5000, "http://both.io/a/b", "http://both.io/a/bc/d", "http://..net//en/",
]
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("both.io", "/a/b", "allow"), ("both.io", "/a/b", "block"), ("io", "/a/bc/d/", "allow"), ("both.io", "/a/bc", "allow"),
         ("org", "/fr/", "allow"), (None, "/", "block"), ("net", None, "block"), ("com", "", "allow"), ("", "/", "block")]


def judged(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [rest.find(c) for c in "/?#" if c in rest]
    host = rest[:min(ends, default=len(rest))].lower()
    path = rest[len(host):]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules if h and p is not None
            and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


@pytest.mark.parametrize("rules", [RULES, RULES[:4], []])
def test_url_rules_equal_a_plain_search(spark, rules):
    pages = spark.createDataFrame([(i, url, "clash", "clash") for i, url in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string, Rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert sorted(found.columns) == ["host", "page_id", "path", "rule", "url", "verdict"]
    rows = found.collect()
    assert len(rows) == len(URLS) + 1
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == judged(row.url, rules), row.url
    assert url_rules.judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def plain_clusters(rows, k, rounds):
    rows = [(i, [int(np.floor(np.float64(x) * 1024)) for x in v]) for i, v in rows]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]
    middle = [v for _, v in first]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle)) for _, v in rows]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, v), (_, n) in zip(rows, assign()):
            members[n].append(v)
        for n, vs in members.items():
            middle[n] = [sum(c) // len(vs) for c in zip(*vs)]
    return [(i, n, d) for (i, _), (d, n) in zip(rows, assign())], middle


@pytest.mark.parametrize("n, spread", [(400, 1.0), (400, 3e5), (5, 1.0), (1, 1.0)])
def test_clusters_equal_plain_k_means(spark, n, spread):
    pick = np.random.default_rng(n)
    middles = pick.normal(size=(6, 5)) * spread
    rows = [(i, (middles[i % 6] + pick.normal(size=5) * spread / 9).astype(np.float32).tolist()) for i in range(n)]
    rows += [rows[0], (None, rows[0][1])]
    odd = [(900, None), (901, [1.0]), (902, [None] * 5), (903, [float("nan")] * 5), (904, [float("inf")] * 5)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(3)
    vectors, clusters = centroids.cluster_vectors(table, k=4, rounds=3, length=5)
    want, middle = plain_clusters(rows, 4, 3)
    assert Counter(tuple(r) for r in vectors.collect()) == Counter(want)
    for row in clusters.collect():
        assert row.centroid == middle[row.cluster]
        assert row.cluster_inertia == sum(d for _, c, d in want if c == row.cluster) and row.inertia == sum(d for *_, d in want)


def test_no_vectors_give_no_clusters(spark):
    vectors, clusters = centroids.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert vectors.count() == clusters.count() == 0
