"""The Merkle manifest against a tree built one digest at a time. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerworks.llm.manifest import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of some nodes, and per node its siblings on the way up."""
    paths, level = [[] for _ in nodes], [(n, [i]) for i, n in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 3):
            run = level[i:i + 3]
            for j, (_, below) in enumerate(run):
                for leaf_at in below:
                    paths[leaf_at].append(([n for n, _ in run[:j]], [n for n, _ in run[j + 1:]]))
            above.append((h(*(n for n, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], paths


def expected(rows, received):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), leaf(received(row))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(sources[s])]) for s in order]
    root, tops = tree([t[0] for t in trees])
    for source, (subroot, paths), top in zip(order, trees, tops):
        for (known, doc_id, node, copy), path in zip(sorted(sources[source]), paths):
            folded = copy
            for left, right in path + top:
                folded = h(*left, folded, *right)
            yield doc_id if known else None, node, subroot, root, h(*(n for a, b in path + top for n in a + b)), folded, folded == root


def documents(n):
    odd = [(None, None, None, None, None), (None, "é", "de", 0, ""), (7, "news", None, 1, "a\nb"), (7, "news", None, 1, "a\nb"), (7, "news", "x", 1, "é\n")]
    return odd + [(i, "hot" if i % 3 else ("", None, "web", f"s{i % 40}")[i % 4], "en", i, f"text {i}\n" * (i % 5)) for i in range(10, 10 + n)]


@pytest.mark.parametrize("n", [0, 1100])
def test_manifest_matches_plain_trees(spark, n):
    rows = documents(n)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    damaged = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = dataset_manifest(docs, received={"text": damaged})
    plain = expected(rows, lambda r: (*r[:4], r[4].replace("\n", "") if r[4] and r[0] and r[0] % 2 == 0 else r[4]))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain))


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "a", "b", 2, "c", "", "")], SCHEMA)
    row = dataset_manifest(docs).first()
    assert row["leaf"] == row["root"] == leaf([1, "a", "b", 2, "c"]) and row["proof_sha256"] == h("") and row["verified"]
    assert dataset_manifest(docs.where("doc_id > 1")).collect() == []
