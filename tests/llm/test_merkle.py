"""The Merkle manifest against a tree built by hand, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        last = found[-1]
        found.append([digest("".join(last[i:i + 3])) for i in range(0, len(last), 3)])
    return found


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = levels([leaf(r) for r in groups[name]])
    top = levels([trees[name][-1][0] for name in names])
    out = []
    for k, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            steps = []
            for tree, at in ((trees[name], i), (top, k)):
                for level in tree[:-1]:
                    start = at - at % 3
                    steps.append("".join(level[start:at]) + "_" + "".join(level[at + 1:start + 3]))
                    at //= 3
            out.append((row[0], leaf(row), trees[name][-1][0], top[-1][0], steps))
    return out


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_witnesses_match_a_whole_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    rows = [(i * 7 % 101, "big", "en", i, f"text {i}\n", "x", 0) for i in range(40)]
    rows += [(i, s, None, None, t, None, 1) for i, (s, t) in enumerate(
        [(None, "a"), (None, None), ("", ""), ("é", "b"), ("z", "c"), ("Z", "d" * 50_000)])]
    rows += [rows[3], (rows[3][0], "big", "de", 1, "same id, other text", "x", 0)]
    rows += [(None, "big", "en", 0, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.manifest(docs, keep=["lang"])
    folded = got.withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.witness) for r in folded), key=repr) == sorted(
        expected(rows), key=repr)
    assert all(r.folded == r.root for r in folded)


def test_changed_document_does_not_fold_to_the_root(spark):
    rows = [(i, "a", "en", 1, f"text {i}", "", 0) for i in range(5)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA))
    other = merkle.fold(F.lit(leaf((2, "a", "en", 1, "text 3"))), F.col("witness"))
    assert found.where(other == F.col("root")).count() == 0


def test_single_and_no_documents(spark):
    one = merkle.manifest(spark.createDataFrame([(1, "a", None, None, None, "", 0)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root and one.witness == []
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
