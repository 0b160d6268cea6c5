"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, ratio):
    found, forms = {}, {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        if best is not None and counts[best] >= ratio * n:
            forms[word] = best
        found[word] = (n, len(around))
    rows = set()
    for word, (n, n_near) in found.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, n_near, counts.get(forms.get(word))))
    return rows


def test_variants_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    counts = Counter()
    for _ in range(400):  # Few letters, so that runs of equal letters and ties occur.
        word = "".join(draw.choice(list("abÿ"), draw.integers(3, 8)))
        counts[word] += int(draw.choice([1, 2, 2, 25, 300]))
    counts["x" * 3000] = 40
    counts["x" * 1500 + "y" + "x" * 1499] = 2
    counts["x" * 2999] = 3
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(None, 0), ("", 1), ("", 2)]
    words = spark.createDataFrame(rows, "word string, n long").repartition(5)
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    got = spelling.spelling_variants(words, shortest=4, fewest=2, ratio=10).collect()
    assert len(got) == len(kept) and {tuple(r) for r in got} == expected(kept, 10)


def test_chain_of_forms_ends_at_the_last(spark):
    counts = {"abcdefg": 2, "abcdefgh": 20, "abcdefghi": 200, "abcdefghij": 2000}
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {tuple(r) for r in got} == expected(counts, 10)
    assert {r.root for r in got} == {"abcdefghij"}


def test_words_with_a_common_node_pair_across_batches():
    rows = np.array([[1, 1, 10, 1], [1, 1, 11, 0], [1, 1, 12, 2], [2, 1, 10, 2], [2, 1, 13, 0]], np.int64)
    batches = [spelling.pa.RecordBatch.from_arrays([spelling.pa.array(c) for c in part.T],
                                                   ["prefix", "suffix", "id", "kind"]) for part in np.split(rows, 5)]
    got = [(r["a"], r["b"]) for b in spelling._joined_words(iter(batches)) for r in b.to_pylist()]
    assert sorted(got) == [(10, 11), (10, 12)]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    text = "Straße ÉTÉ x2 don't " + "A" * 50_000
    got = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(
        spelling.letter_runs(F.col("text")), spelling.letter_runs(F.col("text"), 4)).collect()
    assert got[0][0] == ["straße", "ÉtÉ", "x", "don", "t", "a" * 50_000]
    assert got[0][1] == ["straße", "a" * 50_000]
    assert [r[0] for r in got[1:]] == [[], []]
