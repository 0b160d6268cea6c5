"""Spelling variants: words one letter apart, each led to the form it stands for.

A dictionary of trie-node pairs finds the neighbours. A word's prefixes are
nodes of a forward trie and its suffixes nodes of a reversed one; every node has
an integer number, so any way to cut a word is a pair of integers:

* a skip leaves out one letter: (node before it, node after it);
* a split leaves out nothing: (node up to here, node from here on).

Two words with a skip in common differ in that letter; a skip equal to a split
means that one word has the letter and the other lacks it. At most one word per
letter of the alphabet shares a skip, so no pair of nodes has many words.

A node's number is a 64-bit fingerprint of the letters on its path: all tasks
number alike without sharing a trie. As two nodes could share a number, the
words of each joined pair are compared in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]"
OTHER_SKIP, SKIP, SPLIT = 0, 1, 2
CHUNK_LETTERS = 1 << 20


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """Maximal runs of at least ``shortest`` Latin letters, A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return F.transform(runs, ascii_lower)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The words of a batch in portions of bounded length (or a single longer word)."""
    ids, words = batch["id"].to_numpy(), batch["word"].to_pylist()
    start = letters = 0
    for i, word in enumerate(words):
        if letters and letters + len(word) > CHUNK_LETTERS:
            yield ids[start:i], words[start:i]
            start, letters = i, 0
        letters += len(word)
    if words:
        yield ids[start:], words[start:]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All skips and splits of the words, as rows (prefix, suffix, id, kind)."""
    for ids, words in (chunk for batch in batches for chunk in _chunks(batch)):
        size = np.array([len(w) for w in words])
        end = np.cumsum(size)
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        of = np.repeat(np.arange(len(words)), size)
        at = np.arange(len(code)) - (end - size)[of]
        letter = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        letter ^= letter >> np.uint64(29)
        # Sums modulo 2**64: up to a letter from the left, and after it from the right.
        down = letter * _powers(0xD1342543DE82EF95, size.max())[at]
        up = letter * _powers(0xAF251AF3B0F025B5, size.max())[size[of] - 1 - at]
        downs, ups = (np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (down, up))
        before = downs[:-1] - downs[end - size][of]
        after = ups[end][of] - ups[1:]
        whole = downs[end] - downs[end - size]
        # Leaving out any letter of "ee" gives the same word: only the last one counts.
        last = np.ones(len(code), bool)
        last[:-1] = (code[1:] != code[:-1]) | (of[1:] != of[:-1])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([before, before, whole]).view(np.int64)),
            pa.array(np.concatenate([after, after + up, np.zeros_like(whole)]).view(np.int64)),
            pa.array(np.concatenate([ids[of], ids[of], ids])),
            pa.array(np.concatenate([np.where(last, SKIP, OTHER_SKIP),
                                     np.full(len(code) + len(ids), SPLIT)]).astype(np.int8)),
        ], ["prefix", "suffix", "id", "kind"])


def _joined_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words with a pair of nodes in common, from rows sorted by the nodes."""
    rest = np.zeros((0, 4), np.int64)
    for batch in batches:
        rows = np.concatenate([rest, np.stack([batch[c].to_numpy().astype(np.int64) for c in
                                               ("prefix", "suffix", "id", "kind")], axis=1)])
        # The last pair of nodes may go on in the next batch.
        open_rows = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        rows, rest = rows[~open_rows], rows[open_rows]
        yield _pairs(rows)
    yield _pairs(rest)


def _pairs(rows: np.ndarray) -> pa.RecordBatch:
    found = []
    for step in range(1, len(rows)):
        first = np.flatnonzero((rows[step:, :2] == rows[:-step, :2]).all(axis=1))
        if not len(first):
            break
        a, b = rows[first], rows[first + step]
        skips = (a[:, 3] != SPLIT) & (b[:, 3] != SPLIT)
        near = skips | (a[:, 3] + b[:, 3] == SKIP + SPLIT)
        found.append(np.stack([a[near, 2], b[near, 2]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words exactly one inserted, deleted or replaced letter apart.

    ``vocabulary`` has distinct words (id, word, n). Returns each pair once, as
    the structs a and b of its rows.
    """
    nodes = vocabulary.select("id", "word").mapInArrow(_node_pairs, "prefix long, suffix long, id long, kind byte")
    pairs = (nodes.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix")
             .mapInArrow(_joined_words, "a long, b long"))
    for side in ("a", "b"):
        word = vocabulary.select(F.col("id").alias(side), F.struct("id", "word", "n").alias(f"{side}_word"))
        pairs = pairs.join(word, side)
    return (pairs.where(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
            .select(F.col("a_word").alias("a"), F.col("b_word").alias("b")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: rows (word, root).

    Every pass doubles the steps taken, and a form is many times as frequent as
    its word, so a few passes are enough.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left")
                         .select("word", F.coalesce("next", "root").alias("root"),
                                 F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the form it is probably a variant of.

    ``words`` has one row per occurrence in its column word; NULL rows and other
    columns are ignored. Words of at least ``shortest`` letters that occur at
    least ``fewest`` times are compared. A word's form is its most frequent near
    word (of equals the first in code-point order) if that occurs at least
    ``ratio`` times as often. Returns word, form (or NULL), root (the last form
    reached from the word, else the word), n, n_near (near words) and form_n. No
    words give no rows.
    """
    counted = (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= fewest))
    vocabulary = stored(counted.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    pairs = near_words(vocabulary)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a.id").alias("id"), F.col("b").alias("near")),
                                          F.struct(F.col("b.id").alias("id"), F.col("a").alias("near"))))
                        .alias("link")).select("link.*")
    best = both.groupBy("id").agg(F.count("*").alias("n_near"),
                                  F.min(F.struct((-F.col("near.n")).alias("order"), "near.word")).alias("best"))
    is_form = -F.col("best.order") >= ratio * F.col("n")
    found = stored(vocabulary.join(best, "id", "left")
                   .select("word", F.when(is_form, F.col("best.word")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(is_form, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
