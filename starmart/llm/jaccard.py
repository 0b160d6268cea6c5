"""Similarity join of documents on word n-grams, and the groups it links.

Two documents link when the Jaccard similarity of their sets of n-grams reaches a
threshold. A document's n-grams are put in one global order, rare ones first; two
linked documents then share an n-gram within a short prefix of both. An n-gram
that occurs in one document only can never be shared, so most documents have no
prefix left to join on. Document frequencies are exact: hashed n-grams are dealt
out by value in packed blocks, counted, and those found in several documents are
sent back to them.

Pairs that share a prefix n-gram pass length, positional and suffix filters and
are verified once. In a large group of copies not every pair is tried: each
document is first compared with the least unusual one that shares its n-gram, and
after that only documents still in different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.storage import stored, table

PROFILE = 16
BLOCK_BYTES = 16 << 20
CHUNK_BYTES = 1 << 20
TOKEN_BYTES = 6
BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class NgramHasher:
    """Distinct hashed word n-grams of many texts at once."""

    def __init__(self, n: int):
        self.n = n
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.letter = np.ones(256, dtype=bool)
        self.letter[[0x20, *range(0x09, 0x0E)]] = False
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) <= size:
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(size + 1, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sets(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the texts' sets, and all sets one after another, each ascending.

        ``ends`` has the start of each text in ``data`` and the end of the last.
        """
        texts = len(ends) - 1
        if not len(data):
            return np.zeros(texts, dtype=np.int64), np.empty(0, dtype=np.uint64)
        self._grow(len(data))
        data = self.lower[data]
        inside = self.letter[data]
        before = np.concatenate(([False], inside[:-1]))
        before[ends[:-1][ends[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False]))
        after[ends[1:][ends[1:] > 0] - 1] = False
        stops = np.flatnonzero(inside & ~after) + 1
        sums = np.concatenate((np.zeros(1, np.uint64),
                               np.cumsum((data + np.uint64(1)) * self.powers[:len(data)], dtype=np.uint64)))
        words = _mixed((sums[stops] - sums[starts]) * self.inverse[starts])
        owner = np.searchsorted(ends[:-1], starts, side="right") - 1
        counts = np.bincount(owner, minlength=texts)
        n = self.n
        grams = words[:max(0, len(words) - n + 1)].copy()
        for i in range(1, n):
            grams = grams * np.uint64(BASE) + words[i:i + len(grams)]
        whole = owner[:len(grams)] == owner[n - 1:] if len(grams) else np.empty(0, dtype=bool)
        grams, gram_owner = _mixed(grams)[whole], owner[:len(grams)][whole]
        first = np.concatenate(([0], np.cumsum(counts)))
        short = np.flatnonzero((counts > 0) & (counts < n))
        if len(short):
            more = []
            for t in short:
                h = int(counts[t])
                for w in words[first[t]:first[t + 1]]:
                    h = (h * BASE + int(w)) & _WRAP
                more.append(h)
            at = np.searchsorted(gram_owner, short)
            grams = np.insert(grams, at, _mixed(np.array(more, dtype=np.uint64)))
            gram_owner = np.insert(gram_owner, at, short)
        bounds = np.searchsorted(gram_owner, np.arange(texts + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            grams[a:b].sort()
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (gram_owner[1:] != gram_owner[:-1])
        return np.bincount(gram_owner[new], minlength=texts), grams[new]


def _by_size(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together, one text at least."""
    at = 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield at, to
        at = to


def _dealt(n: int, buckets: int):
    """Packed n-grams of each block of documents, a row for each bucket of hash values."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher(n)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            for a, b in _by_size(ends, BLOCK_BYTES):
                parts = [hasher.sets(data[ends[a + c]:ends[a + d]], ends[a + c:a + d + 1] - ends[a + c])
                         for c, d in _by_size(ends[a:b + 1], CHUNK_BYTES)]
                sizes = np.concatenate([p[0] for p in parts])
                grams = np.concatenate([p[1] for p in parts])
                bucket = (((grams >> np.uint64(48)) * np.uint64(buckets)) >> np.uint64(16)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                owner = np.repeat(np.arange(b - a), sizes)[order]
                packed = grams[order].view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES]
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                home = ids[a:b] % buckets
                rows = []
                for k in range(buckets):
                    own = owner[bounds[k]:bounds[k + 1]]
                    at = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else own
                    # Each document is also named once, with no n-grams, in its home bucket.
                    named = np.flatnonzero(home == k)
                    docs = np.concatenate((own[at], named)).astype(np.int64)
                    if len(docs):
                        counts = np.concatenate((np.diff(np.append(at, len(own))), np.zeros(len(named))))
                        rows.append((k, ids[a:b][docs].astype("<i8").tobytes(), sizes[docs].astype("<i4").tobytes(),
                                     counts.astype("<i4").tobytes(), packed[bounds[k]:bounds[k + 1]].tobytes()))
                if rows:
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (
                        pa.int32(), *[pa.binary()] * 4))], ["bucket", "docs", "sizes", "counts", "grams"])
    return deal


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _counted(parts: int):
    """Of one bucket, the n-grams found in several documents, packed for their documents.

    An n-gram's frequency is kept as its class, about four to each doubling.
    """
    def count(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        docs, sizes, counts = (_joined(rows.column(c), t) for c, t in (("docs", "<i8"), ("sizes", "<i4"),
                                                                       ("counts", "<i4")))
        packed = _joined(rows.column("grams"), np.uint8).reshape(-1, TOKEN_BYTES)
        grams = np.zeros((len(packed), 8), dtype=np.uint8)
        grams[:, :TOKEN_BYTES] = packed
        grams = grams.reshape(-1).view("<i8")
        order = np.argsort(grams)
        ranked = grams[order]
        start = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else order
        found = np.diff(np.append(start, len(ranked)))
        frequency = np.empty(len(grams), dtype=np.int64)
        frequency[order] = np.repeat(found, found)
        shared = frequency > 1
        owner = np.repeat(np.arange(len(docs)), counts)[shared]
        grams = grams[shared] | (bucket << 8 * TOKEN_BYTES)
        level = np.minimum(4 * np.log2(frequency[shared]), 255).astype(np.uint8)
        kept = np.bincount(owner, minlength=len(docs))
        use = (kept > 0) | (counts == 0)
        part = (docs.view("<u8") * np.uint64(BASE) >> np.uint64(32)) % np.uint64(parts)
        out = []
        by_part = part[owner]
        for p in np.unique(part[use]):
            mine, tokens = use & (part == p), by_part == p
            out.append((int(p), docs[mine].tobytes(), sizes[mine].tobytes(), kept[mine].astype("<i4").tobytes(),
                        grams[tokens].tobytes(), level[tokens].tobytes()))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 5))],
                        names=["part", "docs", "sizes", "counts", "grams", "levels"])
    return count


def _assembled(num: int, den: int):
    """Each document's shared n-grams, rare ones first; NULL if its prefix has none."""
    def assemble(rows: pa.Table) -> pa.Table:
        docs, sizes, counts, grams, levels = (
            _joined(rows.column(c), t) for c, t in (("docs", "<i8"), ("sizes", "<i4"), ("counts", "<i4"),
                                                    ("grams", "<i8"), ("levels", np.uint8)))
        ids, at = np.unique(docs, return_inverse=True)
        size = np.zeros(len(ids), dtype=np.int64)
        np.maximum.at(size, at, sizes)
        owner = np.repeat(at, counts)
        order = np.lexsort((grams, levels, owner))
        owner, grams = owner[order], grams[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        owner, grams = owner[new], grams[new]
        shared = np.bincount(owner, minlength=len(ids))
        alone = np.maximum(size - shared, 0)
        prefix = size - -(-num * size // den) + 1
        joins = (alone < prefix) & (size > 0)
        grams, owner = grams[joins[owner]], owner[joins[owner]]
        profile = np.bincount(owner * PROFILE + (grams & PROFILE - 1), minlength=len(ids) * PROFILE)
        ends = np.concatenate(([0], np.cumsum(np.where(joins, shared, 0))))
        return pa.table({
            "doc_id": ids, "n": size, "alone": alone, "prefix": prefix,
            "grams": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams), mask=pa.array(~joins)),
            "profile": pa.ListArray.from_arrays(
                pa.array(np.arange(len(ids) + 1) * PROFILE, pa.int32()), pa.array(profile, pa.int64()),
                mask=pa.array(~joins))})
    return assemble


def shared_ngrams(docs: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Per document its number of n-grams and those it shares with others, rare first."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_dealt(n, min(parts, 65_535)), "bucket int, docs binary, sizes binary, counts binary, grams binary")
            .groupBy("bucket").applyInArrow(
                _counted(parts), "part int, docs binary, sizes binary, counts binary, grams binary, levels binary")
            .groupBy("part").applyInArrow(
                _assembled(num, den), "doc_id long, n long, alone long, prefix long, grams array<long>, "
                                      "profile array<long>"))


def _may_link(a: str, b: str, num: int, den: int) -> Column:
    """Length, positional and suffix filter of two entries of one n-gram.

    The positional bound holds for the first n-gram that two documents share,
    so a linked pair passes there. The suffix filter sums, over classes of hash
    values, the smaller count of shared n-grams.
    """
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    needed = F.ceil((x("n") + y("n")) * num / (num + den) - 1e-6)
    length = F.greatest(x("n"), y("n")) * num <= F.least(x("n"), y("n")) * den
    position = F.least(x("n") - x("pos"), y("n") - y("pos")) >= needed
    common = F.aggregate(F.zip_with(x("profile"), y("profile"), lambda p, q: F.least(p, q)),
                         F.lit(0).cast("long"), lambda s, v: s + v)
    return F.when(length & position, common >= needed).otherwise(False)


def _verified(pairs: DataFrame, sets: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (a, b) whose similarity reaches the threshold."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("grams").alias("grams_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("grams").alias("grams_b"))
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (pairs.join(one, "a").join(two, "b").withColumn("common", common)
            .where(F.col("common") * den >= (F.col("n_a") + F.col("n_b") - F.col("common")) * num)
            .select("a", "b"))


def similarity_groups(docs: DataFrame, n: int = 5, threshold: tuple[int, int] = (80, 100)) -> DataFrame:
    """Groups of documents linked by the similarity of their word n-grams.

    ``docs`` needs doc_id and text; its other columns are ignored. A text's words
    are runs of anything but ASCII white space, A-Z lower-cased; with fewer than
    ``n`` words their whole sequence is its one n-gram. Texts that are NULL or
    have no words link with nothing. ``threshold`` is a fraction. Rows without
    doc_id are left out, rows that repeat one count as one document. Returns
    doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    N-grams are compared by hashes of 48 bits and their bucket.
    """
    num, den = threshold
    sets = stored(shared_ngrams(docs, n, num, den), "ngram-sets")
    joining = sets.where("grams IS NOT NULL")
    # Documents with equal sets are joined as one.
    key = [F.xxhash64("grams"), F.xxhash64(F.lit(1), "grams")]
    full = joining.where("alone = 0").select("doc_id", "n", key[0].alias("k"), key[1].alias("l"))
    first = full.groupBy("n", "k", "l").agg(F.min("doc_id").alias("b"))
    copies = stored(full.join(first, ["n", "k", "l"]).where("doc_id <> b")
                    .select(F.col("doc_id").alias("a"), "b"), "ngram-copies")
    distinct = joining.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")
    entries = distinct.select("doc_id", "n", "alone", "profile", F.posexplode(
        F.slice("grams", F.lit(1), (F.col("prefix") - F.col("alone")).cast("int"))).alias("at", "gram"))
    entries = stored(entries.select("gram", F.struct("alone", "doc_id", "n", (F.col("alone") + F.col("at"))
                                                     .alias("pos"), "profile").alias("x")), "ngram-prefixes")
    hubs = entries.groupBy("gram").agg(F.min("x").alias("y"), F.count("*").alias("docs")).where("docs > 1")
    near = (entries.join(hubs, "gram").where("x.doc_id <> y.doc_id").where(_may_link("x", "y", num, den))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    links = stored(_verified(near, distinct, num, den), "ngram-links")

    groups = connected_components(links)
    placed = stored(entries.join(groups.withColumnRenamed("id", "doc"), F.col("x.doc_id") == F.col("doc"), "left")
                    .select("gram", "x", F.coalesce("component_id", "x.doc_id").alias("g")), "ngram-groups")
    sizes = placed.groupBy("gram", "g").agg(F.count("*").alias("docs"))
    main = (sizes.groupBy("gram").agg(F.max(F.struct("docs", "g"))["g"].alias("main"), F.count("*").alias("groups"))
            .where("groups > 1").drop("groups"))
    split = placed.join(main, "gram")
    outside = split.where("g <> main").select("gram", "x", F.col("g").alias("of"))
    inside = split.select("gram", F.col("x").alias("y"), "g", "main")
    rest = (outside.join(inside, "gram")
            .where((F.col("of") != F.col("g")) & ((F.col("g") == F.col("main")) | (F.col("of") < F.col("g"))))
            .where(_may_link("x", "y", num, den))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
            .distinct())
    more = _verified(rest, distinct, num, den)
    groups = connected_components(links.unionByName(more).unionByName(copies))
    return (sets.select("doc_id", F.col("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    return similarity_groups(table(spark, data_dir, "documents"), 4, (85, 100))
