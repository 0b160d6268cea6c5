"""Removing lines that repeat, exactly or nearly, across documents.

Two lines are near when few words changed, added or dropped turn one into the
other: a tenth of the shorter line's words, but one word at least.

Each line is known by a few of its word n-grams: those with the smallest hashes,
as many as it takes to have one more without common words than edits are allowed.
Edits cannot touch all of these, so near lines share one. Lines that share an
n-gram are compared by length, the n-gram's place (unless a line repeats it) and a
small sketch of their words; for those still alike the edit distance is computed on
all words. Words count as equal there if 16 bits of their hashes are, so that one
line in millions may go with a word more of difference. A line that is not near the
earliest of those others is compared with the rest of them, after a wider sketch has
ruled out most that only share a passage with it.

Which n-grams come first does not matter as long as all lines agree. Those that a
sample of the documents has often come last, so that lines seldom meet by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.jaccard import BASE, _by_size, _mixed
from starmart.llm.storage import stored, table

GRAM_WORDS = 4
WORDS_AN_EDIT = 10
CHUNK_BYTES = 1 << 20
BUCKET_BYTES = 8 << 20
SAMPLE_DOCS, SAMPLE_CHARS, COMMON_FROM = 1000, 4000, 3
SLOTS = 1 << 20
LAST = np.uint64((1 << 64) - 1)
ANYWHERE = -1
# A line stands at (doc_id, version, line_no); the version, a hash of the text,
# tells apart rows with equal ids.
AT = ["doc_id", "version", "line_no"]
OTHER = ["other_id", "other_version", "other_no"]
# A wide sketch of a line: 512 bits, each telling whether an odd number of its words fall on it.
WIDE = [f"wide{i}" for i in range(8)]
# What is dealt out by hash: lines, n-grams of lines, and lines known to repeat.
LINES = {"line_keys": "<u8", "line_docs": "<i8", "line_versions": "<i4", "line_nos": "<i4"}
GRAMS = {"grams": "<u8", "tags": "<u4", "sketches": "<u8", "sizes": "<i4", "places": "<i4",
         "gram_docs": "<i8", "gram_versions": "<i4", "gram_nos": "<i4"}
GONE = {"gone_docs": "<i8", "gone_versions": "<i4", "gone_nos": "<i4"}
DEALT = LINES | GRAMS | GONE
MATCHES = ("doc_id long, version int, line_no int, gram long, sketch long, size int, place int, "
           "other_id long, other_version int, other_no int")


def _allowed(size: np.ndarray) -> np.ndarray:
    """Edits between two lines, the shorter of which has ``size`` words."""
    return np.maximum(1, size // WORDS_AN_EDIT)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse."""
    return tuple(np.cumprod(np.full(size, base, dtype=np.uint64), dtype=np.uint64)
                 for base in (BASE, pow(BASE, -1, 1 << 64)))


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word of the texts in ``data`` its hash, its text and its line number."""
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[ends] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    stops = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    powers, inverse = _powers(max(CHUNK_BYTES, 1 << len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum((data + np.uint64(1)) * powers[:len(data)], dtype=np.uint64)))
    hashes = _mixed((sums[stops] - sums[starts]) * inverse[starts])
    owner = np.searchsorted(ends, starts, side="right") - 1
    breaks = np.flatnonzero(data == 0x0A)
    return hashes, owner, np.searchsorted(breaks, starts) - np.searchsorted(breaks, ends[:-1])[owner]


def _grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the n-grams that start at each word, also of those that cross lines."""
    grams = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for i in range(width):
        grams = grams * np.uint64(BASE) + hashes[i:i + len(grams)]
    return _mixed(grams)


def _width(min_near_words: int) -> int:
    return max(1, min(GRAM_WORDS, min_near_words // 2))


def _common(docs: DataFrame, min_near_words: int) -> np.ndarray:
    """For each slot of n-gram hashes, whether a frequent n-gram of a few documents falls in it."""
    rows = docs.where("text IS NOT NULL").select(F.substring("text", 1, SAMPLE_CHARS)).limit(SAMPLE_DOCS).collect()
    data = np.frombuffer("\n".join(r[0] for r in rows).encode(), np.uint8)
    grams, found = np.unique(_grams(_words(data, np.array([0, len(data)]))[0], _width(min_near_words)),
                             return_counts=True)
    common = np.zeros(SLOTS, dtype=bool)
    common[grams[found >= COMMON_FROM] % np.uint64(SLOTS)] = True
    return common


def _bounds(grams: np.ndarray, counts: np.ndarray, needed: np.ndarray, width: int) -> np.ndarray:
    """Per line the hash up to which its n-grams include ``needed`` without common words.

    Takes a line's smallest hash, leaves out the n-grams that overlap it, and
    repeats; n-grams smaller than all that overlap them are taken at once. A line
    that runs out of n-grams needs all of them.
    """
    line, gap = np.repeat(np.arange(len(counts)), counts), width - 1
    place = np.arange(len(grams)) - (np.cumsum(counts) - counts)[line]
    # Of equal n-grams that overlap, those a whole width apart come first.
    low = np.uint64(GRAM_WORDS - 1)
    at = np.arange(len(grams)) + (line + 1) * gap
    left = np.full(len(grams) + (len(counts) + 1) * gap, LAST)
    left[at] = np.minimum(grams & ~low | (place % width).astype(np.uint64), LAST - np.uint64(1))
    taken, owners = [], []
    while len(at):
        value, least = left[at], np.ones(len(at), dtype=bool)
        for step in range(1, width):
            least &= (value < left[at - step]) & (value <= left[at + step])
        taken.append(value[least])
        owners.append(line[least])
        for step in range(1 - width, width):
            left[at[least] + step] = LAST
        more = left[at] < LAST
        at, line = at[more], line[more]
    taken, owners = np.concatenate(taken), np.concatenate(owners)
    taken = taken[np.lexsort((taken, owners))]
    found = np.bincount(owners, minlength=len(counts))
    last = np.cumsum(found) - found + np.minimum(needed, found) - 1
    return np.where(needed <= found, taken[last] | low, LAST)


def _repeats(keys: np.ndarray, *at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which lines are the first of their key, and which stand elsewhere than the first.

    Lines of rows that are equal stand at the same place and are neither.
    """
    order = np.lexsort((*reversed(at), keys))
    first = np.ones(len(keys), dtype=bool)
    first[1:] = keys[order[1:]] != keys[order[:-1]]
    start = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    new, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    new[order] = first
    for column in at:
        again[order] |= column[order] != column[start]
    return new, again


def _once(grams: np.ndarray, of: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each n-gram of a line once; one that the line repeats stands ANYWHERE.

    Otherwise lines that go on repeating a few words would meet by every pair of places.
    """
    order = np.lexsort((grams, of))
    grams, of, places = grams[order], of[order], places[order]
    first = np.ones(len(order) + 1, dtype=bool)
    first[1:-1] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[first[:-1]], of[first[:-1]], np.where(first[1:], places, ANYWHERE)[first[:-1]]


def _described(data: np.ndarray, ends: np.ndarray, ids: np.ndarray, versions: np.ndarray,
               min_near_words: int, common: np.ndarray) -> dict[str, np.ndarray]:
    """The columns of DEALT for some texts."""
    hashes, owner, line_no = _words(data, ends)
    if not len(hashes):
        return {name: np.empty(0, kind) for name, kind in DEALT.items()}
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (line_no[1:] != line_no[:-1]))))
    sizes = np.diff(np.append(first, len(hashes)))
    line = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(hashes)) - first[line]
    keys = _mixed(np.add.reduceat(_mixed(hashes + (place + 1).astype(np.uint64) * np.uint64(BASE)), first))
    sketches = np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), first)
    docs, versions, nos = ids[owner[first]], versions[owner[first]], line_no[first]
    new, again = _repeats(keys, docs, versions, nos)

    width = _width(min_near_words)
    use = new & (sizes >= max(min_near_words, 2))
    grams = _grams(hashes, width)
    at = np.flatnonzero(use[line[:len(grams)]] & (place[:len(grams)] + width <= sizes[line[:len(grams)]]))
    grams = grams[at]
    grams = grams >> np.uint64(1) | common[grams % np.uint64(SLOTS)].astype(np.uint64) << np.uint64(63)
    grams = np.minimum(grams, LAST - np.uint64(1))
    bounds = np.zeros(len(sizes), dtype=np.uint64)
    if len(at):
        bounds[use] = _bounds(grams, sizes[use] - width + 1, _allowed(sizes[use]) + 1, width)
    known = grams <= bounds[line[at]]
    grams, of, places = _once(grams[known], line[at[known]], place[at[known]])
    values = (keys[new], docs[new], versions[new], nos[new],
              grams, keys[of] & np.uint64(0xFFFFFFFF), sketches[of], sizes[of], places, docs[of], versions[of],
              nos[of], docs[again], versions[again], nos[again])
    return {name: value.astype(kind) for (name, kind), value in zip(DEALT.items(), values)}


def _packed(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones: a shuffle compresses high bytes away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(cells: pa.ChunkedArray, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(cell, np.uint8).reshape(width, -1) for cell in cells.to_pylist()]
    return np.ascontiguousarray(np.concatenate(parts, axis=1).T).view(kind).ravel()


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts in the third column, and where each starts and the last ends."""
    texts = batch.column(2).cast(pa.large_binary()).fill_null(b"")
    return (np.frombuffer(texts.buffers()[2] or b"", np.uint8),
            np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1])


def _dealt(buckets: int, min_near_words: int, common: np.ndarray):
    """Packed lines and n-grams of each batch of documents, a row for each bucket of hash values."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            data, ends = _texts(batch)
            parts = [_described(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a], ids[a:b], versions[a:b],
                                min_near_words, common)
                     for a, b in _by_size(ends, CHUNK_BYTES)]
            if not parts:
                continue
            rows = {"bucket": pa.array(np.arange(buckets), pa.int32())}
            for kind, by in ((LINES, "line_keys"), (GRAMS, "grams"), (GONE, "gone_docs")):
                # A line's n-grams are those with small hashes, so that only the lowest bits deal evenly.
                bucket = np.concatenate([p[by] for p in parts]).astype(np.uint64) % np.uint64(buckets)
                bucket = bucket.astype(np.min_scalar_type(buckets))
                order = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for name in kind:
                    column = np.concatenate([p[name] for p in parts])[order]
                    rows[name] = pa.array([_packed(column[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.record_batch(list(rows.values()), list(rows))
    return deal


def _matched(rows: pa.Table) -> pa.Table:
    """Of one bucket, the lines that repeat, and the n-grams of lines that may be near others.

    A repeated line has no n-gram. A line's n-gram names the earliest other line
    that has it too and may be near, if one stands before the line.
    """
    c = {name: _unpacked(rows.column(name), kind) for name, kind in DEALT.items()}
    _, again = _repeats(*[c[name] for name in LINES])
    gone = [np.concatenate((c[f"gone_{x}"], c[f"line_{x}"][again])) for x in ("docs", "versions", "nos")]

    _, group, found = np.unique(c["grams"], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(found[group] > 1)
    names = list(GRAMS)
    g = {name: c[name][shared] for name in names}
    # Of equal lines the earliest is compared.
    order = np.lexsort([g[name] for name in reversed(names)])
    same = np.ones(max(0, len(order) - 1), dtype=bool)
    for name in names[:5]:
        same &= g[name][order[1:]] == g[name][order[:-1]]
    order = order[np.concatenate(([True], ~same))] if len(order) else order
    order = order[np.lexsort([g[name][order] for name in ("gram_nos", "gram_versions", "gram_docs", "grams")])]
    g = {name: value[order] for name, value in g.items()}
    n = len(order)
    start = np.flatnonzero(np.concatenate(([True], g["grams"][1:] != g["grams"][:-1]))) if n else order
    group = np.repeat(np.arange(len(start)), np.diff(np.append(start, n)))
    other = np.full(n, -1)
    open_, step = np.arange(n), 0
    while len(open_):
        open_ = open_[open_ > start[group[open_]] + step]
        to = start[group[open_]] + step
        edits = _allowed(np.minimum(g["sizes"][open_], g["sizes"][to]))
        near = ((np.abs(g["sizes"][open_] - g["sizes"][to]) <= edits)
                & ((np.abs(g["places"][open_] - g["places"][to]) <= edits)
                   | (np.minimum(g["places"][open_], g["places"][to]) == ANYWHERE))
                & (np.bitwise_count(g["sketches"][open_] ^ g["sketches"][to]) <= 2 * edits)
                & ((g["gram_nos"][open_] != g["gram_nos"][to]) | (g["gram_docs"][open_] != g["gram_docs"][to])
                   | (g["gram_versions"][open_] != g["gram_versions"][to])))
        other[open_[near]] = to[near]
        open_, step = open_[~near], step + 1
    use = np.flatnonzero(np.bincount(group[other >= 0], minlength=len(start))[group] > 0) if n else order
    to, none = other[use], other[use] < 0
    blank = np.zeros(len(gone[0]), dtype=np.int64)
    out = []
    for i, name in enumerate(("gram_docs", "gram_versions", "gram_nos")):
        out.append(pa.array(np.concatenate((gone[i], g[name][use]))))
    missing = np.concatenate((np.ones(len(blank), dtype=bool), np.zeros(len(use), dtype=bool)))
    for name, kind in (("grams", "<i8"), ("sketches", "<i8"), ("sizes", "<i4"), ("places", "<i4")):
        out.append(pa.array(np.concatenate((blank.astype(kind), g[name][use].view(kind))), mask=missing))
    for name in ("gram_docs", "gram_versions", "gram_nos"):
        out.append(pa.array(np.concatenate((blank.astype(g[name].dtype), g[name][to])),
                            mask=np.concatenate((missing[:len(blank)], none))))
    return pa.table(out, names=[x.split()[0] for x in MATCHES.split(", ")])


def _within(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether so many words changed, added or dropped turn ``a`` into ``b``."""
    n, m = len(a), len(b)
    if abs(n - m) > edits:
        return False
    if n == m and np.count_nonzero(a != b) <= edits:
        return True
    # How far in ``a`` a number of edits leads at most, for each shift between the lines.
    shift = np.arange(-edits, edits + 1)
    to = np.arange(n)[:, None] + shift
    equal = (to >= 0) & (to < m) & (a[:, None] == b[np.clip(to, 0, m - 1)])
    stop = np.full((n + 1, len(shift)), n)
    stop[:n] = np.where(equal, n, np.arange(n)[:, None])
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    most, column = np.minimum(n, m - shift), np.arange(len(shift))
    reach = np.full(len(shift) + 2, -n - m - 2)
    reach[edits + 1] = stop[0, edits]
    for _ in range(edits):
        if reach[1 + edits + m - n] >= n:
            return True
        far = np.minimum(np.maximum(np.maximum(reach[1:-1] + 1, reach[:-2]), reach[2:] + 1), most)
        reach[1:-1] = np.where(far >= 0, stop[np.maximum(far, 0), column], far)
    return bool(reach[1 + edits + m - n] >= n)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines whose words are near the other line's."""
    for batch in batches:
        near = []
        for a, b in zip(batch.column("words").to_pylist(), batch.column("other").to_pylist()):
            a, b = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
            near.append(_within(a, b, int(_allowed(min(len(a), len(b))))))
        yield batch.select(AT).filter(pa.array(near, pa.bool_()))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text 16 bits of every word's hash, and how many words each line has."""
    for batch in batches:
        data, ends = _texts(batch)
        codes, counts = [], []
        for a, b in _by_size(ends, CHUNK_BYTES):
            hashes, owner, line_no = _words(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
            code = (hashes >> np.uint64(48)).astype("<u2")
            bounds = np.searchsorted(owner, np.arange(b - a + 1))
            for i, j in zip(bounds[:-1], bounds[1:]):
                codes.append(code[i:j].tobytes())
                counts.append(np.bincount(line_no[i:j]).astype("<i4").tobytes())
        yield pa.record_batch([*batch.columns[:2], pa.array(codes, pa.binary()), pa.array(counts, pa.binary())],
                              ["doc_id", "version", "codes", "counts"])


def _wide(words: list[bytes]) -> list[np.ndarray]:
    """The columns of WIDE for lines of coded words."""
    codes = np.frombuffer(b"".join(words), "<u2")
    line = np.repeat(np.arange(len(words)), [len(w) // 2 for w in words])
    bits = np.zeros((len(WIDE), len(words)), dtype=np.uint64)
    np.bitwise_xor.at(bits, (codes >> 13, line), np.uint64(1) << (codes >> 7 & 63).astype(np.uint64))
    return list(bits.view(np.int64))


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted lines of each text, a row each."""
    for batch in batches:
        wanted = batch.column("wanted")
        words = []
        for codes, counts, nos in zip(*(batch.column(c).to_pylist() for c in ("codes", "counts", "wanted"))):
            ends = 2 * np.concatenate(([0], np.cumsum(np.frombuffer(counts, "<i4"))))
            words += [codes[ends[i]:ends[i + 1]] for i in nos]
        of = np.repeat(np.arange(len(wanted)), np.diff(np.asarray(wanted.offsets)))
        yield pa.record_batch([batch.column("doc_id").take(pa.array(of)), batch.column("version").take(pa.array(of)),
                               wanted.flatten(), pa.array(words, pa.binary()), *map(pa.array, _wide(words))],
                              [*AT, "words", *WIDE])


def _with_words(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add their coded words and wide sketches to ``lines``; only these lines leave a document."""
    wanted = lines.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("wanted"))
    return (docs.mapInArrow(_coded, "doc_id long, version int, codes binary, counts binary")
            .join(wanted, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
            .mapInArrow(_wanted, "doc_id long, version int, line_no int, words binary, "
                        + ", ".join(f"{name} long" for name in WIDE)))


def _versioned(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")


def _repeated(docs: DataFrame, min_near_words: int) -> DataFrame:
    """The lines to remove, as rows (doc_id, version, line_no)."""
    texts = _versioned(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    found = stored(texts.mapInArrow(_dealt(buckets, min_near_words, _common(texts, min_near_words)),
                                    "bucket int, " + ", ".join(f"{name} binary" for name in DEALT))
                   .groupBy("bucket").applyInArrow(_matched, MATCHES), "line-matches")
    shared = found.where("gram IS NOT NULL")
    close = stored(_with_words(texts, shared.select(AT).distinct()), "close-lines")
    words = close.select(*AT, "words")
    others = words.toDF(*OTHER, "other")

    def near(pairs: DataFrame) -> DataFrame:
        return (pairs.select(*AT, *OTHER).distinct().join(words, AT).join(others, OTHER)
                .select(*AT, "words", "other").mapInArrow(_verified, "doc_id long, version int, line_no int").distinct())

    first = stored(near(shared.where("other_id IS NOT NULL")), "near-lines")
    # Lines that are not near the earliest candidate are compared with all others before them.
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    edits = F.least(x("edits"), y("edits"))
    at = lambda side, names: F.struct(*[side(c).alias(to) for c, to in zip(names, AT)])
    shared = shared.withColumn("edits", F.greatest(F.lit(1), F.expr(f"int(size div {WORDS_AN_EDIT})")))
    # An edit changes two bits at most, and one if it makes a line longer or shorter.
    unlike = sum(F.bit_count(x(name).bitwiseXOR(y(name))) for name in WIDE)
    shared = shared.join(close.select(*AT, *WIDE), AT)
    # Rows are only built for the pairs that the plain numbers leave.
    rest = (shared.where("other_id IS NOT NULL").join(first, AT, "left_anti").alias("x")
            .join(shared.alias("y"), (x("gram") == y("gram")) & (y("doc_id") <= x("doc_id")) & (y("doc_id") >= x("other_id"))
                  & (F.abs(x("size") - y("size")) <= edits)
                  & ((F.abs(x("place") - y("place")) <= edits) | (F.least(x("place"), y("place")) == ANYWHERE))
                  & (F.bit_count(x("sketch").bitwiseXOR(y("sketch"))) <= 2 * edits)
                  & (unlike <= 2 * edits - F.abs(x("size") - y("size")))
                  & (at(y, AT) < at(x, AT)) & (at(y, AT) > at(x, OTHER)))
            .select(*[x(c).alias(c) for c in AT], *[y(c).alias(o) for c, o in zip(AT, OTHER)]))
    further = stored(near(rest), "further-near-lines")
    return found.where("gram IS NULL").select(AT).unionByName(first).unionByName(further)


def repeated_lines(docs: DataFrame, min_near_words: int = 8) -> DataFrame:
    """The lines to remove, as rows (doc_id, line_no), line numbers from 0.

    A line goes if an equal line, or from ``min_near_words`` words on a near one,
    stands before it: in a document with a smaller doc_id or earlier in its own.
    Lines are compared by their words. Lines without words always stay. Rows equal
    in doc_id and text are one document.
    """
    return _repeated(docs, min_near_words).select("doc_id", "line_no").distinct()


def without_repeated_lines(docs: DataFrame, min_near_words: int = 8) -> DataFrame:
    """All documents without the lines that ``repeated_lines`` names.

    Keeps every row and the columns of ``docs``, adding lines_removed (replacing
    a column of that name). A document whose lines all repeat keeps an empty
    text. NULL texts, and rows without doc_id, stay as they are.
    """
    gone = (_repeated(docs, min_near_words).groupBy("doc_id", "version")
            .agg(F.collect_set("line_no").alias("_gone")).withColumnsRenamed({"doc_id": "_id", "version": "_version"}))
    rows = docs.drop("lines_removed").join(
        gone, (F.col("doc_id") == F.col("_id")) & (F.hash("text") == F.col("_version")), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    names = [c for c in docs.columns if c != "lines_removed"]
    return (rows.withColumn("_lines", lines).withColumn("text", text)
            .withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
            .select(*names, "lines_removed"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "lines_removed", "text")
