"""Document fingerprints by one-permutation MinHash.

The hashes of a document's five-word shingles fall into 256 bins; each bin keeps
its smallest hash. An empty bin copies a filled one chosen by a fixed random
sequence of its own, so that two documents fill it alike where they are alike.
Of each value, hashed with its bin, only the low four bits are stored, 128 bytes in all; the share of
equal values is corrected for the one in sixteen that agree by chance.

Hashes are compared as signed 64-bit integers, whose upper byte is the bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import ascii_lower, words

BINS, CODE_BITS, PROBES = 256, 4, 4
LOW = (1 << 56) - 1


def _empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(LOW)) == LOW


def add_sketch(df: DataFrame, text: str, sketch: str, shingle: int = 5) -> DataFrame:
    """Add the fingerprint of column ``text`` as a binary column ``sketch``.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text
    with fewer than ``shingle`` words is one shingle; NULL and texts without
    words are one empty shingle, so they equal each other and nothing else.
    Very long texts are read whole. Steps are separate columns, each used more
    than once in the next, so that Spark computes it once per row.
    """
    w, h, b, f = (f"_{sketch}_{x}" for x in "whbf")
    last = F.greatest(F.size(w) - (shingle - 1), F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(w, i, shingle)))
    # The largest value of every bin marks it, and stays its smallest if it is empty.
    marks = F.array(*[F.lit(((i - BINS // 2) << 56) + LOW) for i in range(BINS)])
    first_of_bin = lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(h, i - 1), 56))

    def filled(value: Column, i: Column) -> Column:
        probes = [F.get(b, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int"))
                  for t in range(PROBES)]
        rest = F.when(F.size(f) == 1, F.get(f, F.lit(0))).otherwise(
            F.array_min(F.transform(f, lambda v: F.struct(
                F.xxhash64(i, F.shiftright(v, 56)).alias("turn"), v.alias("value"))))["value"])
        return F.when(~_empty(value), value).otherwise(
            F.coalesce(*[F.when(~_empty(p), p) for p in probes], rest))

    # The bin takes part, so that copies of one value do not all agree by the same chance.
    code = lambda v, i: F.hex(F.xxhash64(v, i).bitwiseAND(F.lit((1 << CODE_BITS) - 1)))
    return (df.withColumn(w, F.transform(words(ascii_lower(F.col(text))), lambda x: F.xxhash64(x)))
            .withColumn(h, F.sort_array(F.concat(hashes, marks)))
            .withColumn(b, F.filter(h, first_of_bin))
            .withColumn(f, F.filter(b, lambda v: ~_empty(v)))
            .withColumn(sketch, F.unhex(F.array_join(F.transform(b, lambda v, i: code(filled(v, i), i)), "")))
            .drop(w, h, b, f))


def sketch_text(sketch: Column) -> Column:
    """A fingerprint as a string of 256 lower-case hexadecimal digits, one per bin."""
    return F.lower(F.hex(sketch))


def _longs(sketch: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.hex(sketch), F.lit("[0-9A-F]{16}"), 0),
                       lambda x: F.conv(x, 16, -10).cast("long"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents' shingles, from 0 to 1."""
    def unequal(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        d = d.bitwiseOR(F.shiftrightunsigned(d, 2))
        return F.bit_count(d.bitwiseAND(F.lit(0x1111111111111111)))
    different = F.aggregate(F.zip_with(_longs(a), _longs(b), unequal), F.lit(0), lambda s, n: s + n.cast("int"))
    chance = 1 / (1 << CODE_BITS)
    return F.greatest(F.lit(0.0), (1 - different / BINS - chance) / (1 - chance))
