"""Merkle manifest of a dataset: one root digest that commits to every document,
and for each document a witness that proves its place under that root.

Every group of documents (a source) is a tree whose leaves stand in order; the
groups' roots are the leaves of one tree above. Up to three consecutive nodes
form a run, and a run's digest is the node above it. Trees grow by appending:

* Leaves are dealt into aligned blocks of ``3 ** BLOCK_LEVELS``. A task streams
  through a block and keeps the runs that are still open. A leaf's witness
  starts empty; each time the run around it (or around a subtree that holds it)
  is completed, the siblings found there extend it.
* The roots of the blocks are then appended in the same way, as leaves of the
  next block up, until one root is left. Their witnesses extend those below.

A task never holds more than one block, however large a source is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

RUN = 3
BLOCK_LEVELS = 7
OWN_PLACE = "_"  # stands in a witness step where the digest being proved goes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a record's values.

    Each value is written as its UTF-8 byte count, a colon and itself, and a
    NULL as a dash, so that different records never give the same bytes.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(witness, digest, lambda own, step: F.sha2(F.replace(step, F.lit(OWN_PLACE), own), 256))


def siblings(witness: Column) -> Column:
    """The digests of a witness as one text, from the leaf's level up, left to right."""
    return F.replace(F.array_join(witness, ""), F.lit(OWN_PLACE), F.lit(""))


def append_nodes(digests: Sequence[str], levels: int) -> tuple[list[list[str]], str]:
    """Append nodes to an empty tree of the given height: their witnesses and the root."""
    witnesses = [[] for _ in digests]
    open_runs = [[] for _ in range(levels + 1)]

    def add(level, digest, below):
        open_runs[level].append((digest, below))
        if level < levels and len(open_runs[level]) == RUN:
            complete(level)

    def complete(level):
        run, open_runs[level] = open_runs[level], []
        names = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join(names[:i]) + OWN_PLACE + "".join(names[i + 1:])
            for leaf in below:
                witnesses[leaf].append(step)
        add(level + 1, hashlib.sha256("".join(names).encode()).hexdigest(),
            range(run[0][1].start, run[-1][1].stop))

    for i, digest in enumerate(digests):
        add(0, digest, range(i, i + 1))
    for level in range(levels):  # The last run of a level may be short.
        if open_runs[level]:
            complete(level)
    return witnesses, open_runs[levels][0][0]


def _append_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("position")
    levels, left = 0, block["nodes"][0].as_py()
    while left > 1 and levels < BLOCK_LEVELS:
        levels, left = levels + 1, -(-left // RUN)
    witnesses, top = append_nodes(block["digest"].to_pylist(), levels)
    return (block.append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
            .append_column("top", pa.array([top] * len(block), pa.string())))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's position in its tree (from 0) and the tree's number of nodes.

    Rows are sorted by ranges and written once, which fixes their numbers; a
    tree's rows are consecutive in each written part, so one count per part and
    tree gives the positions.
    """
    by = [F.col("tree"), *[F.col(c).asc_nulls_first() for c in order]]
    ranged = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("at", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("at", 33)), "merkle-order")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                     F.sum("n").over(tree).alias("nodes")))
    return (ranged.join(parts, ["tree", "part"])
            .withColumn("position", F.col("offset") + F.col("at") - F.col("first"))
            .drop("part", "at", "first", "offset"))


def _proved(nodes: DataFrame, many_trees: bool) -> DataFrame:
    """Add witness, subroot and root to rows (tree, position, nodes, digest, ...)."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / RUN ** BLOCK_LEVELS))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    grown = stored(nodes.groupBy("tree", "block")
                   .applyInArrow(_append_block, f"{schema}, witness array<string>, top string"), "merkle-blocks")
    tops = grown.where(F.col("position") % RUN ** BLOCK_LEVELS == 0)
    if not tops.where("block > 0").isEmpty():
        above = _proved(tops.select("tree", F.col("block").alias("position"),
                                    F.ceil(F.col("nodes") / RUN ** BLOCK_LEVELS).alias("nodes"),
                                    F.col("top").alias("digest")), many_trees)
        above = above.select("tree", F.col("position").alias("block"), F.col("witness").alias("onward"),
                             "subroot", "root")
    elif many_trees:
        roots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest"))
        above = _proved(_placed(roots, ["name"]), False)
        above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"),
                             F.col("witness").alias("onward"), F.col("digest").alias("subroot"), "root")
    else:
        return grown.withColumn("subroot", F.col("top")).withColumnRenamed("top", "root").drop("block")
    return (grown.drop("top").join(above, ["tree", "block"])
            .withColumn("witness", F.concat("witness", "onward")).drop("block", "onward"))


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, order: str = "doc_id",
             group: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Digest, witness and roots of every document.

    Returns the columns ``order``, ``group`` and ``keep`` of ``docs`` with leaf
    (digest of ``fields``), subroot (of the document's group), root and witness;
    :func:`fold` recomputes the root from a leaf and its witness. Leaves ascend
    by ``order``, NULL first, and rows that share a value by their digests, so
    the result depends on the rows alone. NULL is a group of its own and comes
    first among the groups. No rows give no rows.
    """
    group_name = F.col(group).cast("string")
    leaves = stored(docs.select(
        F.struct(*[docs[c] for c in dict.fromkeys([order, group, *keep])]).alias("kept"),
        # Sorts like the group, NULL first, and can be joined on.
        F.coalesce(F.concat(F.lit("="), group_name), F.lit("")).alias("tree"),
        F.col(order).alias("number"), record_digest([F.col(c) for c in fields]).alias("digest")), "merkle-leaves")
    proved = _proved(_placed(leaves, ["number", "digest"]), True)
    return proved.select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "witness")
