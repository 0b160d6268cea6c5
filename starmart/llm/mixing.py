"""Mixing sources to target weights by thresholds on document hashes.

Every document has a fixed pseudo-random 60-bit draw. A source contributes all
documents whose draw is below its threshold, so a larger budget always takes a
superset of a smaller one. The threshold is found from histograms: words are
summed by source and the leading 15 bits of the draw, the bucket in which the
budget runs out is located, and only that bucket is split by the next 15 bits.
Nothing is sorted and no source is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored, table
from starmart.llm.words import word_count

BITS = 15
LEVELS = 4


def _draw(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words of each source, given rows (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn. Together
    the targets share the sum of all sizes; none is above ``max_repeats`` times
    its source, and what such a source cannot take goes to the others by
    weight. The windows run over one row per source.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_need = everything.orderBy("fills_at", "position")
    turn = (F.col("position") - 1) % len(weights) + 1
    weighted = (sizes
                .withColumn("position", F.row_number().over(by_name))
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                   turn.cast("int")))
                .withColumn("most", F.col("source_size") * float(max_repeats))
                .withColumn("fills_at", F.col("most") / F.col("weight")))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The share per unit of weight if all sources that fill earlier are full.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (weighted.withColumn("level", level)
            .withColumn("share", F.min(F.when(F.col("level") <= F.col("fills_at"),
                                              F.struct("fills_at", "position", "level")))
                        .over(everything)["level"])
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("share") * F.col("weight"), "most"))
                    .alias("target")))


def source_thresholds(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: source_size, target, whole copies of every document,
    and the threshold below which a document is taken once more.

    ``sized`` has the columns source, size and draw.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, max_repeats)
    copies = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(targets.withColumn("copies", copies)
                     .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")),
                     "mix-targets")
    edge = targets.select(F.col("source").alias("edge_source"), "budget", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        below = BITS * (LEVELS - level)
        inside = sized.join(edge, sized["source"].eqNullSafe(edge["edge_source"])
                            & (F.shiftright("draw", below + BITS) == F.col("prefix")))
        sums = (inside.groupBy("edge_source", "budget", F.shiftright("draw", below).alias("prefix"))
                .agg(F.sum("size").alias("words")))
        running = Window.partitionBy("edge_source").orderBy("prefix")
        edge = (sums.withColumn("through", F.sum("words").over(running))
                .where(F.col("through") > F.col("budget"))
                .groupBy("edge_source")
                .agg(F.min(F.struct("prefix", (F.col("budget") - F.col("through") + F.col("words"))
                                    .alias("budget"), "words")).alias("first"))
                .select("edge_source", "first.*"))
        edge = stored(edge if level == LEVELS else edge.drop("words"), "mix-edges")
    # The document at the edge is taken if that comes nearer to the target.
    limit = F.col("prefix") + (F.col("words") < 2 * F.col("budget")).cast("long")
    edge = edge.select("edge_source", limit.alias("threshold"))
    return stored(targets.join(edge, targets["source"].eqNullSafe(edge["edge_source"]), "left")
                  .select("source", "source_size", "target", "copies",
                          F.coalesce("threshold", F.when(F.col("budget") > 0, F.lit(1 << 60)).otherwise(0))
                          .alias("threshold")), "mix-thresholds")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id, text and source; its other columns are ignored.
    Returns doc_id, source, size (words), source_size, target, copies and taken
    (copies * size). A NULL text has size 0 and NULL is a source of its own;
    rows that share a doc_id share one draw. No rows give no rows. The result
    depends on the rows alone, not on their order or partitioning.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _draw(F.col("doc_id")).alias("draw")), "mix-sizes")
    return _taken(sized, source_thresholds(sized, weights, max_repeats))


def _taken(sized: DataFrame, thresholds: DataFrame) -> DataFrame:
    t = thresholds.withColumnRenamed("source", "of_source")
    copies = F.col("copies") + (F.col("draw") < F.col("threshold")).cast("long")
    return (sized.join(t, sized["source"].eqNullSafe(t["of_source"]))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                    max_repeats: int = 3) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken.

    Keeps the columns of ``docs``. Documents without words add nothing to a mix
    and are left out.
    """
    names = docs.columns
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"),
                               _draw(F.col("doc_id")).alias("draw")), "mix-sizes")
    t = source_thresholds(sized, weights, max_repeats)
    row = docs.select(F.struct(*[docs[c] for c in names]).alias("doc"))
    joined = row.join(t, F.col("doc.source").eqNullSafe(t["source"]))
    copies = F.col("copies") + (_draw(F.col("doc.doc_id")) < F.col("threshold")).cast("long")
    return (joined.where((copies > 0) & F.col("doc.text").rlike(r"[^\x20\x09-\x0D]"))
            .select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
            .select("doc.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with weights 5, 2, 1, none repeated over three times."""
    return (mix_sources(table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies", "source"))
