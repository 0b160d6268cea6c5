"""Exact top-k inner-product search by selection on global score histograms.

Every query is scored against every candidate, block by block. Each pass counts
scores in a histogram over the range in which a query's kth highest score can
lie, and narrows that range to one bin; after a few passes the kth score is known
exactly. A last pass keeps what reaches it. Scores are computed again in each
pass instead of being stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored, table

BINS = 4096
QUERIES_PER_BLOCK = 1024
VECTORS_PER_BLOCK = 4096
EXACT = 1 << 53


def quantized(embedding: Column, scale: int) -> Column:
    """floor(scale * x) of every component, NULL unless all are finite numbers."""
    good = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, short ones padded with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    ends = np.asarray(column.offsets)
    sizes = np.diff(ends)
    rows = np.repeat(np.arange(len(column)), sizes)
    out[rows, np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], sizes)] = column.flatten()
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating-point multiplication where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    if largest * queries.shape[1] < EXACT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _blocks(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Every block of candidates beside every block of queries."""
    parts = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    packed = (queries.groupBy("part").agg(F.collect_list(F.struct(*queries.columns[1:])).alias("queries")))
    return (parts.groupBy("part", "block")
            .agg(F.collect_list(F.struct("vec_id", "v")).alias("vectors")).join(packed, "part"))


def _each_block(blocks: DataFrame, width: int, schema: str,
                found: Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], dict]) -> DataFrame:
    """Apply ``found`` to each pair of blocks: the queries' columns, the
    candidates' ids and the scores with the query's own row as the minimum."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q = batch.column("queries").slice(i, 1).flatten()
                c = batch.column("vectors").slice(i, 1).flatten()
                names = [f.name for f in q.type]
                columns = dict(zip(names, q.flatten()))
                vectors = dict(zip([f.name for f in c.type], c.flatten()))
                ids = np.asarray(vectors["vec_id"])
                scores = _scores(_matrix(columns.pop("v"), width), _matrix(vectors["v"], width))
                query = {k: np.asarray(v) for k, v in columns.items()}
                other = query["query_id"][:, None] != ids[None, :]
                yield pa.RecordBatch.from_pydict(found(query, ids, np.where(other, scores, np.iinfo(np.int64).min)))
    return blocks.select("queries", "vectors").mapInArrow(scored, schema)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's k highest integer inner products over all other vectors.

    ``vectors`` needs vec_id and embedding; its other columns are ignored.
    ``is_query`` selects the queries. Components x become floor(scale * x).
    Vectors that are NULL or hold a NULL or non-finite component, and rows
    without vec_id, take no part; a shorter vector counts as padded with zeros.
    Ties go to the smaller vec_id. Rows with the query's own id are not its
    candidates. Returns query_id, rank (from 1), vec_id and score; fewer than k
    rows where there are fewer candidates.
    """
    clean = stored(vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), quantized(F.col("embedding"), scale).alias("v"),
        is_query.alias("asks")).where("v IS NOT NULL"), "vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    totals = clean.agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"),
                       F.max(F.size("v")).alias("width"), F.max(length).alias("length")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not totals["queries"]:
        return vectors.sparkSession.createDataFrame([], schema)
    width, parts = totals["width"], -(-totals["queries"] // QUERIES_PER_BLOCK)
    blocks = -(-totals["n"] // VECTORS_PER_BLOCK)
    candidates = clean.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    # By the lengths of the vectors no score is outside -bound..bound.
    bound = int(totals["length"] ** 2) + 1
    step = -(-(2 * bound + 1) // BINS)
    asked = (clean.where("asks").dropDuplicates(["vec_id"])
             .select(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                     F.col("vec_id").alias("query_id"), "v",
                     F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted")))
    span = step * BINS
    while True:
        def histogram(query: dict, ids: np.ndarray, scores: np.ndarray, step: int = step,
                      span: int = span) -> dict:
            low = query["low"][:, None]
            bins = (scores - low) // step
            rows, cols = np.nonzero((scores >= low) & (scores < low + span))
            cells, counts = np.unique(rows * BINS + bins[rows, cols], return_counts=True)
            return {"query_id": query["query_id"][cells // BINS], "bin": cells % BINS, "n": counts}

        counts = (_each_block(_blocks(candidates, asked, parts), width, "query_id long, bin long, n long", histogram)
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = (counts.withColumn("through", F.sum("n").over(down))
                   .join(asked.select("query_id", "wanted"), "query_id")
                   .where(F.col("through") >= F.col("wanted")).groupBy("query_id")
                   .agg(F.max(F.struct("bin", (F.col("wanted") - F.col("through") + F.col("n")).alias("rest")))
                        .alias("edge")))
        # Without an edge there are fewer candidates than k, and all of them stay.
        asked = stored(asked.join(reached, "query_id", "left")
                       .select("part", "query_id", "v",
                               F.coalesce(F.col("low") + F.col("edge.bin") * step, "low").alias("low"),
                               F.coalesce("edge.rest", "wanted").alias("wanted")), "search-ranges")
        if step == 1:
            break
        span, step = step, -(-step // BINS)

    def reaching(query: dict, ids: np.ndarray, scores: np.ndarray) -> dict:
        order = np.argsort(ids, kind="stable")
        ids, scores = ids[order], scores[:, order]
        low = query["low"][:, None]
        tied = scores == low
        # Of the candidates at the kth score, those with the smallest ids can be needed.
        keep = (scores > low) | (tied & (np.cumsum(tied, axis=1) <= k))
        rows, cols = np.nonzero(keep)
        return {"query_id": query["query_id"][rows], "vec_id": ids[cols], "score": scores[rows, cols]}

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_each_block(_blocks(candidates, asked, parts), width, "query_id long, vec_id long, score long", reaching)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every vector whose vec_id is divisible by 100."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
