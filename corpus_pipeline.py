"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns a DataFrame,
which is written as Parquet and read again by the next. ``run`` does so under
the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import jaccard, lines, mixing, packing, toxicity
from starmart.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    scored = toxicity.toxicity_scores(docs, table(spark, data_dir, "labels"))
    return scored.where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without lines that stand in an earlier one."""
    clean = lines.without_repeated_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of similar ones.

    Of rows equal in doc_id and text one stays.
    """
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    ids = stored(ids, "repeated-ids")
    once = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    others = (jaccard.similarity_groups(docs, n=5, threshold=(80, 100))
              .where("doc_id <> component_id").select("doc_id"))
    rows = docs.join(ids, "doc_id", "left_anti").unionByName(once)
    return rows.join(stored(others, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, repeated as often as it takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all training sequences, with their token ids."""
    return packing.pack_documents(docs, packing.default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
