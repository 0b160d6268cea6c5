"""Readers of the delivered input tables.

The loader receives three feeds of CSV records (orders, products, customers)
already split into fields, the newest still-unparsed CSV files as raw
records, a delivery log and the list of quality rules. Each is one Parquet
table named after it inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("order_feed", "customer_feed", "product_feed", "landing_csv",
                "load_batches", "check_rules")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` (filters and column pruning reach the
    Parquet scan)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """The input tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_input(self.spark, self.data_dir, name)
        raise AttributeError(name)
