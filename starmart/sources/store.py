"""Warehouse table storage: Parquet folders under one root."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.concurrent import run_all
from ..session import new_work_dir


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    fs, hpath = hadoop_path(spark, path)
    return fs.exists(hpath)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder, or of the one file that ``path`` names."""
    fs, hpath = hadoop_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath) if f.isFile()]
    return [n for n in names if not n.startswith(("_", "."))]


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder and
    read back, so that steps using it several times compute it once."""
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Tasks that list the folders of a partitioned table. Spark's own default is a task for
# each folder, which takes longer than the listing once a table has thousands of them.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_DEFAULT, LISTING_TASKS = "10000", "64"


class TableStore:
    """Named tables under ``root``; a table not written yet reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        if spark.conf.get(LISTING, LISTING_DEFAULT) == LISTING_DEFAULT:
            spark.conf.set(LISTING, LISTING_TASKS)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table has been written (partitioned tables written with
        dynamic overwrite carry no _SUCCESS marker at their root)."""
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        if self.exists(name):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the whole table."""
        df.write.mode("overwrite").parquet(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, by: str, gathered: bool = False) -> set:
        """Write ``df`` partitioned by ``by``, replacing only the partitions it
        holds; other partitions stay as they are. Returns the values written,
        as the write itself observed them.

        The rebalance hint lets adaptive execution gather each partition
        value into few files of the advisory size, and split a value too
        large for one task, instead of one small file per task and value.
        Rows that are ``gathered`` like this already are not shuffled again."""
        seen = Observation()
        ((df if gathered else df.hint("rebalance", by))
           .observe(seen, F.to_json(F.collect_set(by)).alias("values"))
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(by)
           .parquet(self.path(name)))
        return set(json.loads(seen.get["values"]))

    def partitions(self, name: str, by: str) -> set[str]:
        """Values of the partitions a table has, as text."""
        if not self.exists(name):
            return set()
        fs, path = hadoop_path(self.spark, self.path(name))
        names = [f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory()]
        return {n.split("=", 1)[1] for n in names if n.startswith(f"{by}=")}

    def empty_partitions(self, name: str, by: str, values: set) -> None:
        """Overwrite the partitions of ``values`` that the table has with no rows."""
        found = {str(v) for v in values} & self.partitions(name, by)
        if found:
            nothing = self.spark.createDataFrame([], self.read(name).drop(by).schema)
            run_all([lambda v=v: nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{by}={v}")
                     for v in sorted(found)], max_workers=16)

    def append_partitioned(self, df: DataFrame, name: str, by: str, values: int = 1) -> None:
        """Append ``df``, which holds about so many ``values`` of ``by``, to a table partitioned by it."""
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Writing many small partitions takes time by their number, not their size.
        gathered = df.repartition(tasks, by) if values >= tasks else df.hint("rebalance", by)
        gathered.write.mode("append").partitionBy(by).parquet(self.path(name))
