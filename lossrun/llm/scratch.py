"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name that every executor can reach: under ``spark.checkpoint.dir``, or where that is unset, the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one operator writes for itself, and deletes when a later step no longer needs them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` written once as Parquet and read back, which cuts its lineage.

        The shuffle files behind it are deleted with the end of the write.
        """
        path = shared_folder(self.spark)
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that this object wrote."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(table)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
