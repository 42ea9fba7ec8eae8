"""Published versions of tables, switched at once.

A job writes new tables beside the old ones, and when all are complete adds one row to the
release log of their folder. Readers take each table from the last row that names it. A
job that stops at any step leaves the last release as it was, and readers at work keep
the files they began with. Old versions can be deleted when nobody reads them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version(folder: str) -> str:
    """An unused folder under ``folder`` for the tables of one run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{folder.rstrip('/')}/versions/{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, folder: str, tables: Mapping[str, str]) -> None:
    """Make ``tables`` (name to path) the current ones of ``folder``, all at once."""
    row = [(dt.datetime.now(dt.timezone.utc), dict(tables))]
    spark.createDataFrame(row, "published_at timestamp, tables map<string, string>").coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/releases")


def released(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of every table that ``folder`` offers now; none before the first release."""
    try:
        log = spark.read.parquet(f"{folder.rstrip('/')}/releases")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    rows = log.select("published_at", F.explode("tables").alias("name", "path"))
    return {r.name: r.path for r in rows.groupBy("name").agg(F.max_by("path", "published_at").alias("path")).collect()}


def read_released(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current version of one table."""
    tables = released(spark, folder)
    if name not in tables:
        raise KeyError(f"{folder} has no table {name!r}; it has {sorted(tables)}")
    return spark.read.parquet(tables[name])
