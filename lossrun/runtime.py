"""Where jobs keep what they write: folders under the cluster's checkpoint folder.

The checkpoint folder (``spark.checkpoint.dir``) is shared storage that every
executor can reach, so streaming progress, snapshots and marts written there
survive the loss of any one machine.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, falling back to the streaming checkpoint
    location and then the warehouse folder."""
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def job_dir(spark: SparkSession, label: str) -> str:
    """The folder in which every run of the job ``label`` leaves its tables."""
    return f"{checkpoint_root(spark)}/lossrun/{label}"


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name for one run of ``label``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_dir(spark, label)}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that it is computed once."""
    path = f"{fresh_run_dir(df.sparkSession, label)}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
