"""Claim features and claim cells kept current from reserve records arriving as files.

Reserve records land as parquet files in a folder. A Structured Streaming query
applies the claims scope to each arriving row and keeps running per-feature
sums in Spark's state store, so a feature whose records arrive months apart is
updated in place.

The published tables lie in one bucket per accident quarter. A micro-batch reads
and rewrites only the quarters that it changes: changed features replace their
earlier versions, and the quarter's cells are added up anew from its features.
All buckets of a batch are switched at once, so a reader sees a batch whole or
not at all. Doing a batch again gives the same tables; together with the stream's
checkpoint this means that a stop at any point neither loses nor double-counts a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions.dates import accident_quarter
from lossrun.operators import claims as C
from lossrun.schemas import T_LOSS_RESERVE
from lossrun.sources import releases

MEASURES = ("feature_cnt", "close_cnt", "inc_loss", "paid_loss")

SCHEMAS = {
    "features": "pol_num string, clm_num string, acc_mo int, loss_dt date, cvg string, feature_cnt bigint, "
    "close_cnt bigint, inc_loss double, paid_loss double, yyyyqt int",
    "cells": "pol_pk bigint, cvg string, yyyyqt int, rpt_cnt bigint, rptxcwop bigint, incurred double, paid double",
}


def feature_updates(spark: SparkSession, reserve_files: str, settings: Settings = DEFAULT,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-feature sums over in-scope reserve records of ``reserve_files``
    (a folder, or a glob of files)."""
    reader = spark.readStream.schema(T_LOSS_RESERVE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    scoped = C.scope_claims(reader.parquet(reserve_files), settings)
    return (
        scoped.where(F.col("cvg").isin(list(settings.accident_quarter_coverages)))
        .groupBy(*C.FEATURE_KEYS)
        .agg(*C.feature_measures(settings))
    )


def replace_features(current: DataFrame, changed: DataFrame) -> DataFrame:
    """``current`` with each feature of ``changed`` added, or put in place of its earlier version."""
    versions = current.withColumn("is_new", F.lit(False)).unionByName(changed.withColumn("is_new", F.lit(True)))
    latest = versions.groupBy(*C.FEATURE_KEYS, "yyyyqt").agg(F.max_by(F.struct(*MEASURES), "is_new").alias("m"))
    return latest.select(*C.FEATURE_KEYS, "m.*", "yyyyqt")


class QuarterBuckets:
    """The published tables of a state folder, as one run of the stream reads and replaces them.

    A bucket that this run wrote is deleted one batch after it was replaced, which leaves
    readers that time to finish. Buckets of earlier runs stay until the user deletes them.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir
        self.paths = releases.released(spark, state_dir)
        self.written: set[str] = set()
        self.replaced: list[str] = []

    def read(self, table: str, quarters: list[int] | None = None) -> DataFrame:
        """One table, or its buckets of ``quarters``; empty where nothing is published."""
        names = [n for n in self.paths if n.startswith(f"{table}/")] if quarters is None else [f"{table}/{q}" for q in quarters]
        paths = [self.paths[n] for n in names if n in self.paths]
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[table])

    def write(self, table: str, rows: DataFrame, version: str) -> tuple[DataFrame, dict[str, str]]:
        """Write new buckets beside the published ones; returns their rows and where each lies."""
        path = f"{version}/{table}"
        rows.withColumn("bucket", F.col("yyyyqt")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(f"{SCHEMAS[table]}, bucket int").parquet(path)
        buckets = {f"{table}/{r.bucket}": f"{path}/bucket={r.bucket}" for r in written.select("bucket").distinct().collect()}
        return written.drop("bucket"), buckets

    def publish(self, buckets: dict[str, str]) -> None:
        """Switch readers to new buckets, all at once."""
        releases.publish(self.spark, self.state_dir, buckets)
        for path in self.replaced:
            self.delete(path)
        self.replaced = [self.paths[n] for n in buckets if self.paths.get(n) in self.written]
        self.paths |= buckets
        self.written |= set(buckets.values())

    def delete(self, path: str) -> None:
        """Delete a folder that this run wrote."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass
class StreamRun:
    """A finished run: its state folder and the number of micro-batches it committed."""

    state_dir: str
    batches: int


def _maintain(updates: DataFrame, buckets: QuarterBuckets, cells: Callable[[DataFrame], DataFrame] | None = None) -> StreamRun:
    """Publish what each batch of ``updates`` changes: features, and the cells made from them."""
    seen = []

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        version = releases.new_version(buckets.state_dir)
        changed, new = buckets.write("features", batch.withColumn("yyyyqt", accident_quarter("acc_mo")), f"{version}/changes")
        quarters = sorted(int(name.split("/")[1]) for name in new)
        if quarters:
            features, new = buckets.write("features", replace_features(buckets.read("features", quarters), changed), version)
            if cells:
                new |= buckets.write("cells", cells(features), version)[1]
            buckets.publish(new)
        buckets.delete(f"{version}/changes")
        seen.append(epoch_id)

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{buckets.state_dir}/checkpoint")
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return StreamRun(buckets.state_dir, len(seen))


def maintain_claim_features(spark: SparkSession, reserve_files: str, state_dir: str, settings: Settings = DEFAULT,
                            max_files_per_trigger: int | None = None) -> StreamRun:
    """Process every reserve file not yet seen, publishing the feature table after each batch."""
    updates = feature_updates(spark, reserve_files, settings, max_files_per_trigger)
    return _maintain(updates, QuarterBuckets(spark, state_dir))


def published_claim_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current claim feature table of a stream's state folder."""
    return C.claim_flags(QuarterBuckets(spark, state_dir).read("features")).select(*C.FEATURE_COLUMNS)


def fixed_terms(spark: SparkSession, terms: DataFrame, state_dir: str) -> DataFrame:
    """The term rows claims attach to, written once into the state folder and reused on restart.

    They count only once they are published, so a run that stopped while writing them writes them anew.
    """
    path = releases.released(spark, state_dir).get("terms")
    if path is None:
        path = f"{releases.new_version(state_dir)}/terms"
        terms.select("pol_num", "pol_pk", "pol_state_eff_dt", "row_xptn_dt").write.parquet(path)
        releases.publish(spark, state_dir, {"terms": path})
    return spark.read.parquet(path)


def maintain_quarter_claims(spark: SparkSession, reserve_files: str, terms: DataFrame, state_dir: str,
                            settings: Settings = DEFAULT, max_files_per_trigger: int | None = None) -> StreamRun:
    """Process every reserve file not yet seen, publishing features and claim cells after each batch."""
    term_rows = fixed_terms(spark, terms, state_dir)
    updates = feature_updates(spark, reserve_files, settings, max_files_per_trigger)

    def cells(features: DataFrame) -> DataFrame:
        return C.quarter_claims(C.attach_claims_to_terms(C.claim_flags(features), term_rows))

    return _maintain(updates, QuarterBuckets(spark, state_dir), cells)


def published_quarter_claims(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current claim cells of a stream's state folder."""
    return QuarterBuckets(spark, state_dir).read("cells")
