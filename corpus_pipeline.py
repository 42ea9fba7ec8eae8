"""Prepare a training corpus from raw documents, in stages that each write their result.

``STAGES`` lists the stages in order. Each takes the session, the documents its
predecessor kept and the folder of the source tables, and returns a DataFrame with the
columns of ``documents``; the last adds how often to use each document. ``doc_id`` must be
unique. Empty tables give empty results, null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.line_frequency import line_quality
from lossrun.llm.mixing import mixing_rates
from lossrun.llm.near_duplicates import near_duplicate_groups
from lossrun.llm.phrase_index import contamination
from lossrun.llm.scratch import Scratch
from lossrun.llm.secrets import mask_secrets


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or consist of boilerplate; cut boilerplate lines from the others."""
    kept = line_quality(docs).where("kept").select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    return docs.drop("text", "n_chars").join(kept, "doc_id").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    return docs.join(near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark, and count the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, and add the ``rate`` at which to use each other one, in place of any old one."""
    rates = mixing_rates(docs, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.drop("rate").join(rates.where("p_toxic <= 0.5").select("doc_id", "rate"), "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each stage's result is written and read again."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs
