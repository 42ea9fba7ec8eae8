"""Suffix-array de-duplication of byte strings by bucket-pointer refinement.

Suffixes are first bucketed by the eight bytes they begin with. Buckets are then refined
by the bucket identifiers found at later offsets: the identifier of a string twice as long
comes from two shorter ones, and each refined identifier serves the next round
(``arrays.run_ids``). Only one suffix in about fifty, the anchors, takes part in the
sort; a bucket with one member is final and leaves it, the others are refined again until
each holds one string of the wanted length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm import arrays
from lossrun.llm.repeats import SPAN, Unit, flat_spans, repeated_windows


def _bytes(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.eights(), texts.offsets


def _cut(length: int):
    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                rows, start, windows = flat_spans(texts.rows.column(2))
                begin = start + texts.offsets[rows]
                gone = arrays.covered(begin, begin + windows + length - 1, len(texts.data))
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                edges = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
                first[edges] = gone[edges]
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[texts.offsets])
                left = texts.data[~gone]
                removed = total(gone)
                size = np.diff(texts.offsets)
                at = np.concatenate(([0], np.cumsum(size - removed)))
                kept = [left[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [texts.keys, pa.array(size), pa.array(removed), pa.array(total(first)), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string occurring more than once in the corpus.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary) for every document.
    Matches never cross documents and are judged on the input. Both copies go, also within one
    document. A null or empty text has 0 bytes and keeps an empty value; other columns
    are ignored. ``doc_id`` must be unique and ``length`` a multiple of 8.
    """
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    spans = repeated_windows(texts, Unit(_bytes, length, 8, (8, 1)), earlier_only=False)
    return texts.join(spans, "id", "left").select("id", "text", F.col("spans").cast(SPAN)).mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_bytes_report(spark, source_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere byte by byte, and a digest of what remains."""
    cut = remove_repeated_bytes(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
