"""Count the tokens of every document in flat token files that have no index.

A flat file holds the token ids of many documents, each followed by a separator id. It
is read in blocks, in parallel. Each block reports where its separators are; a prefix
scan over the blocks of a file then gives each block the last separator before it, so a
document that crosses block boundaries is measured whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _separators(separator: int, kind: str, block: int):
    width = np.dtype(kind).itemsize

    def run(batches):
        for batch in batches:
            for path, number, tokens in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, name = fs.FileSystem.from_uri(path)
                begin = number * block
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(min(block, tokens - begin) * width, begin * width), kind)
                at = np.flatnonzero(ids == separator) + begin
                if begin + len(ids) == tokens and ids[-1] != separator:
                    at = np.append(at, tokens)  # the end of the file also ends a document
                yield pa.RecordBatch.from_pydict({"path": [path], "block": [number], "ends": pa.array([at], pa.list_(pa.int64()))})

    return run


def document_lengths(files: DataFrame, separator: int, kind: str = "<u2", block: int = 1 << 21) -> DataFrame:
    """``path, document, n_tokens`` for every document of the files, numbered from 0.

    ``files`` has a ``path`` (a URI that executors can open) and its number of
    ``tokens``; ``kind`` is the numpy type of a token id. Separators are not counted. Two
    separators in a row enclose a document of 0 tokens. A last document without a
    separator counts too; an empty file has none. Rows with a null are ignored, repeated
    paths are read once.
    """
    blocks = files.where("tokens > 0 and path is not null").select("path", "tokens").distinct()
    blocks = blocks.select("path", F.explode(F.expr(f"sequence(0L, (tokens - 1) div {block}L)")).alias("block"), "tokens")
    found = blocks.repartition("path", "block").mapInArrow(_separators(separator, kind, block), "path string, block long, ends array<long>")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path", "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
    )
    lengths = F.expr("transform(ends, (e, i) -> e - if(i = 0, last, ends[i - 1]) - 1)")
    return stitched.select("path", "documents", F.posexplode(lengths)).select(
        "path", (F.col("documents") + F.col("pos")).alias("document"), F.col("col").alias("n_tokens")
    )
