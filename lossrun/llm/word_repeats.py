"""Remove passages of words that the corpus already holds.

Windows of words are grouped into blocks by hash, and blocks that occur again are settled
as a whole (``lossrun.llm.repeats``). Every word that a repeated window covers is cut,
except in the first copy; each maximal run of cut words counts as one factor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm import arrays
from lossrun.llm.repeats import SPAN, Unit, every_start, flat_spans, repeated_windows


def _words(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    return words.ids, words.first


def _repeats_within(ids: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Starts of windows that an earlier place of the same document holds too."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(np.arange(len(row)) + length <= first[1:][row])
    key = arrays.joined(arrays.run_ids(ids, at, length), row[at].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order][1:] == key[order][:-1]) + 1
    return at[order[again]]


def _factor(length: int):
    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                words = arrays.split_words(texts)
                n = len(words.ids)
                rows, start, windows = flat_spans(texts.rows.column(2))
                at = np.concatenate((every_start(start + words.first[rows], windows), _repeats_within(words.ids, words.first, length)))
                gone = arrays.covered(at, at + length, n)
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                heads = words.first[:-1][words.first[:-1] < words.first[1:]]
                first[heads] = gone[heads]
                total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[words.first])
                # kept words, each followed by one blank, end to end
                begin, size = words.start[~gone], (words.end - words.start)[~gone] + 1
                out = np.concatenate(([0], np.cumsum(size)))
                source = np.repeat(begin - out[:-1], size) + np.arange(out[-1])
                left = np.concatenate((texts.data, [32]))[source].astype(np.uint8)
                left[out[1:] - 1] = 32
                bounds = out[np.concatenate(([0], np.cumsum(~gone)))[words.first]]
                kept = [left[a : max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [texts.keys, pa.array(np.diff(words.first)), pa.array(total(gone)), pa.array(total(first)), pa.array(kept, pa.binary())],
                    ["doc_id", "n_words", "n_removed", "n_factors", "kept"],
                )

    return run


def remove_repeated_passages(documents: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a ``length``-word window that already occurred.

    A window occurred already if a document with a smaller ``doc_id``, or an earlier place
    of the same document, has the same words; so the first copy of a passage stays.
    Windows are judged on the input, not on what is left. Words are runs of anything but
    ASCII white space, unchanged. Returns ``doc_id, n_words, n_removed, n_factors``
    (maximal removed runs) and ``kept`` (the remaining words joined by one blank, as
    UTF-8 bytes). A null text has no words; other columns are ignored; ``doc_id`` must
    be unique.
    """
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    spans = repeated_windows(texts, Unit(_words, length, 1, (1,)), earlier_only=True)
    return texts.join(spans, "id", "left").select("id", "text", F.col("spans").cast(SPAN)).mapInArrow(
        _factor(length), "doc_id long, n_words long, n_removed long, n_factors long, kept binary"
    )


def repeated_passages_report(spark, source_dir: str) -> DataFrame:
    """How many words of each document an earlier passage already holds, and a digest of what remains."""
    cut = remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_factors")
