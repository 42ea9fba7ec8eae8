"""Find every repeated window of a corpus without a row per window.

Windows are grouped into blocks around an anchor (``arrays.anchored_blocks``). Equal
windows have an equal anchor at the same distance, so a block whose anchor occurs once
holds no repeat and drops out, and a block that occurs again is settled as a whole. One
copy of each remaining block, mostly edges of repeated passages, is cut into smaller
blocks by distance from the anchor, and the same step decides on those, down to single
windows.

All grouping is by hash with partial aggregation, and rows meet their group's summary in
joins that Spark can split, so a passage that a third of all documents share stays
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm import arrays
from lossrun.llm.scratch import Scratch

BLOCKS = "anchor long, block long, id long, start int, windows int, lead int, done int"
SPAN = "array<struct<start:int,windows:int>>"


@dataclass(frozen=True)
class Unit:
    """What windows are made of.

    ``read`` gives a slice's unit ids and the number of the first unit of each document.
    A window is ``length`` units; ids that lie ``step`` apart cover it. ``sizes`` are the
    block sizes, in windows, of the steps after the first.
    """

    read: Callable[[arrays.Texts], tuple[np.ndarray, np.ndarray]]
    length: int
    step: int
    sizes: tuple[int, ...]

    def named(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Identifier of the window that begins at each position."""
        return arrays.run_ids(ids, at, self.length // self.step, self.step)

    def core(self, ids: np.ndarray, anchor: np.ndarray, lead: np.ndarray, size: int) -> np.ndarray:
        """Identifier of the text that all windows of a block share.

        A first block's windows begin up to half a window before its anchor; those of a
        smaller block begin ``size`` places at most apart, counted from the anchor.
        """
        if not size:
            return arrays.run_ids(ids, anchor, self.length // self.step // 2, self.step)
        part = lead // size
        shared = arrays.run_ids(ids, anchor - part * size, (self.length - size + 1) // self.step, self.step)
        return arrays.joined(shared, part.astype(np.uint64))


def _rows(unit: Unit, ids, keys, row, begin, start, windows, lead, done, size) -> pa.RecordBatch:
    """Blocks as rows: identifiers of the text its windows share and of its whole text, and where it lies."""
    anchor = unit.core(ids, begin + start + lead, lead, size)
    ends = arrays.joined(unit.named(ids, begin + start), unit.named(ids, begin + start + windows - 1))
    block = arrays.joined(ends, (windows * 65536 + lead).astype(np.uint64))
    signed = lambda x: pa.array(x.view(np.int64))
    small = lambda x: pa.array(x, pa.int32())
    return pa.RecordBatch.from_arrays(
        [signed(anchor), signed(block), keys.take(pa.array(row)), small(start), small(windows), small(lead), small(done)],
        ["anchor", "block", "id", "start", "windows", "lead", "done"],
    )


def _first_blocks(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                ids, first = unit.read(texts)
                b = arrays.anchored_blocks(ids, first, unit.length, unit.length // 2 + 1)
                row = np.searchsorted(first, b.start, "right") - 1
                begin = first[row]
                yield _rows(unit, ids, texts.keys, row, begin, b.start - begin, b.windows, b.anchor - b.start, np.zeros_like(row), 0)

    return run


def _smaller_blocks(unit: Unit, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each span of a document where the distance to its anchor passes a multiple of ``size``."""

    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                ids, first = unit.read(texts)
                rows, start, windows, lead, done = flat_spans(texts.rows.column(2))
                at = every_start(start, windows)
                part = np.repeat(np.arange(len(start)), windows)
                lead = lead[part] - (at - start[part])
                new = np.ones(len(at), bool)
                new[1:] = (part[1:] != part[:-1]) | (lead[1:] // size != lead[:-1] // size)
                head = np.flatnonzero(new)
                row = rows[part[head]]
                yield _rows(unit, ids, texts.keys, row, first[row], at[head], np.diff(np.append(head, len(at))), lead[head], done[part[head]], size)

    return run


def flat_spans(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Row number and fields of every span in a list column; null lists have none."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    return rows, *(x.to_numpy(zero_copy_only=False).astype(np.int64) for x in column.flatten().flatten())


def every_start(start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """All window starts of the given spans, one after another."""
    return np.repeat(start - np.concatenate(([0], np.cumsum(windows)[:-1])), windows) + np.arange(windows.sum()) if len(start) else start


def repeated_windows(texts: DataFrame, unit: Unit, earlier_only: bool) -> DataFrame:
    """Per document (``id``) the ``spans`` of windows that also occur elsewhere.

    ``texts`` has an integer ``id``, unique, and a binary ``text``. With ``earlier_only``
    a window counts only if a document with a smaller id has it too; repeats inside one
    document are then left to the caller, who sees the whole document. Documents without
    such windows have no row.
    """
    scratch = Scratch(texts.sparkSession)
    repeated = F.col("id") > F.col("first") if earlier_only else F.col("n") > 1
    blocks = scratch.write(texts.mapInArrow(_first_blocks(unit), BLOCKS))
    settled = []
    for size in (*unit.sizes, None):
        anchors = blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("block").alias("a"), F.max("block").alias("b"))
        anchors = anchors.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed"))
        shared = scratch.write(blocks.join(anchors, "anchor"))
        scratch.drop(blocks)
        same = shared.groupBy("anchor", "block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
        known = shared.join(same, ["anchor", "block"], "left").select(
            "id", "start", "windows", "lead",
            F.when(F.col("done") == 0, F.coalesce(repeated, F.lit(False))).alias("settled"),
            (F.col("mixed") & (F.col("id") == F.coalesce("first", "id"))).alias("open"),
        )
        met = scratch.write(known.where("settled or open"))
        scratch.drop(shared)
        settled.append(met.where("settled").select("id", "start", "windows"))
        if size:
            done = F.coalesce("settled", F.lit(True)).cast("int").alias("done")
            spans = met.where("open").groupBy("id").agg(F.collect_list(F.struct("start", "windows", "lead", done)).alias("spans"))
            blocks = scratch.write(texts.join(spans, "id").select("id", "text", "spans").mapInArrow(_smaller_blocks(unit, size), BLOCKS))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
