"""Exact Jaccard join of documents on word n-grams, as a join in a metric space.

The number of shingles by which two sets differ is a metric. Documents that share one of
their least shingles form a region; every linked pair shares at least one, so each pair
meets in some region. A region's pivot is the document with the most others close to it.
Documents linked to the pivot need no links among each other to be one group, and in a
second pass only pairs from different groups are compared.

Distances inside a region are bounded from below by small sketches: a sketch holds the
parity of the number of shingles in each of its cells, which is a metric too and never
exceeds the true distance. Sizes work the same way, as distances from the empty set. Only
pairs that both bounds leave are compared by their whole sets. Large regions are cut
into cells, and each pair of cells meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm import arrays
from lossrun.llm.components import smallest_reachable
from lossrun.llm.scratch import Scratch

CELL = 2048
"""Documents of a region that are compared at once."""


def _shingles(texts: arrays.Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each document in rising order, and where each document's begin.

    A document with fewer words than ``length`` has one shingle, all its words.
    """
    words = arrays.split_words(texts, lower=True)
    count = np.diff(words.first)
    many = np.repeat(np.arange(len(count)), np.maximum(count - length + 1, 0))
    head = np.concatenate(([0], np.cumsum(np.maximum(count - length + 1, 0))))
    at = words.first[many] + np.arange(len(many)) - head[many]
    ids, rows = [arrays.mixed(arrays.run_ids(words.ids, at, length))], [many]
    for n in range(1, length):
        short = np.flatnonzero(count == n)
        ids.append(arrays.mixed(arrays.run_ids(words.ids, words.first[short], n) + np.uint64(n)))
        rows.append(short)
    ids, rows = np.concatenate(ids), np.concatenate(rows)
    order = np.lexsort((ids, rows))
    ids, rows = ids[order], rows[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1])
    return ids[new], np.searchsorted(rows[new], np.arange(len(count) + 1))


def sketch(ids: np.ndarray) -> bytes:
    """Parities of the shingle counts in at least one cell per shingle."""
    cells = 1 << max(8, int(len(ids) - 1).bit_length())
    odd = np.bincount((ids >> np.uint64(7)).astype(np.int64) & (cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _describe(length: int, percent: int):
    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                ids, first = _shingles(texts, length)
                size = np.diff(first)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(arrays.mixed(ids), dtype=np.uint64)))
                name = arrays.joined(total[first[1:]] - total[first[:-1]], size.astype(np.uint64))
                prefix = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
                row = np.repeat(np.arange(len(size)), prefix)
                at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                keys = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(prefix))), pa.int32()), pa.array(ids[at].view(np.int64)))
                sketches = [sketch(ids[a:b]) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [texts.keys, pa.array(size), pa.array(name.view(np.int64)), pa.array(sketches, pa.binary()), keys], ["id", "n", "name", "sketch", "keys"]
                )

    return run


def _sets(length: int):
    def run(batches):
        for batch in batches:
            for texts in arrays.text_slices(batch):
                ids, first = _shingles(texts, length)
                yield pa.RecordBatch.from_arrays([texts.keys, pa.array([ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())], ["id", "shingles"])

    return run


def _close(sketches: list[bytes], n: np.ndarray, percent: int):
    """Positions (i, j), i < j, of all pairs whose sketches and sizes allow a link."""
    width = np.array([len(s) for s in sketches])
    for size in np.unique(width):
        here, above = np.flatnonzero(width == size), np.flatnonzero(width == 2 * size)
        stack = lambda at, w: np.frombuffer(b"".join(sketches[i] for i in at), np.uint64).reshape(len(at), w // 8)
        mine = stack(here, size)
        folded = stack(above, 2 * size)
        folded = folded[:, : size // 8] ^ folded[:, size // 8 :] if len(above) else np.empty((0, size // 8), np.uint64)
        others, where = np.concatenate((mine, folded)), np.concatenate((here, above))
        step = max(1, (1 << 22) // others.size)
        for a in range(0, len(here), step):
            part = here[a : a + step]
            apart = np.bitwise_count(mine[a : a + step, None] ^ others[None]).sum(2, dtype=np.int64)
            both = n[part][:, None] + n[where][None]
            low, high = np.minimum(n[part][:, None], n[where][None]), np.maximum(n[part][:, None], n[where][None])
            # |x ^ y| <= (1 - t) / (1 + t) * (|x| + |y|) holds for every linked pair
            i, j = np.nonzero((apart * (100 + percent) <= both * (100 - percent)) & (100 * low >= percent * high))
            i, j = part[i], where[j]
            once = (width[i] != width[j]) | (i < j)
            yield i[once], j[once]


def _candidates(percent: int, stars: bool):
    """Pairs worth comparing in each cell pair of each region; with ``stars`` only those with the region's pivot."""

    def pairs(rows: dict[str, list]):
        ids, groups, side = np.array(rows["id"]), np.array(rows["group"]), np.array(rows["cell"])
        found = [*_close(rows["sketch"], np.array(rows["n"]), percent)]
        i, j = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        apart = groups[i] != groups[j]
        if side.min() != side.max():
            apart &= side[i] != side[j]  # pairs within one cell meet elsewhere
        i, j = i[apart], j[apart]
        if stars and len(i):
            pivot = np.bincount(np.concatenate((i, j)), minlength=len(ids)).argmax()
            with_pivot = (i == pivot) | (j == pivot)
            i, j = i[with_pivot], j[with_pivot]
        return ids[i], ids[j]

    def run(batches):
        seen, rest, last = [], None, None

        def flush(rows):
            a, b = pairs(rows)
            seen.append(np.stack((np.minimum(a, b), np.maximum(a, b)), 1))

        for batch in batches:
            at = 0
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], 1)
            cuts = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys))
            columns = {name: batch.column(name).to_pylist() for name in ("id", "n", "group", "cell", "sketch")}
            for to in cuts:
                part = {name: values[at:to] for name, values in columns.items()}
                if last == tuple(keys[at]):
                    for name, values in part.items():
                        rest[name] += values
                else:
                    if rest and len(rest["id"]) > 1:
                        flush(rest)
                    rest, last = part, tuple(keys[at])
                at = to
            if seen:
                yield _pairs(seen)
                seen = []
        if rest and len(rest["id"]) > 1:
            flush(rest)
            yield _pairs(seen)

    return run


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    unique = np.unique(np.concatenate(found), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(unique[:, 0], pa.int64()), pa.array(unique[:, 1], pa.int64())], ["a", "b"])


def _verify(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by near-equal shingle sets.

    Two documents are linked if the Jaccard similarity of their sets of ``length``-word
    shingles is ``percent`` or more; ``component_id`` is the smallest ``doc_id`` that links
    lead to. Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words is one shingle; one without words, or null, has none and is linked
    with nothing. ``doc_id`` must be unique; other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    described = scratch.write(texts.mapInArrow(_describe(length, percent), "id long, n long, name long, sketch binary, keys array<long>"))
    named = scratch.write(described.where("n > 0").groupBy("name").agg(F.min("id").alias("id")))  # equal sets are one node
    nodes = described.join(named.select("id"), "id", "left_semi")

    # regions of two nodes or more; of regions with the same members one is enough
    keyed = scratch.write(nodes.select("id", F.col("n").cast("int").alias("n"), F.explode("keys").alias("region")))
    shared = scratch.write(keyed.groupBy("region").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    found = scratch.write(keyed.join(shared, "region"))
    scratch.drop(keyed)
    scratch.drop(shared)
    regions = found.groupBy("region", "size").agg(F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"), F.min("n").alias("least"), F.max("n").alias("most"))
    regions = regions.where(f"size > 2 or 100 * least >= {percent} * most")  # a lone pair of too different sizes has no link
    regions = scratch.write(regions.groupBy("members", "size").agg(F.min("region").alias("region")).select("region"))
    placed = found.drop("n").join(regions, "region")

    # a node of a large region goes to every pair of cells that has its own
    cells = f"cast(ceil(size / {CELL}) as int)"
    members = placed.join(nodes.select("id", "n", "sketch"), "id").withColumn("cell", F.expr(f"cast(pmod(xxhash64(id), {cells}) as int)"))
    members = members.withColumn("other", F.explode(F.expr(f"sequence(0, {cells} - 1)")))
    members = scratch.write(members.select(
        "region", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "id", "n", "cell", "sketch", "size"
    ))
    scratch.drop(found)
    links, groups = None, None
    for stars in (True, False):
        # the first pass has settled regions of two
        rows = members.withColumn("group", F.col("id")) if groups is None else (
            members.where("size > 2").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
        )
        sorted_rows = rows.repartition("region", "low", "high").sortWithinPartitions("region", "low", "high")
        pairs = scratch.write(sorted_rows.mapInArrow(_candidates(percent, stars), "a long, b long").distinct())
        needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        sets = scratch.write(texts.join(needed, "id").mapInArrow(_sets(length), "id long, shingles binary"))
        compared = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
        found = scratch.write(compared.mapInArrow(_verify(percent), "a long, b long"))
        scratch.drop(sets)
        links = found if links is None else links.union(found)
        groups = smallest_reachable(links)
    node = described.where("n > 0").select(F.col("id").alias("doc_id"), F.col("n"), "name").join(named.select("name", F.col("id").alias("node")), "name")
    grouped = node.join(groups, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
    return grouped.unionByName(described.where("n = 0").select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("id").alias("component_id")))


def near_duplicate_report(spark, source_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
