"""Walk through rows that Spark has sorted, one group at a time, without holding a group in memory."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa

ROWS = 4096


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """Each value of the column ``key`` with its rows, which must follow each other."""
    rows = (row for batch in batches for part in range(0, len(batch), ROWS) for row in batch.slice(part, ROWS).to_pylist())
    return itertools.groupby(rows, itemgetter(key))


def record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of ``ROWS`` rows."""
    rows = iter(rows)
    while part := list(itertools.islice(rows, ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), schema.types)], schema=schema)
