"""How tables that grow with the data are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` marked to be joined by shuffling and sorting, and never to be broadcast.

    Before a query runs, Spark guesses a table's size from that of the compressed files and
    the share of the columns used, without the rows that an explode adds. By that guess
    millions of rows can pass for a small table, and a broadcast builds them in the
    driver's memory.
    """
    return table.hint("merge")
