"""Readers and writers: typed parquet scans, database snapshots and parquet marts."""

from lossrun.sources.parquet import Sources, read_source, replace_mart, source_path, write_mart

__all__ = ["Sources", "read_source", "replace_mart", "source_path", "write_mart"]
