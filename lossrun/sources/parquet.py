"""Typed scans of the source folder, and parquet marts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.schemas import SOURCES
from lossrun.sources import releases


def source_path(source_dir: str, name: str) -> str:
    """Location of a logical source: ``<source_dir>/<name>.parquet``."""
    if name not in SOURCES:
        raise KeyError(f"unknown source {name!r}; expected one of {sorted(SOURCES)}")
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one source with its declared column names and types.

    Columns are picked by name, so extra columns in the file are never read and
    the parquet scan prunes to what later operators use.
    """
    df = spark.read.parquet(source_path(source_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCES[name].fields])


@dataclass
class Sources:
    """Lazily scanned source tables of one folder, each read once per instance."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def replaced(self, name: str, table: DataFrame) -> Sources:
        """The same sources with another table under ``name``."""
        return Sources(self.spark, self.source_dir, self._cache | {name: table})

    @property
    def pol_vehicle(self) -> DataFrame:
        return self["pol_vehicle"]

    @property
    def pol_cvg(self) -> DataFrame:
        return self["pol_cvg"]

    @property
    def pol_vehicleraw(self) -> DataFrame:
        return self["pol_vehicleraw"]

    @property
    def t_loss_reserve(self) -> DataFrame:
        return self["t_loss_reserve"]

    def premium_tables(self, settings) -> list[tuple[str, DataFrame, str]]:
        """(coverage tag, table, amount column) for every on-level premium source."""
        return [(tag, self[table], amount) for tag, table, amount in settings.premium_sources]


def write_mart(df: DataFrame, out_dir: str, name: str) -> str:
    """Write ``df`` to ``<out_dir>/<name>.parquet``, which must not exist yet, and return its path.

    The mart is a folder of part files that any parquet reader can open.
    """
    path = f"{out_dir.rstrip('/')}/{name}.parquet"
    df.write.parquet(path)
    return path


def replace_mart(df: DataFrame, marts_dir: str, name: str) -> str:
    """Write ``df`` as the new version of a mart and switch readers to it once it is complete."""
    path = write_mart(df, releases.new_version(marts_dir), name)
    releases.publish(df.sparkSession, marts_dir, {name: path})
    return path
