"""Snapshots of source tables from the policy warehouse and the claims database.

A manifest names, per group, a connection and the tables to copy: each logical
name maps to a table name, in which ``{prefix}`` is replaced by the manifest's
prefix, or to a query (``TableSpec.query``) that the database runs itself so only
matching rows travel. Executors read JDBC sources in parallel ranges of a key, each with
about as many rows, and write parquet directly; no rows pass through the Spark driver.

A connection is a JDBC URL, or the path of a folder holding ``<table>.parquet``
files (a lake that already holds the raw tables). In a query, ``{table:NAME}``
names table NAME in either kind of connection.
"""

from __future__ import annotations

import decimal
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.schemas import SOURCES

_TABLE_REF = re.compile(r"\{table:([A-Za-z0-9_.]+)\}")


@dataclass(frozen=True)
class TableSpec:
    """One table to copy, read from a database in ``num_partitions`` ranges of ``partition_column``.

    ``source`` is a table name, or with ``query`` a statement that the source runs.
    """

    source: str
    partition_column: str | None = None
    num_partitions: int = 1
    query: bool = False

    def resolved(self, prefix: str) -> str:
        return self.source.replace("{prefix}", prefix).strip()


@dataclass(frozen=True)
class Group:
    """Tables that share one connection. ``connection`` None means not configured."""

    connection: str | None
    tables: Mapping[str, TableSpec]
    properties: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Manifest:
    prefix: str
    groups: Mapping[str, Group]


@dataclass(frozen=True)
class SnapshotReport:
    copied: dict[str, int]
    skipped: dict[str, str]


def _is_jdbc(connection: str) -> bool:
    return connection.startswith("jdbc:")


def _table_ref(connection: str, table: str) -> str:
    if _is_jdbc(connection):
        return table
    return f"parquet.`{connection.rstrip('/')}/{table}.parquet`"


def read_spec(spark: SparkSession, connection: str, spec: TableSpec, prefix: str, properties=None) -> DataFrame:
    """Read one table or query from a connection."""
    properties = dict(properties or {})
    text = spec.resolved(prefix)
    text = _TABLE_REF.sub(lambda m: _table_ref(connection, m.group(1)), text)
    if not _is_jdbc(connection):
        if spec.query:
            return spark.sql(text)
        return spark.read.parquet(f"{connection.rstrip('/')}/{text}.parquet")
    dbtable = f"({text}) src" if spec.query else text
    if not spec.partition_column or spec.num_partitions <= 1:
        return spark.read.jdbc(connection, dbtable, properties=properties)
    shares = spark.read.jdbc(connection, f"({quantile_query(spec.partition_column, dbtable, spec.num_partitions)}) shares", properties=properties)
    starts = [row[0] for row in shares.collect()]
    return spark.read.jdbc(connection, dbtable, predicates=range_predicates(spec.partition_column, starts), properties=properties)


def quantile_query(column: str, table: str, parts: int) -> str:
    """Query for the first key of each of ``parts`` shares with equally many rows."""
    shares = f"select {column} as k, ntile({parts}) over (order by {column}) as part from {table} where {column} is not null"
    return f"select min(k) as first_key from ({shares}) keys group by part"


def range_predicates(column: str, starts: Sequence) -> list[str]:
    """Conditions that share out all rows, NULL keys included, by ranges that begin at ``starts``.

    A key that fills several shares is one range.
    """
    cuts = sorted(set(starts))[1:]
    value = [str(c) if isinstance(c, (int, float, decimal.Decimal)) else "'" + str(c).replace("'", "''") + "'" for c in cuts]
    if not value:
        return ["1 = 1"]
    between = [f"{column} >= {low} and {column} < {high}" for low, high in zip(value, value[1:])]
    return [f"{column} < {value[0]} or {column} is null", *between, f"{column} >= {value[-1]}"]


def snapshot(
    spark: SparkSession, manifest: Manifest, out_dir: str, only: Iterable[str] | None = None
) -> SnapshotReport:
    """Copy each selected table to ``<out_dir>/<name>.parquet``, replacing an earlier copy.

    ``only`` names the tables to copy; without it all are. An empty selection and an
    unknown name are errors, found before anything is read, and so is a selection
    without any connection. Tables without a connection are reported as skipped.
    Returns the rows written per table.
    """
    known = {name: (label, group) for label, group in manifest.groups.items() for name in group.tables}
    selected = list(known) if only is None else list(dict.fromkeys(only))
    if unknown := [name for name in selected if name not in known]:
        raise ValueError(f"unknown tables {unknown}; the manifest has {sorted(known)}")
    jobs = [(name, known[name][1], known[name][1].tables[name]) for name in selected if known[name][1].connection]
    skipped = {name: f"connection of group {known[name][0]!r} is not set" for name in selected if not known[name][1].connection}
    if not jobs:
        raise ValueError("nothing to copy: no table is selected, or none of them has a connection")
    copied = {}
    for name, group, spec in jobs:
        df = read_spec(spark, group.connection, spec, manifest.prefix, group.properties)
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        copied[name] = spark.read.parquet(path).count()
    return SnapshotReport(copied, skipped)


def report_frame(spark: SparkSession, report: SnapshotReport) -> DataFrame:
    """``table_name, row_count`` of the copied tables."""
    return spark.createDataFrame(sorted(report.copied.items()), "table_name string, row_count bigint")


# Logical source name -> table name in the warehouse, before the prefix is applied.
POLICY_TABLES = {
    "pol_vehicle": "{prefix}pol_vehicle",
    "pol_cvg": "{prefix}pol_cvg",
    "pol_vehicleraw": "{prefix}pol_vehicleraw",
    "premium_bi": "{prefix}premium_bi",
    "premium_pip": "{prefix}premium_pip",
    "premium_pd": "{prefix}premium_pd",
    "premium_coll": "{prefix}premium_coll",
    "premium_comp": "{prefix}premium_comp",
    "premium_umbi": "{prefix}premium_umbi",
    "premium_umpd": "{prefix}premium_umpd",
    "premium_total_veh": "{prefix}premium_total_veh",
}


# Key by which a table is read in parallel, and the number of ranges.
RANGE_KEYS = {name: ("veh_unit_pk", 32) for name in POLICY_TABLES} | {"t_loss_reserve": ("clm_num", 32)}


def claims_scope_query(settings: Settings = DEFAULT, table: str = "{prefix}t_loss_reserve") -> str:
    """Query for the reserve records in scope: those that ``operators.claims.claim_scope_condition`` keeps."""
    text = lambda value: "'" + value.replace("'", "''") + "'"
    return (
        f"select * from {{table:{table}}} where prod_cd = {text(settings.claim_product)} "
        f"and acc_mo >= {settings.claims_first_month} and co_cd in ({', '.join(map(text, settings.claim_companies))}) "
        f"and policy_state = {text(settings.claim_state)} and prmy_acc_cause <> {text(settings.claim_excluded_cause)} "
        "and (void_flg is null or void_flg = 'N')"
    )


def default_manifest(
    policy_connection: str | None,
    claims_connection: str | None,
    prefix: str = "",
    claims_query: bool = False,
    partition_columns: Mapping[str, tuple[str, int]] | None = None,
    settings: Settings = DEFAULT,
    table_names: Mapping[str, str] | None = None,
) -> Manifest:
    """The twelve sources: eleven from the policy warehouse, the reserve table from claims.

    ``table_names`` gives the names that tables have in their database, schema included, where
    they aren't ``{prefix}`` and the logical name. ``claims_query`` copies only reserve records
    in the scope of ``settings``, through a query the database runs. ``partition_columns``
    maps a name to (column, ranges) for parallel reads, in place of ``RANGE_KEYS``.
    """
    known = POLICY_TABLES | {"t_loss_reserve": "{prefix}t_loss_reserve"}
    if unknown := sorted({*(table_names or {}), *(partition_columns or {})} - set(known)):
        raise ValueError(f"unknown tables {unknown}; expected some of {sorted(known)}")
    names, parts = known | dict(table_names or {}), RANGE_KEYS | dict(partition_columns or {})
    policy = {name: TableSpec(names[name], *parts[name]) for name in POLICY_TABLES}
    reserve = names["t_loss_reserve"]
    claims = TableSpec(claims_scope_query(settings, reserve) if claims_query else reserve, *parts["t_loss_reserve"], query=claims_query)
    return Manifest(prefix, {"policy": Group(policy_connection, policy), "claims": Group(claims_connection, {"t_loss_reserve": claims})})


def typed(table: DataFrame, name: str) -> DataFrame:
    """``table`` with the declared columns and types of the source ``name``."""
    return table.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCES[name].fields])


def typed_copy(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A snapshot table read back with the declared source types."""
    return typed(spark.read.parquet(f"{out_dir.rstrip('/')}/{name}.parquet"), name)
