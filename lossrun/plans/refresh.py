"""The monthly full refresh: snapshot the sources, build and write both marts, test them.

Every run writes to a folder of its own and reads nothing from earlier runs. Only when both
marts are written and have passed their tests do readers switch to them, together; a run
that stops or fails before leaves the last marts in place. Exhibit 1 is read back from
its written mart to build Exhibit 2, which cuts the lineage between the two.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossrun.config import DEFAULT, Settings
from lossrun.operators import quality
from lossrun.plans import exhibits as X
from lossrun.sources import Sources, write_mart
from lossrun.sources import database as db
from lossrun.sources import releases


class MartTestFailure(RuntimeError):
    """A declared data test of a written mart found violating rows."""


@dataclass(frozen=True)
class RefreshResult:
    mart_rows: dict[str, int]
    tests: list[tuple[str, int, bool]]
    snapshot: db.SnapshotReport
    marts: dict[str, str]


def build_and_write(
    spark: SparkSession, sources_dir: str, marts_dir: str, work_dir: str, settings: Settings = DEFAULT
) -> dict[str, str]:
    """Build Exhibit 1 and 2 from a source folder and write them under ``marts_dir``.

    The vehicle attribute table both exhibits start from is written once to
    ``work_dir`` and read back, so it is computed once and a lost executor
    recomputes from that table rather than from the sources.
    """
    src = Sources(spark, sources_dir)
    vehicles_path = write_mart(X.vehicle_attribute_rows(src, settings), work_dir, "vehicle_attributes")
    vehicles = spark.read.parquet(vehicles_path)
    e1_path = write_mart(X.exhibit_by_attributes_from(vehicles), marts_dir, X.EXHIBIT1_NAME)
    terms = spark.read.parquet(e1_path)
    e2 = X.exhibit_by_accident_quarter_from(vehicles, terms, X.claim_features(src, settings), settings)
    e2_path = write_mart(e2, marts_dir, X.EXHIBIT2_NAME)
    return {X.EXHIBIT1_NAME: e1_path, X.EXHIBIT2_NAME: e2_path}


def run_mart_tests(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return quality.mart_tests(spark.read.parquet(paths[X.EXHIBIT1_NAME]), spark.read.parquet(paths[X.EXHIBIT2_NAME]))


def refresh_once(
    spark: SparkSession, manifest: db.Manifest, run_dir: str, settings: Settings = DEFAULT, fail_on_test: bool = True
) -> RefreshResult:
    """One run under ``run_dir``; read its marts with ``sources.releases.read_released(spark, run_dir, name)``."""
    version = releases.new_version(run_dir)
    report = db.snapshot(spark, manifest, f"{version}/sources")
    missing = sorted((set(db.POLICY_TABLES) | {"t_loss_reserve"}) - set(report.copied))
    if missing:
        raise RuntimeError(f"snapshot incomplete, not building: {missing} ({report.skipped})")
    paths = build_and_write(spark, f"{version}/sources", f"{version}/marts", f"{version}/work", settings)
    tests = [(r["test"], r["failures"], r["passed"]) for r in run_mart_tests(spark, paths).collect()]
    if fail_on_test and not all(p for _, _, p in tests):
        raise MartTestFailure(f"mart tests failed: {[t for t in tests if not t[2]]}")
    rows = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    releases.publish(spark, run_dir, paths)
    return RefreshResult(rows, tests, report, paths)


def with_retries(fn: Callable[[], RefreshResult], attempts: int = 3, delay_seconds: float = 300.0,
                 sleep: Callable[[float], None] = time.sleep) -> RefreshResult:
    """Run ``fn``; on any failure, a failed mart test included, retry up to ``attempts - 1`` times, ``delay_seconds`` apart."""
    for attempt in range(1, attempts + 1):
        try:
            return fn()
        except Exception:
            if attempt == attempts:
                raise
            sleep(delay_seconds)
    raise AssertionError("unreachable")


def monthly_refresh(
    spark: SparkSession,
    manifest: db.Manifest,
    run_dir: str,
    settings: Settings = DEFAULT,
    attempts: int = 3,
    delay_seconds: float = 300.0,
) -> RefreshResult:
    """The scheduled run with its retry policy: three attempts, five minutes apart."""
    return with_retries(lambda: refresh_once(spark, manifest, run_dir, settings), attempts, delay_seconds)


def result_frame(spark: SparkSession, result: RefreshResult) -> DataFrame:
    return spark.createDataFrame(sorted(result.mart_rows.items()), "mart string, row_count bigint")
