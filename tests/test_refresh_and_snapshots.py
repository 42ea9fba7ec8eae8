"""Snapshots from a source connection, the monthly refresh with retries, and data tests."""

import pytest
from pyspark.sql import functions as F

from lossrun.operators import quality
from lossrun.plans import exhibits as X
from lossrun.plans import refresh
from lossrun.runtime import fresh_run_dir
from lossrun.sources import Sources, releases, replace_mart
from lossrun.sources import database as db


def test_snapshot_copies_tables_with_prefix_and_subset(spark, odd, tmp_path):
    lake = tmp_path / "lake"
    for name in ("pol_vehicle", "t_loss_reserve"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(lake / f"WH_{name}.parquet"))
    manifest = db.default_manifest(str(lake), str(lake), prefix="WH_")
    out = fresh_run_dir(spark, "test-snapshot")
    report = db.snapshot(spark, manifest, out, only=["pol_vehicle", "t_loss_reserve"])
    assert report.copied == {
        "pol_vehicle": spark.read.parquet(f"{odd}/pol_vehicle.parquet").count(),
        "t_loss_reserve": spark.read.parquet(f"{odd}/t_loss_reserve.parquet").count(),
    }
    # A second snapshot replaces the first copy rather than adding to it.
    again = db.snapshot(spark, manifest, out, only=["pol_vehicle"])
    assert spark.read.parquet(f"{out}/pol_vehicle.parquet").count() == again.copied["pol_vehicle"]


def test_snapshot_skips_unset_group_and_fails_on_nothing(spark, odd):
    out = fresh_run_dir(spark, "test-snapshot-skip")
    report = db.snapshot(spark, db.default_manifest(None, odd), out)
    assert set(report.copied) == {"t_loss_reserve"}
    assert set(report.skipped) == set(db.POLICY_TABLES)
    with pytest.raises(ValueError):
        db.snapshot(spark, db.default_manifest(None, None), out)
    with pytest.raises(ValueError):
        db.snapshot(spark, db.default_manifest(odd, odd), out, only=["no_such_table"])


def test_claims_query_filters_at_the_source(spark, odd):
    out = fresh_run_dir(spark, "test-claims-query")
    db.snapshot(spark, db.default_manifest(None, odd, claims_query=True), out)
    copy = db.typed_copy(spark, out, "t_loss_reserve")
    from lossrun.operators.claims import claim_scope_condition

    assert copy.count() == copy.where(claim_scope_condition()).count() > 0
    full = Sources(spark, odd).t_loss_reserve.where(claim_scope_condition())
    assert copy.count() == full.count()


def test_refresh_writes_marts_and_is_repeatable(spark, odd):
    run_dir = fresh_run_dir(spark, "test-refresh")
    manifest = db.default_manifest(odd, odd)
    first = refresh.monthly_refresh(spark, manifest, run_dir, attempts=1)
    assert all(passed for _, _, passed in first.tests)
    src = Sources(spark, odd)
    assert first.mart_rows == {
        "fct_freq_by_attributes": X.exhibit_by_attributes(src).count(),
        "fct_freq_lr_by_accqtr": X.exhibit_by_accident_quarter(src).count(),
    }
    total = lambda: releases.read_released(spark, run_dir, "fct_freq_lr_by_accqtr").select(F.sum("loss_BI")).first()[0]
    before = total()
    second = refresh.monthly_refresh(spark, manifest, run_dir, attempts=1)
    assert second.mart_rows == first.mart_rows and second.marts != first.marts
    assert total() == pytest.approx(before)
    # a run that stops before its marts have passed leaves the last ones current
    with pytest.raises(refresh.MartTestFailure), pytest.MonkeyPatch.context() as patch:
        patch.setattr(refresh, "run_mart_tests", lambda *_: spark.createDataFrame([("some test", 1, False)], "test string, failures long, passed boolean"))
        refresh.refresh_once(spark, manifest, run_dir)
    assert releases.released(spark, run_dir) == second.marts


def test_replaced_mart_switches_when_complete(spark, tmp_path):
    folder = str(tmp_path / "marts")
    assert releases.released(spark, folder) == {}
    replace_mart(spark.range(3), folder, "a")
    replace_mart(spark.range(5), folder, "b")
    with pytest.raises(Exception, match="stopped"):
        replace_mart(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), folder, "a")
    assert releases.read_released(spark, folder, "a").count() == 3
    reading = releases.read_released(spark, folder, "a")
    replace_mart(spark.range(4), folder, "a")
    assert (reading.count(), releases.read_released(spark, folder, "a").count(), releases.read_released(spark, folder, "b").count()) == (3, 4, 5)


def test_retries_then_gives_up():
    calls, sleeps = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise OSError("connection reset") if len(calls) == 1 else refresh.MartTestFailure("repeated key")
        return "done"

    assert refresh.with_retries(flaky, attempts=3, delay_seconds=300, sleep=sleeps.append) == "done"
    assert sleeps == [300, 300]

    def broken():
        raise OSError("down")

    with pytest.raises(OSError):
        refresh.with_retries(broken, attempts=3, delay_seconds=1, sleep=lambda s: None)


def test_quality_checks_catch_dirty_rows(spark):
    # Made-up mart rows: one null key and one repeated (pol_pk, yyyyqt) pair.
    e2 = spark.createDataFrame([(1, 202001), (1, 202001), (None, 202002), (2, None)], "pol_pk bigint, yyyyqt int")
    e1 = spark.createDataFrame([(1,), (None,)], "pol_pk bigint")
    got = {r.test: (r.failures, r.passed) for r in quality.mart_tests(e1, e2).collect()}
    assert got == {
        "not_null_fct_freq_by_attributes_pol_pk": (1, False),
        "not_null_fct_freq_lr_by_accqtr_pol_pk": (1, False),
        "not_null_fct_freq_lr_by_accqtr_yyyyqt": (1, False),
        "unique_combination_fct_freq_lr_by_accqtr_pol_pk_yyyyqt": (1, False),
    }
    assert quality.check_not_null(e2, "pol_pk").count() == 1
    assert [tuple(r) for r in quality.check_unique_combination(e2, ["pol_pk", "yyyyqt"]).collect()] == [(1, 202001, 2)]
    clean = spark.createDataFrame([(1, 202001), (1, 202002)], "pol_pk bigint, yyyyqt int")
    assert all(r.passed for r in quality.mart_tests(clean.select("pol_pk"), clean).collect())
