"""Streamed maintenance of claim features and cells equals the batch roll-up, across restarts."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lossrun.operators import claims as C
from lossrun.plans import exhibits as X
from lossrun.runtime import fresh_run_dir
from lossrun.sources import Sources, releases
from lossrun.streaming import reserves

from compare import assert_same_rows


def _landing(spark, source_dir, tmp_path, parts):
    """Split the reserve table at random into ``parts`` files under a new landing folder, so
    records of one feature, and exact repeats, land in different batches."""
    rows = spark.read.parquet(f"{source_dir}/t_loss_reserve.parquet").withColumn("_part", (F.rand(7) * parts).cast("int"))
    landing = tmp_path / f"landing-{uuid.uuid4().hex[:6]}"
    files = []
    for p in range(parts):
        path = str(landing / f"t_loss_reserve-{p:03d}.parquet")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return landing, files


def _batch_features(spark, source_dir):
    return X.claim_features(Sources(spark, source_dir))


@pytest.mark.parametrize("split", [1, 2])
def test_features_across_restart(spark, odd, tmp_path, split):
    landing, files = _landing(spark, odd, tmp_path, 4)
    # Files arrive in two steps: first only some, then the rest, restarting the stream in between.
    state = fresh_run_dir(spark, "test-features")
    staged = tmp_path / f"staged-{uuid.uuid4().hex[:6]}"
    staged.mkdir()
    for f in files[:split]:
        (staged / f.split("/")[-1]).symlink_to(f, target_is_directory=True)
    run1 = reserves.maintain_claim_features(spark, f"{staged}/t_loss_reserve-*.parquet", state, max_files_per_trigger=1)
    for f in files[split:]:
        (staged / f.split("/")[-1]).symlink_to(f, target_is_directory=True)
    run2 = reserves.maintain_claim_features(spark, f"{staged}/t_loss_reserve-*.parquet", state, max_files_per_trigger=1)
    assert run1.batches == split and run2.batches == 4 - split
    got = reserves.published_claim_features(spark, state).toPandas()
    want = _batch_features(spark, odd).toPandas()
    assert_same_rows(got, want[list(got.columns)])


def test_cells_match_batch(spark, odd, tmp_path):
    landing, _ = _landing(spark, odd, tmp_path, 3)
    state = fresh_run_dir(spark, "test-cells")
    src = Sources(spark, odd)
    terms = X.exhibit_by_attributes(src)
    run = reserves.maintain_quarter_claims(spark, f"{landing}/t_loss_reserve-*.parquet", terms, state, max_files_per_trigger=1)
    assert run.batches == 3
    got = reserves.published_quarter_claims(spark, state).toPandas()
    want = X.quarter_claims_long(src).toPandas()
    assert_same_rows(got, want[list(got.columns)], abs_tol=1e-6)


def test_stop_at_any_step_of_a_batch(spark, odd, tmp_path, monkeypatch):
    """A run that fails before or after switching its tables leaves them whole; the next one does the batch again."""
    landing, _ = _landing(spark, odd, tmp_path, 3)
    files = f"{landing}/t_loss_reserve-*.parquet"
    state = fresh_run_dir(spark, "test-stop")
    src = Sources(spark, odd)
    terms = X.exhibit_by_attributes(src)
    publish, calls = releases.publish, []

    def stopping(session, folder, tables):
        calls.append(tables)
        if len(calls) == 3:
            raise RuntimeError("stopped before the switch")
        publish(session, folder, tables)
        if len(calls) == 5:
            raise RuntimeError("stopped after the switch")

    monkeypatch.setattr(releases, "publish", stopping)
    seen = []
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            reserves.maintain_quarter_claims(spark, files, terms, state, max_files_per_trigger=1)
        seen.append(reserves.published_quarter_claims(spark, state).count())
    assert 0 < seen[0] < seen[1]
    assert reserves.maintain_quarter_claims(spark, files, terms, state, max_files_per_trigger=1).batches == 1
    assert reserves.maintain_quarter_claims(spark, files, terms, state, max_files_per_trigger=1).batches == 0
    got = reserves.published_quarter_claims(spark, state).toPandas()
    want = X.quarter_claims_long(src).toPandas()
    assert_same_rows(got, want[list(got.columns)], abs_tol=1e-6)
    features = reserves.published_claim_features(spark, state).toPandas()
    assert_same_rows(features, _batch_features(spark, odd).toPandas()[list(features.columns)])


def test_half_written_terms_are_written_anew(spark, odd, monkeypatch):
    state = fresh_run_dir(spark, "test-terms")
    terms = X.exhibit_by_attributes(Sources(spark, odd))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(releases, "publish", stop)
        reserves.fixed_terms(spark, terms, state)
    assert reserves.fixed_terms(spark, terms, state).count() == terms.count()
    assert reserves.fixed_terms(spark, terms.limit(0), state).count() == terms.count()


def test_a_batch_touches_only_its_quarters(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/t_loss_reserve.parquet")
    landing, state = tmp_path / "landing", fresh_run_dir(spark, "test-quarters")
    files = f"{landing}/part-*.parquet"
    rows.coalesce(1).write.parquet(str(landing / "part-0.parquet"))
    reserves.maintain_claim_features(spark, files, state)
    before = releases.released(spark, state)
    month = X.claim_features(Sources(spark, odd)).agg(F.max("acc_mo")).first()[0]
    rows.where(F.col("acc_mo") == month).coalesce(1).write.parquet(str(landing / "part-1.parquet"))
    reserves.maintain_claim_features(spark, files, state)
    after = releases.released(spark, state)
    assert len(before) > 1 and before.keys() == after.keys()
    assert sum(before[name] != after[name] for name in before) == 1


def test_nothing_published_yet(spark):
    state = fresh_run_dir(spark, "test-empty")
    assert reserves.published_claim_features(spark, state).columns == list(C.FEATURE_COLUMNS)
    assert reserves.published_quarter_claims(spark, state).count() == 0
