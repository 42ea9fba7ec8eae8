import datetime as dt

import pytest

from lossrun.config import Settings
from lossrun.operators.claims import claim_scope_condition
from lossrun.operators.premium import full_term_premium
from lossrun.operators.quarters import overlap_quarters
from lossrun.sources import database as db


@pytest.mark.parametrize("prefix", ["", "WH_"])
def test_claims_query_keeps_every_claim_in_scope(spark, odd, tmp_path, prefix):
    settings = Settings(start_yyyyqt=201902)
    spark.read.parquet(f"{odd}/t_loss_reserve.parquet").write.parquet(f"{tmp_path}/lake/{prefix}t_loss_reserve.parquet")
    manifest = db.default_manifest(None, f"{tmp_path}/lake", prefix=prefix, claims_query=True, settings=settings)
    db.snapshot(spark, manifest, f"{tmp_path}/copy")
    in_scope = spark.read.parquet(f"{odd}/t_loss_reserve.parquet").where(claim_scope_condition(settings))
    copied = db.typed_copy(spark, f"{tmp_path}/copy", "t_loss_reserve")
    assert copied.where("acc_mo < 201904").count() > 0
    assert copied.exceptAll(in_scope).isEmpty() and in_scope.exceptAll(copied).isEmpty()


def test_tables_can_have_names_of_their_own(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/premium_bi.parquet").write.parquet(f"{tmp_path}/lake/rating.BI_2025.parquet")
    manifest = db.default_manifest(f"{tmp_path}/lake", None, table_names={"premium_bi": "rating.BI_{prefix}"}, prefix="2025")
    assert set(db.snapshot(spark, manifest, f"{tmp_path}/copy", only=["premium_bi"]).copied) == {"premium_bi"}
    with pytest.raises(ValueError):
        db.default_manifest("/none", None, table_names={"premium_xx": "x"})


def test_key_ranges_are_even_on_skewed_keys(spark):
    # half of the keys lie close together, one key holds a fifth of all rows, and some are null
    keys = [i if i % 2 else i * 100_000 for i in range(1000)] + [501] * 250 + [None] * 10
    spark.createDataFrame([(k,) for k in keys], "k long").createOrReplaceTempView("skewed_keys")
    starts = [r[0] for r in spark.sql(db.quantile_query("k", "skewed_keys", 8)).collect()]
    ranges = [spark.table("skewed_keys").where(p).count() for p in db.range_predicates("k", starts)]
    assert sum(ranges) == len(keys) and len(ranges) >= 7 and max(ranges) <= 250 + 2 * len(keys) / 8
    assert db.range_predicates("name", ["b", "a", "it's"]) == ["name < 'b' or name is null", "name >= 'b' and name < 'it''s'", "name >= 'it''s'"]
    assert db.range_predicates("k", []) == db.range_predicates("k", [3, 3]) == ["1 = 1"]


def test_calendar_reaches_the_valuation_date(spark):
    term = spark.createDataFrame([(dt.date(2025, 11, 1), dt.date(2026, 5, 1))], "pol_state_eff_dt date, end_dt date")
    got = overlap_quarters(term, Settings(valuation_date=dt.date(2026, 7, 1)))
    assert sorted(r.yyyyqt for r in got.collect()) == [202504, 202601, 202602]


@pytest.mark.parametrize("only", [[], ["pol_vehicle", "no_such_table"]])
def test_selection_is_checked(spark, only):
    with pytest.raises(ValueError):
        db.snapshot(spark, db.default_manifest("/none", "/none"), "/none", only=only)


def test_premium_does_not_depend_on_row_order(spark):
    amounts = [0.1, 0.2, 0.3, 1e9, -1e9, 0.7]
    rows = [(k, "BI", a, "Y") for k, order in ((1, amounts), (2, amounts[::-1])) for a in order]
    lines = spark.createDataFrame(rows, "veh_unit_pk long, cvg_cd string, full_term_prmm_total double, cntrbt_to_prmm_flg string").coalesce(1)
    assert [r[0] for r in full_term_premium(lines).select("ft_prmm_BI").collect()] == [1.3, 1.3]
