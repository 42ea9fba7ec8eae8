"""Operators on small frames built in the test (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lossrun.functions import accident_quarter, day_fraction, first_match, year_days
from lossrun.operators import claims as C
from lossrun.operators import policy as P
from lossrun.operators import premium as M
from lossrun.operators import quarters as Q


def test_sum_source_premium_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 10.0), (1, None), (None, 3.0), (None, 4.0)], "veh_unit_pk bigint, totprem double")
    got = {r.veh_unit_pk: r.ol_prmm for r in M.sum_source_premium(df, "totprem").collect()}
    assert got == {1: 20.0, None: 7.0}


def test_stacked_then_merged_equals_per_table_sums(spark):
    bi = spark.createDataFrame([(1, 5.0), (2, 1.0)], "veh_unit_pk bigint, totprem double")
    umbi = spark.createDataFrame([(1, 2.0)], "veh_unit_pk bigint, totprem double")
    umpd = spark.createDataFrame([(1, 3.0), (1, None)], "veh_unit_pk bigint, totprem double")
    total = spark.createDataFrame([(1, 20.0)], "veh_unit_pk bigint, total double")
    tables = [("BI", bi, "totprem"), ("UMBI", umbi, "totprem"), ("UMPD", umpd, "totprem"), ("TOTAL_VEH", total, "total")]
    long = M.union_premium_sources(tables)
    by_cov = {(r.veh_unit_pk, r.cvg): r.ol_prmm for r in M.collapse_coverages(long).collect()}
    assert by_cov == {(1, "BI"): 5.0, (2, "BI"): 1.0, (1, "UM"): 5.0, (1, "TOTAL"): 20.0}
    wide = {r.veh_unit_pk: r for r in M.onlevel_premium(long).collect()}
    assert (wide[1].olep_um, wide[1].olep_other, wide[2].olep_total, wide[2].olep_other) == (5.0, 10.0, 0.0, -1.0)


def test_first_match_order_and_default(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    expr = first_match([(F.col("x") == "a", "first"), (F.col("x").isin("a", "b"), "second")], "none")
    assert [r.y for r in df.select(expr.alias("y")).collect()] == ["first", "second", "none"]
    no_default = first_match([(F.col("x") == "a", "first")])
    assert [r.y for r in df.select(no_default.alias("y")).collect()] == ["first", None, None]


def test_dates_and_periods(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 2, 29), 201903), (dt.date(2019, 3, 1), 201912), (dt.date(2023, 1, 1), 202001)],
        "d date, m int",
    )
    rows = df.select(
        year_days("d").alias("yd"), accident_quarter("m").alias("q"), day_fraction(F.lit(100), "d", 4).alias("f")
    ).collect()
    assert [(r.yd, r.q) for r in rows] == [(365, 201901), (366, 201904), (365, 202001)]
    assert str(rows[1].f) == "0.2732"


def test_quarter_calendar_bounds(spark):
    cal = Q.quarter_calendar(spark).orderBy("yyyyqt").collect()
    assert len(cal) == 36
    assert (cal[0].yyyyqt, cal[0].fstday, cal[0].lstday) == (201701, dt.date(2017, 1, 1), dt.date(2017, 4, 1))
    assert (cal[-1].yyyyqt, cal[-1].lstday) == (202504, dt.date(2026, 1, 1))


def test_overlap_quarters_matches_calendar_join(spark):
    rows = [(i, dt.date(2018, 1, 1) + dt.timedelta(days=37 * i), dt.date(2018, 1, 1) + dt.timedelta(days=37 * i + 1 + (i * 53) % 400))
            for i in range(80)]
    v = spark.createDataFrame(rows, "veh_unit_pk int, pol_state_eff_dt date, end_dt date")
    exploded = {(r.veh_unit_pk, r.yyyyqt) for r in Q.overlap_quarters(v).collect()}
    cal = Q.quarter_calendar(spark).where("yyyyqt >= 201901")
    joined = v.join(cal, (v.pol_state_eff_dt < cal.lstday) & (v.end_dt > cal.fstday))
    assert exploded == {(r.veh_unit_pk, r.yyyyqt) for r in joined.collect()}


def test_pivot_by_coverage_keeps_keys_and_takes_max(spark):
    long = spark.createDataFrame(
        [(1, "BI", 1.0), (1, "BI", 3.0), (1, "PD", 2.0), (2, "XX", 9.0)], "k int, cvg string, m double"
    )
    got = {r.k: (r.m_BI, r.m_PD) for r in Q.pivot_by_coverage(long, ["k"], ["m"], ["BI", "PD"]).collect()}
    assert got == {1: (3.0, 2.0), 2: (None, None)}


def test_term_values_without_windows(spark):
    df = spark.createDataFrame(
        [(9, 1, "P", "05"), (7, 1, "P", None), (7, 1, "P", None), (3, 2, "P", "01"), (4, 5, None, "02")],
        "veh_unit_pk bigint, pol_pk bigint, pol_num string, terrty_cd string",
    )
    counted = {(r.veh_unit_pk, r.ppa_cnt) for r in P.vehicle_count(df).collect()}
    assert counted == {(9, 3), (7, 3), (3, 1), (4, 1)}
    terr = {r.pol_pk: r.terr for r in P.backfill_territory(df).collect()}
    assert terr == {1: None, 2: "01", 5: "02"}
    anchor = {(r.pol_pk, r.is_expcat_anchor) for r in P.flag_anchor_term(df).collect()}
    assert anchor == {(1, 1), (2, 0), (5, 1)}


@pytest.mark.parametrize("term,expected", [(6, 200.0), (12, 100.0), (0, 0.0), (None, 0.0)])
def test_annualize(spark, term, expected):
    df = spark.createDataFrame([(term, 100.0)], "pol_term int, ft_prmm_bi double")
    assert M.annualize_premium(df, ["bi"]).first().anul_prmm_bi == expected


@pytest.mark.parametrize("count", [None, 1, 2, P.COPY_BLOCK - 1, P.COPY_BLOCK, P.COPY_BLOCK + 1, 2500])
def test_repeat_rows_exact_at_block_edges(spark, count):
    df = spark.createDataFrame([(7, "x", count)], "k bigint, v string, n bigint")
    got = P.repeat_rows(df, "n")
    assert got.columns == ["k", "v"]
    assert got.count() == (1 if count is None else count)


def test_business_source_keeps_every_raw_copy(spark):
    vehicles = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (None, "D")], "veh_unit_pk bigint, agcy_name string")
    # Vehicle 1 is a hot key: 3000 identical raw rows and one with another source.
    raw_rows = [(1, "eSales")] * 3000 + [(1, None), (2, "Agent"), (2, "Agent"), (None, "Agent"), (9, "Agent")]
    raw = spark.createDataFrame(raw_rows, "veh_unit_pk bigint, final_bus_src string")
    got = P.attach_business_source(vehicles, raw).groupBy("veh_unit_pk", "agcy_name", "final_bus_src").count()
    counts = {(r.veh_unit_pk, r.agcy_name, r.final_bus_src): r["count"] for r in got.collect()}
    assert counts == {
        (1, "A", "eSales"): 3000,
        (1, "A", None): 1,
        (2, "B", "Agent"): 2,
        (3, "C", None): 1,
        (None, "D", None): 1,
    }


@pytest.mark.parametrize("max_span_months", [0, 2, 36])
def test_attach_claims_matches_brute_force_range_join(spark, max_span_months):
    from lossrun.operators import claims as C

    D = dt.date
    terms = spark.createDataFrame(
        [
            ("P", 1, D(2022, 1, 15), D(2022, 7, 15)),
            ("P", 2, D(2022, 6, 1), D(9999, 12, 31)),
            ("P", 3, D(2022, 3, 1), D(2022, 3, 1)),
            ("Q", 4, D(2021, 12, 31), D(2022, 1, 1)),
            ("Q", 5, D(2021, 1, 1), D(2021, 2, 1)),
            (None, 6, D(2021, 1, 1), D(2030, 1, 1)),
        ],
        "pol_num string, pol_pk bigint, pol_state_eff_dt date, row_xptn_dt date",
    )
    losses = [D(2022, 1, 14), D(2022, 1, 15), D(2022, 7, 14), D(2022, 7, 15), D(2023, 5, 5), D(2021, 12, 31),
              D(2022, 1, 1), D(2021, 1, 31), D(2022, 3, 1), None]
    rows = [(p, f"C{i}", 202201, d, "BI", 1, 0, 1.0, 1.0, 1, 0) for p in ("P", "Q", None) for i, d in enumerate(losses)]
    features = spark.createDataFrame(
        rows,
        "pol_num string, clm_num string, acc_mo int, loss_dt date, cvg string, feature_cnt bigint, "
        "close_cnt bigint, inc_loss double, paid_loss double, rpt_cnt int, cwop_cnt int",
    )
    got = sorted(
        (r.pol_num, r.clm_num, r.pol_pk) for r in C.attach_claims_to_terms(features, terms, max_span_months).collect()
    )
    cond = (
        (features["pol_num"] == terms["pol_num"])
        & (terms["pol_state_eff_dt"] <= features["loss_dt"])
        & (features["loss_dt"] < terms["row_xptn_dt"])
    )
    want = sorted((r[0], r[1], r[2]) for r in features.join(terms, cond).select(features["pol_num"], "clm_num", "pol_pk").collect())
    assert got == want
    assert len(want) > 0


@pytest.mark.parametrize("max_span_months", [0, 2, 36])
def test_overlapping_terms_matches_brute_force_pairs(spark, max_span_months):
    from lossrun.plans import diagnostics

    D = dt.date
    rows = spark.createDataFrame(
        [
            ("P", 1, D(2022, 1, 15), D(2022, 7, 15)),
            ("P", 2, D(2022, 6, 1), D(9999, 12, 31)),
            ("P", 3, D(2022, 3, 1), D(2022, 3, 1)),
            ("P", 4, D(2021, 1, 1), D(2022, 1, 16)),
            ("P", 1, D(2022, 7, 1), D(2023, 1, 1)),
            ("Q", 5, D(2021, 12, 31), D(2022, 1, 1)),
            ("Q", 6, D(2021, 12, 31), D(2022, 3, 1)),
            (None, 7, D(2021, 1, 1), D(2030, 1, 1)),
            (None, 8, D(2021, 1, 1), D(2030, 1, 1)),
        ],
        "pol_num string, pol_pk bigint, pol_state_eff_dt date, row_xptn_dt date",
    )
    got = {(r.pol_num, r.pol_pk_a, r.pol_pk_b): r.overlap_days for r in diagnostics.overlapping_terms(rows, max_span_months).collect()}
    want = {}
    data = [r for r in rows.collect() if r.pol_num is not None and r.pol_state_eff_dt < r.row_xptn_dt]
    for a in data:
        for b in data:
            if a.pol_num == b.pol_num and a.pol_pk < b.pol_pk:
                days = (min(a.row_xptn_dt, b.row_xptn_dt) - max(a.pol_state_eff_dt, b.pol_state_eff_dt)).days
                if days > 0:
                    key = (a.pol_num, a.pol_pk, b.pol_pk)
                    want[key] = max(want.get(key, 0), days)
    assert got == want
    assert len(want) > 0


@pytest.mark.parametrize("max_span_months", [0, 2, 36])
def test_unattached_features_match_brute_force(spark, max_span_months):
    from collections import Counter

    from lossrun.operators import claims as C

    D = dt.date
    term_rows = [
        ("P", 1, D(2022, 1, 15), D(2022, 7, 15)),
        ("P", 2, D(2023, 6, 1), D(9999, 12, 31)),
        ("Q", 4, D(2021, 12, 31), D(2022, 1, 1)),
        (None, 6, D(2021, 1, 1), D(2030, 1, 1)),
    ]
    terms = spark.createDataFrame(term_rows, "pol_num string, pol_pk bigint, pol_state_eff_dt date, row_xptn_dt date")
    losses = [D(2022, 1, 14), D(2022, 1, 15), D(2022, 7, 15), D(2023, 5, 5), D(2024, 5, 5), D(2021, 12, 31), None]
    rows = [(p, f"C{i}", 202201, d, "BI", 1, 0, 1.0, 1.0, 1, 0) for p in ("P", "Q", None) for i, d in enumerate(losses)]
    rows += [("P", "C3", 202201, D(2023, 5, 5), "BI", 1, 0, 1.0, 1.0, 1, 0)]  # a repeated feature row
    features = spark.createDataFrame(
        rows,
        "pol_num string, clm_num string, acc_mo int, loss_dt date, cvg string, feature_cnt bigint, "
        "close_cnt bigint, inc_loss double, paid_loss double, rpt_cnt int, cwop_cnt int",
    )

    def attached(r):
        return r[3] is not None and any(t[0] == r[0] and t[2] <= r[3] < t[3] for t in term_rows if t[0] is not None)

    want = Counter((r[0], r[1], r[3]) for r in rows if not attached(r))
    got = Counter((r.pol_num, r.clm_num, r.loss_dt) for r in C.unattached_features(features, terms, max_span_months).collect())
    assert got == want
    assert want[("P", "C3", D(2023, 5, 5))] == 2


def test_payments_that_cancel_leave_nothing_paid(spark):
    # Made-up payments: as doubles, 0.1 + 0.2 - 0.3 leaves more than 0.
    rows = [("P1", "C1", 202001, dt.date(2020, 1, 5), "BI", "CLOSE", paid, 0.0, back) for paid, back in ((0.1, 0.0), (0.2, 0.0), (0.0, 0.3))]
    scoped = spark.createDataFrame(
        rows, "pol_num string, clm_num string, acc_mo int, loss_dt date, cvg string, rsv_stat string, loss_paid double, reserve_change double, recovery double"
    )
    feature = C.claim_features(scoped).first()
    assert (feature["paid_loss"], feature["inc_loss"], feature["cwop_cnt"]) == (0.0, 0.0, 1)


def test_repeated_raw_vehicle_is_a_weight(spark, tmp_path):
    """Two million raw rows of one vehicle count two million times without being restored."""
    from lossrun.plans import exhibits as X
    from lossrun.sources import Sources

    from tables import vehicle, write_sources

    common = dict(pol_pk=1, pol_num="P1", pol_state_eff_dt=dt.date(2021, 1, 1), row_xptn_dt=dt.date(2021, 7, 1))
    cover = {"cvg_cd": "BI", "full_term_prmm_total": 100.0, "cntrbt_to_prmm_flg": "Y"}
    folder = write_sources(
        spark, tmp_path, pol_vehicle=[vehicle(veh_unit_pk=k, **common) for k in (1, 2)], pol_cvg=[{"veh_unit_pk": k, **cover} for k in (1, 2)]
    )
    once = Sources(spark, folder)
    raw = spark.range(2_000_000).selectExpr("1L as veh_unit_pk", "if(id % 4 = 0, 'eSales', 'Agent') as final_bus_src")
    often = once.replaced("pol_vehicleraw", raw)
    (one,), (many,) = X.exhibit_by_attributes(once).collect(), X.exhibit_by_attributes(often).collect()
    assert (many.ppa_cnt, one.ppa_cnt) == (2_000_001, 2)
    assert many.ee_total == one.ee_total / 2 * 2_000_001 and many.ep_bi == pytest.approx(one.ep_bi / 2 * 2_000_001)
    cells, wider = ({r.yyyyqt: r for r in X.exhibit_by_accident_quarter(s).collect()} for s in (once, often))
    assert {q: r.ee_BI for q, r in wider.items()} == {q: r.ee_BI / 2 * 2_000_001 for q, r in cells.items()}
    assert X.vehicle_attribute_rows(often).count() == 3
