"""Marts compared value by value, valuations, and relativities, on made-up rows."""

import random

import pandas as pd
import pytest

from lossrun import jobs
from lossrun.plans import comparison as V
from lossrun.plans import relativities as R
from lossrun.sources import releases

from tables import D, claim, vehicle, write_sources


def test_every_difference_is_counted_and_listed(spark, tmp_path):
    schema = "k long, q int, name string, amount double, day date"
    old = spark.createDataFrame([(1, 1, "a", 1.0, D(2020, 1, 1)), (1, 2, None, 2.0, None), (2, 1, "x", None, None), (9, 9, "gone", 0.0, None)], schema)
    new = spark.createDataFrame([(1, 1, "A", 1.004, D(2020, 1, 2)), (1, 2, None, 2.006, None), (2, 1, "x", 0.0, None), (3, 1, "new", 0.0, None), (3, 2, "new", 0.0, None)], schema)
    got = {r.column_name: tuple(r)[1:] for r in V.compare_marts(old, new, ["k", "q"], str(tmp_path)).collect()}
    assert got == {"name": (3, 1, 2, 1), "amount": (3, 1, 2, 2), "day": (3, 1, 2, 1)}
    values = {tuple(r) for r in releases.read_released(spark, str(tmp_path), "differing_values").collect()}
    assert values == {
        (1, 1, "name", "a", "A"), (1, 1, "day", "2020-01-01", "2020-01-02"), (1, 2, "amount", "2.0", "2.006"), (2, 1, "amount", None, "0.0"),
    }
    assert {tuple(r) for r in releases.read_released(spark, str(tmp_path), "unpaired_rows").collect()} == {(9, 9, "old"), (3, 1, "new"), (3, 2, "new")}
    same = V.compare_marts(old, old, ["k", "q"], str(tmp_path)).collect()
    assert all(tuple(r)[1:] == (4, 0, 0, 0) for r in same) and len(same) == 3


def test_relativities_reproduce_the_claims_of_every_level():
    rng = random.Random(1)
    rows = [
        (rng.choice(["A", "B", None]), rng.choice("XYZ"), rng.randint(1, 900) / 4, rng.choice([0, 0, 1, 5, 40]))
        for _ in range(200)
    ] + [("never", "X", 50.0, 0)]
    cells = pd.DataFrame(rows, columns=["a", "b", "ee", "rpt_cnt"])
    fitted = R.fit_relativities(cells, ("a", "b"))
    factor = {(r.attribute, r.level): r.relativity for r in fitted.itertuples()}
    expected = cells.ee * fitted.base_frequency[0] * [factor["a", a] * factor["b", b] for a, b in zip(cells.a, cells.b)]
    for r in fitted.itertuples():
        rows = cells[r.attribute].isna() if r.level is None else cells[r.attribute] == r.level
        assert abs(expected[rows].sum() - r.rpt_cnt) <= max(0.5, 0.01 * r.rpt_cnt) and r.relativity >= 0
        assert r.ee == cells.ee[rows].sum()
    assert list(factor.values()).count(1.0) == 2
    assert (R.fit_relativities(cells.assign(rpt_cnt=0), ("a", "b")).base_frequency == 0).all()


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    one, two = dict(pol_num="P1", clm_num="K1", loss_dt=D(2025, 2, 5)), dict(pol_num="P1", clm_num="K2", loss_dt=D(2018, 11, 5))
    return write_sources(
        spark, tmp_path_factory.mktemp("valuations"),
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2025, 1, 1), row_xptn_dt=D(2026, 1, 1), pol_term=12),
            vehicle(veh_unit_pk=2, pol_pk=2, pol_num="P1", pol_state_eff_dt=D(2018, 6, 1), row_xptn_dt=D(2018, 12, 1)),
        ],
        pol_cvg=[{"veh_unit_pk": 1, "cvg_cd": "BI", "full_term_prmm_total": 365.0, "cntrbt_to_prmm_flg": "Y"}],
        t_loss_reserve=[
            claim(**one, acctg_mo=202502, loss_paid=100.0, reserve_change=50.0),
            claim(**one, acctg_mo=202504, rsv_stat="CLOSE", loss_paid=20.0, reserve_change=-50.0),
            claim(**one, acctg_mo=202505, rsv_stat="CLOSE"), claim(**one, acctg_mo=202505),
            claim(**one, acctg_mo=202506, rsv_stat="CLOSE"),
            claim(**two, acctg_mo=202501, loss_paid=7.0), claim(**{**two, "loss_dt": D(2017, 1, 1)}, acctg_mo=202501, loss_paid=9.0),
            claim(**one, acctg_mo=None, loss_paid=1000.0), claim(**one, acctg_mo=202507, loss_paid=1000.0),
        ],
    )


def test_valuation_movement(spark, sources):
    rows = {(r.yyyyqt, r.cvg): r for r in jobs.valuation_movement(spark, sources).collect()}
    first, second = rows[202501, "BI"], rows[202502, "BI"]
    assert (first.prior_loss, first.current_loss, first.prior_rpt_cnt, first.current_rpt_cnt) == (150.0, 120.0, 1, 1)
    assert first.prior_ee == first.current_ee and first.prior_loss_ratio == pytest.approx(150 / first.prior_ep)
    assert (second.prior_ee, second.prior_ep, second.prior_loss_ratio) == (0, 0.0, None) and second.current_ee > 0
    assert rows[202501, "PD"].current_loss_ratio is None


def test_losses_by_calendar_year(spark, sources):
    rows = {(r.yyyy, r.cvg): r for r in jobs.calendar_year_loss_ratio(spark, sources).collect()}
    # 120 of this year's accident and 7 of an older one; the loss of 2017 was not insured
    assert (rows[2025, "BI"].incurred, rows[2025, "BI"].paid) == (127.0, 127.0)
    assert rows[2025, "BI"].loss_ratio == pytest.approx(127 / rows[2025, "BI"].ep) and rows[2025, "PD"].incurred == 0.0


def test_claims_close_and_reopen(spark, sources):
    rows = {r.acctg_mo: tuple(r)[2:] for r in jobs.claim_inventory(spark, sources).where("cvg = 'BI'").collect()}
    assert len(rows) == 78 and rows[202501] == (0, 0, 0, 0, 0.0)
    assert [rows[202500 + m] for m in range(2, 7)] == [(1, 0, 0, 1, 50.0), (0, 0, 0, 1, 50.0), (0, 1, 0, 0, 0.0), (0, 0, 1, 1, 0.0), (0, 1, 0, 0, 0.0)]
