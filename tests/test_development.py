"""Hand-worked loss triangle, development factors and premium comparison on made-up records."""

import pytest

from lossrun import jobs

from tables import D, claim, vehicle, write_sources


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    old, new = dict(clm_num="K1", loss_dt=D(2024, 11, 5)), dict(clm_num="K2", loss_dt=D(2025, 2, 5))
    term = dict(pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2024, 10, 1), row_xptn_dt=D(2025, 4, 1), pol_term=6)
    return write_sources(
        spark,
        tmp_path_factory.mktemp("development"),
        pol_vehicle=[vehicle(veh_unit_pk=11, **term), vehicle(veh_unit_pk=12, veh_seq_num=2, **term)],
        pol_cvg=[{"veh_unit_pk": 11, "cvg_cd": c, "full_term_prmm_total": 100.0, "cntrbt_to_prmm_flg": "Y"} for c in ("BI", "PD")],
        premium_bi=[{"veh_unit_pk": 11, "totprem": 250.0}],
        premium_coll=[{"veh_unit_pk": 11, "totprem": 80.0}],
        t_loss_reserve=[
            claim(pol_num="P1", **old, acctg_mo=202411, loss_paid=100.0, reserve_change=50.0),
            claim(pol_num="P1", **old, acctg_mo=202502, loss_paid=70.0, recovery=20.0, reserve_change=None),
            claim(pol_num="P1", **old, acctg_mo=202505, reserve_change=40.0),
            claim(pol_num="P1", **old, acctg_mo=None, loss_paid=5.0),
            claim(pol_num="P1", **old, acctg_mo=202507, loss_paid=1000.0),
            claim(pol_num="P1", **new, acctg_mo=202412, loss_paid=100.0),
            claim(pol_num="P1", **new, acctg_mo=202504, loss_paid=10.0),
        ],
    )


def test_triangle(spark, records):
    rows = {(r.yyyyqt, r.acctg_mo): tuple(r)[3:] for r in jobs.claim_development(spark, records).collect()}
    assert rows == {
        (202404, None): (None, 5.0, 5.0, None, None), (202404, 202411): (1, 150.0, 100.0, 150.0, 100.0),
        (202404, 202502): (4, 50.0, 50.0, 200.0, 150.0), (202404, 202505): (7, 40.0, 0.0, 240.0, 150.0),
        (202404, 202507): (9, 1000.0, 1000.0, 1240.0, 1150.0),
        (202501, 202412): (-1, 100.0, 100.0, 100.0, 100.0), (202501, 202504): (3, 10.0, 10.0, 110.0, 110.0),
    }


def test_factors_and_ultimate(spark, records):
    rows = jobs.loss_development_factors(spark, records).collect()
    assert len(rows) == len({(r.cvg, r.age) for r in rows}) == 7 * 26
    bi = {r.age: tuple(r)[2:] for r in rows if r.cvg == "BI"}
    assert bi[0] == pytest.approx((250.0, 310.0, 1.24, 1.24 * 1.2))  # both quarters: 150 + 100 grow to 200 + 110
    assert bi[1] == pytest.approx((200.0, 240.0, 1.2, 1.2))  # only the older quarter has a second age
    assert bi[2] == bi[25] == (0.0, 0.0, 1.0, 1.0)
    found = {(r.yyyyqt, r.cvg): r for r in jobs.ultimate_loss_ratio(spark, records).collect()}
    assert found[202404, "BI"].loss == 240.0 and found[202404, "BI"].age == 2
    last = found[202501, "BI"]
    assert (last.age, last.loss, last.to_ultimate, last.ultimate_loss) == pytest.approx((1, 110.0, 1.2, 132.0))
    assert last.ultimate_loss_ratio == pytest.approx(132.0 / last.ep)


def test_premium_comparison(spark, records):
    rows = {(r.veh_unit_pk, r.cvg): tuple(r)[4:] for r in jobs.premium_reconciliation(spark, records).collect()}
    assert len(rows) == 14
    assert rows[11, "BI"] == (200.0, 250.0, 50.0, 1.25, "both") and rows[11, "PD"] == (200.0, 0.0, -200.0, 0.0, "billed only")
    assert rows[11, "COLL"] == (0.0, 80.0, 80.0, None, "rated only") and rows[12, "BI"] == (0.0, None, 0.0, None, "neither")


def test_calendar_years_add_up_the_quarters(spark, sf001):
    years = {(r.yyyy, r.cvg): r for r in jobs.exposure_by_calendar_year(spark, sf001).collect()}
    assert {y for y, _ in years} == set(range(2019, 2026)) and len(years) == 49
    sums = {}
    for r in jobs.loss_ratio_by_quarter(spark, sf001).collect():
        sums[r.yyyyqt // 100, r.cvg] = sums.get((r.yyyyqt // 100, r.cvg), 0) + (r.ep or 0)
    assert {k: r.ep for k, r in years.items()} == pytest.approx(sums)
