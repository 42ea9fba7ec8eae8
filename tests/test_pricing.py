"""Rate changes, premium lift, claim history and record fates, against plain Python and hand-worked rows."""

import math

import numpy as np
import pytest

from lossrun import jobs
from lossrun.plans import exhibits as X
from lossrun.plans import pricing, record_fates
from lossrun.sources import Sources, releases

from tables import D, claim, vehicle, write_sources


def test_indicated_changes(spark, sf001):
    exposure = {(r.yyyyqt, r.cvg): float(r.ee) for r in jobs.claim_frequency_by_quarter(spark, sf001).collect()}
    quarters = [r for r in jobs.ultimate_loss_ratio(spark, sf001).collect()]
    found = {r.cvg: r for r in jobs.rate_indication(spark, sf001).collect()}
    assert len(found) == 8 and found["ALL"].annual_trend is None
    for cvg in set(found) - {"ALL"}:
        own = [r for r in quarters if r.cvg == cvg]
        points = [(-r.age, math.log(r.ultimate_loss / exposure[r.yyyyqt, cvg])) for r in own if r.ultimate_loss > 0 and exposure[r.yyyyqt, cvg] > 0]
        trend = math.exp(4 * np.polyfit(*zip(*points), 1)[0]) if len(points) > 1 else 1
        loss = sum(r.ultimate_loss * trend ** ((r.age + 4.5) / 4) for r in own if r.age < 12)
        assert (found[cvg].annual_trend, found[cvg].trended_loss) == pytest.approx((trend, loss))
        assert found[cvg].indicated_change == pytest.approx(loss / sum(r.olep or 0 for r in own if r.age < 12) / 0.65 - 1)
    assert found["ALL"].trended_loss == pytest.approx(sum(r.trended_loss for c, r in found.items() if c != "ALL"))


def test_no_policies_no_indication(spark, tmp_path):
    empty = write_sources(spark, tmp_path)
    assert {tuple(r)[1:] for r in jobs.rate_indication(spark, empty).collect()} == {(1.0, 0.0, None, None, None), (None, 0.0, None, None, None)}
    assert jobs.premium_lift(spark, empty).count() == jobs.frequency_by_claim_history(spark, empty).count() == 0


def test_bands_hold_equal_exposure(spark, odd):
    exhibit = X.exhibit_by_accident_quarter(Sources(spark, odd))
    got = {(r.cvg, r.band): r for r in pricing.premium_lift(exhibit).collect()}
    pairs = {}
    for r in X.unpivot_exhibit2(exhibit, keep=["pol_pk", "yyyyqt"]).collect():
        if r.ee and r.ee > 0 and r.olep is not None:
            pairs.setdefault(r.cvg, []).append((r.olep / float(r.ee), r))
    want = {}
    for cvg, rows in pairs.items():
        rows = sorted((round(rate, 4), r.pol_pk, r.yyyyqt, r) for rate, r in rows)
        total, before = sum(r.ee for *_, r in rows), 0
        for rate, _, _, r in rows:
            want.setdefault((cvg, 1 + int(10 * before // total)), []).append((rate, r))
            before += r.ee
    assert got.keys() == want.keys()
    for key, rows in want.items():
        r = got[key]
        assert (r.ee, r.rpt_cnt) == (sum(x.ee for _, x in rows), sum(x.rpt_cnt for _, x in rows))
        assert (r.min_rate, r.max_rate, r.loss) == pytest.approx((rows[0][0], rows[-1][0], sum(x.loss for _, x in rows)), abs=1e-3)


def test_claims_before_a_term(spark):
    # made-up terms and claims
    terms = spark.createDataFrame(
        [(1, "P1", D(2024, 2, 29)), (1, "P1", D(2023, 8, 29)), (2, "P1", D(2020, 1, 1)), (3, None, D(2020, 1, 1)), (4, "P2", None), (5, "P3", D(2022, 1, 1)), (6, "P4", D(2022, 1, 1))],
        "pol_pk long, pol_num string, cur_term_eff_dt date",
    )
    losses = [("P1", "a", D(2021, 2, 28)), ("P1", "a", D(2023, 1, 1)), ("P1", "b", D(2021, 2, 27)), ("P1", "c", D(2024, 2, 28)), ("P1", "d", D(2024, 2, 29)), ("P1", None, D(2023, 5, 5))]
    losses += [("P3", f"k{i}", D(2021, 12, 31)) for i in range(9)] + [("p4", "x", D(2021, 1, 1)), (None, "x", D(2021, 1, 1)), ("P4", "x", None)]
    records = spark.createDataFrame(losses * 2, "pol_num string, clm_num string, loss_dt date")
    assert dict(pricing.past_claims(terms, records).collect()) == {1: "2", 2: "0", 3: None, 4: None, 5: "3+", 6: "0"}


def test_claim_history_keeps_every_cell(spark, odd):
    rows = jobs.frequency_by_claim_history(spark, odd).collect()
    quarters = jobs.claim_frequency_by_quarter(spark, odd).collect()
    for cvg in {r.cvg for r in rows}:
        for c in ("ee", "rpt_cnt"):
            assert sum(r[c] or 0 for r in rows if r.cvg == cvg) == sum(q[c] or 0 for q in quarters if q.cvg == cvg)
    assert len(rows) == len({(r.past_claims, r.cvg) for r in rows})


def test_fate_of_every_record(spark, tmp_path):
    term = dict(pol_num="P1", pol_state_eff_dt=D(2024, 1, 1), row_xptn_dt=D(2024, 7, 1))
    hit = dict(pol_num="P1", clm_num="K", loss_dt=D(2024, 2, 5), loss_paid=10.0)
    records = {
        "product": claim(**hit, prod_cd=None, co_cd="X"), "accident month": claim(**hit, acc_mo=201812), "company": claim(**hit, co_cd="psia"),
        "state": claim(**hit, policy_state="NY"), "cause": claim(**hit, prmy_acc_cause=None), "voided": claim(**hit, void_flg="Y"),
        "other coverage": claim(**hit, peril_desc="GLASS", cvg_cd=None), "no policy number": claim(**{**hit, "pol_num": None}),
        "misspelt policy": claim(**{**hit, "pol_num": " p1 "}), "unknown policy": claim(**{**hit, "pol_num": "P9"}),
        "outside terms": claim(**{**hit, "loss_dt": None}, acc_mo=202402), "no exposure": claim(**hit, acc_mo=202501),
        "counted once": claim(**hit), "counted repeatedly": claim(**{**hit, "pol_num": "P2"}),
    }
    folder = write_sources(
        spark, tmp_path, t_loss_reserve=[*records.values()] * 2,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, **term)] + [vehicle(veh_unit_pk=k, pol_pk=k, **{**term, "pol_num": "P2"}) for k in (2, 3, 4)],
    )
    out = str(tmp_path / "marts")
    got = {r.fate: tuple(r)[1:] for r in record_fates.reserve_record_fates(Sources(spark, folder), out).collect()}
    mart = {"counted once": 20.0, "counted repeatedly": 60.0}
    assert got == {fate: ("OPTIONFRILLS" if fate == "other coverage" else "BI", 2, 20.0, mart.get(fate, 0.0)) for fate in records}
    lost = releases.read_released(spark, out, "lost_records")
    assert {(r.fate, r["count"]) for r in lost.groupBy("fate").count().collect()} == {(f, 2) for f in list(records)[6:12]}


def test_fates_account_for_the_exhibit(spark, odd, tmp_path):
    fates = jobs.reserve_record_fates(spark, odd, str(tmp_path)).collect()
    assert sum(r.records for r in fates) == Sources(spark, odd).t_loss_reserve.count()
    for r in jobs.loss_conservation(spark, odd).collect():
        assert sum(f.mart_loss for f in fates if f.cvg == r.cvg) == pytest.approx(r.mart_loss, abs=0.01)
