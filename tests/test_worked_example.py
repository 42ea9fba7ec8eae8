"""A hand-worked term: two vehicles, coverage lines, on-level premium and four claim records."""

from decimal import Decimal

import pytest

from lossrun import jobs

from tables import D, claim, vehicle, write_sources


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    term = dict(pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2020, 2, 15), row_xptn_dt=D(2020, 8, 15), pol_term=6)
    return write_sources(
        spark,
        tmp_path_factory.mktemp("example"),
        pol_vehicle=[vehicle(veh_unit_pk=11, **term), vehicle(veh_unit_pk=12, veh_seq_num=2, **term)],
        pol_cvg=[
            {"veh_unit_pk": 11, "cvg_cd": "BI", "full_term_prmm_total": 300.0, "cntrbt_to_prmm_flg": "Y", "lmt_1_desc": "250,000/500,000"},
            {"veh_unit_pk": 11, "cvg_cd": "COLL", "full_term_prmm_total": 200.0, "cntrbt_to_prmm_flg": "Y"},
            {"veh_unit_pk": 11, "cvg_cd": "RENTAL", "full_term_prmm_total": 25.0, "cntrbt_to_prmm_flg": "Y"},
            {"veh_unit_pk": 11, "cvg_cd": "PREM_PAK", "full_term_prmm_total": 40.0, "cntrbt_to_prmm_flg": "Y"},
            {"veh_unit_pk": 11, "cvg_cd": "PD", "full_term_prmm_total": 99.0, "cntrbt_to_prmm_flg": "N"},
            {"veh_unit_pk": 12, "cvg_cd": "BI", "full_term_prmm_total": 100.0, "cntrbt_to_prmm_flg": "Y", "lmt_1_desc": "50,000/100,000"},
        ],
        pol_vehicleraw=[{"veh_unit_pk": 11, "final_bus_src": "Agent"}, {"veh_unit_pk": 12, "final_bus_src": "Agent"}],
        premium_bi=[{"veh_unit_pk": 11, "totprem": 660.0}],
        premium_umbi=[{"veh_unit_pk": 11, "totprem": 20.0}],
        premium_umpd=[{"veh_unit_pk": 11, "totprem": 10.0}],
        premium_total_veh=[{"veh_unit_pk": 11, "total": 1200.0}],
        t_loss_reserve=[
            claim(pol_num="P1", clm_num="K1", loss_dt=D(2020, 5, 1), rsv_stat="CLOSE", loss_paid=1000.0, reserve_change=500.0, recovery=None),
            claim(pol_num="P1", clm_num="K1", loss_dt=D(2020, 5, 1), rsv_stat="CLOSE", loss_paid=200.0, reserve_change=-100.0, recovery=50.0),
            claim(pol_num="P1", clm_num="K2", loss_dt=D(2020, 5, 10), peril_desc="COLLISION", cvg_cd="COLL", loss_paid=0.0, reserve_change=800.0, recovery=0.0),
            claim(pol_num="P1", clm_num="K3", loss_dt=D(2020, 8, 15), rsv_stat="CLOSE", loss_paid=999.0),
        ],
    )


def test_exhibit1(spark, example):
    rows = jobs.exhibit_by_attributes(spark, example).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.ee_total == Decimal("0.99454") and r.ee_coll == Decimal("0.49727") and r.ee_pd is None
    assert r.ep_bi == pytest.approx(397.816)
    assert r.ep_coll == pytest.approx(198.908)
    assert r.ep_other == pytest.approx(24.8635)
    assert r.ep_total == pytest.approx(621.5875)
    assert r.olep_bi == pytest.approx(328.1982)
    assert r.olep_um == pytest.approx(14.9181)
    assert r.olep_other == pytest.approx(253.6077)
    assert r.olep_total == pytest.approx(596.724)
    assert (r.ppa_cnt, r.bi, r.bi_lmt, r.uim_stack) == (2, "50,000/100,000", "C Medium", "No Coverage")
    assert r.georegion is None and r.loss_pol is None and r.rpt_cnt_pd is None


def test_exhibit2(spark, example):
    rows = {r.yyyyqt: r for r in jobs.exhibit_by_accident_quarter(spark, example).collect()}
    assert sorted(rows) == [202001, 202002, 202003]
    q1, q2, q3 = rows[202001], rows[202002], rows[202003]
    assert (q1.ee_BI, q2.ee_BI, q3.ee_BI) == (Decimal("0.2514"), Decimal("0.4972"), Decimal("0.2460"))
    assert q1.ep_BI == pytest.approx(100.56) and q2.ep_BI == pytest.approx(198.88) and q3.ep_BI == pytest.approx(98.40)
    assert q1.olep_BI == pytest.approx(82.962) and q2.olep_BI == pytest.approx(164.076) and q3.olep_BI == pytest.approx(81.18)
    assert q1.ee_PD == 0 and q2.ee_PD == 0
    assert (q2.loss_BI, q2.rpt_cnt_BI, q2.rptxcwop_BI) == (1550.0, 1, 1)
    assert (q2.loss_COLL, q2.rpt_cnt_COLL, q2.rptxcwop_COLL) == (800.0, 1, 0)
    for q in (q1, q3):
        assert (q.loss_BI, q.rpt_cnt_BI, q.loss_COLL, q.rpt_cnt_COLL) == (0.0, 0, 0.0, 0)
    assert q2.pol_num == "P1" and q2.bi_lmt == "C Medium"


def test_paid_basis(spark, example):
    rows = {r.yyyyqt: r for r in jobs.exhibit_by_accident_quarter_paid_basis(spark, example).collect()}
    assert rows[202002].loss_BI == pytest.approx(1150.0)
    assert rows[202002].loss_COLL == 0.0


def test_claim_on_expiry_date_is_unattached(spark, example):
    unattached = jobs.unattached_claim_features(spark, example).collect()
    assert [(r.clm_num, r.loss_dt) for r in unattached] == [("K3", D(2020, 8, 15))]


def test_closed_only_counts(spark, example):
    rows = {r.clm_num: r for r in jobs.claim_features_closed_only(spark, example).collect()}
    assert rows["K1"].close_cnt == 2 and rows["K2"].close_cnt == 0
    assert rows["K2"].cwop_cnt == 0
    default = {r.clm_num: r for r in jobs.claim_features(spark, example).collect()}
    assert default["K2"].close_cnt == 1 and default["K2"].cwop_cnt == 1


def test_summaries_of_both_exhibits(spark, example):
    (agency,) = jobs.exposure_by_agency(spark, example).collect()
    assert (agency.agency, agency.term_rows, agency.terms, agency.ee_total) == ("Test Agency", 1, 1, Decimal("0.99454"))
    assert (agency.ep_total, agency.olep_total) == pytest.approx((621.5875, 596.724))
    quarters = {(r.yyyyqt, r.cvg): r for r in jobs.claim_frequency_by_quarter(spark, example).collect()}
    bi, coll = quarters[202002, "BI"], quarters[202002, "COLL"]
    assert (bi.rpt_cnt, bi.rptxcwop, coll.rpt_cnt, coll.rptxcwop) == (1, 1, 1, 0)
    assert (bi.frequency, coll.frequency, coll.frequency_x_cwop) == pytest.approx((1 / 0.4972, 1 / 0.2486, 0.0))
    assert quarters[202002, "PD"].frequency is None
    limits = {r.cvg: r for r in jobs.frequency_by_bi_limit(spark, example).collect()}
    assert (limits["BI"].bi_lmt, limits["BI"].terms, limits["BI"].ee, limits["BI"].rpt_cnt) == ("C Medium", 1, Decimal("0.9946"), 1)
    territories = {r.cvg: r for r in jobs.loss_ratio_by_territory(spark, example).collect()}
    assert (territories["BI"].terr, territories["BI"].loss) == ("10", 1550.0)
    assert territories["BI"].loss_ratio == pytest.approx(1550 / 397.84)


def test_earned_by_term_and_slice_days(spark, example):
    (term,) = jobs.earned_by_term(spark, example).collect()
    assert (term.ee_total, term.ee_coll, term.ee_pd) == (Decimal("0.99454"), Decimal("0.49727"), None)
    assert (term.ep_bi, term.ep_coll) == pytest.approx((397.816, 198.908))
    days = sorted(tuple(r) for r in jobs.slice_day_reconciliation(spark, example).collect())
    assert days == [(11, 1, 182, 182, 3), (12, 1, 182, 182, 3)]


def test_losses_are_followed_to_the_exhibit(spark, example):
    rows = {r.cvg: tuple(r)[1:] for r in jobs.loss_conservation(spark, example).collect()}
    # K1 counts, K3 fell on the expiry date
    assert rows["BI"] == (2, 2549.0, 1, 1550.0, 1, 999.0, 1550.0) and rows["COLL"] == (1, 800.0, 1, 800.0, 0, 0.0, 800.0)
    assert rows["PD"] == (0, 0.0, 0, 0.0, 0, 0.0, 0.0)


def test_claim_of_a_quarter_without_exposure(spark, tmp_path):
    source = write_sources(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 4, 1))],
        t_loss_reserve=[claim(pol_num="P1", clm_num=c, loss_dt=D(2021, 3, 30), acc_mo=m, loss_paid=5.0) for c, m in (("A", 202103), ("B", 202104))],
    )
    (lost,) = jobs.claims_without_exposure(spark, source).collect()
    assert (lost.pol_pk, lost.cvg, lost.yyyyqt, lost.rpt_cnt, lost.incurred) == (1, "BI", 202102, 1, 5.0)


def test_onlevel_premium_steps_and_claims_scope(spark, tmp_path):
    amounts = lambda *values: [{"veh_unit_pk": 1, "totprem": v} for v in values]
    reasons = [{}, {"prod_cd": "HO"}, {"co_cd": "OTHER"}, {"policy_state": "NY"}, {"prmy_acc_cause": "rent"}, {"void_flg": "Y"}, {"acc_mo": 201812}, {"acc_mo": None}]
    source = write_sources(
        spark, tmp_path, premium_bi=amounts(10.0, None, 5.0), premium_umbi=amounts(3.0), premium_umpd=amounts(4.0),
        premium_total_veh=[{"veh_unit_pk": 1, "total": 50.0}],
        t_loss_reserve=[claim(pol_num="P1", clm_num=f"K{i}", loss_dt=D(2021, 1, 1), **r) for i, r in enumerate(reasons)],
    )
    staged = {(r.cvg, r.veh_unit_pk): r.ol_prmm for r in jobs.staged_onlevel_premium(spark, source).collect()}
    assert staged == {("BI", 1): 15.0, ("UMBI", 1): 3.0, ("UMPD", 1): 4.0, ("TOTAL_VEH", 1): 50.0}
    assert {r.cvg: r.ol_prmm for r in jobs.onlevel_premium_by_coverage(spark, source).collect()} == {"BI": 15.0, "UM": 7.0, "TOTAL": 50.0}
    (wide,) = jobs.onlevel_premium_wide(spark, source).collect()
    assert (wide.olep_bi, wide.olep_um, wide.olep_pd, wide.olep_total, wide.olep_other) == (15.0, 7.0, 0.0, 50.0, 28.0)
    assert [r.clm_num for r in jobs.scoped_claims(spark, source).collect()] == ["K0"]
