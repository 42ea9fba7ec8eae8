"""Boundary behaviour of scope, exposure, attachment, recodes and on-level premium."""

from decimal import Decimal

import pytest

from lossrun import jobs

from tables import D, claim, vehicle, write_sources


def _folder(spark, tmp_path, **tables):
    return write_sources(spark, tmp_path, **tables)


def test_split_term_counts_claim_in_overlap_twice(spark, tmp_path):
    # Two vehicles on one term with different, overlapping dates.
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=7, pol_num="P7", pol_state_eff_dt=D(2021, 1, 1), cur_term_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1)),
            vehicle(veh_unit_pk=2, pol_pk=7, pol_num="P7", pol_state_eff_dt=D(2021, 3, 1), cur_term_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1)),
        ],
        t_loss_reserve=[claim(pol_num="P7", clm_num="C1", loss_dt=D(2021, 4, 1), loss_paid=100.0)],
    )
    e1 = jobs.exhibit_by_attributes(spark, src).collect()
    assert len(e1) == 2
    cells = jobs.quarter_claims_long(spark, src).collect()
    assert [(c.rpt_cnt, c.incurred) for c in cells] == [(2, 200.0)]
    multi = jobs.multiply_attached_features(spark, src).collect()
    assert [(m.attach_count, m.term_count) for m in multi] == [(2, 1)]
    assert [(r.pol_pk, r.term_rows, r.start_dates) for r in jobs.multi_row_terms(spark, src).collect()] == [(7, 2, 2)]


def test_loss_on_effective_date_attaches(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1))],
        t_loss_reserve=[
            claim(pol_num="P1", clm_num="A", loss_dt=D(2021, 1, 1)),
            claim(pol_num="P1", clm_num="B", loss_dt=D(2021, 7, 1)),
            claim(pol_num="p1", clm_num="C", loss_dt=D(2021, 2, 1)),
            claim(pol_num=None, clm_num="D", loss_dt=D(2021, 2, 1)),
        ],
    )
    attached = {r.clm_num for r in jobs.claims_attached_to_terms(spark, src).collect()}
    assert attached == {"A"}
    assert {r.clm_num for r in jobs.unattached_claim_features(spark, src).collect()} == {"B", "C", "D"}


def test_quarter_follows_accident_month_not_loss_date(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 12, 1))],
        t_loss_reserve=[claim(pol_num="P1", clm_num="A", loss_dt=D(2021, 3, 30), acc_mo=202104, loss_paid=5.0)],
    )
    assert [r.yyyyqt for r in jobs.claims_attached_to_terms(spark, src).collect()] == [202102]


def test_term_ending_on_quarter_start_has_no_slice_there(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 2, 1), row_xptn_dt=D(2021, 4, 1))],
    )
    assert [r.yyyyqt for r in jobs.quarter_slices(spark, src).collect()] == [202101]


def test_valuation_and_cutoff_boundaries(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2025, 7, 1), row_xptn_dt=D(2026, 1, 1)),
            vehicle(veh_unit_pk=2, pol_pk=2, pol_num="P2", pol_state_eff_dt=D(2018, 7, 1), row_xptn_dt=D(2019, 1, 1)),
            vehicle(veh_unit_pk=3, pol_pk=3, pol_num="P3", pol_state_eff_dt=D(2018, 6, 1), row_xptn_dt=D(2018, 12, 31)),
            vehicle(veh_unit_pk=4, pol_pk=4, pol_num="P4", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 6, 1), pol_stat="Active"),
        ],
    )
    e1 = {r.pol_pk for r in jobs.exhibit_by_attributes(spark, src).collect()}
    assert e1 == {2}
    assert jobs.exhibit_by_accident_quarter(spark, src).count() == 0


def test_leap_day_term_start_divides_by_365(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2020, 2, 29), row_xptn_dt=D(2020, 8, 29))],
    )
    (r,) = jobs.term_exposure(spark, src).collect()
    assert r.year_days == 365 and r.earned_days == 182 and r.ee == Decimal("0.49863")


def test_thousand_earned_days_fail(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2019, 1, 1), cur_term_eff_dt=D(2019, 1, 1), row_xptn_dt=D(2022, 1, 1))],
    )
    with pytest.raises(Exception, match="Decimal"):
        jobs.term_exposure(spark, src).collect()


def test_term_length_zero_null_and_seven(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=k, pol_pk=k, pol_num=f"P{k}", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1), pol_term=t)
            for k, t in ((1, 0), (2, None), (3, 7))
        ],
        pol_cvg=[{"veh_unit_pk": k, "cvg_cd": "BI", "full_term_prmm_total": 70.0, "cntrbt_to_prmm_flg": "Y"} for k in (1, 2, 3)],
    )
    rows = {r.veh_unit_pk: r for r in jobs.annualized_premium(spark, src).collect()}
    assert rows[1].anul_prmm_bi == 0 and rows[2].anul_prmm_bi == 0
    assert rows[3].anul_prmm_bi == pytest.approx(12.0 / 7 * 70.0, rel=1e-15)


def test_vehicle_in_no_premium_table_keeps_null_onlevel(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1)),
            vehicle(veh_unit_pk=2, pol_pk=2, pol_num="P2", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1)),
        ],
        premium_pd=[{"veh_unit_pk": 2, "totprem": 50.0}, {"veh_unit_pk": 2, "totprem": None}],
    )
    rows = {r.veh_unit_pk: r for r in jobs.vehicle_premium(spark, src).collect()}
    assert rows[1].olep_total is None and rows[1].olep_bi is None
    assert rows[2].olep_pd == 50.0 and rows[2].olep_bi == 0.0 and rows[2].olep_other == -50.0
    assert [r.veh_unit_pk for r in jobs.vehicles_without_onlevel_premium(spark, src).collect()] == [1]
    e2 = {r.pol_pk: r for r in jobs.exhibit_by_accident_quarter(spark, src).collect()}
    assert e2[1].olep_BI is None and e2[1].ee_BI == 0


def test_claim_coverage_rules(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        t_loss_reserve=[
            claim(pol_num="P", clm_num="1", loss_dt=D(2021, 1, 1), peril_desc="UMBI", cvg_cd="COLL"),
            claim(pol_num="P", clm_num="2", loss_dt=D(2021, 1, 1), peril_desc="BI", cvg_cd="COLL"),
            claim(pol_num="P", clm_num="3", loss_dt=D(2021, 1, 1), peril_desc="UMPD", cvg_cd="GLASS"),
            claim(pol_num="P", clm_num="4", loss_dt=D(2021, 1, 1), peril_desc="X", cvg_cd="TOWING"),
            claim(pol_num="P", clm_num="5", loss_dt=D(2021, 1, 1), peril_desc=None, cvg_cd="coll"),
            claim(pol_num="P", clm_num="6", loss_dt=D(2021, 1, 1), prmy_acc_cause=None),
            claim(pol_num="P", clm_num="7", loss_dt=D(2021, 1, 1), void_flg=None),
            claim(pol_num="P", clm_num="8", loss_dt=D(2021, 1, 1), prmy_acc_cause="Rent"),
        ],
    )
    got = {r.clm_num: r.cvg for r in jobs.scoped_claims(spark, src).collect()}
    assert got == {"1": "COLL", "2": "BI", "3": "UM", "4": "OTHER", "5": "OPTIONFRILLS", "7": "BI", "8": "BI"}


def test_duplicate_raw_vehicle_doubles_exposure(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1))],
        pol_vehicleraw=[{"veh_unit_pk": 1, "final_bus_src": "Agent"}, {"veh_unit_pk": 1, "final_bus_src": "eSales"}],
    )
    (e1,) = jobs.exhibit_by_attributes(spark, src).collect()
    (single,) = jobs.term_exposure(spark, src).collect()
    assert e1.ee_total == 2 * single.ee and e1.ppa_cnt == 2 and e1.agency == "eSales"
    assert [(r.row_count, r.source_count) for r in jobs.duplicate_raw_vehicles(spark, src).collect()] == [(2, 2)]


def test_null_territory_of_lowest_vehicle_wins(spark, tmp_path):
    common = dict(pol_pk=1, pol_num="P1", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1))
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[vehicle(veh_unit_pk=5, terrty_cd=None, **common), vehicle(veh_unit_pk=6, terrty_cd="12", **common)],
    )
    assert [(r.pol_pk, r.terr) for r in jobs.term_territory(spark, src).collect()] == [(1, None)]


def test_home_level_recodes(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P", ho_lvl_typ="HO_9", drv_veh_combo="DV1V1"),
            vehicle(veh_unit_pk=2, pol_pk=2, pol_num="P", ho_lvl_typ=None, drv_veh_combo=None),
            vehicle(veh_unit_pk=3, pol_pk=3, pol_num="P", ho_lvl_typ="RNTL_5", drv_veh_combo="DV2V1"),
        ],
    )
    got = {r.veh_unit_pk: (r.ho_companion, r.homeowner, r.singlemulticar) for r in jobs.recode_household(spark, src).collect()}
    assert got == {
        1: ("H NO discount", "Y", "SINGLE"),
        2: ("H NO discount", "N", "MULTI"),
        3: ("F Renter Endorsement", "N", "MULTI"),
    }


def test_overlapping_terms_of_one_policy(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1)),
            vehicle(veh_unit_pk=2, pol_pk=2, pol_num="P", pol_state_eff_dt=D(2021, 6, 1), row_xptn_dt=D(2021, 12, 1)),
            vehicle(veh_unit_pk=3, pol_pk=3, pol_num="P", pol_state_eff_dt=D(2021, 7, 1), row_xptn_dt=D(2022, 1, 1)),
            vehicle(veh_unit_pk=4, pol_pk=4, pol_num="Q", pol_state_eff_dt=D(2021, 1, 1), row_xptn_dt=D(2021, 7, 1)),
        ],
    )
    got = {(r.pol_num, r.pol_pk_a, r.pol_pk_b): r.overlap_days for r in jobs.overlapping_terms(spark, src).collect()}
    assert got == {("P", 1, 2): 30, ("P", 2, 3): 153}


def test_open_ended_expiry_attaches_without_month_expansion(spark, tmp_path):
    src = _folder(
        spark, tmp_path,
        pol_vehicle=[
            vehicle(veh_unit_pk=1, pol_pk=1, pol_num="P", pol_state_eff_dt=D(2024, 1, 1), row_xptn_dt=D(9999, 12, 31)),
            vehicle(veh_unit_pk=2, pol_pk=2, pol_num="P", pol_state_eff_dt=D(2024, 6, 1), row_xptn_dt=D(2024, 12, 1)),
        ],
        t_loss_reserve=[
            claim(pol_num="P", clm_num="A", loss_dt=D(2024, 7, 1)),
            claim(pol_num="P", clm_num="B", loss_dt=D(2025, 3, 1)),
            claim(pol_num="P", clm_num="C", loss_dt=D(2023, 3, 1)),
        ],
    )
    got = sorted((r.clm_num, r.pol_pk) for r in jobs.claims_attached_to_terms(spark, src).collect())
    assert got == [("A", 1), ("A", 2), ("B", 1)]
    assert [r.clm_num for r in jobs.unattached_claim_features(spark, src).collect()] == ["C"]
    overlaps = {(r.pol_pk_a, r.pol_pk_b): r.overlap_days for r in jobs.overlapping_terms(spark, src).collect()}
    assert overlaps == {(1, 2): 183}
