"""Declared column types of the twelve source tables.

Sources are written by other systems, so a scan selects these columns by name
(case-insensitively) and casts them, which pins the types every operator relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


POL_VEHICLE = _struct(
    ("veh_unit_pk", _L), ("pol_pk", _L), ("pol_num", _S), ("co_cd", _S), ("veh_seq_num", _I),
    ("orgl_pol_eff_dt", _DT), ("cur_term_eff_dt", _DT), ("pol_state_eff_dt", _DT),
    ("row_xptn_dt", _DT), ("src_updt_dt", _DT), ("agcy_name", _S), ("agcy_cd", _S),
    ("prdcr_cd", _S), ("pol_stat", _S), ("pol_term", _I), ("drv_veh_combo", _S),
    ("paid_in_full_dscnt_flg", _S), ("fincl_resp_grp", _S), ("undwrtg_tier", _S),
    ("comp_dscnt_typ", _S), ("ho_lvl_typ", _S), ("full_cvg_flg", _S), ("mrrd_flg", _S),
    ("advd_qte_dscnt_flg", _S), ("edoc_dscnt_apld_flg", _S), ("afnty_rt_grp", _S),
    ("lps_day_ct", _S), ("contns_ins_stat", _S), ("most_rcnt_carr_tenure_len", _I),
    ("pri_bi_lmt_cat", _S), ("pri_carr_cat", _S), ("max_drv_exp_grp", _S), ("pay_pln", _S),
    ("mnths_with_prac", _I), ("terrty_cd", _S), ("grgng_zip_cd", _S), ("rcf_rnwl_cap_fctr", _D),
)

POL_CVG = _struct(
    ("veh_unit_pk", _L), ("cvg_cd", _S), ("full_term_prmm_total", _D),
    ("cntrbt_to_prmm_flg", _S), ("lmt_1_desc", _S),
)

POL_VEHICLERAW = _struct(("veh_unit_pk", _L), ("final_bus_src", _S))

_PREMIUM = _struct(("veh_unit_pk", _L), ("totprem", _D))
_PREMIUM_TOTAL = _struct(("veh_unit_pk", _L), ("total", _D))

T_LOSS_RESERVE = _struct(
    ("pol_num", _S), ("clm_num", _S), ("acc_mo", _I), ("loss_dt", _DT), ("rsv_stat", _S),
    ("loss_paid", _D), ("reserve_change", _D), ("recovery", _D), ("peril_desc", _S),
    ("cvg_cd", _S), ("prod_cd", _S), ("co_cd", _S), ("policy_state", _S),
    ("prmy_acc_cause", _S), ("void_flg", _S), ("acctg_mo", _I),
)

SOURCES: dict[str, T.StructType] = {
    "pol_vehicle": POL_VEHICLE,
    "pol_cvg": POL_CVG,
    "pol_vehicleraw": POL_VEHICLERAW,
    "premium_bi": _PREMIUM,
    "premium_pip": _PREMIUM,
    "premium_pd": _PREMIUM,
    "premium_coll": _PREMIUM,
    "premium_comp": _PREMIUM,
    "premium_umbi": _PREMIUM,
    "premium_umpd": _PREMIUM,
    "premium_total_veh": _PREMIUM_TOTAL,
    "t_loss_reserve": T_LOSS_RESERVE,
}

POLICY_SOURCES = tuple(n for n in SOURCES if n != "t_loss_reserve")
CLAIM_SOURCES = ("t_loss_reserve",)
