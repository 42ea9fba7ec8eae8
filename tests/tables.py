"""Small source folders built row by row for tests.

All rows here are made up for the tests: policy numbers, agencies, amounts and
dates are invented and describe no real policy or claim.
"""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from lossrun.schemas import SOURCES

D = dt.date

VEHICLE_DEFAULTS = {
    "co_cd": "PSIA", "veh_seq_num": 1, "src_updt_dt": D(2020, 1, 1), "agcy_name": "Test Agency",
    "agcy_cd": "AG1", "prdcr_cd": "PR1", "pol_stat": "ACTIVE", "pol_term": 6, "drv_veh_combo": "DV2V2",
    "paid_in_full_dscnt_flg": "N", "fincl_resp_grp": "FR1", "undwrtg_tier": "T1", "comp_dscnt_typ": "NONE",
    "ho_lvl_typ": "NONE", "full_cvg_flg": "Y", "mrrd_flg": "N", "advd_qte_dscnt_flg": "N",
    "edoc_dscnt_apld_flg": "N", "afnty_rt_grp": None, "lps_day_ct": None, "contns_ins_stat": "CONT",
    "most_rcnt_carr_tenure_len": 3, "pri_bi_lmt_cat": "High", "pri_carr_cat": "STD", "max_drv_exp_grp": "H",
    "pay_pln": "MONTHLY", "mnths_with_prac": 12, "terrty_cd": "10", "grgng_zip_cd": "08000",
    "rcf_rnwl_cap_fctr": 1.0,
}

CLAIM_DEFAULTS = {
    "rsv_stat": "OPEN", "loss_paid": 0.0, "reserve_change": 0.0, "recovery": 0.0, "peril_desc": "BI",
    "cvg_cd": "BI", "prod_cd": "PA", "co_cd": "PSIA", "policy_state": "NJ", "prmy_acc_cause": "collision",
    "void_flg": "N", "acctg_mo": 202001,
}


def vehicle(**values) -> dict:
    row = dict(VEHICLE_DEFAULTS)
    row.update(values)
    row.setdefault("orgl_pol_eff_dt", row.get("cur_term_eff_dt"))
    row.setdefault("cur_term_eff_dt", row.get("pol_state_eff_dt"))
    return row


def claim(**values) -> dict:
    row = dict(CLAIM_DEFAULTS)
    row.update(values)
    if "acc_mo" not in values and row.get("loss_dt") is not None:
        row["acc_mo"] = row["loss_dt"].year * 100 + row["loss_dt"].month
    return row


def write_sources(spark, root: Path, **tables: list[dict]) -> str:
    """Write one parquet per source under a new folder; tables not given are empty."""
    folder = root / f"src-{uuid.uuid4().hex[:8]}"
    for name, schema in SOURCES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
