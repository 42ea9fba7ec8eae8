"""Run settings: valuation date, calendar window, scope filters and code lists.

Every default is the value the actuarial exhibits are defined with; a user changes
them by building a new ``Settings`` with ``dataclasses.replace``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Analysis coverages of the accident-quarter exhibit, in output order.
ACCIDENT_QUARTER_COVERAGES = ("BI", "PIP", "PD", "COLL", "COMP", "UM", "OTHER")

# Lower-case coverages carried on the vehicle and term grain, in output order.
WIDE_COVERAGES = ("bi", "pip", "pd", "coll", "comp", "um", "total", "other")

# The six measures pivoted per coverage in the accident-quarter exhibit.
QUARTER_MEASURES = ("ee", "ep", "olep", "loss", "rpt_cnt", "rptxcwop")

# The 25 rating attributes of a policy term, in output order.
TERM_ATTRIBUTES = (
    "agency", "ho_companion", "homeowner", "bi_lmt", "singlemulticar", "pri_tenure",
    "pri_bi", "max_exp", "fincl_resp_grp", "undwrtg_tier", "comp_dscnt_typ",
    "full_cvg_flg", "mrrd_flg", "paid_in_full_dscnt_flg", "advd_qte_dscnt_flg",
    "edoc_dscnt_apld_flg", "afnty_rt_grp", "contns_ins_stat", "pay_pln", "ppa_cnt",
    "expcat", "bi", "uim_stack", "terr", "grgng_zip_cd",
)

# Keys that define one policy-term row of Exhibit 1.
TERM_KEYS = (
    "pol_num", "pol_pk", "orgl_pol_eff_dt", "cur_term_eff_dt", "pol_state_eff_dt",
    "row_xptn_dt", "end_dt",
)


@dataclass(frozen=True)
class Settings:
    """Parameters of one exhibit build."""

    valuation_date: dt.date = dt.date(2025, 7, 1)
    start_yyyyqt: int = 201901
    # First year of the calendar of accident quarters; the last is that of the valuation date.
    calendar_first_year: int = 2017
    # Vehicle-term scope: still in force on this date, with one of these statuses.
    policy_cutoff: dt.date = dt.date(2019, 1, 1)
    policy_statuses: tuple[str, ...] = ("ACTIVE", "EXPIRED")
    # Claims scope.
    claim_product: str = "PA"
    claim_companies: tuple[str, ...] = ("ALN_HPCIC", "ALN_PIC", "ALN_PSIA", "PSIA", "ALN_TEACH")
    claim_state: str = "NJ"
    claim_excluded_cause: str = "rent"
    # On-level premium sources: logical coverage tag -> (table, amount column).
    premium_sources: tuple[tuple[str, str, str], ...] = (
        ("BI", "premium_bi", "totprem"),
        ("PIP", "premium_pip", "totprem"),
        ("PD", "premium_pd", "totprem"),
        ("COLL", "premium_coll", "totprem"),
        ("COMP", "premium_comp", "totprem"),
        ("UMBI", "premium_umbi", "totprem"),
        ("UMPD", "premium_umpd", "totprem"),
        ("TOTAL_VEH", "premium_total_veh", "total"),
    )
    # On-level tags merged into an analysis coverage; unlisted tags keep their name.
    onlevel_merge: tuple[tuple[str, str], ...] = (("UMBI", "UM"), ("UMPD", "UM"), ("TOTAL_VEH", "TOTAL"))
    accident_quarter_coverages: tuple[str, ...] = ACCIDENT_QUARTER_COVERAGES
    # Full-term premium: coverage-line codes summed into each premium column.
    pip_codes: tuple[str, ...] = (
        "MP", "MB", "ILB", "ADB", "FEB", "CFPB", "EMB", "PIP", "EXTRA_PIP", "EMP", "OBEL",
    )
    um_codes: tuple[str, ...] = ("UM", "UIM", "UMUIM", "UMPD", "SUMUIM", "SUM_CSL")
    # Fee and package codes left out of total full-term premium.
    non_premium_codes: tuple[str, ...] = (
        "NCR_ALA", "LOAN_ALA", "YANKEE_FEE", "PREM_PAK", "ACC_FORG", "PREF_PAK",
    )
    # Loss basis of the accident-quarter exhibit: "incurred" or "paid".
    loss_basis: str = "incurred"
    # How a feature's closed count is taken: "all_rows" (every record) or "closed_only".
    close_count: str = "all_rows"

    @property
    def claims_first_month(self) -> int:
        """First accident month (yyyymm) in scope: January of the start year."""
        return self.start_yyyyqt // 100 * 100 + 1

    @property
    def calendar_last_year(self) -> int:
        return self.valuation_date.year



DEFAULT = Settings()


def with_overrides(base: Settings = DEFAULT, **changes) -> Settings:
    """A copy of ``base`` with some fields replaced."""
    from dataclasses import replace

    return replace(base, **changes)


__all__ = [
    "ACCIDENT_QUARTER_COVERAGES", "DEFAULT", "QUARTER_MEASURES", "Settings", "TERM_ATTRIBUTES",
    "TERM_KEYS", "WIDE_COVERAGES", "with_overrides",
]
