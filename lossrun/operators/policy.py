"""Vehicle-term scope, valuation cap, earned exposure, rating recodes and term rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, TERM_ATTRIBUTES, TERM_KEYS, WIDE_COVERAGES, Settings
from lossrun.functions import day_fraction, days_between, lookup, shuffled, year_days

# Columns of a vehicle term carried from the source, in source order.
VEHICLE_COLUMNS = (
    "veh_unit_pk", "pol_pk", "pol_num", "co_cd", "veh_seq_num", "orgl_pol_eff_dt",
    "cur_term_eff_dt", "pol_state_eff_dt", "row_xptn_dt", "src_updt_dt", "agcy_name", "agcy_cd",
    "prdcr_cd", "pol_stat", "pol_term", "drv_veh_combo", "paid_in_full_dscnt_flg",
    "fincl_resp_grp", "undwrtg_tier", "comp_dscnt_typ", "ho_lvl_typ", "full_cvg_flg", "mrrd_flg",
    "advd_qte_dscnt_flg", "edoc_dscnt_apld_flg", "afnty_rt_grp", "lps_day_ct", "contns_ins_stat",
    "most_rcnt_carr_tenure_len", "pri_bi_lmt_cat", "pri_carr_cat", "max_drv_exp_grp", "pay_pln",
    "mnths_with_prac", "terrty_cd", "grgng_zip_cd", "rcf_rnwl_cap_fctr",
)

# Prior-limit text bands, in matching order.
PRIOR_TENURE_BANDS = (
    ("Low", ("10000", "15,000/30,000", "20,000/40,000", "25,000/50,000", "35,000/70,000", "No limit")),
    ("Medium", ("100,000 CSL", "35,000/80,000", "50,000/100,000")),
    ("High", ("100,000/300,000", "300,000 CSL")),
    ("Very High", ("250,000/500,000", "500,000/500,000", "500,000 CSL")),
)
# Prior BI limit category labels.
PRIOR_BI_BANDS = (("A Very High", ("VeryHigh",)), ("B High", ("High",)), ("C Medium", ("MED",)), ("D Low", ("Low",)))
# Driver-experience group labels.
DRIVER_EXPERIENCE_BANDS = (("A Very High", ("VH",)), ("B High", ("H",)), ("C Medium", ("M",)), ("D Low", ("L",)))
# Home policy level labels; anything else is 'H NO discount'.
HOME_COMPANION_BANDS = (
    ("A Companion Home", ("HO_1", "CONDO_1")),
    ("B Superpreferred Home", ("HO_2", "CONDO_2")),
    ("C Preferred Home", ("HO_3", "CONDO_3")),
    ("D Home", ("HO_4", "CONDO_4")),
    ("E Companion Renter", ("RNTL_1",)),
    ("G Other Renter", ("RNTL_2", "RNTL_3")),
    ("F Renter Endorsement", ("RNTL_5",)),
)
# BI limit text bands; anything else is 'D Low'.
BI_LIMIT_BANDS = (
    ("A Very High", ("250,000/500,000", "500,000/500,000", "500,000 CSL")),
    ("B High", ("100,000/300,000", "300,000 CSL")),
    ("C Medium", ("100,000 CSL", "35,000/80,000", "50,000/100,000")),
)

# Vehicle-grain string columns with no source, kept as typed NULLs.
VEHICLE_PLACEHOLDERS = ("expcat", "min_exp", "market", "isi", "ia_agent_appt_yr", "georegion", "pay_mapping", "clean_lvl")


def scope_vehicles(pol_vehicle: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Vehicle terms in force on the cutoff date, active or expired, with a non-empty span."""
    return pol_vehicle.where(
        (F.col("row_xptn_dt") >= F.lit(settings.policy_cutoff))
        & F.col("pol_stat").isin(list(settings.policy_statuses))
        & (F.col("pol_state_eff_dt") < F.col("row_xptn_dt"))
    ).select(*VEHICLE_COLUMNS)


def cap_at_valuation(vehicles: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``end_dt`` = the earlier of the valuation date and expiry; drop terms not started by then."""
    end = F.least(F.lit(settings.valuation_date), F.col("row_xptn_dt"))
    return vehicles.where(F.col("pol_state_eff_dt") < end).withColumn("end_dt", end)


def term_exposure(df: DataFrame) -> DataFrame:
    """Earned exposure ``ee`` in vehicle-years, DECIMAL(7,5), plus its two day counts."""
    earned = days_between("pol_state_eff_dt", "end_dt")
    return df.withColumns(
        {
            "earned_days": earned,
            "year_days": year_days("cur_term_eff_dt"),
            "ee": day_fraction(earned, "cur_term_eff_dt", 5),
        }
    )


# ---------------------------------------------------------------- recodes


def prior_tenure(col: str = "lps_day_ct"):
    """Band of the prior-limit text; NULL when unlisted."""
    return lookup(col, PRIOR_TENURE_BANDS)


def prior_bi(col: str = "pri_bi_lmt_cat"):
    """Label of the prior BI limit category; unlisted values pass through."""
    return lookup(col, PRIOR_BI_BANDS, F.col(col))


def driver_experience(col: str = "max_drv_exp_grp"):
    """Label of the driver-experience group; unlisted values pass through."""
    return lookup(col, DRIVER_EXPERIENCE_BANDS, F.col(col))


def home_companion(col: str = "ho_lvl_typ"):
    """Home policy level label; anything else, NULL included, is 'H NO discount'."""
    return lookup(col, HOME_COMPANION_BANDS, "H NO discount")


def homeowner(col: str = "ho_lvl_typ"):
    """'Y' for a home or condo policy level, else 'N'."""
    c = F.col(col)
    return F.when(c.startswith("HO") | c.startswith("CONDO"), "Y").otherwise("N")


def single_multi_car(col: str = "drv_veh_combo"):
    """'SINGLE' for one-vehicle driver combinations, else 'MULTI'."""
    return F.when(F.col(col).startswith("DV1"), "SINGLE").otherwise("MULTI")


def uim_stack(source: str | None = None):
    """Underinsured stacking band; 'No Coverage' when the source is NULL or empty."""
    src = F.lit(None).cast("string") if source is None else F.col(source)
    return F.coalesce(F.nullif(src, F.lit("")), F.lit("No Coverage"))


def recode_prior_limits(df: DataFrame) -> DataFrame:
    """``pri_tenure`` (NULL when unlisted), ``pri_bi`` and ``max_exp`` (unchanged when unlisted)."""
    return df.withColumns({"pri_tenure": prior_tenure(), "pri_bi": prior_bi(), "max_exp": driver_experience()})


def recode_household(df: DataFrame, uim_stack_source: str | None = None) -> DataFrame:
    """``ho_companion``, ``homeowner``, ``singlemulticar`` and ``uim_stack``.

    ``uim_stack`` reads ``uim_stack_source`` when given; with no source column it is
    'No Coverage' on every row.
    """
    return df.withColumns(
        {
            "ho_companion": home_companion(),
            "homeowner": homeowner(),
            "singlemulticar": single_multi_car(),
            "uim_stack": uim_stack(uim_stack_source),
        }
    )


def recode_bi_limit(df: DataFrame) -> DataFrame:
    """``bi_lmt`` band of the BI limit text ``bi``; unlisted text and NULL are 'D Low'."""
    return df.withColumn("bi_lmt", lookup("bi", BI_LIMIT_BANDS, "D Low"))


def recode_agency(df: DataFrame) -> DataFrame:
    """``agency``: 'eSales' for online business, else the agency name."""
    return df.withColumn(
        "agency", F.when(F.col("final_bus_src") == "eSales", F.lit("eSales")).otherwise(F.col("agcy_name"))
    )


def business_source_copies(raw: DataFrame) -> DataFrame:
    """Raw vehicle rows counted per ``(veh_unit_pk, final_bus_src)`` as ``copies``.

    A count with map-side combining, so a vehicle repeated very many times in the
    raw table is reduced to one row per business source before its shuffle.
    """
    return raw.groupBy("veh_unit_pk", "final_bus_src").agg(F.count(F.lit(1)).alias("copies"))


# Rows a single explode emits at most when restoring repeated raw rows.
COPY_BLOCK = 1024


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Each row repeated ``count`` times (once when NULL), without the count column.

    Two explodes, over blocks of ``COPY_BLOCK`` and then within a block, so no
    generated array grows with the count and the rows are streamed out.
    """
    n = F.coalesce(F.col(count), F.lit(1)).cast("bigint")
    blocks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / COPY_BLOCK).cast("bigint"))
    in_block = F.least(F.lit(COPY_BLOCK).cast("bigint"), n - F.col("_block") * COPY_BLOCK).cast("int")
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), in_block)))
        .drop(count, "_block", "_copy")
    )


def weigh_by_source(vehicles: DataFrame, raw: DataFrame) -> DataFrame:
    """Left-join the raw vehicle rows for ``final_bus_src``: one row per vehicle and different source.

    ``copies`` is how many raw rows it stands for, 1 where there is none. Sums take it as
    a weight, so a vehicle repeated millions of times in the raw table is one row throughout.
    """
    sources = business_source_copies(raw.select("veh_unit_pk", "final_bus_src"))
    joined = vehicles.join(shuffled(sources), "veh_unit_pk", "left")
    return joined.withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))


def copies(df: DataFrame) -> Column:
    """The number of rows that a row of ``df`` stands for, as an exact weight."""
    return (F.col("copies") if "copies" in df.columns else F.lit(1)).cast("decimal(10,0)")


def attach_business_source(vehicles: DataFrame, raw: DataFrame) -> DataFrame:
    """Left-join the raw vehicle rows for ``final_bus_src``; repeated raw rows repeat the vehicle."""
    return repeat_rows(weigh_by_source(vehicles, raw), "copies")


# ---------------------------------------------------------------- per-term values


def term_vehicle_stats(df: DataFrame) -> DataFrame:
    """Per ``pol_pk``: ``ppa_cnt`` (rows, not distinct vehicles) and ``terr``, the
    territory of the lowest ``veh_unit_pk`` even when NULL.

    An aggregate with map-side combining, so a term with very many rows is reduced
    before the shuffle rather than sorted in one task as a window would be.
    """
    return df.groupBy("pol_pk").agg(
        F.sum(copies(df)).cast("long").alias("ppa_cnt"),
        F.min_by("terrty_cd", "veh_unit_pk").alias("terr"),
    )


def anchor_terms(df: DataFrame) -> DataFrame:
    """``anchor_pol_pk``: the lowest ``pol_pk`` of each ``pol_num``."""
    return df.groupBy("pol_num").agg(F.min("pol_pk").alias("anchor_pol_pk"))


# The functions below join a summary back to every row. Spark splits a term or policy with
# very many rows over several tasks only if the summary is read from a written table.


def with_term_stats(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add ``ppa_cnt`` and ``terr`` of ``stats`` (by default those of ``df``) to every row of the term."""
    return df.join(term_vehicle_stats(df) if stats is None else stats, "pol_pk", "left")


def vehicle_count(df: DataFrame) -> DataFrame:
    """Add ``ppa_cnt``, the number of rows (not distinct vehicles) of the row's term."""
    return with_term_stats(df, term_vehicle_stats(df).select("pol_pk", "ppa_cnt"))


def backfill_territory(df: DataFrame) -> DataFrame:
    """Add ``terr``, the territory of the term's lowest ``veh_unit_pk``, even when NULL."""
    return with_term_stats(df, term_vehicle_stats(df).select("pol_pk", "terr"))


def with_anchor_flag(df: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """``is_expcat_anchor`` = 1 on the rows of the lowest ``pol_pk`` of the policy, else 0."""
    anchors = (anchor_terms(df) if anchors is None else anchors).withColumnRenamed("pol_num", "anchor_pol_num")
    joined = df.join(anchors, F.col("pol_num").eqNullSafe(F.col("anchor_pol_num")), "left").drop("anchor_pol_num")
    return joined.withColumn(
        "is_expcat_anchor", F.when(F.col("pol_pk") == F.col("anchor_pol_pk"), 1).otherwise(0)
    ).drop("anchor_pol_pk")


flag_anchor_term = with_anchor_flag


def typed_placeholders(df: DataFrame, columns, dtype: str = "string") -> DataFrame:
    """Add typed NULL columns for values that have no source."""
    return df.withColumns({c: F.lit(None).cast(dtype) for c in columns})


def vehicle_attributes(vehicle_premium: DataFrame, raw: DataFrame) -> DataFrame:
    """Vehicles weighed by business source (``copies``), with their rating recodes."""
    df = recode_household(recode_prior_limits(weigh_by_source(vehicle_premium, raw)))
    return typed_placeholders(recode_agency(recode_bi_limit(df)), VEHICLE_PLACEHOLDERS)


# ---------------------------------------------------------------- term rollups


# Attributes of a whole term, taken over all its term rows.
TERM_VALUES = ("ppa_cnt", "terr")


def term_attributes() -> list:
    """The greatest value of each vehicle attribute over a term row's vehicles (text in binary order)."""
    return [F.max(a).alias(a) for a in TERM_ATTRIBUTES if a not in TERM_VALUES]


def term_exposure_totals(n: Column) -> list:
    """``ee_total``, and ``ee_coll`` and ``ee_pd`` over vehicles whose coverage carries
    annual premium (NULL when none does); each row counts ``n`` times."""
    ee = F.col("ee") * n
    return [
        F.sum(ee).cast("decimal(38,5)").alias("ee_total"),
        F.sum(F.when(F.col("anul_prmm_coll") > 0, ee)).cast("decimal(38,5)").alias("ee_coll"),
        F.sum(F.when(F.col("anul_prmm_pd") > 0, ee)).cast("decimal(38,5)").alias("ee_pd"),
    ]


def term_earned_premium(n: Column, coverages=WIDE_COVERAGES) -> list:
    """``ep_c`` = sum of annual premium x exposure and ``olep_c`` = sum of on-level premium x exposure, each row ``n`` times."""
    ee = F.col("ee") * n
    return [F.sum(F.col(f"anul_prmm_{c}") * ee).alias(f"ep_{c}") for c in coverages] + [
        F.sum(F.col(f"olep_{c}") * ee).alias(f"olep_{c}") for c in coverages
    ]


def term_rollup(vehicles: DataFrame) -> DataFrame:
    """Exhibit 1 measures per term row: the greatest of each attribute, exposure and premium.

    Groups by the seven term keys, so vehicles of one term with different dates
    give several rows; all measures come from one aggregation. The vehicle count and the
    territory of the term's lowest vehicle are then taken over the few rows of each term.
    """
    n = copies(vehicles)
    rows = vehicles.groupBy(*TERM_KEYS).agg(
        *term_attributes(), *term_exposure_totals(n), *term_earned_premium(n),
        F.sum(n).alias("row_cnt"), F.min("veh_unit_pk").alias("lowest"), F.min_by("terrty_cd", "veh_unit_pk").alias("lowest_terr"),
    )
    term = Window.partitionBy("pol_pk")
    return rows.withColumns({
        "ppa_cnt": F.sum("row_cnt").over(term).cast("long"), "terr": F.min_by("lowest_terr", "lowest").over(term),
    }).drop("row_cnt", "lowest", "lowest_terr")


# Claim columns of Exhibit 1 that are always NULL there: (name, type).
EXHIBIT1_CLAIM_PLACEHOLDERS = tuple(
    [(f"rpt_cnt_{c}", "int") for c in ("pd", "coll", "pol")]
    + [(f"rptxcwop_{c}", "int") for c in ("pd", "coll", "pol")]
    + [(f"loss_{c}", "double") for c in ("pd", "coll", "pol")]
)


def policy_dims(terms: DataFrame) -> DataFrame:
    """One row per ``pol_pk``: the greatest policy number, date and attribute, column by column."""
    cols = ["pol_num", "orgl_pol_eff_dt", "cur_term_eff_dt", "pol_state_eff_dt", "row_xptn_dt", "end_dt"]
    return terms.groupBy("pol_pk").agg(*[F.max(c).alias(c) for c in cols + list(TERM_ATTRIBUTES)])
