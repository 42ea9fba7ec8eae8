"""Named jobs over a source folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds one ``<name>.parquet`` per source table. Jobs use the default
``Settings``; build from the operators and plans directly to change them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.config import DEFAULT
from lossrun.operators import claims as C
from lossrun.operators import policy as P
from lossrun.operators import premium as M
from lossrun.operators import quality as Qc
from lossrun.plans import comparison, development
from lossrun.plans import diagnostics as D
from lossrun.plans import exhibits as X
from lossrun.plans import pricing, record_fates, refresh, relativities
from lossrun.plans import reports as R
from lossrun.runtime import fresh_run_dir, job_dir
from lossrun.sources import Sources, read_source, releases
from lossrun.sources import database as db
from lossrun.streaming import reserves as streams


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# ---------------------------------------------------------------- sources and staging


def typed_source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reserve records read by logical name with their declared types."""
    return read_source(spark, source_dir, "t_loss_reserve")


def scoped_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle terms in the analysis scope, all 37 source columns."""
    return P.scope_vehicles(_src(spark, source_dir).pol_vehicle)


def staged_coverages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage lines cut to the five columns the premium work reads."""
    return M.project_source(_src(spark, source_dir).pol_cvg, M.STAGED_COVERAGE_COLUMNS)


def staged_business_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw vehicle rows cut to the key and the final business source."""
    return M.project_source(_src(spark, source_dir).pol_vehicleraw, M.STAGED_BUSINESS_SOURCE_COLUMNS)


def staged_onlevel_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-level premium per source coverage tag and vehicle, stacked long."""
    long = M.union_premium_sources(_src(spark, source_dir).premium_tables(DEFAULT))
    return long.select("cvg", "veh_unit_pk", "ol_prmm")


def onlevel_premium_by_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-level premium per vehicle and analysis coverage (UM merged, TOTAL renamed)."""
    rows = M.tagged_premium_rows(_src(spark, source_dir).premium_tables(DEFAULT))
    return M.collapse_coverages(rows, DEFAULT, amount="amount").select("veh_unit_pk", "cvg", "ol_prmm")


def onlevel_premium_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-level premium per vehicle, one column per coverage plus the residual."""
    return X.onlevel_wide(_src(spark, source_dir))


def full_term_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-term written premium per vehicle from premium-bearing coverage lines."""
    return M.full_term_premium(_src(spark, source_dir).pol_cvg)


def bi_limit_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """BI limit text per vehicle of the coverage lines."""
    return M.bi_limit_text(_src(spark, source_dir).pol_cvg)


# ---------------------------------------------------------------- vehicle grain

VEHICLE_PREMIUM_COLUMNS = (
    ["veh_unit_pk", "pol_pk", "pol_num", "orgl_pol_eff_dt", "cur_term_eff_dt", "pol_state_eff_dt", "row_xptn_dt",
     "end_dt", "pol_term", "bi"]
    + [f"ft_prmm_{c}" for c in M.FT_COVERAGES]
    + [f"anul_prmm_{c}" for c in M.FT_COVERAGES] + ["anul_prmm_other"]
    + [f"olep_{c}" for c in M.OLEP_COVERAGES] + ["olep_other", "ee"]
)


def vehicle_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoped, capped vehicle terms with written, annualized and on-level premium and exposure."""
    return X.vehicle_premium_rows(_src(spark, source_dir)).select(*VEHICLE_PREMIUM_COLUMNS)


def term_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earned exposure of each scoped vehicle term up to the valuation date."""
    vehicles = P.term_exposure(X.capped_vehicles(_src(spark, source_dir)))
    return vehicles.select("veh_unit_pk", "pol_pk", "pol_state_eff_dt", "end_dt", "earned_days", "year_days", "ee")


def _annualized(src: Sources) -> DataFrame:
    written = M.full_term_premium(src.pol_cvg)
    joined = X.capped_vehicles(src).join(written, "veh_unit_pk", "left").withColumns(
        {f"ft_prmm_{c}": F.coalesce(F.col(f"ft_prmm_{c}"), F.lit(0.0)) for c in M.FT_COVERAGES}
    )
    return M.annualize_premium(joined)


def annualized_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-term premium restated on a twelve-month basis, with the whole-unit residual."""
    df = M.residual_premium(_annualized(_src(spark, source_dir)))
    return df.select(
        "veh_unit_pk", "pol_term", *[f"ft_prmm_{c}" for c in M.FT_COVERAGES],
        *[f"anul_prmm_{c}" for c in M.FT_COVERAGES], "anul_prmm_other",
    )


def earned_by_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposure and earned premium per policy-term row from vehicle terms and coverage lines alone."""
    df = P.term_exposure(_annualized(_src(spark, source_dir)))
    ee = F.col("ee")
    return df.groupBy(*P.TERM_KEYS).agg(
        F.sum(ee).cast("decimal(38,5)").alias("ee_total"),
        F.sum(F.when(F.col("anul_prmm_coll") > 0, ee)).cast("decimal(38,5)").alias("ee_coll"),
        F.sum(F.when(F.col("anul_prmm_pd") > 0, ee)).cast("decimal(38,5)").alias("ee_pd"),
        *[F.sum(F.col(f"anul_prmm_{c}") * ee).alias(f"ep_{c}") for c in M.FT_COVERAGES],
    )


def vehicle_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle terms with business source, rating recodes and per-term count, territory and anchor."""
    df = X.vehicle_attributes_with_term_values(_src(spark, source_dir))
    return df.select(
        "veh_unit_pk", "pol_pk", "pol_num", "final_bus_src", "agency", "uim_stack", "pri_tenure", "pri_bi",
        "max_exp", "ho_companion", "homeowner", "bi_lmt", "singlemulticar", "ppa_cnt", "terr", "is_expcat_anchor",
    )


def recode_prior_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior-limit, prior BI category and driver-experience bands of every vehicle term."""
    df = P.recode_prior_limits(_src(spark, source_dir).pol_vehicle)
    return df.select("veh_unit_pk", "lps_day_ct", "pri_tenure", "pri_bi_lmt_cat", "pri_bi", "max_drv_exp_grp", "max_exp")


def recode_household(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home policy level, homeowner, single or multi car and stacking bands of every vehicle term."""
    df = P.recode_household(_src(spark, source_dir).pol_vehicle)
    return df.select("veh_unit_pk", "ho_lvl_typ", "ho_companion", "homeowner", "drv_veh_combo", "singlemulticar", "uim_stack")


def recode_bi_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """BI limit band of every vehicle term."""
    src = _src(spark, source_dir)
    df = src.pol_vehicle.select("veh_unit_pk").join(M.bi_limit_text(src.pol_cvg), "veh_unit_pk", "left")
    return P.recode_bi_limit(df).select("veh_unit_pk", "bi", "bi_lmt")


def recode_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selling agency of every vehicle term, online sales under one name."""
    src = _src(spark, source_dir)
    df = P.attach_business_source(src.pol_vehicle.select("veh_unit_pk", "agcy_name"), src.pol_vehicleraw)
    return P.recode_agency(df).select("veh_unit_pk", "final_bus_src", "agcy_name", "agency")


def vehicle_count_per_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle rows per policy term after scope, cap and the business-source join."""
    return P.term_vehicle_stats(X.term_vehicle_rows(_src(spark, source_dir))).select("pol_pk", "ppa_cnt")


def term_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory of each policy term's lowest-numbered vehicle."""
    return P.term_vehicle_stats(X.term_vehicle_rows(_src(spark, source_dir))).select("pol_pk", "terr")


def anchor_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anchor flag of each (policy, term): 1 for the lowest term key of the policy."""
    terms = X.capped_vehicles(_src(spark, source_dir)).select("pol_num", "pol_pk").distinct()
    return P.with_anchor_flag(terms).select("pol_num", "pol_pk", "is_expcat_anchor")


def exhibit_by_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exhibit 1: rating attributes, earned exposure and premium per policy-term row."""
    return X.exhibit_by_attributes(_src(spark, source_dir))


def policy_dims(spark: SparkSession, source_dir: str) -> DataFrame:
    """One descriptive row per policy term, each column its greatest value over the term's rows."""
    return P.policy_dims(X.exhibit_by_attributes(_src(spark, source_dir))).select("pol_pk", *X.DIM_COLUMNS)


# ---------------------------------------------------------------- claims


def scoped_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-scope reserve records with their analysis coverage."""
    return C.scope_claims(_src(spark, source_dir).t_loss_reserve)


def claim_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoped reserve records rolled up to claim features."""
    return X.claim_features(_src(spark, source_dir)).select(*C.FEATURE_COLUMNS)


def claim_features_closed_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim features counting only records with status CLOSE as closed."""
    settings = replace(DEFAULT, close_count="closed_only")
    return X.claim_features(_src(spark, source_dir), settings).select(*C.FEATURE_COLUMNS)


def claims_attached_to_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim features paired with every term row in force on the loss date, with accident quarter."""
    return X.attached_claims(_src(spark, source_dir))


def quarter_claims_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and losses per policy term, coverage and accident quarter."""
    return X.quarter_claims_long(_src(spark, source_dir))


# ---------------------------------------------------------------- quarters


def quarter_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-quarter slices of each scoped, capped vehicle row with their exposure."""
    slices = X.quarter_slice_rows(_src(spark, source_dir)).select(
        "veh_unit_pk", "pol_pk", "pol_num", "yyyy", "yyyyqt", "fstday", "lstday", "stt_dt", "slice_end_dt", "ee", "copies"
    )
    return P.repeat_rows(slices, "copies")


def quarter_premium_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exposure and premium per policy term, quarter and coverage, unpivoted from the slices."""
    return X.quarter_premium_long(_src(spark, source_dir))


def quarter_premium_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium cells re-totalled per policy term, accident quarter and coverage."""
    return X.quarter_premium_totals(_src(spark, source_dir))


def quarter_combined_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium cells with their claim cells, incurred loss basis."""
    return X.quarter_combined_long(_src(spark, source_dir))


def quarter_combined_long_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium cells with their claim cells, paid loss basis."""
    return X.quarter_combined_long(_src(spark, source_dir), replace(DEFAULT, loss_basis="paid"))


def accident_quarter_measures_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined cells pivoted to one row per policy term and accident quarter."""
    return X.accident_quarter_measures_wide(_src(spark, source_dir))


def exhibit_by_accident_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exhibit 2: exposure, premium, incurred loss and counts per term and accident quarter."""
    return X.exhibit_by_accident_quarter(_src(spark, source_dir))


def exhibit_by_accident_quarter_paid_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exhibit 2 with loss measured as paid loss net of recovery."""
    return X.exhibit_by_accident_quarter(_src(spark, source_dir), replace(DEFAULT, loss_basis="paid"))


# ---------------------------------------------------------------- summaries


def exposure_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earned exposure and premium per selling agency from Exhibit 1."""
    return R.exposure_by_agency(X.exhibit_by_attributes(_src(spark, source_dir)))


def claim_frequency_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim frequency per accident quarter and coverage."""
    return R.claim_frequency_by_quarter(X.exhibit_by_accident_quarter(_src(spark, source_dir)))


def loss_ratio_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incurred loss ratio per accident quarter and coverage."""
    return R.loss_ratio_by_quarter(X.exhibit_by_accident_quarter(_src(spark, source_dir)))


def frequency_by_bi_limit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim frequency per BI limit band and coverage."""
    return R.frequency_by_bi_limit(X.exhibit_by_accident_quarter(_src(spark, source_dir)))


def loss_ratio_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incurred loss ratio per rating territory and coverage."""
    return R.loss_ratio_by_territory(X.exhibit_by_accident_quarter(_src(spark, source_dir)))


def exposure_by_calendar_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earned exposure and premium per calendar year and coverage, the base of calendar-year loss ratios."""
    return R.exposure_by_calendar_year(X.quarter_premium_long(_src(spark, source_dir)))


def premium_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-level against written premium per vehicle term and coverage, to find vehicles rated or billed only."""
    return R.premium_reconciliation(X.vehicle_premium_rows(_src(spark, source_dir)))


def claim_development(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loss triangle per accident quarter, coverage and accounting month."""
    return development.claim_development(_src(spark, source_dir).t_loss_reserve)


def loss_development_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of incurred loss from each quarter of age to the next, and to ultimate, per coverage."""
    return development.loss_development_factors(_src(spark, source_dir).t_loss_reserve)


def ultimate_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss ratios per accident quarter and coverage with losses projected to their ultimate value."""
    return development.ultimate_loss_ratio(_src(spark, source_dir))


def calendar_year_loss_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Losses booked in each calendar year over the premium earned in it, per coverage."""
    return development.calendar_year_loss_ratio(_src(spark, source_dir))


def claim_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim features reported, closed, reopened and open per month and coverage, with their reserves."""
    return development.claim_inventory(_src(spark, source_dir).t_loss_reserve)


def rating_relativities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim frequency relativities of every rating attribute, all fitted together, per coverage."""
    return relativities.rating_relativities(X.exhibit_by_accident_quarter(_src(spark, source_dir)))


def valuation_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What moved per accident quarter and coverage between the previous and the current valuation."""
    return comparison.valuation_movement(_src(spark, source_dir))


def mart_comparison(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Values of Exhibit 2 that differ from the previous valuation, per column; each one is listed in a mart of ``out_dir``."""
    return comparison.exhibit_comparison(_src(spark, source_dir), out_dir or job_dir(spark, "mart_comparison"))


def rate_indication(spark: SparkSession, source_dir: str) -> DataFrame:
    """By how much the rates of each coverage should change."""
    return pricing.rate_indication(_src(spark, source_dir))


def premium_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Losses in ten bands of equal exposure, from the cheapest risks to the dearest, per coverage."""
    return pricing.premium_lift(X.exhibit_by_accident_quarter(_src(spark, source_dir)))


def frequency_by_claim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim frequency and loss ratio by number of claims in the three years before the term, per coverage."""
    return pricing.frequency_by_claim_history(_src(spark, source_dir))


# ---------------------------------------------------------------- diagnostics


def reserve_record_fates(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """What keeps reserve records out of Exhibit 2, or how often they count; the lost ones are listed in a mart of ``out_dir``."""
    return record_fates.reserve_record_fates(_src(spark, source_dir), out_dir or job_dir(spark, "reserve_record_fates"))


def multi_row_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy terms that Exhibit 1 splits into several rows."""
    return D.multi_row_terms(X.term_rows(_src(spark, source_dir)))


def duplicate_raw_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle keys repeated in the raw vehicle table."""
    return D.duplicate_raw_vehicles(_src(spark, source_dir).pol_vehicleraw)


def vehicles_without_onlevel_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoped vehicle terms found in none of the on-level premium tables."""
    return D.vehicles_without_onlevel_premium(X.vehicle_premium_rows(_src(spark, source_dir)))


def orphan_premium_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the coverage, raw-vehicle and premium tables whose vehicle key matches no vehicle term."""
    src = _src(spark, source_dir)
    names = ["pol_cvg", "pol_vehicleraw"] + [t for _, t, _ in DEFAULT.premium_sources]
    return D.orphan_key_rows(spark, src.pol_vehicle, [(n, src[n]) for n in names])


def overlapping_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of different terms of one policy whose in-force spans overlap."""
    return D.overlapping_terms(X.term_rows(_src(spark, source_dir)))


def unattached_claim_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim features inside no policy-term row."""
    src = _src(spark, source_dir)
    return D.unattached_claim_features(X.claim_features(src), X.term_rows(src))


def multiply_attached_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim features attached to more than one policy-term row."""
    return D.multiply_attached_features(X.attached_claims(_src(spark, source_dir)))


def claims_without_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attached claim cells with no premium cell to join."""
    src = _src(spark, source_dir)
    return D.claims_without_exposure(X.quarter_claims_long(src), X.quarter_premium_totals(src))


def loss_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incurred loss per coverage from scoped features through attachment to Exhibit 2."""
    src = _src(spark, source_dir)
    vehicles = X.vehicle_attribute_rows(src)
    terms = X.exhibit_by_attributes_from(vehicles)
    features = X.claim_features(src)
    keys = X.term_rows(src)
    attached = C.attach_claims_to_terms(features, keys)
    unattached = D.unattached_claim_features(features, keys)
    exhibit2 = X.exhibit_by_accident_quarter_from(vehicles, terms, features)
    return D.loss_conservation(spark, features, attached, unattached, exhibit2)


def slice_day_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle terms' days inside the calendar window against their quarter slices' days."""
    return D.slice_day_reconciliation(X.vehicle_premium_rows(_src(spark, source_dir)))


def claim_coverage_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis coverage of every recorded peril and coverage-code pair, with record counts."""
    return D.claim_coverage_map(_src(spark, source_dir).t_loss_reserve)


# ---------------------------------------------------------------- data tests


def mart_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared data tests of both marts, with their failure counts."""
    src = _src(spark, source_dir)
    return Qc.mart_tests(X.exhibit_by_attributes(src), X.exhibit_by_accident_quarter(src))


def source_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and uniqueness tests on the keys of the raw sources."""
    src = _src(spark, source_dir)
    return Qc.source_key_tests(src.pol_vehicle, src.pol_vehicleraw, src.pol_cvg, src.t_loss_reserve)


# ---------------------------------------------------------------- snapshots, refresh, streams


def _snapshot(spark: SparkSession, manifest: db.Manifest, out_dir: str, only=None) -> db.SnapshotReport:
    """Copy tables to a new version, then make it the current one of ``out_dir``."""
    version = releases.new_version(out_dir)
    report = db.snapshot(spark, manifest, version, only)
    releases.publish(spark, out_dir, {name: f"{version}/{name}.parquet" for name in report.copied})
    return report


def source_snapshot(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the snapshot of the twelve source tables in ``out_dir``; rows written per table."""
    out = out_dir or job_dir(spark, "source_snapshot")
    return db.report_frame(spark, _snapshot(spark, db.default_manifest(source_dir, source_dir), out))


def claims_query_snapshot(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the copy of the in-scope reserve records, filtered by the source, and return it."""
    out = out_dir or job_dir(spark, "claims_query_snapshot")
    _snapshot(spark, db.default_manifest(None, source_dir, claims_query=True), out, only=["t_loss_reserve"])
    return db.typed(releases.read_released(spark, out, "t_loss_reserve"), "t_loss_reserve")


def monthly_refresh(spark: SparkSession, source_dir: str, run_dir: str | None = None) -> DataFrame:
    """The scheduled full refresh, which replaces both marts in ``run_dir``; rows written per mart."""
    manifest = db.default_manifest(source_dir, source_dir)
    return refresh.result_frame(spark, refresh.monthly_refresh(spark, manifest, run_dir or job_dir(spark, "monthly_refresh")))


def _reserve_files(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/t_loss_reserve.parque[t]"  # a streamed file needs a pattern; this one has a single match


def reserve_stream_claim_features(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Claim features maintained by a stream over the reserve files, after all have arrived.

    With the ``state_dir`` of an earlier run only files that arrived since are read.
    """
    state = state_dir or fresh_run_dir(spark, "reserve_stream_claim_features")
    streams.maintain_claim_features(spark, _reserve_files(source_dir), state)
    return streams.published_claim_features(spark, state)


def reserve_stream_quarter_claims(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Claim cells maintained by a stream over the reserve files against fixed policy terms.

    With the ``state_dir`` of an earlier run only files that arrived since are read, and
    the terms stay those of the first run.
    """
    state = state_dir or fresh_run_dir(spark, "reserve_stream_quarter_claims")
    terms = X.term_rows(_src(spark, source_dir))
    streams.maintain_quarter_claims(spark, _reserve_files(source_dir), terms, state)
    return streams.published_quarter_claims(spark, state)
