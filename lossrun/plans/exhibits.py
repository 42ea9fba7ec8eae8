"""The vehicle, term and accident-quarter builds behind Exhibits 1 and 2.

Exhibit 1 (``fct_freq_by_attributes``) has one row per policy-term row with rating
attributes, earned exposure and earned and on-level earned premium. Exhibit 2
(``fct_freq_lr_by_accqtr``) has one row per policy term and accident quarter with
exposure, premium, loss and claim counts for seven coverages, plus the term's
attributes.

Exhibit 2 is planned wide: premium and claims are each aggregated straight to
``(pol_pk, yyyyqt)`` with one column per coverage, then joined once, instead of
building seven long rows per cell and pivoting them back. String attributes are
reduced to the term (a sort aggregate in Spark) on the small term table, and
attached after the quarter aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, QUARTER_MEASURES, TERM_ATTRIBUTES, TERM_KEYS, WIDE_COVERAGES, Settings
from lossrun.functions import shuffled
from lossrun.operators import claims as C
from lossrun.operators import policy as P
from lossrun.operators import premium as M
from lossrun.operators import quarters as Q
from lossrun.runtime import stored
from lossrun.sources import Sources

EXHIBIT1_NAME = "fct_freq_by_attributes"
EXHIBIT2_NAME = "fct_freq_lr_by_accqtr"

EXHIBIT1_COLUMNS = (
    list(TERM_KEYS)
    + list(TERM_ATTRIBUTES)
    + ["ee_total", "ee_coll", "ee_pd"]
    + [f"ep_{c}" for c in WIDE_COVERAGES]
    + [f"olep_{c}" for c in WIDE_COVERAGES]
    + [n for n, _ in P.EXHIBIT1_CLAIM_PLACEHOLDERS]
    + ["georegion"]
)

DIM_COLUMNS = ["pol_num", "orgl_pol_eff_dt", "cur_term_eff_dt", "pol_state_eff_dt", "row_xptn_dt", "end_dt"] + list(
    TERM_ATTRIBUTES
)


def exhibit2_columns(coverages=DEFAULT.accident_quarter_coverages) -> list[str]:
    return ["pol_pk", "yyyyqt"] + [f"{m}_{c}" for c in coverages for m in QUARTER_MEASURES] + DIM_COLUMNS


# ---------------------------------------------------------------- vehicle grain


def onlevel_wide(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """On-level premium per vehicle, pivoted from all eight tables in one aggregation."""
    return M.onlevel_premium(M.tagged_premium_rows(src.premium_tables(settings)), settings, amount="amount")


def capped_vehicles(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Scoped vehicle terms with ``end_dt`` capped at the valuation date."""
    return P.cap_at_valuation(P.scope_vehicles(src.pol_vehicle, settings), settings)


def vehicle_premium_rows(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Every column of the capped vehicle terms plus written, annualized and on-level
    premium, BI limit text and earned exposure."""
    joined = M.attach_vehicle_premium(
        capped_vehicles(src, settings), M.coverage_summary(src.pol_cvg, settings), onlevel_wide(src, settings)
    )
    return P.term_exposure(M.residual_premium(M.annualize_premium(joined)))


def vehicle_attribute_rows(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Vehicle premium rows with business source and rating recodes, each standing for ``copies`` rows."""
    return P.vehicle_attributes(vehicle_premium_rows(src, settings), src.pol_vehicleraw)


def term_vehicle_rows(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """What the per-term values need of the vehicle attribute rows: keys, territory and ``copies``."""
    return P.weigh_by_source(capped_vehicles(src, settings).select("veh_unit_pk", "pol_pk", "pol_num", "terrty_cd"), src.pol_vehicleraw)


def vehicle_attributes_with_term_values(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Vehicle attribute rows, repeated as the raw vehicles are, with their term's count, territory and anchor flag.

    The per-term summaries are written first, so that joining them back can split a
    term or policy that holds very many rows.
    """
    rows = term_vehicle_rows(src, settings)
    stats = stored(P.term_vehicle_stats(rows), "term_values")
    anchors = stored(P.anchor_terms(rows), "anchor_terms")
    return P.repeat_rows(P.with_anchor_flag(P.with_term_stats(vehicle_attribute_rows(src, settings), stats), anchors), "copies")


# ---------------------------------------------------------------- Exhibit 1


def exhibit_by_attributes_from(vehicles: DataFrame) -> DataFrame:
    """Exhibit 1 from vehicle attribute rows: the 61 mart columns."""
    rolled = P.term_rollup(vehicles)
    rolled = rolled.withColumns({n: F.lit(None).cast(t) for n, t in P.EXHIBIT1_CLAIM_PLACEHOLDERS})
    rolled = rolled.withColumn("georegion", F.lit(None).cast("string"))
    return rolled.select(*EXHIBIT1_COLUMNS)


def exhibit_by_attributes(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Exhibit 1 over the sources."""
    return exhibit_by_attributes_from(vehicle_attribute_rows(src, settings))


def term_rows(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """The term keys of Exhibit 1, one row each, straight from the vehicle terms.

    Claims and overlaps need no premium or attributes, so none are computed.
    """
    return capped_vehicles(src, settings).select(*TERM_KEYS).distinct()


# ---------------------------------------------------------------- claims


def claim_features(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    return C.claim_features(C.scope_claims(src.t_loss_reserve, settings), settings)


def attached_claims(src: Sources, settings: Settings = DEFAULT, terms: DataFrame | None = None) -> DataFrame:
    """Claim features paired with the Exhibit 1 term rows in force on their loss dates."""
    terms = term_rows(src, settings) if terms is None else terms
    return C.attach_claims_to_terms(claim_features(src, settings), terms)


# ---------------------------------------------------------------- Exhibit 2, step by step


def quarter_slice_rows(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Quarter slices of the vehicle attribute rows, each standing for ``copies`` slices."""
    return Q.quarter_slices(vehicle_attribute_rows(src, settings), settings)


def quarter_premium_long(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    return Q.unpivot_accqtr_premium(quarter_slice_rows(src, settings), settings.accident_quarter_coverages)


def quarter_premium_totals(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    return Q.quarter_premium(quarter_premium_long(src, settings))


def quarter_claims_long(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    return C.quarter_claims(attached_claims(src, settings))


def quarter_combined_long(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    return Q.combine_premium_claims(
        quarter_premium_totals(src, settings), quarter_claims_long(src, settings), settings.loss_basis
    )


def accident_quarter_measures_wide(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    return Q.pivot_by_coverage(
        quarter_combined_long(src, settings), ["pol_pk", "yyyyqt"], QUARTER_MEASURES, settings.accident_quarter_coverages
    )


def attach_policy_dims(wide: DataFrame, terms: DataFrame) -> DataFrame:
    """Left-join the one-row-per-term dimensions on ``pol_pk``."""
    return wide.join(shuffled(P.policy_dims(terms)), "pol_pk", "left")


def exhibit_by_accident_quarter_stepwise(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Exhibit 2 through the long cells, as a check on the wide plan."""
    wide = accident_quarter_measures_wide(src, settings)
    return attach_policy_dims(wide, exhibit_by_attributes(src, settings)).select(
        *exhibit2_columns(settings.accident_quarter_coverages)
    )


# ---------------------------------------------------------------- Exhibit 2, wide plan


def exhibit_by_accident_quarter_from(
    vehicles: DataFrame, terms: DataFrame, features: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Exhibit 2 from vehicle attribute rows, Exhibit 1 term rows and claim features."""
    covs = settings.accident_quarter_coverages
    premium = Q.wide_quarter_premium(Q.quarter_slices(vehicles, settings), covs)
    attached = C.attach_claims_to_terms(features, terms)
    claims = Q.wide_quarter_claims(attached, covs, settings.loss_basis)
    combined = Q.combine_wide(premium, claims, covs)
    return attach_policy_dims(combined, terms).select(*exhibit2_columns(covs))


def exhibit_by_accident_quarter(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Exhibit 2 over the sources."""
    vehicles = vehicle_attribute_rows(src, settings)
    return exhibit_by_accident_quarter_from(
        vehicles, exhibit_by_attributes_from(vehicles), claim_features(src, settings), settings
    )


def unpivot_exhibit2(exhibit2: DataFrame, coverages=DEFAULT.accident_quarter_coverages, keep=()) -> DataFrame:
    """One row per Exhibit 2 row and coverage: ``cvg`` and its six measures, plus ``keep`` columns."""
    cells = F.array(
        *[
            F.struct(F.lit(cov).alias("cvg"), *[F.col(f"{m}_{cov}").alias(m) for m in QUARTER_MEASURES])
            for cov in coverages
        ]
    )
    return exhibit2.select(*keep, F.inline(cells))
