"""Written, annualized and on-level premium per vehicle term.

On-level premium comes from eight per-coverage tables that may hold several rows
per vehicle; written premium comes from the coverage lines. Both are reduced to
one row per vehicle before they meet the vehicle table, so every join below is
one-to-one on ``veh_unit_pk``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import shuffled

# Full-term premium columns, in output order.
FT_COVERAGES = ("bi", "pd", "coll", "comp", "pip", "um", "total")
# On-level premium columns before the residual, in output order.
OLEP_COVERAGES = ("bi", "pip", "pd", "coll", "comp", "um", "total")

STAGED_COVERAGE_COLUMNS = ("veh_unit_pk", "cvg_cd", "full_term_prmm_total", "cntrbt_to_prmm_flg", "lmt_1_desc")
STAGED_BUSINESS_SOURCE_COLUMNS = ("veh_unit_pk", "final_bus_src")


def project_source(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unfiltered projection to the columns later steps read."""
    return df.select(*columns)


# ---------------------------------------------------------------- on-level premium


def tagged_premium_rows(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Stack the raw premium tables as (cvg, veh_unit_pk, amount), a null amount as 0.

    ``tables`` holds (coverage tag, table, amount column) triples.
    """
    parts = [
        t.select(
            F.lit(tag).alias("cvg"),
            F.col("veh_unit_pk"),
            F.coalesce(F.col(amount).cast("double"), F.lit(0.0)).alias("amount"),
        )
        for tag, t, amount in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def sum_source_premium(df: DataFrame, amount_col: str) -> DataFrame:
    """On-level premium of one source table per vehicle: ``ol_prmm``, a null amount as 0."""
    return df.groupBy("veh_unit_pk").agg(F.sum(F.coalesce(F.col(amount_col).cast("double"), F.lit(0.0))).alias("ol_prmm"))


def union_premium_sources(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """On-level premium per source tag and vehicle: one aggregate over the stacked rows.

    Output ``cvg, veh_unit_pk, ol_prmm``; a null key is a group of its own.
    """
    return (
        tagged_premium_rows(tables)
        .groupBy("cvg", "veh_unit_pk")
        .agg(F.sum("amount").alias("ol_prmm"))
    )


def _merged_tag(cvg: Column, merge: Sequence[tuple[str, str]]) -> Column:
    expr = None
    for src, dst in merge:
        expr = F.when(cvg == src, F.lit(dst)) if expr is None else expr.when(cvg == src, F.lit(dst))
    return cvg if expr is None else expr.otherwise(cvg)


def collapse_coverages(long: DataFrame, settings: Settings = DEFAULT, amount: str = "ol_prmm") -> DataFrame:
    """Merge source tags into analysis coverages (UMBI and UMPD to UM, TOTAL_VEH to TOTAL)
    and re-sum per vehicle and coverage: ``veh_unit_pk, cvg, ol_prmm``."""
    return (
        long.withColumn("cvg", _merged_tag(F.col("cvg"), settings.onlevel_merge))
        .groupBy("veh_unit_pk", "cvg")
        .agg(F.sum(amount).alias("ol_prmm"))
    )


def onlevel_premium(long: DataFrame, settings: Settings = DEFAULT, amount: str = "ol_prmm") -> DataFrame:
    """One row per vehicle with zero-filled ``olep_*`` and the unrounded residual ``olep_other``.

    ``long`` holds ``cvg, veh_unit_pk`` and an amount, with source tags or analysis
    coverages in ``cvg``; tags are merged here, so the raw stacked rows can be
    pivoted in a single aggregation.
    """
    cvg = _merged_tag(F.col("cvg"), settings.onlevel_merge)
    wide = long.groupBy("veh_unit_pk").agg(
        *[
            F.coalesce(F.sum(F.when(cvg == c.upper(), F.col(amount))), F.lit(0.0)).alias(f"olep_{c}")
            for c in OLEP_COVERAGES
        ]
    )
    other = F.col("olep_total")
    for c in ("bi", "pd", "pip", "comp", "coll", "um"):
        other = other - F.col(f"olep_{c}")
    return wide.withColumn("olep_other", other)


# ---------------------------------------------------------------- written premium


def _code_sets(settings: Settings) -> dict[str, Column]:
    code = F.col("cvg_cd")
    return {
        "bi": code == "BI",
        "pd": code == "PD",
        "coll": code == "COLL",
        "comp": code == "COMP",
        "pip": code.isin(list(settings.pip_codes)),
        "um": code.isin(list(settings.um_codes)),
        "total": code.isNotNull() & ~code.isin(list(settings.non_premium_codes)),
    }


def exact_amount(amount: str) -> Column:
    """An amount as a decimal, a null as 0, so that its sum doesn't depend on the order of rows."""
    return F.coalesce(F.col(amount).cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)"))


def full_term_premium(cvg: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Full-term written premium per vehicle from lines flagged exactly 'Y'.

    One row per vehicle that has such a line; each ``ft_prmm_*`` sums the amount
    (a null as 0) over its codes, 0 when none qualifies.
    """
    amount = exact_amount("full_term_prmm_total")
    sets = _code_sets(settings)
    return (
        cvg.where(F.col("cntrbt_to_prmm_flg") == "Y")
        .groupBy("veh_unit_pk")
        .agg(*[F.sum(F.when(sets[c], amount).otherwise(0)).cast("double").alias(f"ft_prmm_{c}") for c in FT_COVERAGES])
    )


def bi_limit_text(cvg: DataFrame) -> DataFrame:
    """Greatest BI limit text per vehicle of the coverage lines, whatever the premium flag."""
    return cvg.groupBy("veh_unit_pk").agg(
        F.max(F.when(F.col("cvg_cd") == "BI", F.col("lmt_1_desc"))).alias("bi")
    )


def coverage_summary(cvg: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Full-term premium and BI limit text in one pass over the coverage lines.

    The premium flag moves inside each sum, so vehicles without a flagged line get
    zeros here where ``full_term_premium`` has no row; after the zero-filling left
    join of ``attach_vehicle_premium`` the two are the same.
    """
    amount = exact_amount("full_term_prmm_total")
    flagged = F.col("cntrbt_to_prmm_flg") == "Y"
    sets = _code_sets(settings)
    return cvg.groupBy("veh_unit_pk").agg(
        *[F.sum(F.when(flagged & sets[c], amount).otherwise(0)).cast("double").alias(f"ft_prmm_{c}") for c in FT_COVERAGES],
        F.max(F.when(F.col("cvg_cd") == "BI", F.col("lmt_1_desc"))).alias("bi"),
    )


def attach_vehicle_premium(vehicles: DataFrame, written: DataFrame, onlevel: DataFrame) -> DataFrame:
    """Left-join written premium (zero-filled), BI limit text and on-level premium.

    ``written`` has ``veh_unit_pk, ft_prmm_*, bi``; ``onlevel`` has ``veh_unit_pk, olep_*``.
    Missing on-level premium stays NULL: a vehicle in no premium table has no
    on-level figure at all, which is not the same as zero.
    """
    joined = vehicles.join(shuffled(written), "veh_unit_pk", "left").join(shuffled(onlevel), "veh_unit_pk", "left")
    return joined.withColumns({f"ft_prmm_{c}": F.coalesce(F.col(f"ft_prmm_{c}"), F.lit(0.0)) for c in FT_COVERAGES})


def annualize_premium(df: DataFrame, coverages: Sequence[str] = FT_COVERAGES) -> DataFrame:
    """``anul_prmm_c = 12.0 / pol_term * ft_prmm_c`` when ``pol_term > 0``, else 0."""
    term = F.col("pol_term")
    return df.withColumns(
        {
            f"anul_prmm_{c}": F.when(term > 0, F.lit(12.0) / term * F.col(f"ft_prmm_{c}")).otherwise(F.lit(0.0))
            for c in coverages
        }
    )


def residual_premium(df: DataFrame) -> DataFrame:
    """Whole-unit annual premium not in a named coverage; may be negative."""
    other = F.col("anul_prmm_total")
    for c in ("bi", "pd", "pip", "comp", "coll", "um"):
        other = other - F.col(f"anul_prmm_{c}")
    return df.withColumn("anul_prmm_other", F.round(other, 0))
