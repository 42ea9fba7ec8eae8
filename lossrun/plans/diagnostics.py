"""Diagnostics of the source data and of where claims and exposure go missing or double.

Each one isolates a known way the exhibits can surprise a reader: split or
overlapping terms, repeated raw vehicles, premium rows without a vehicle, claims
that attach to no term or to several, and claim cells without exposure.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import days_between, month_index, shuffled
from lossrun.operators import claims as C
from lossrun.operators import quarters as Q
from lossrun.operators.claims import FEATURE_KEYS


def multi_row_terms(exhibit1: DataFrame) -> DataFrame:
    """Terms that Exhibit 1 splits into several rows, with their count of start dates."""
    return (
        exhibit1.groupBy("pol_pk")
        .agg(F.count(F.lit(1)).alias("term_rows"), F.countDistinct("pol_state_eff_dt").alias("start_dates"))
        .where(F.col("term_rows") >= 2)
    )


def duplicate_raw_vehicles(raw: DataFrame) -> DataFrame:
    """Vehicle keys held by two or more raw rows, with their count of distinct sources."""
    return (
        raw.groupBy("veh_unit_pk")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("final_bus_src").alias("source_count"))
        .where(F.col("row_count") >= 2)
    )


def vehicles_without_onlevel_premium(vehicle_premium: DataFrame) -> DataFrame:
    """Vehicle terms in none of the on-level premium tables (their on-level premium is NULL)."""
    return vehicle_premium.where(F.col("olep_total").isNull()).select("veh_unit_pk", "pol_pk", "pol_num")


def orphan_key_rows(spark: SparkSession, pol_vehicle: DataFrame, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per table: rows whose vehicle key is set but matches no vehicle term, and rows with no key.

    Rows with a NULL key are counted without entering the join, so they cannot pile
    into one shuffle partition.
    """
    keyed = reduce(
        DataFrame.unionByName,
        [t.select(F.lit(name).alias("table_name"), F.col("veh_unit_pk")) for name, t in tables],
    )
    known = pol_vehicle.select("veh_unit_pk").distinct()
    orphans = (
        keyed.where(F.col("veh_unit_pk").isNotNull())
        .join(known, "veh_unit_pk", "left_anti")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    nulls = keyed.where(F.col("veh_unit_pk").isNull()).groupBy("table_name").agg(F.count(F.lit(1)).alias("null_key_rows"))
    names = spark.createDataFrame([(n,) for n, _ in tables], "table_name string")
    return (
        names.join(orphans, "table_name", "left")
        .join(nulls, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"),
            F.coalesce("null_key_rows", F.lit(0)).cast("long").alias("null_key_rows"),
        )
    )


def overlapping_terms(exhibit1: DataFrame, max_span_months: int = C.MAX_SPAN_MONTHS) -> DataFrame:
    """Pairs of different terms of one policy whose spans [pol_state_eff_dt, row_xptn_dt) overlap.

    Of two overlapping rows, the one starting later starts inside the other. So
    each row is matched, by policy and month, only against rows starting within
    one of its own months: no policy's rows are paired all against all. Rows
    spanning more than ``max_span_months`` months take the policy-wide month key,
    which every row also carries beside its start month, so one join covers both.
    """
    rows = exhibit1.where(
        F.col("pol_num").isNotNull() & (F.col("pol_state_eff_dt") < F.col("row_xptn_dt"))
    ).select("pol_num", "pol_pk", F.col("pol_state_eff_dt").alias("start"), F.col("row_xptn_dt").alias("end"))
    first, last = month_index("start"), month_index(F.date_sub(F.col("end"), 1))
    months = F.when(last - first < max_span_months, F.sequence(first, last)).otherwise(F.array(F.lit(C.ANY_MONTH)))
    spans = rows.select("*", F.explode(months).alias("month")).alias("l")
    starts = rows.withColumn("month", F.explode(F.array(first, F.lit(C.ANY_MONTH)))).alias("r")
    inside = (
        (F.col("l.pol_num") == F.col("r.pol_num"))
        & (F.col("l.month") == F.col("r.month"))
        & (F.col("l.pol_pk") != F.col("r.pol_pk"))
        & (F.col("l.start") <= F.col("r.start"))
        & (F.col("r.start") < F.col("l.end"))
    )
    picked = spans.join(starts, inside).select(
        F.col("l.pol_num").alias("pol_num"),
        F.least("l.pol_pk", "r.pol_pk").alias("pol_pk_a"),
        F.greatest("l.pol_pk", "r.pol_pk").alias("pol_pk_b"),
        days_between(F.col("r.start"), F.least("l.end", "r.end")).alias("days"),
    )
    return (
        picked.groupBy("pol_num", "pol_pk_a", "pol_pk_b")
        .agg(F.max("days").cast("int").alias("overlap_days"))
    )


def unattached_claim_features(features: DataFrame, terms: DataFrame) -> DataFrame:
    """Features in force under no term row, so they never reach Exhibit 2."""
    return C.unattached_features(features, terms)


def multiply_attached_features(attached: DataFrame) -> DataFrame:
    """Features attached to two or more term rows, with the number of rows and of distinct terms."""
    return (
        attached.groupBy(*FEATURE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("attach_count"),
            F.countDistinct("pol_pk").alias("term_count"),
            F.max("inc_loss").alias("inc_loss"),
        )
        .where(F.col("attach_count") >= 2)
    )


def claims_without_exposure(quarter_claims: DataFrame, quarter_premium: DataFrame) -> DataFrame:
    """Claim cells with no premium cell of the same term, coverage and quarter."""
    return quarter_claims.join(
        shuffled(quarter_premium.select("pol_pk", "cvg", "yyyyqt")), ["pol_pk", "cvg", "yyyyqt"], "left_anti"
    )


def loss_conservation(
    spark: SparkSession,
    features: DataFrame,
    attached: DataFrame,
    unattached: DataFrame,
    exhibit2: DataFrame,
    coverages: Sequence[str] = DEFAULT.accident_quarter_coverages,
) -> DataFrame:
    """Incurred loss per coverage from features, through attachment, to the exhibit."""

    def per_cvg(df: DataFrame, count_name: str, loss_name: str) -> DataFrame:
        return df.groupBy("cvg").agg(F.count(F.lit(1)).alias(count_name), F.sum("inc_loss").alias(loss_name))

    mart = exhibit2.agg(*[F.sum(f"loss_{c}").alias(c) for c in coverages]).select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("cvg"), F.col(c).alias("mart_loss")) for c in coverages]))
    )
    out = spark.createDataFrame([(c,) for c in coverages], "cvg string")
    for part in (
        per_cvg(features, "features", "scoped_loss"),
        per_cvg(attached, "attached_rows", "attached_loss"),
        per_cvg(unattached, "unattached_features", "unattached_loss"),
        mart,
    ):
        out = out.join(part, "cvg", "left")
    return out.select(
        "cvg",
        F.coalesce("features", F.lit(0)).cast("long").alias("features"),
        F.coalesce("scoped_loss", F.lit(0.0)).alias("scoped_loss"),
        F.coalesce("attached_rows", F.lit(0)).cast("long").alias("attached_rows"),
        F.coalesce("attached_loss", F.lit(0.0)).alias("attached_loss"),
        F.coalesce("unattached_features", F.lit(0)).cast("long").alias("unattached_features"),
        F.coalesce("unattached_loss", F.lit(0.0)).alias("unattached_loss"),
        F.coalesce("mart_loss", F.lit(0.0)).alias("mart_loss"),
    )


def slice_day_reconciliation(vehicle_premium: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per vehicle term: its days inside the calendar window against the sum of its slice days.

    Slices are cut from the vehicle premium rows themselves, so a repeated raw
    vehicle does not repeat them.
    """
    first = F.make_date(F.lit(settings.start_yyyyqt // 100), F.lit((settings.start_yyyyqt % 100 - 1) * 3 + 1), F.lit(1))
    window_start = F.greatest(first, F.make_date(F.lit(settings.calendar_first_year), F.lit(1), F.lit(1)))
    window_end = F.make_date(F.lit(settings.calendar_last_year + 1), F.lit(1), F.lit(1))
    rows = vehicle_premium.withColumn(
        "window_days",
        days_between(F.greatest(F.col("pol_state_eff_dt"), window_start), F.least(F.col("end_dt"), window_end)),
    ).where(F.col("window_days") > 0)
    slices = Q.overlap_quarters(rows, settings).withColumn(
        "slice_days",
        days_between(F.greatest("pol_state_eff_dt", "fstday"), F.least("end_dt", "lstday")),
    )
    return slices.groupBy("veh_unit_pk", "pol_pk", "window_days").agg(
        F.sum("slice_days").cast("long").alias("slice_days"), F.count(F.lit(1)).alias("slice_count")
    ).select("veh_unit_pk", "pol_pk", F.col("window_days").cast("int"), "slice_days", "slice_count")


def claim_coverage_map(t_loss_reserve: DataFrame) -> DataFrame:
    """Record counts per recorded (peril, coverage code) pair with the analysis coverage it maps to."""
    return (
        t_loss_reserve.groupBy("peril_desc", "cvg_cd")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .select("peril_desc", "cvg_cd", C.claim_coverage().alias("cvg"), "record_count")
    )
