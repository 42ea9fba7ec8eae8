"""Calendar quarters, quarter slices of vehicle terms, and the long and wide quarter cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import day_fraction, days_between, quarter_index, shuffled
from lossrun.operators.policy import copies


def _quarter_of_index(idx):
    """(yyyy, quarter, yyyyqt, fstday, lstday) columns of a quarter index (year * 4 + quarter - 1)."""
    yyyy = F.floor(idx / 4).cast("int")
    qtr = (idx % 4 + 1).cast("int")
    fstday = F.make_date(yyyy, (qtr - 1) * 3 + 1, F.lit(1))
    return yyyy, qtr, (yyyy * 100 + qtr).cast("int"), fstday, F.add_months(fstday, 3)


def quarter_calendar(spark: SparkSession, first_year: int = 2017, last_year: int = 2025) -> DataFrame:
    """Quarters of the given years: ``yyyy, yyyyqt, fstday, lstday``; ``lstday`` is the
    first day of the next quarter, so a quarter covers ``fstday <= d < lstday``."""
    idx = spark.range(first_year * 4, (last_year + 1) * 4, numPartitions=1).select(F.col("id").cast("int").alias("i"))
    yyyy, _, yyyyqt, fstday, lstday = _quarter_of_index(F.col("i"))
    return idx.select(yyyy.alias("yyyy"), yyyyqt.alias("yyyyqt"), fstday.alias("fstday"), lstday.alias("lstday"))


def _start_index(yyyyqt: int) -> int:
    return (yyyyqt // 100) * 4 + (yyyyqt % 100) - 1


def overlap_quarters(vehicles: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per vehicle row and calendar quarter from the start quarter on that its
    span [pol_state_eff_dt, end_dt) overlaps, with the quarter's columns added.

    The overlap test ``pol_state_eff_dt < lstday and end_dt > fstday`` over a
    contiguous calendar is the run of quarters from the start date's quarter to
    the quarter of the last day in force, so each row is expanded in place with
    ``explode(sequence(...))``: no join and no shuffle.
    """
    lo = F.greatest(
        quarter_index("pol_state_eff_dt"),
        F.lit(max(_start_index(settings.start_yyyyqt), settings.calendar_first_year * 4)),
    )
    hi = F.least(
        quarter_index(F.date_sub(F.col("end_dt"), 1)),
        F.lit(settings.calendar_last_year * 4 + 3),
    )
    quarters = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    exploded = vehicles.withColumn("_q", F.explode(quarters))
    yyyy, _, yyyyqt, fstday, lstday = _quarter_of_index(F.col("_q"))
    return exploded.withColumns(
        {"yyyy": yyyy, "yyyyqt": yyyyqt, "fstday": fstday, "lstday": lstday}
    ).drop("_q")


def quarter_exposure(slices: DataFrame) -> DataFrame:
    """Clamp each slice to its quarter and replace ``ee`` with the slice's exposure, DECIMAL(7,4)."""
    df = slices.withColumns(
        {
            "stt_dt": F.greatest(F.col("pol_state_eff_dt"), F.col("fstday")),
            "slice_end_dt": F.least(F.col("end_dt"), F.col("lstday")),
        }
    )
    return df.withColumn("ee", day_fraction(days_between("stt_dt", "slice_end_dt"), "cur_term_eff_dt", 4))


def quarter_slices(vehicles: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Quarter slices of vehicle rows with their earned exposure."""
    return quarter_exposure(overlap_quarters(vehicles, settings))


# ---------------------------------------------------------------- premium cells


def _premium_cell_aggs(slices: DataFrame, coverages: Sequence[str]) -> list:
    ee, aggs = F.col("ee") * copies(slices), []
    for cov in coverages:
        c = cov.lower()
        aggs += [
            F.sum(F.when(F.col(f"anul_prmm_{c}") > 0, ee).otherwise(F.lit(0).cast("decimal(7,4)")))
            .cast("decimal(38,4)")
            .alias(f"ee_{cov}"),
            F.sum(F.col(f"anul_prmm_{c}") * ee).alias(f"ep_{cov}"),
            F.sum(F.col(f"olep_{c}") * ee).alias(f"olep_{cov}"),
        ]
    return aggs


def unpivot_accqtr_premium(slices: DataFrame, coverages: Sequence[str] = DEFAULT.accident_quarter_coverages) -> DataFrame:
    """Aggregating unpivot: per ``pol_num, pol_pk, yyyy, yyyyqt`` and coverage, exposure of
    slices whose coverage carries premium, earned and on-level earned premium.

    One aggregate computes all coverages; ``inline`` then emits one row per
    coverage, every coverage even when all zero.
    """
    keys = ["pol_num", "pol_pk", "yyyy", "yyyyqt"]
    wide = slices.groupBy(*keys).agg(*_premium_cell_aggs(slices, coverages))
    cells = F.array(
        *[
            F.struct(
                F.lit(cov).alias("cvg"),
                F.col(f"ee_{cov}").alias("ee"),
                F.col(f"ep_{cov}").alias("ep"),
                F.col(f"olep_{cov}").alias("olep"),
            )
            for cov in coverages
        ]
    )
    return wide.select(*keys, F.inline(cells))


def quarter_premium(long: DataFrame) -> DataFrame:
    """Re-total premium cells per ``pol_pk, yyyyqt, cvg``."""
    return long.groupBy("pol_pk", "yyyyqt", "cvg").agg(
        F.sum("ee").cast("decimal(38,4)").alias("ee"), F.sum("ep").alias("ep"), F.sum("olep").alias("olep")
    )


def wide_quarter_premium(slices: DataFrame, coverages: Sequence[str] = DEFAULT.accident_quarter_coverages) -> DataFrame:
    """Premium cells straight to the wide grain ``pol_pk, yyyyqt``: ``ee_C, ep_C, olep_C``.

    Equal to unpivoting, re-totalling and pivoting back, without the seven-fold
    long table in between.
    """
    return slices.groupBy("pol_pk", "yyyyqt").agg(*_premium_cell_aggs(slices, coverages))


# ---------------------------------------------------------------- combining with claims


def combine_premium_claims(premium: DataFrame, claims: DataFrame, loss_basis: str = "incurred") -> DataFrame:
    """Left-join claim cells to premium cells on ``pol_pk, cvg, yyyyqt``; missing counts and
    loss are 0. ``loss`` is incurred or paid loss, by ``loss_basis``."""
    loss_col = _loss_column(loss_basis)
    joined = premium.join(shuffled(claims), ["pol_pk", "cvg", "yyyyqt"], "left")
    return joined.select(
        "pol_pk", "yyyyqt", "cvg", "ee", "ep", "olep",
        F.coalesce(F.col("rpt_cnt"), F.lit(0).cast("long")).alias("rpt_cnt"),
        F.coalesce(F.col("rptxcwop"), F.lit(0).cast("long")).alias("rptxcwop"),
        F.coalesce(F.col(loss_col), F.lit(0.0)).alias("loss"),
    )


def _loss_column(loss_basis: str) -> str:
    if loss_basis not in ("incurred", "paid"):
        raise ValueError(f"loss_basis must be 'incurred' or 'paid', not {loss_basis!r}")
    return loss_basis


def pivot_by_coverage(
    relation: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    coverages: Sequence[str],
    cvg_col: str = "cvg",
) -> DataFrame:
    """Multi-measure pivot in one aggregation: ``<measure>_<cov>`` = the greatest measure
    among rows of that coverage, NULL when there is none. Columns are ordered by
    coverage, then measure; a key with only unlisted coverages still gets a row."""
    cvg = F.col(cvg_col)
    return relation.groupBy(*key_cols).agg(
        *[F.max(F.when(cvg == cov, F.col(m))).alias(f"{m}_{cov}") for cov in coverages for m in measures]
    )


def wide_quarter_claims(
    attached: DataFrame, coverages: Sequence[str] = DEFAULT.accident_quarter_coverages, loss_basis: str = "incurred"
) -> DataFrame:
    """Attached features straight to the wide grain ``pol_pk, yyyyqt``: ``loss_C, rpt_cnt_C,
    rptxcwop_C`` (NULL for a coverage without claims)."""
    loss = F.col("inc_loss") if _loss_column(loss_basis) == "incurred" else F.col("paid_loss")
    cvg = F.col("cvg")
    aggs = []
    for cov in coverages:
        hit = cvg == cov
        aggs += [
            F.sum(F.when(hit, loss)).alias(f"loss_{cov}"),
            F.sum(F.when(hit, F.col("rpt_cnt"))).cast("long").alias(f"rpt_cnt_{cov}"),
            F.sum(F.when(hit, F.col("rpt_cnt") - F.col("cwop_cnt"))).cast("long").alias(f"rptxcwop_{cov}"),
        ]
    return attached.groupBy("pol_pk", "yyyyqt").agg(*aggs)


def combine_wide(premium_wide: DataFrame, claims_wide: DataFrame, coverages: Sequence[str]) -> DataFrame:
    """Left-join wide claim cells to wide premium cells; missing counts and loss are 0.
    Output columns ``pol_pk, yyyyqt`` then the six measures of each coverage."""
    joined = premium_wide.join(shuffled(claims_wide), ["pol_pk", "yyyyqt"], "left")
    cols = ["pol_pk", "yyyyqt"]
    out = [F.col(c) for c in cols]
    for cov in coverages:
        out += [
            F.col(f"ee_{cov}"),
            F.col(f"ep_{cov}"),
            F.col(f"olep_{cov}"),
            F.coalesce(F.col(f"loss_{cov}"), F.lit(0.0)).alias(f"loss_{cov}"),
            F.coalesce(F.col(f"rpt_cnt_{cov}"), F.lit(0).cast("long")).alias(f"rpt_cnt_{cov}"),
            F.coalesce(F.col(f"rptxcwop_{cov}"), F.lit(0).cast("long")).alias(f"rptxcwop_{cov}"),
        ]
    return joined.select(*out)
