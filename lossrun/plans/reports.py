"""Frequency and loss-ratio summaries of the two exhibits.

The marts hold additive numerators and denominators only; these summaries add
them up over a dimension and divide, with a ratio NULL when its denominator is 0
or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.config import DEFAULT
from lossrun.operators.premium import OLEP_COVERAGES
from lossrun.plans.exhibits import unpivot_exhibit2


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d.isNotNull() & (d != 0), n.cast("double") / d.cast("double"))


def exposure_by_agency(exhibit1: DataFrame) -> DataFrame:
    """Term rows, distinct terms, exposure, earned and on-level premium per selling agency."""
    return exhibit1.groupBy("agency").agg(
        F.count(F.lit(1)).alias("term_rows"),
        F.countDistinct("pol_pk").alias("terms"),
        F.sum("ee_total").cast("decimal(38,5)").alias("ee_total"),
        F.sum("ep_total").alias("ep_total"),
        F.sum("olep_total").alias("olep_total"),
    )


def _cells(exhibit2: DataFrame, keep=()) -> DataFrame:
    return unpivot_exhibit2(exhibit2, DEFAULT.accident_quarter_coverages, keep=keep)


def claim_frequency_by_quarter(exhibit2: DataFrame) -> DataFrame:
    """Reported claims, and claims excluding closed-without-payment, per vehicle-year,
    per accident quarter and coverage."""
    agg = _cells(exhibit2, keep=["yyyyqt"]).groupBy("yyyyqt", "cvg").agg(
        F.sum("ee").cast("decimal(38,4)").alias("ee"),
        F.sum("rpt_cnt").cast("long").alias("rpt_cnt"),
        F.sum("rptxcwop").cast("long").alias("rptxcwop"),
    )
    return agg.withColumns(
        {"frequency": ratio("rpt_cnt", "ee"), "frequency_x_cwop": ratio("rptxcwop", "ee")}
    )


def loss_ratio_by_quarter(exhibit2: DataFrame) -> DataFrame:
    """Incurred loss over earned and over on-level earned premium, per accident quarter and coverage."""
    agg = _cells(exhibit2, keep=["yyyyqt"]).groupBy("yyyyqt", "cvg").agg(
        F.sum("ep").alias("ep"), F.sum("olep").alias("olep"), F.sum("loss").alias("loss")
    )
    return agg.withColumns({"loss_ratio": ratio("loss", "ep"), "onlevel_loss_ratio": ratio("loss", "olep")})


def frequency_by_bi_limit(exhibit2: DataFrame) -> DataFrame:
    """Claim frequency per BI limit band and coverage over all accident quarters."""
    agg = _cells(exhibit2, keep=["bi_lmt", "pol_pk"]).groupBy("bi_lmt", "cvg").agg(
        F.countDistinct("pol_pk").alias("terms"),
        F.sum("ee").cast("decimal(38,4)").alias("ee"),
        F.sum("rpt_cnt").cast("long").alias("rpt_cnt"),
    )
    return agg.withColumn("frequency", ratio("rpt_cnt", "ee"))


def loss_ratio_by_territory(exhibit2: DataFrame) -> DataFrame:
    """Incurred loss ratio per rating territory and coverage over all accident quarters."""
    agg = _cells(exhibit2, keep=["terr"]).groupBy("terr", "cvg").agg(
        F.sum("ee").cast("decimal(38,4)").alias("ee"), F.sum("ep").alias("ep"), F.sum("loss").alias("loss")
    )
    return agg.withColumn("loss_ratio", ratio("loss", "ep"))


def exposure_by_calendar_year(premium_cells: DataFrame) -> DataFrame:
    """Earned exposure, earned and on-level premium per calendar year and coverage, from the long quarter premium."""
    return premium_cells.groupBy("yyyy", "cvg").agg(
        F.sum("ee").cast("decimal(38,4)").alias("ee"), F.sum("ep").alias("ep"), F.sum("olep").alias("olep")
    )


def premium_reconciliation(vehicle_premium: DataFrame) -> DataFrame:
    """On-level against annualized written premium per vehicle term and coverage.

    ``status`` tells vehicles that are rated but not billed, or billed but not rated.
    """
    amounts = F.array(*(
        F.struct(F.lit(c.upper()).alias("cvg"), F.round(f"anul_prmm_{c}", 2).alias("written"), F.round(f"olep_{c}", 2).alias("onlevel"))
        for c in OLEP_COVERAGES
    ))
    rows = vehicle_premium.select("veh_unit_pk", "pol_pk", "pol_num", F.inline(amounts))
    billed, rated = F.coalesce(F.col("written") > 0, F.lit(False)), F.coalesce(F.col("onlevel") > 0, F.lit(False))
    return rows.withColumns({
        "difference": F.round(F.coalesce("onlevel", F.lit(0.0)) - F.col("written"), 2),
        "ratio": F.when(billed, F.col("onlevel") / F.col("written")),
        "status": F.when(billed & rated, "both").when(billed, "billed only").when(rated, "rated only").otherwise("neither"),
    })
