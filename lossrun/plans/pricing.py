"""What the exhibits say about rates: how far to change them, and how well they part good risks from bad."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import month_index, shuffled
from lossrun.operators import claims as C
from lossrun.plans import exhibits as X
from lossrun.plans.development import ultimate_loss_ratio
from lossrun.plans.reports import ratio
from lossrun.runtime import stored
from lossrun.sources import Sources


def rate_indication(
    src: Sources, settings: Settings = DEFAULT, target: float = 0.65, recent_quarters: int = 12, quarters_ahead: float = 4.5
) -> DataFrame:
    """By how much the rates of each coverage should change to reach the ``target`` loss ratio.

    Losses at their ultimate value of the ``recent_quarters`` are carried forward by the yearly
    trend of loss per exposure, to the mean loss date under new rates; that lies
    ``quarters_ahead`` after the middle of the latest quarter. They are compared with
    premium at present rates. The row ``ALL`` adds up the coverages.
    """
    exposure = X.quarter_premium_long(src, settings).groupBy("yyyyqt", "cvg").agg(F.sum("ee").cast("double").alias("ee"))
    quarters = ultimate_loss_ratio(src, settings).join(exposure, ["yyyyqt", "cvg"], "left")
    usable = (F.col("ultimate_loss") > 0) & (F.col("ee") > 0)
    growth = F.regr_slope(F.when(usable, F.ln(F.col("ultimate_loss") / F.col("ee"))), -F.col("age"))
    recent = F.col("age").between(0, recent_quarters - 1)
    by_coverage = quarters.groupBy("cvg").agg(
        F.coalesce(F.exp(4 * growth), F.lit(1.0)).alias("annual_trend"),
        F.collect_list(F.when(recent, F.struct("age", "ultimate_loss", "olep"))).alias("recent"),  # at most one entry per recent quarter
    )
    trended = by_coverage.select("cvg", "annual_trend", F.explode_outer("recent").alias("q")).select(
        "cvg", "annual_trend", (F.col("q.ultimate_loss") * F.pow("annual_trend", (F.col("q.age") + quarters_ahead) / 4)).alias("loss"), "q.olep"
    )
    coverages = F.explode(F.array(*map(F.lit, settings.accident_quarter_coverages))).alias("cvg")
    every = src.spark.range(1).select(coverages).join(trended, "cvg", "left")
    rows = every.withColumn("annual_trend", F.coalesce("annual_trend", F.lit(1.0))).select(
        F.inline(F.array(F.struct("cvg", "annual_trend"), F.struct(F.lit("ALL").alias("cvg"), F.lit(None).cast("double").alias("annual_trend")))), "loss", "olep"
    )
    sums = rows.groupBy("cvg").agg(
        F.max("annual_trend").alias("annual_trend"), F.coalesce(F.sum("loss"), F.lit(0.0)).alias("trended_loss"), F.sum("olep").alias("olep")
    )
    return sums.withColumn("trended_loss_ratio", ratio("trended_loss", "olep")).withColumn("indicated_change", F.col("trended_loss_ratio") / target - 1)


def premium_lift(exhibit2: DataFrame, bands: int = 10) -> DataFrame:
    """Losses in ``bands`` of equal exposure, from the lowest on-level premium per exposure to the highest, per coverage.

    The rows are sorted over all tasks and written in that order, in slices. A row's place
    is what the slices before its own hold, plus a running sum inside the slice, so no
    task sorts a whole coverage.
    """
    pairs = X.unpivot_exhibit2(exhibit2, keep=("pol_pk", "yyyyqt")).where("ee > 0 and olep is not null")
    pairs = pairs.withColumn("ee", F.col("ee").cast("decimal(28,4)")).withColumn("rate", F.round(F.col("olep") / F.col("ee").cast("double"), 4))
    order = ("rate", "pol_pk", "yyyyqt")
    ordered = stored(pairs.repartitionByRange("cvg", *order).withColumn("slice", F.spark_partition_id()), "premium_lift")

    every, earlier = Window.partitionBy("cvg"), Window.partitionBy("cvg").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0).cast("decimal(28,4)")
    slices = ordered.groupBy("cvg", "slice").agg(F.sum("ee").alias("held")).select(
        "cvg", "slice", F.coalesce(F.sum("held").over(earlier), nothing).cast("decimal(28,4)").alias("ahead"), F.sum("held").over(every).cast("decimal(28,4)").alias("total")
    )
    inside = Window.partitionBy("cvg", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("ahead") + F.coalesce(F.sum("ee").over(inside), nothing).cast("decimal(28,4)")
    placed = ordered.join(slices, ["cvg", "slice"]).withColumn("before", before).withColumn("band", F.expr(f"cast(1 + ({bands} * before) div total as int)"))
    sums = placed.groupBy("cvg", "band").agg(
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"), F.sum("ee").cast("decimal(38,4)").alias("ee"), F.sum("olep").alias("olep"),
        F.sum("rpt_cnt").cast("long").alias("rpt_cnt"), F.round(F.sum("loss"), 2).alias("loss"),
    )
    return sums.withColumns({"pure_premium": ratio("loss", "ee"), "loss_ratio": ratio("loss", "olep")})


MOST_CLAIMS = 3
"""Terms with this many past claims or more form one group."""


def past_claims(terms: DataFrame, records: DataFrame, years: int = 3) -> DataFrame:
    """``pol_pk`` and ``past_claims`` of each term: different claims of its policy in the ``years`` before it began.

    Counts are text, the last one ``3+``; null where the policy number or the start is null.
    Of one policy and day three claims are enough to know the group, and each term is
    matched month by month, so a policy with very many claims is spread over tasks.
    """
    starts = terms.groupBy("pol_pk").agg(F.max("pol_num").alias("pol_num"), F.max("cur_term_eff_dt").alias("start"))
    claims = records.where("pol_num is not null and clm_num is not null").select("pol_num", "loss_dt", "clm_num").distinct()
    of_day = Window.partitionBy("pol_num", "loss_dt").orderBy("clm_num")
    claims = claims.withColumn("nth", F.row_number().over(of_day)).where(F.col("nth") <= MOST_CLAIMS).withColumn("month", month_index("loss_dt"))
    since = F.add_months("start", -12 * years)
    months = F.sequence(month_index(since), month_index("start"))
    spans = starts.select("pol_num", "start").distinct().select("pol_num", "start", since.alias("since"), F.explode(months).alias("month"))
    found = spans.join(shuffled(claims), ["pol_num", "month"]).where("since <= loss_dt and loss_dt < start")
    counts = found.groupBy("pol_num", "start").agg(F.countDistinct("clm_num").alias("n"))
    n = F.coalesce("n", F.lit(0))
    known = F.col("pol_num").isNotNull() & F.col("start").isNotNull()
    label = F.when(known & (n >= MOST_CLAIMS), f"{MOST_CLAIMS}+").when(known, n.cast("string"))
    return starts.join(shuffled(counts), ["pol_num", "start"], "left").select("pol_pk", label.alias("past_claims"))


def frequency_by_claim_history(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Claim frequency and loss ratio by number of claims in the three years before the term, per coverage."""
    history = past_claims(X.term_rows(src, settings), src.t_loss_reserve.where(C.claim_kind_condition(settings)))
    cells = X.unpivot_exhibit2(X.exhibit_by_accident_quarter(src, settings), settings.accident_quarter_coverages, keep=["pol_pk"])
    per_term = cells.groupBy("pol_pk", "cvg").agg(*(F.sum(c).alias(c) for c in ("ee", "ep", "rpt_cnt", "loss")))
    sums = per_term.join(shuffled(history), "pol_pk", "left").groupBy("past_claims", "cvg").agg(
        F.count("pol_pk").alias("terms"), F.sum("ee").cast("decimal(38,4)").alias("ee"), F.sum("ep").alias("ep"),
        F.sum("rpt_cnt").cast("long").alias("rpt_cnt"), F.round(F.sum("loss"), 2).alias("loss"),
    )
    return sums.withColumns({"frequency": ratio("rpt_cnt", "ee"), "loss_ratio": ratio("loss", "ep")})
