"""How losses develop after the accident quarter, and what they come to in the end.

Losses are summed as decimals and given to the cent. Every table is reduced to cells of
quarter, coverage and month before anything is accumulated, so the running sums work on
a few thousand rows whatever the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import accident_quarter
from lossrun.operators import claims as C
from lossrun.operators.premium import exact_amount
from lossrun.plans import exhibits as X
from lossrun.plans.reports import exposure_by_calendar_year, loss_ratio_by_quarter, ratio
from lossrun.sources import Sources


def _paid() -> Column:
    return exact_amount("loss_paid") - exact_amount("recovery")


def _incurred() -> Column:
    return _paid() + exact_amount("reserve_change")


def _cents(amount: Column) -> Column:
    return F.round(amount, 2).cast("double")


def _quarters(yyyyqt: str) -> Column:
    """Quarters since year 0 of a yyyyqt code."""
    return F.expr(f"({yyyyqt} div 100) * 4 + {yyyyqt} % 100 - 1")


def booked_before_valuation(reserves: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Records of accounting months before that of the valuation date; a null month drops."""
    return reserves.where(F.col("acctg_mo") < settings.valuation_date.year * 100 + settings.valuation_date.month)


def _scoped(reserves: DataFrame, settings: Settings) -> DataFrame:
    rows = C.recode_claim_coverage(reserves.where(C.claim_scope_condition(settings)).drop("cvg"))
    return rows.where(F.col("cvg").isin(list(settings.accident_quarter_coverages))).withColumn("yyyyqt", accident_quarter("acc_mo"))


def claim_development(reserves: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The loss triangle: losses per accident quarter, coverage and accounting month, in the month and to date."""
    cells = _scoped(reserves, settings).groupBy("yyyyqt", "cvg", "acctg_mo").agg(F.sum(_incurred()).alias("incurred"), F.sum(_paid()).alias("paid"))
    to_date = Window.partitionBy("yyyyqt", "cvg").orderBy("acctg_mo")
    dated = F.col("acctg_mo").isNotNull()
    month = F.expr("(acctg_mo div 100) * 12 + acctg_mo % 100 - 1")
    return cells.select(
        "yyyyqt", "cvg", "acctg_mo", (month - 3 * _quarters("yyyyqt")).cast("int").alias("dev_month"),
        _cents(F.col("incurred")).alias("incurred"), _cents(F.col("paid")).alias("paid"),
        *(_cents(F.sum(F.when(dated, F.col(c))).over(to_date)).alias(f"{c}_to_date") for c in ("incurred", "paid")),
    )


def _last_quarter(settings: Settings) -> int:
    """Quarters since year 0 of the last quarter that ended by the valuation date."""
    return settings.valuation_date.year * 4 + (settings.valuation_date.month - 1) // 3 - 1


def loss_development_factors(reserves: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Chain-ladder factors: growth of incurred loss from each quarter of age to the next, and from there to ultimate.

    A factor compares the same accident quarters at both ages, those old enough for the later one.
    """
    last = _last_quarter(settings)
    oldest = last - (settings.start_yyyyqt // 100 * 4 + settings.start_yyyyqt % 100 - 1)
    booked = _scoped(booked_before_valuation(reserves, settings), settings)
    cells = booked.select(
        "cvg", (F.lit(last) - _quarters("yyyyqt")).alias("room"), _incurred().alias("loss"),
        F.greatest(F.lit(0), F.expr("(acctg_mo div 100) * 4 + (acctg_mo % 100 - 1) div 3") - _quarters("yyyyqt")).alias("booked_at"),
    ).where(f"room between 1 and {oldest}").groupBy("cvg", "room", "booked_at").agg(F.sum("loss").alias("loss"))
    # a cell counts from its age on, up to the last age at which its accident quarter has a next one
    ages = F.expr("filter(sequence(0, cast(room as int) - 1), a -> a >= booked_at - 1)")
    sums = cells.select("*", F.explode(ages).alias("age")).groupBy("cvg", "age").agg(
        F.sum(F.when(F.col("booked_at") <= F.col("age"), F.col("loss"))).alias("from_loss"), F.sum("loss").alias("to_loss")
    )
    coverages = F.array(*map(F.lit, settings.accident_quarter_coverages))
    frame = reserves.sparkSession.range(oldest + 1).select(F.explode(coverages).alias("cvg"), F.col("id").cast("int").alias("age"))
    losses = frame.join(sums, ["cvg", "age"], "left").select(
        "cvg", "age", *(F.coalesce(_cents(F.col(c)), F.lit(0.0)).alias(c) for c in ("from_loss", "to_loss"))
    )
    factors = losses.withColumn("factor", F.when(F.col("from_loss") > 0, F.col("to_loss") / F.col("from_loss")).otherwise(1.0))
    return factors.withColumn("to_ultimate", F.product("factor").over(Window.partitionBy("cvg").orderBy(F.desc("age"))))


def ultimate_loss_ratio(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Incurred loss per accident quarter and coverage, projected to its ultimate value, over earned and on-level premium."""
    known = src.replaced("t_loss_reserve", booked_before_valuation(src.t_loss_reserve, settings))
    age = (F.lit(_last_quarter(settings)) - _quarters("yyyyqt")).cast("int")
    quarters = loss_ratio_by_quarter(X.exhibit_by_accident_quarter(known, settings)).withColumn("age", age)
    factors = loss_development_factors(src.t_loss_reserve, settings).select("cvg", "age", "to_ultimate")
    projected = quarters.join(factors, ["cvg", "age"], "left").withColumn("loss", F.round("loss", 2))
    projected = projected.withColumn("ultimate_loss", F.col("loss") * F.col("to_ultimate"))
    return projected.select(
        "yyyyqt", "cvg", "age", "ep", "olep", "loss", "to_ultimate", "ultimate_loss",
        ratio("ultimate_loss", "ep").alias("ultimate_loss_ratio"), ratio("ultimate_loss", "olep").alias("onlevel_ultimate_loss_ratio"),
    )


def calendar_year_loss_ratio(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Losses booked in each calendar year, whenever the accident happened, over premium earned in it, per coverage.

    A record counts if its policy had an active or expired vehicle term in force on the loss date.
    """
    years = exposure_by_calendar_year(X.quarter_premium_long(src, settings))
    records = C.recode_claim_coverage(booked_before_valuation(src.t_loss_reserve, settings).where(C.claim_kind_condition(settings)))
    vehicles = src.pol_vehicle.where(F.col("pol_stat").isin(list(settings.policy_statuses)))
    booked = C.insured_records(records, vehicles).groupBy(F.expr("acctg_mo div 100").cast("int").alias("yyyy"), "cvg").agg(
        F.sum(_incurred()).alias("incurred"), F.sum(_paid()).alias("paid")
    )
    amount = lambda c: F.coalesce(_cents(F.col(c)), F.lit(0.0)).alias(c)
    rows = years.join(booked, ["yyyy", "cvg"], "left").select("yyyy", "cvg", "ep", "olep", amount("incurred"), amount("paid"))
    return rows.withColumns({"loss_ratio": ratio("incurred", "ep"), "onlevel_loss_ratio": ratio("incurred", "olep")})


def claim_inventory(reserves: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Claim features reported, closed, reopened and open at the end of every month, with what is reserved for them.

    A feature is closed at a month's end if all its records of its latest month so far say
    so. Each feature only adds to the months in which it changes; running sums over the
    months then give the open ones.
    """
    booked = _scoped(booked_before_valuation(reserves, settings), settings)
    months = booked.groupBy(*C.FEATURE_KEYS, "acctg_mo").agg(
        F.min(F.coalesce(F.col("rsv_stat") == "CLOSE", F.lit(False))).alias("closed"), F.sum(exact_amount("reserve_change")).alias("reserve")
    )
    history = Window.partitionBy(*C.FEATURE_KEYS).orderBy("acctg_mo")
    changes = months.withColumn("before", F.lag("closed").over(history)).groupBy("acctg_mo", "cvg").agg(
        F.count_if(F.col("before").isNull()).alias("reported"),
        F.count_if(F.col("closed") & ~F.coalesce("before", F.lit(False))).alias("closed"),
        F.count_if(~F.col("closed") & F.col("before")).alias("reopened"),
        F.sum("reserve").alias("reserve"),
    )
    first, last = settings.start_yyyyqt // 100 * 12, settings.valuation_date.year * 12 + settings.valuation_date.month - 2
    coverages = F.array(*map(F.lit, settings.accident_quarter_coverages))
    month = F.expr("cast(id div 12 * 100 + id % 12 + 1 as int)").alias("acctg_mo")
    frame = reserves.sparkSession.range(first, last + 1).select(month, F.explode(coverages).alias("cvg"))
    to_date = Window.partitionBy("cvg").orderBy("acctg_mo")
    counts = ("reported", "closed", "reopened")
    every = frame.join(changes, ["acctg_mo", "cvg"], "full_outer").na.fill(0, counts)
    every = every.select(
        "acctg_mo", "cvg", *counts, F.sum(F.col("reported") + F.col("reopened") - F.col("closed")).over(to_date).alias("open_cnt"),
        F.coalesce(_cents(F.sum("reserve").over(to_date)), F.lit(0.0)).alias("outstanding"),
    )
    return every.where(F.col("acctg_mo") >= settings.start_yyyyqt // 100 * 100 + 1)
