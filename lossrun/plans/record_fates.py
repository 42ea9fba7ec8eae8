"""What becomes of every reserve record on its way to the accident-quarter exhibit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import accident_quarter, first_match, shuffled
from lossrun.operators import claims as C
from lossrun.operators.premium import exact_amount
from lossrun.plans import exhibits as X
from lossrun.runtime import stored
from lossrun.sources import Sources
from lossrun.sources.parquet import replace_mart

PLACE = ("pol_num", "loss_dt", "yyyyqt")
COUNTED = ("counted once", "counted repeatedly")
OUT_OF_SCOPE = ("product", "accident month", "company", "state", "cause", "voided")


def scope_fate(settings: Settings = DEFAULT) -> Column:
    """The first condition that keeps a record from being placed on a policy, null if none does."""
    met = {
        "product": F.col("prod_cd") == settings.claim_product,
        "accident month": F.col("acc_mo") >= settings.claims_first_month,
        "company": F.col("co_cd").isin(list(settings.claim_companies)),
        "state": F.col("policy_state") == settings.claim_state,
        "cause": F.col("prmy_acc_cause") != settings.claim_excluded_cause,
        "voided": F.col("void_flg").isNull() | (F.col("void_flg") == "N"),
        "other coverage": F.col("cvg").isin(list(settings.accident_quarter_coverages)),
        "no policy number": F.col("pol_num").isNotNull(),
    }
    return first_match([(~F.coalesce(condition, F.lit(False)), fate) for fate, condition in met.items()])


def place_fates(places: DataFrame, terms: DataFrame, exposed: DataFrame) -> DataFrame:
    """The fate of each policy, loss date and accident quarter, and how ``often`` its records count.

    ``exposed`` has the ``pol_pk`` and ``yyyyqt`` of the exhibit's rows.
    """
    in_force = C.terms_in_force(places, terms).join(shuffled(exposed.withColumn("exposed", F.lit(True))), ["pol_pk", "yyyyqt"], "left")
    attached = in_force.groupBy(*PLACE).agg(F.count("exposed").alias("often"))
    spelling = F.lower(F.trim("pol_num")).alias("spelling")
    numbers = terms.select("pol_num").distinct()
    known = numbers.where("pol_num is not null").withColumn("known", F.lit(True))
    spellings = numbers.select(spelling).distinct().withColumn("similar", F.lit(True))
    policies = places.select("pol_num", spelling).distinct().join(shuffled(known), "pol_num", "left").join(shuffled(spellings), "spelling", "left")
    fate = first_match([
        (F.col("often") > 1, "counted repeatedly"), (F.col("often") == 1, "counted once"), (F.col("often") == 0, "no exposure"),
        (F.col("known"), "outside terms"), (F.col("similar"), "misspelt policy"),
    ], "unknown policy")
    # a loss without a date is in force nowhere, so it may miss its partner in this join
    joined = places.join(shuffled(attached), list(PLACE), "left").join(shuffled(policies.select("pol_num", "known", "similar")), "pol_num")
    return joined.select(*PLACE, fate.alias("place_fate"), F.coalesce("often", F.lit(0)).alias("often"))


def reserve_record_fates(src: Sources, out_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Records and losses per fate and coverage; records in scope that the exhibit lacks are written as a mart.

    The mart ``lost_records`` of ``out_dir`` has their columns as they came, the coverage
    and the fate. Fates are found once per policy, loss date and accident quarter, so a
    claim with very many records costs no more than any other.
    """
    records = C.recode_claim_coverage(src.t_loss_reserve.drop("cvg")).withColumns({"yyyyqt": accident_quarter("acc_mo"), "scope_fate": scope_fate(settings)})
    places = records.where("scope_fate is null").select(*PLACE).distinct()
    exposed = X.quarter_slice_rows(src, settings).select("pol_pk", "yyyyqt").distinct()
    fates = stored(place_fates(stored(places, "loss_places"), X.term_rows(src, settings), exposed), "loss_place_fates")

    placed = fates.select(*(F.col(c).alias(f"place_{c}") for c in PLACE), "place_fate", "often")
    same = F.col("scope_fate").isNull()
    for c in PLACE:
        same &= F.col(c).eqNullSafe(F.col(f"place_{c}"))
    followed = records.join(shuffled(placed), same, "left").withColumn("fate", F.coalesce("scope_fate", "place_fate"))
    lost = followed.where(~F.col("fate").isin(*OUT_OF_SCOPE, *COUNTED))
    replace_mart(lost.select(*src.t_loss_reserve.drop("cvg").columns, "cvg", "fate"), out_dir, "lost_records")

    loss = exact_amount("loss_paid") + exact_amount("reserve_change") - exact_amount("recovery")
    sums = followed.groupBy("fate", "cvg", "often").agg(F.count(F.lit(1)).alias("records"), F.sum(loss).alias("loss"))
    cents = lambda amount: F.round(F.sum(amount), 2).cast("double")
    return sums.groupBy("fate", "cvg").agg(
        F.sum("records").alias("records"), cents(F.col("loss")).alias("loss"), cents(F.col("loss") * F.coalesce("often", F.lit(0))).alias("mart_loss")
    )
