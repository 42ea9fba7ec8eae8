"""Claims scope, coverage mapping, feature roll-up and attachment to policy terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.config import DEFAULT, Settings
from lossrun.functions import accident_quarter, first_match, month_index, shuffled
from lossrun.operators.policy import repeat_rows
from lossrun.operators.premium import exact_amount

SCOPED_CLAIM_COLUMNS = (
    "pol_num", "clm_num", "acc_mo", "loss_dt", "rsv_stat", "loss_paid", "reserve_change", "recovery",
)
FEATURE_KEYS = ("pol_num", "clm_num", "acc_mo", "loss_dt", "cvg")
FEATURE_COLUMNS = FEATURE_KEYS + (
    "feature_cnt", "close_cnt", "inc_loss", "paid_loss", "rpt_cnt", "cwop_cnt",
)


def claim_scope_condition(settings: Settings = DEFAULT):
    """Row filter of in-scope reserve records; a NULL in a tested column fails it,
    except ``void_flg``, where NULL means not voided."""
    return (F.col("acc_mo") >= settings.claims_first_month) & claim_kind_condition(settings)


def claim_kind_condition(settings: Settings = DEFAULT):
    """The part of the claims scope that does not depend on when the accident happened."""
    return (
        (F.col("prod_cd") == settings.claim_product)
        & F.col("co_cd").isin(list(settings.claim_companies))
        & (F.col("policy_state") == settings.claim_state)
        & (F.col("prmy_acc_cause") != settings.claim_excluded_cause)
        & (F.col("void_flg").isNull() | (F.col("void_flg") == "N"))
    )


def claim_coverage() -> "F.Column":
    """Analysis coverage of a reserve record from its peril and coverage code, first rule wins."""
    peril, code = F.col("peril_desc"), F.col("cvg_cd")
    return first_match(
        [
            (peril.isin("BI", "PD", "PIP"), peril),
            (code.isin("COLL", "COMP"), code),
            (peril.isin("UMBI", "UMPD"), "UM"),
            (code.isin("RENTAL", "TOWING"), "OTHER"),
        ],
        "OPTIONFRILLS",
    )


def recode_claim_coverage(claims: DataFrame) -> DataFrame:
    """Add ``cvg``, the analysis coverage of each record."""
    return claims.withColumn("cvg", claim_coverage())


def scope_claims(t_loss_reserve: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """In-scope reserve records: eight columns plus ``cvg``; repeated rows kept."""
    return t_loss_reserve.where(claim_scope_condition(settings)).select(
        *SCOPED_CLAIM_COLUMNS, claim_coverage().alias("cvg")
    )


def feature_measures(settings: Settings = DEFAULT) -> list:
    """Additive per-feature aggregates: row count, closed count, incurred and paid loss.

    Losses are summed as decimals, so payments and recoveries that cancel leave exactly 0.
    """
    close = (
        F.count(F.lit(1))
        if settings.close_count == "all_rows"
        else F.sum(F.when(F.col("rsv_stat") == "CLOSE", 1).otherwise(0)).cast("long")
    )
    paid, reserve, recovery = exact_amount("loss_paid"), exact_amount("reserve_change"), exact_amount("recovery")
    return [
        F.count(F.lit(1)).alias("feature_cnt"),
        close.alias("close_cnt"),
        F.sum(paid + reserve - recovery).cast("double").alias("inc_loss"),
        F.sum(paid - recovery).cast("double").alias("paid_loss"),
    ]


def claim_flags(features: DataFrame) -> DataFrame:
    """``rpt_cnt`` = 1; ``cwop_cnt`` = 1 for a closed feature with nothing paid, net of recovery."""
    cwop = (F.col("feature_cnt") == F.col("close_cnt")) & (F.col("paid_loss") <= 0)
    return features.withColumns(
        {"rpt_cnt": F.lit(1), "cwop_cnt": F.when(cwop, 1).otherwise(0)}
    )


def claim_features(scoped: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Roll scoped records of the analysis coverages up to claim features."""
    features = (
        scoped.where(F.col("cvg").isin(list(settings.accident_quarter_coverages)))
        .groupBy(*FEATURE_KEYS)
        .agg(*feature_measures(settings))
    )
    return claim_flags(features)


# Term rows spanning more months than this join claims on the policy alone, so an
# open-ended expiry cannot expand one row into thousands of month keys.
MAX_SPAN_MONTHS = 36


def _span_months():
    return month_index(F.date_sub(F.col("row_xptn_dt"), 1)) - month_index("pol_state_eff_dt") + 1


# Month key of a term row spanning more than the month limit: such a row meets
# every feature of its policy. No date has this month index.
ANY_MONTH = -(2**31)


def term_month_keys(terms: DataFrame, max_span_months: int = MAX_SPAN_MONTHS) -> DataFrame:
    """Each valid term row once per calendar month its span [pol_state_eff_dt,
    row_xptn_dt) touches, or once with ``ANY_MONTH`` when the span is longer than
    ``max_span_months``.

    The month is the equi-key of the range join to claim features. It splits a
    policy with many claims over many tasks, and a feature meets only the terms in
    force in its loss month or spanning more than the limit.
    """
    months = F.when(_span_months() > max_span_months, F.array(F.lit(ANY_MONTH))).otherwise(
        F.sequence(month_index("pol_state_eff_dt"), month_index(F.date_sub(F.col("row_xptn_dt"), 1)))
    )
    return _valid_terms(terms).select(
        "pol_num", "pol_pk", "pol_state_eff_dt", "row_xptn_dt", F.explode(months).alias("loss_month")
    )


def _valid_terms(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("pol_num").isNotNull() & (F.col("pol_state_eff_dt") < F.col("row_xptn_dt")))


def _in_force(features: DataFrame, terms: DataFrame, keys: tuple[str, ...]):
    cond = (terms["pol_state_eff_dt"] <= features["loss_dt"]) & (features["loss_dt"] < terms["row_xptn_dt"])
    for k in keys:
        cond = (features[k] == terms[k]) & cond
    return cond


def keyed_features(features: DataFrame) -> DataFrame:
    """Features that can attach (a policy number is set), with their loss month."""
    return features.where(F.col("pol_num").isNotNull()).withColumn("loss_month", month_index("loss_dt"))


def attach_claims_to_terms(features: DataFrame, terms: DataFrame, max_span_months: int = MAX_SPAN_MONTHS) -> DataFrame:
    """Pair each feature with every term row of its policy in force on the loss date.

    In force means ``pol_state_eff_dt <= loss_dt < row_xptn_dt`` (the uncapped
    expiry). A feature in overlapping rows appears once per row; one in none is
    dropped. Adds ``pol_pk`` and ``yyyyqt``, the accident quarter of ``acc_mo``.

    One join on policy and month: each feature is keyed by its loss month and by
    ``ANY_MONTH``, so the features and the terms are each computed once.
    """
    keyed = keyed_features(features)
    keyed = keyed.withColumn("month_key", F.explode(F.array(F.col("loss_month"), F.lit(ANY_MONTH))))
    keys = shuffled(term_month_keys(terms, max_span_months))
    cond = _in_force(keyed, keys, ("pol_num",)) & (keyed["month_key"] == keys["loss_month"])
    attached = keyed.join(keys, cond, "inner").select(*[keyed[c] for c in FEATURE_COLUMNS], keys["pol_pk"])
    return attached.select(*FEATURE_COLUMNS, "pol_pk", accident_quarter("acc_mo").alias("yyyyqt"))


def unattached_features(features: DataFrame, terms: DataFrame, max_span_months: int = MAX_SPAN_MONTHS) -> DataFrame:
    """Features in force under no term row: the anti-join of ``attach_claims_to_terms``.

    Each feature is keyed by its loss month and by ``ANY_MONTH`` as in the
    attachment, and anti-joined once with the term keys; a feature is unattached
    when both of its keyed rows are left. Counting the two kinds per feature keeps
    repeated features as often as they occur, and the terms are computed once.
    Features with a NULL policy number can match nothing and skip the join.
    """
    keyed = keyed_features(features)
    keyed = keyed.withColumn("month_key", F.explode(F.array(F.col("loss_month"), F.lit(ANY_MONTH))))
    keys = shuffled(term_month_keys(terms, max_span_months))
    cond = _in_force(keyed, keys, ("pol_num",)) & (keyed["month_key"] == keys["loss_month"])
    missed = keyed.join(keys, cond, "left_anti")
    any_month = F.col("month_key").eqNullSafe(F.lit(ANY_MONTH))
    both = (
        missed.groupBy(*FEATURE_COLUMNS)
        .agg(F.count_if(any_month).alias("_any"), F.count_if(~any_month).alias("_own"))
        .where((F.col("_any") > 0) & (F.col("_own") > 0))
        .select(*FEATURE_COLUMNS, F.least("_any", "_own").alias("_times"))
    )
    return repeat_rows(both, "_times").unionByName(features.where(F.col("pol_num").isNull()).select(*FEATURE_COLUMNS))


def terms_in_force(losses: DataFrame, terms: DataFrame, max_span_months: int = MAX_SPAN_MONTHS) -> DataFrame:
    """Each row of ``losses`` (with ``pol_num`` and ``loss_dt``) once per term row in force, with its ``pol_pk``."""
    keyed = keyed_features(losses).withColumn("month_key", F.explode(F.array(F.col("loss_month"), F.lit(ANY_MONTH))))
    keys = shuffled(term_month_keys(terms, max_span_months))
    cond = _in_force(keyed, keys, ("pol_num",)) & (keyed["month_key"] == keys["loss_month"])
    return keyed.join(keys, cond).select(*[keyed[c] for c in losses.columns], keys["pol_pk"])


def insured_records(records: DataFrame, vehicles: DataFrame, max_span_months: int = MAX_SPAN_MONTHS) -> DataFrame:
    """Reserve records whose policy had a vehicle in force on the loss date, each once however many there were."""
    losses = records.select("pol_num", "loss_dt").distinct()
    keyed = keyed_features(losses).withColumn("month_key", F.explode(F.array(F.col("loss_month"), F.lit(ANY_MONTH))))
    keys = shuffled(term_month_keys(vehicles, max_span_months))
    cond = _in_force(keyed, keys, ("pol_num",)) & (keyed["month_key"] == keys["loss_month"])
    insured = keyed.join(keys, cond, "left_semi").select("pol_num", "loss_dt")
    return records.join(shuffled(insured), ["pol_num", "loss_dt"], "left_semi")


def quarter_claims(attached: DataFrame) -> DataFrame:
    """Counts and losses per ``pol_pk, cvg, yyyyqt``; a feature on two term rows counts twice."""
    return attached.groupBy("pol_pk", "cvg", "yyyyqt").agg(
        F.sum("rpt_cnt").cast("long").alias("rpt_cnt"),
        F.sum(F.col("rpt_cnt") - F.col("cwop_cnt")).cast("long").alias("rptxcwop"),
        F.sum("inc_loss").alias("incurred"),
        F.sum("paid_loss").alias("paid"),
    )
