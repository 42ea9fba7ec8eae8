"""Plan shapes: the wide Exhibit 2 plan equals the step-by-step one, and plans stay on the JVM."""

import pytest

from lossrun import jobs
from lossrun.plans import comparison, pricing, record_fates
from lossrun.plans import exhibits as X
from lossrun.sources import Sources

from compare import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_wide_plan_equals_stepwise(spark, request, folder):
    src = Sources(spark, request.getfixturevalue(folder))
    wide = X.exhibit_by_accident_quarter(src).toPandas()
    stepwise = X.exhibit_by_accident_quarter_stepwise(src).toPandas()
    assert list(wide.columns) == list(stepwise.columns)
    assert_same_rows(wide, stepwise)


@pytest.mark.parametrize(
    "name",
    ["exhibit_by_attributes", "exhibit_by_accident_quarter", "claims_attached_to_terms", "overlapping_terms",
     "unattached_claim_features", "loss_conservation", "quarter_slices"],
)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_claim_attachment_joins_on_policy_and_month(spark, sf001):
    df = jobs.claims_attached_to_terms(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" in optimized
    assert "loss_month" in optimized and "pol_num" in optimized


def test_quarter_slices_need_no_join(spark, sf001):
    plan = _plan(jobs.quarter_slices(spark, sf001).select("veh_unit_pk", "yyyyqt", "ee"))
    assert "Generate explode" in plan


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _formatted(jobs.scoped_claims(spark, sf001))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    for f in ("EqualTo(prod_cd,PA)", "GreaterThanOrEqual(acc_mo,201901)", "EqualTo(policy_state,NJ)", "In(co_cd,"):
        assert f in pushed
    assert "acctg_mo" not in plan.split("ReadSchema: ")[1].split("\n")[0]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_term_rows_are_the_keys_of_exhibit_1(spark, request, folder):
    src = Sources(spark, request.getfixturevalue(folder))
    keys = X.term_rows(src)
    assert_same_rows(keys.toPandas(), X.exhibit_by_attributes(src).select(*keys.columns).toPandas())
    assert "pol_vehicleraw" not in _plan(X.attached_claims(src))


@pytest.mark.parametrize(
    "name",
    [
        "claims_attached_to_terms",
        "accident_quarter_measures_wide",
        "exhibit_by_accident_quarter",
        "calendar_year_loss_ratio",
        "claim_frequency_by_quarter",
        "claims_without_exposure",
        "frequency_by_bi_limit",
        "frequency_by_claim_history",
        "loss_conservation",
        "loss_ratio_by_quarter",
        "loss_ratio_by_territory",
        "mart_comparison",
        "multiply_attached_features",
        "premium_lift",
        "quarter_claims_long",
        "quarter_combined_long",
        "quarter_combined_long_paid",
        "rate_indication",
        "rating_relativities",
        "reserve_record_fates",
        "ultimate_loss_ratio",
        "unattached_claim_features",
        "valuation_movement",
        "exhibit_by_accident_quarter_paid_basis",
    ],
)
def test_policies_terms_and_vehicles_are_not_broadcast(spark, sf001, monkeypatch, name):
    for module in (comparison, pricing, record_fates):
        monkeypatch.setattr(module, "stored", lambda df, label: df)  # so that one plan shows every join
    plan = _plan(getattr(jobs, name)(spark, sf001))
    broadcast = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert not [line for line in broadcast if any(key in line for key in ("pol_num", "pol_pk", "veh_unit_pk"))]
