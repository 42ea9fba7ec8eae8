import os

import pytest
from pyspark.sql import functions as F

from lossrun.llm.mixing import TARGETS, domain_model, domain_posteriors, fit_rates, mixing_rates


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    train = labels.where("doc_id % 4 <> 0")
    scored = domain_posteriors(documents.join(labels.where("doc_id % 4 = 0"), "doc_id", "left_semi"), domain_model(documents, train)).join(labels, "doc_id")
    rows = scored.select(F.expr("p_toxic > 0.5").alias("said"), F.expr("toxic = 1").alias("true")).groupBy("said", "true").count().collect()
    n = {(r.said, r.true): r["count"] for r in rows}
    # about one toxic label in six has no telling word
    assert n.get((True, True), 0) >= 0.75 * sum(c for (_, true), c in n.items() if true)
    assert n.get((True, False), 0) <= 0.005 * sum(c for (_, true), c in n.items() if not true)


def test_rates_meet_targets(spark):
    rows = [(i, 10 + i % 7, *((0.9, 0.1, 0.0), (0.2, 0.8, 0.0), (0.0, 0.02, 0.98))[i % 3]) for i in range(90)] + [(90, 0, 0.3, 0.4, 0.3)]
    table = fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, p_low double, p_high double, p_toxic double"), TARGETS)
    got = {r.doc_id: r for r in table.collect()}
    assert len(got) == 91 and min(r.rate for r in got.values()) >= 0
    total = sum(r.n_tokens for r in got.values())
    for name, target in TARGETS.items():
        assert sum(r.rate * r.n_tokens * r[f"p_{name}"] for r in got.values()) / total == pytest.approx(target, abs=0.01)
    assert all(got[i].rate < 0.02 for i in range(2, 90, 3))


@pytest.mark.parametrize("every", [100, 2000])
def test_rare_toxic_text_goes(spark, every):
    p = lambda i: (0.01, 0.01, 0.98) if i % every == 0 else ((0.9, 0.1, 0.0), (0.2, 0.8, 0.0))[i % 2]
    rows = [(i, 10, *p(i)) for i in range(4000)]
    got = fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, p_low double, p_high double, p_toxic double"), TARGETS).collect()
    assert all((r.rate < 0.02) == (r.doc_id % every == 0) for r in got)
    assert sum(r.rate * r.p_high for r in got) / len(got) == pytest.approx(0.7, abs=0.01)


def test_targets_out_of_reach(spark):
    rows = [(i, 10, 0.5, 0.5, 0.0) for i in range(10)]
    got = fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, p_low double, p_high double, p_toxic double"), TARGETS).collect()
    assert all(r.rate == pytest.approx(1, abs=0.01) for r in got)


def test_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, rate string")
    assert mixing_rates(empty, empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_few_labels(spark):
    rows = [(i, f"word{i % 3} and more", "x") for i in range(30)] + [(30, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string")
    for labels in ([], [(1, 1, 0)], [(1, 1, 0), (2, 0, 0), (3, 0, 1)], [(1, None, None)], [(30, 1, 0)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        got = mixing_rates(documents, documents, table).collect()
        assert len(got) == 31 and all(r.rate >= 0 for r in got)
    assert all(r.rate == 1 for r in mixing_rates(documents, documents, table.limit(0)).collect())
