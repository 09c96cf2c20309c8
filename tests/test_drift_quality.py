"""PSI edge cases, drift tests and the data-quality checks."""

import pytest
from pyspark.sql import functions as F

from churnscope.operators import drift, quality
from churnscope.operators.quality import Check


def populations(spark, base, cur, feature="mrr"):
    training = spark.createDataFrame(
        [(f"b{i}", float(v), False) for i, v in enumerate(base)], f"account_id string, {feature} double, is_churned boolean"
    )
    health = spark.createDataFrame(
        [(f"c{i}", float(v), False) for i, v in enumerate(cur)], f"account_id string, {feature} double, is_churned boolean"
    )
    return training, health


def test_psi_of_identical_populations_is_zero(spark):
    training, health = populations(spark, range(1, 101), range(1, 101))
    row = drift.drift_report(training, health, ["mrr"]).first()
    assert row.psi == 0.0 and row.mean_shift == 0.0 and row.n_baseline == 100


def test_psi_constant_baseline_hides_upward_drift(spark):
    training, health = populations(spark, [0] * 50, [1] * 50)
    assert drift.drift_report(training, health, ["mrr"]).first().psi == 0.0


def test_psi_detects_shift_and_approximate_agrees(spark):
    training, health = populations(spark, range(1, 201), [v + 60 for v in range(1, 201)])
    exact = drift.drift_report(training, health, ["mrr"]).first().psi
    approx = drift.drift_report(training, health, ["mrr"], approximate=True).first().psi
    assert exact > 0.2
    assert approx == pytest.approx(exact, abs=0.01, rel=0.1)


def test_psi_zero_when_a_side_is_empty(spark):
    training, health = populations(spark, range(10), [])
    assert drift.drift_report(training, health, ["mrr"]).first().psi == 0.0


def test_ks_and_wasserstein(spark):
    training, health = populations(spark, [0, 1, 2, 3], [1, 2, 3, 4])
    row = drift.feature_drift_tests(training, health, ["mrr"]).first()
    assert row.ks_statistic == pytest.approx(0.25)
    # W1 = 1, baseline population std = sqrt(1.25)
    assert row.wasserstein == pytest.approx(1 / 1.25 ** 0.5)


def test_drift_status_labels(spark):
    report = spark.createDataFrame([("a", 2.0), ("b", 0.15), ("c", 0.01)], "feature string, psi double")
    got = {r.feature: (r.psi_shown, r.status, r.rank) for r in drift.drift_status(report).collect()}
    assert got == {"a": (1.5, "Drift", 1), "b": (0.15, "Watch", 2), "c": (0.01, "OK", 3)}


def test_checks_fail_on_null_and_repeat(spark):
    df = spark.createDataFrame([("x", 1), (None, 1), ("y", 2)], "id string, v int")
    checks = [Check("t", "not_null", "id"), Check("t", "unique", "v")]
    rows = quality.run_checks(spark, {"t": df}, checks).collect()
    assert [(r.success, r.observed) for r in rows] == [(False, 1), (False, 1)]


def test_between_mostly(spark):
    df = spark.createDataFrame([(float(i),) for i in range(99)] + [(1000.0,)], "v double")
    checks = [
        Check("t", "between", "v", {"min": 0, "max": 100, "mostly": 0.95}),
        Check("t", "between", "v", {"min": 0, "max": 100, "mostly": 1.0}),
    ]
    assert [r.success for r in quality.run_checks(spark, {"t": df}, checks).collect()] == [True, False]


def test_unknown_check_becomes_failed_row(spark):
    df = spark.createDataFrame([(1,)], "v int")
    checks = [Check("t", "no_such_check", "v"), Check("t", "not_null", "missing_column"), Check("t", "not_null", "v")]
    rows = quality.run_checks(spark, {"t": df}, checks).collect()
    assert [r.success for r in rows] == [False, False, True]


def test_in_set_null_policy(spark):
    df = spark.createDataFrame([("pro",), (None,), ("PRO",)], "plan string")
    strict = Check("t", "in_set", "plan", {"values": ["pro"]})
    lenient = Check("t", "in_set", "plan", {"values": ["pro"], "null_fails": False})
    rows = quality.run_checks(spark, {"t": df}, [strict, lenient]).collect()
    assert [r.observed for r in rows] == [2, 1]


def test_relationship_finds_orphans(spark):
    parent = spark.createDataFrame([("a",)], "account_id string")
    child = spark.createDataFrame([("a",), ("b",), (None,)], "account_id string")
    check = Check("child", "relationship", "account_id", {"parent": "parent"})
    row = quality.run_checks(spark, {"child": child, "parent": parent}, [check]).first()
    assert (row.success, row.observed) == (False, 1)


def test_scorecard_totals(spark):
    results = spark.createDataFrame(
        [("t", "not_null", "a", False, 3, 10), ("t", "unique", "a", True, 0, 10), ("t", "row_count_between", None, False, 10, 10)],
        "table string, check string, column string, success boolean, observed bigint, n bigint",
    )
    rows = {r.category: r for r in quality.quality_scorecard(results).collect()}
    assert rows["all"].checks == 3 and rows["all"].passed == 1 and rows["all"].failing_rows == 3
    assert rows["completeness"].score == 0.0 and rows["uniqueness"].score == 100.0
