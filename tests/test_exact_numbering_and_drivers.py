"""Numbering stays exact on large inputs; driver lists, inactivity and snapshots follow their rules."""

import datetime as dt

from pyspark.sql import functions as F

from churnscope.operators import portfolio, quality
from churnscope.operators.ranking import global_row_number
from churnscope.plans import analytics_jobs, marts_jobs, model_jobs


def test_every_rank_occurs_once_at_a_million_rows(spark):
    rows = spark.range(1_000_000).select(F.rand(3).alias("score"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    ranked = global_row_number(rows, [F.col("score").desc(), F.col("id")], partitions=16)
    got = ranked.agg(F.countDistinct("row_no").alias("n"), F.min("row_no").alias("lo"), F.max("row_no").alias("hi")).first()
    assert (got.n, got.lo, got.hi) == (1_000_000, 0, 999_999)


def test_only_whole_json_lists_are_driver_lists(spark):
    item = '{"feature": "mrr", "value": 1.0, "shap": 0.5, "direction": "up"}'
    texts = [f"[{item}]", item, f"[{item}] trailing", "[]", "not json", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, top_drivers string")
    sizes = [r[0] for r in rows.orderBy("n").select(F.size(portfolio.parse_drivers())).collect()]
    assert sizes[0] == 1 and sizes[3] == 0
    assert all(s in (None, -1) for s in (sizes[1], sizes[2], sizes[4], sizes[5]))


def test_inactivity_is_cut_towards_zero(spark):
    at = dt.datetime(2026, 6, 1)
    rows = [("a", at + dt.timedelta(hours=5)), ("b", at - dt.timedelta(hours=30)), ("c", None)]
    health = spark.createDataFrame(rows, "account_id string, last_event_ts timestamp").selectExpr(
        "*", "false is_churned", "'x' company_name", "'pro' current_plan", "1.0D mrr", "50.0D rule_based_health_score", "0 invoices_overdue_count"
    )
    scores = spark.createDataFrame([], "account_id string, churn_risk_score decimal(5,2), churn_risk_tier string, top_drivers string")
    got = {r["account_id"]: r["days_inactive"] for r in portfolio.account_risk(health, scores).collect()}
    assert got == {"a": 0, "b": 1, "c": 60}


def test_a_broken_check_fails_alone(spark):
    table = spark.createDataFrame([(1,)], "a int")
    checks = [quality.Check("t", "not_null", "a"), quality.Check("t", "expression", None, {"predicate": "no_such_column > 1"})]
    assert [r["success"] for r in quality.run_checks(spark, {"t": table}, checks).orderBy("check").collect()] == [False, True]


def test_one_row_summaries(spark, sf0001):
    latest = marts_jobs.latest_mrr_job(spark, sf0001).collect()
    trend = marts_jobs.mrr_trend_job(spark, sf0001).orderBy(F.desc("month_start")).first()
    assert [(r.month_start, r.total_mrr) for r in latest] == [(trend.month_start, trend.total_mrr)]
    totals = analytics_jobs.suite_totals_job(spark, sf0001).first()
    assert totals.total == totals.passed + totals.failed == 20
    summary = analytics_jobs.drift_summary_job(spark, sf0001).first()
    assert summary.as_of == dt.date(2026, 6, 1) and 0 <= summary.baseline_churn_rate <= 1


def test_saved_champion_is_found_without_training(spark, sf0001, monkeypatch):
    trained = model_jobs.train_churn_model(spark, sf0001, trees=3)
    monkeypatch.setattr(model_jobs, "train_churn_model", None)  # a call would fail
    saved = model_jobs.saved_champion(spark, sf0001)
    assert saved["path"] == trained["path"]
    info = model_jobs.model_info_job(spark, sf0001).first()
    assert info.model_name == trained["champion"] and info.n_features == len(info.feature_names)
