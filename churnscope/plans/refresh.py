"""Composed jobs: rebuild the marts, the daily refresh and the two-hourly rescore.

Each step is a Spark job in one session; marts are written once and read back,
so later steps (checks, training, scoring, drift) start from stored tables
instead of recomputing the whole lineage. Check and drift failures are
reported in the step summary and never stop the job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import drift, marts, quality, scoring, staging
from churnscope.operators.marts import REPORT_DATE
from churnscope.operators.quality import Check
from churnscope.plans.model_jobs import CHAMPION, champion_leaves, saved_champion, train_churn_model
from churnscope.schemas import CHANNELS, EVENT_TYPES, INVOICE_STATUSES, PLANS, PRIORITIES
from churnscope.session import run_folder
from churnscope.sources.predictions import upsert_predictions, write_version
from churnscope.sources.reports import reported, write_report
from churnscope.sources.snapshots import ingest_snapshots
from churnscope.sources.tables import Warehouse, record_versions, stored

MOVEMENT_TYPES = ["new", "expansion", "contraction", "churn", "steady"]

NOT_NULL = {
    "stg_accounts": ["account_id", "current_plan", "is_churned"],
    "stg_subscriptions": ["subscription_id", "account_id", "mrr", "seats"],
    "stg_invoices": ["invoice_id", "account_id"],
    "stg_events": ["event_id", "account_id"],
    "stg_tickets": ["ticket_id", "account_id"],
    "dim_account": ["account_id"],
    "dim_plan": ["plan_id"],
    "dim_date": ["date_day"],
    "dim_industry": ["industry_id"],
    "fct_mrr_monthly": ["mrr"],
    "fct_mrr_movements": ["movement_type"],
    "mart_account_health": ["account_id", "mrr"],
    "mart_ml_training": ["account_id", "mrr"],
}
UNIQUE = {
    "stg_accounts": "account_id",
    "stg_subscriptions": "subscription_id",
    "stg_invoices": "invoice_id",
    "stg_events": "event_id",
    "stg_tickets": "ticket_id",
    "dim_account": "account_id",
    "dim_plan": "plan_id",
    "dim_date": "date_day",
    "dim_industry": "industry_id",
    "mart_account_health": "account_id",
    "mart_ml_training": "account_id",
}
DOMAINS = [
    ("stg_accounts", "current_plan", PLANS),
    ("stg_accounts", "acquisition_channel", CHANNELS),
    ("stg_invoices", "status", INVOICE_STATUSES),
    ("stg_events", "event_type", EVENT_TYPES),
    ("stg_tickets", "priority", PRIORITIES),
    ("dim_account", "current_plan", PLANS),
    ("fct_mrr_movements", "movement_type", MOVEMENT_TYPES),
]
ACCOUNT_REFERENCES = {
    "stg_subscriptions": "stg_accounts",
    "stg_invoices": "stg_accounts",
    "stg_events": "stg_accounts",
    "stg_tickets": "stg_accounts",
    "fct_mrr_monthly": "dim_account",
    "fct_tickets_monthly": "dim_account",
}
ONE_ROW_PER_MONTH_AND_ACCOUNT = ["fct_mrr_monthly", "fct_mrr_movements"]
PREDICATES = [
    ("stg_subscriptions", "mrr", "mrr >= 0"),
    ("stg_subscriptions", "seats", "seats >= 0"),
    ("stg_tickets", "csat", "csat between 1 and 5"),
    ("dim_account", "tenure_months", "tenure_months >= 0"),
    ("fct_mrr_monthly", "mrr", "mrr >= 0"),
    ("fct_engagement_daily", "events", "events >= 0"),
    ("mart_account_health", "mrr", "mrr >= 0"),
    ("mart_account_health", "stickiness_30d", "stickiness_30d between 0 and 1"),
    ("mart_account_health", "rule_based_health_score", "rule_based_health_score between 0 and 100"),
    ("mart_ml_training", "mrr", "mrr > 0"),
    ("mart_ml_training", "stickiness_30d", "stickiness_30d between 0 and 1"),
]

# The 60 checks on the staging views and marts; NULL passes a domain or predicate.
MODEL_SUITE: list[Check] = [
    *[Check(table, "not_null", column) for table, columns in NOT_NULL.items() for column in columns],
    *[Check(table, "unique", column) for table, column in UNIQUE.items()],
    *[Check(table, "in_set", column, {"values": values, "null_fails": False}) for table, column, values in DOMAINS],
    *[Check(table, "relationship", "account_id", {"parent": parent}) for table, parent in ACCOUNT_REFERENCES.items()],
    *[Check(table, "unique_combination", None, {"columns": ["month_start", "account_id"]}) for table in ONE_ROW_PER_MONTH_AND_ACCOUNT],
    *[Check(table, "expression", column, {"predicate": predicate}) for table, column, predicate in PREDICATES],
]


def staging_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "stg_accounts": staging.stage_accounts(wh.accounts),
        "stg_subscriptions": staging.stage_subscriptions(wh.subscriptions),
        "stg_invoices": staging.stage_invoices(wh.invoices),
        "stg_events": staging.stage_events(wh.events),
        "stg_tickets": staging.stage_tickets(wh.tickets),
    }


def mart_tables(accounts: DataFrame, staged: dict[str, DataFrame], report_date: str = REPORT_DATE) -> dict[str, DataFrame]:
    """Dimensions, facts and marts, from the raw accounts and the staging tables of everything else."""
    spark = accounts.sparkSession
    subscriptions, invoices = staged["stg_subscriptions"], staged["stg_invoices"]
    events, tickets = staged["stg_events"], staged["stg_tickets"]
    history = marts.subscription_history(subscriptions)
    monthly = marts.mrr_monthly(history, report_date=report_date)
    return {
        "dim_account": marts.dim_account(accounts, report_date),
        "dim_industry": marts.dim_industry(accounts),
        "dim_date": marts.dim_date(spark),
        "dim_plan": marts.dim_plan(spark),
        "int_subscription_history": history,
        "fct_mrr_monthly": monthly,
        "fct_mrr_movements": marts.mrr_movements(monthly),
        "fct_engagement_daily": marts.engagement_daily(events),
        "fct_tickets_monthly": marts.tickets_monthly(tickets),
        "mart_account_health": marts.account_health(accounts, subscriptions, invoices, events, tickets, report_date),
        "mart_ml_training": marts.training_set(accounts, subscriptions, invoices, events, tickets, report_date),
    }


PARTITIONING = {"stg_events": ["event_date"]}


def _written(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write tables and return them as stored."""
    written = {}
    for name, df in tables.items():
        path, keys = f"{out_dir}/{name}.parquet", PARTITIONING.get(name, [])
        # few files per date, while a very large date is still shared by several tasks
        laid_out = df.hint("rebalance", *keys) if keys else df
        laid_out.write.mode("overwrite").partitionBy(*keys).parquet(path)
        written[name] = df.sparkSession.read.parquet(path)
    return written


def build_marts(spark: SparkSession, data_dir: str, out_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    """Write staging, then the marts from it, under ``out_dir``; run the model checks on the written tables.

    Repeated deliveries are removed once, when the events are staged.
    """
    wh = Warehouse(spark, data_dir)
    staged = _written(staging_tables(wh), out_dir)
    return quality.run_checks(spark, staged | _written(mart_tables(wh.accounts, staged, report_date), out_dir), MODEL_SUITE)


def build_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, data_dir, run_folder(spark, "marts"))


def run_model_quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 model checks on freshly built tables, with a JSON report."""
    return reported(build_marts_job(spark, data_dir), "model-checks")


def _step(name: str, status: str, detail: str) -> tuple[str, str, str]:
    return (name, status, detail)


def _summary(spark: SparkSession, steps: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(steps, "step string, status string, detail string")


def score_and_drift(
    spark: SparkSession, data_dir: str, out_dir: str, run_dir: str, trained: dict, report_date: str, steps: list,
    mart_dir: str | None = None,
) -> None:
    """Score active accounts, make the upserted predictions current in ``out_dir``, then measure drift.

    Several steps read the marts, the scores and the drift report, so each is worked out once and stored.
    """
    wh = Warehouse(spark, data_dir)
    if mart_dir:
        health = spark.read.parquet(f"{mart_dir}/mart_account_health.parquet")
        training = spark.read.parquet(f"{mart_dir}/mart_ml_training.parquet")
    else:
        tables = wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets
        health = stored(marts.account_health(*tables, report_date), "account-health")
        training = stored(marts.training_set(*tables, report_date), "training-rows")
    run_time = dt.datetime.now(dt.timezone.utc).isoformat()
    scores = stored(scoring.score_portfolio(spark, health, trained["bundle"], run_time, champion_leaves(trained)), "scores")
    version = write_version(upsert_predictions(wh.predictions, scores, run_time), f"{out_dir}/churn_predictions")
    record_versions(spark, out_dir, {"churn_predictions": version})
    steps.append(_step("score", "ok", version))
    try:
        predictions = spark.read.parquet(version)
        report = reported(drift.drift_report(training, health), "drift", f"{run_dir}/reports/drift")
        write_report(drift.drift_summary(training, health, predictions), f"{run_dir}/reports/drift_summary")
        drifted = report.where(F.col("psi") >= 0.2).count()
        steps.append(_step("drift", "ok" if drifted == 0 else "drift", f"{drifted} features with psi >= 0.2"))
    except Exception as exc:  # reported, never fatal
        steps.append(_step("drift", "error", repr(exc)[:500]))


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, report_date: str = REPORT_DATE, trees: int = 300,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Ingest -> marts -> checks -> train -> score -> drift, reporting each step's outcome.

    The day's CSV snapshots in ``snapshot_dir`` replace the warehouse's raw tables
    first; snapshots that break a constraint are reported and the stored tables
    used. New predictions become current in ``out_dir``: give the warehouse itself
    to publish them there. Marts, reports and the model go to a folder of this run.
    """
    out_dir = (out_dir or run_folder(spark, "daily-refresh")).rstrip("/")
    run_dir = f"{out_dir}/runs/{uuid.uuid4().hex}"
    steps: list[tuple[str, str, str]] = []
    if snapshot_dir:
        loads = ingest_snapshots(spark, snapshot_dir, data_dir, report_date).collect()  # one row per table
        bad = sum(r["violations"] for r in loads)
        steps.append(_step("ingest", "rejected" if bad else "ok", f"{len(loads)} snapshots, {bad} rows break a constraint"))
    mart_dir = f"{run_dir}/marts"
    model_results = reported(build_marts(spark, data_dir, mart_dir, report_date), "model-checks", f"{run_dir}/reports/model_checks")
    failed = model_results.where(~F.col("success")).count()
    steps.append(_step("build_marts", "ok" if failed == 0 else "checks_failed", f"{failed} model checks failed"))
    wh = Warehouse(spark, data_dir)
    raw_checks = quality.run_checks(spark, quality.raw_tables(wh), quality.RAW_SUITE)
    raw_results = reported(raw_checks, "raw-checks", f"{run_dir}/reports/raw_checks")
    write_report(quality.suite_totals(raw_results), f"{run_dir}/reports/raw_check_totals")
    raw_failed = raw_results.where(~F.col("success")).count()
    steps.append(_step("raw_checks", "ok" if raw_failed == 0 else "checks_failed", f"{raw_failed} raw checks failed"))
    training = spark.read.parquet(f"{mart_dir}/mart_ml_training.parquet")
    trained = train_churn_model(spark, data_dir, report_date, f"{run_dir}/model", trees, training)
    record_versions(spark, out_dir, {CHAMPION: trained["path"]})
    steps.append(_step("train", "ok", f"champion {trained['champion']} saved at {trained['path']}"))
    score_and_drift(spark, data_dir, out_dir, run_dir, trained, report_date, steps, mart_dir)
    return _summary(spark, steps)


def rescore_and_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, report_date: str = REPORT_DATE, trees: int = 300
) -> DataFrame:
    """Score with the saved champion (trained first if none exists), upsert, recompute drift.

    New predictions become current in ``out_dir``, which may be the warehouse itself.
    """
    out_dir = (out_dir or run_folder(spark, "rescore")).rstrip("/")
    steps: list[tuple[str, str, str]] = []
    trained = saved_champion(spark, data_dir, report_date, trees, out_dir)
    steps.append(_step("load_model", "ok", f"{trained['bundle'].model_name} {trained['bundle'].model_version}"))
    score_and_drift(spark, data_dir, out_dir, f"{out_dir}/runs/{uuid.uuid4().hex}", trained, report_date, steps)
    return _summary(spark, steps)


def rescore_and_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rescore_and_drift(spark, data_dir)
