"""Jobs for portfolio risk, evaluation of stored scores, quality checks, drift and operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import strip_space
from churnscope.operators import drift, evaluation, marts, operations, portfolio, quality
from churnscope.operators.marts import REPORT_DATE
from churnscope.sources.reports import reported
from churnscope.sources.tables import RAW_TABLES, Warehouse, stored

OPS_NOW = "2026-06-01 06:00:00"


def _health(wh: Warehouse, report_date: str = REPORT_DATE) -> DataFrame:
    return marts.account_health(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)


def _training(wh: Warehouse, report_date: str = REPORT_DATE) -> DataFrame:
    return marts.training_set(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)


# ------------------------------------------------------------------ portfolio

def account_risk_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return portfolio.account_risk(_health(wh, report_date), wh.predictions, report_date)


def primary_driver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.primary_driver(account_risk_job(spark, data_dir))


def account_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.account_drivers(Warehouse(spark, data_dir).predictions)


def recommended_action_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.recommended_action(account_risk_job(spark, data_dir))


def risk_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.risk_exposure(account_risk_job(spark, data_dir))


def tier_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.tier_summary(account_risk_job(spark, data_dir))


def top_risk_accounts_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return portfolio.top_risk_accounts(account_risk_job(spark, data_dir), k)


def filter_portfolio_job(
    spark: SparkSession, data_dir: str, tier: str | None = None, plan: str | None = "pro", mrr_range=(100, 5000)
) -> DataFrame:
    return portfolio.filter_portfolio(account_risk_job(spark, data_dir), tier, plan, mrr_range)


def health_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.health_bands(_health(Warehouse(spark, data_dir)))


def latest_batch_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.latest_batch_stats(Warehouse(spark, data_dir).predictions)


def score_distribution_job(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    return portfolio.score_distribution(Warehouse(spark, data_dir).predictions, bins)


def tier_by_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = Warehouse(spark, data_dir).predictions.select(
        "account_id", (F.col("churn_risk_score").cast("double") / 100).alias("p")
    )
    return portfolio.tier_by_rank(preds).select("account_id", "rank", "tier")


# ----------------------------------------------------------------- evaluation

def scored_labels(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    """Churn-cohort accounts with their label and stored probability (0 when unscored)."""
    wh = Warehouse(spark, data_dir)
    labels = marts.churn_labels(wh.accounts, report_date)
    p = wh.predictions.select("account_id", (F.col("churn_risk_score").cast("double") / 100).alias("p"))
    return labels.join(p, "account_id", "left").select(
        F.col("account_id").alias("id"),
        F.col("is_churned").cast("int").alias("label"),
        F.coalesce("p", F.lit(0.0)).alias("score"),
    )


def model_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reported(evaluation.model_report(scored_labels(spark, data_dir)), "model-quality")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored churn scores against the rule-based health score, over all accounts and per segment."""
    wh = Warehouse(spark, data_dir)
    stored_score = wh.predictions.select("account_id", (F.col("churn_risk_score").cast("double") / 100).alias("p"))
    rows = _training(wh).join(stored_score, "account_id", "left")
    tidy = lambda column: F.coalesce(F.nullif(F.lower(strip_space(column)), F.lit("")), F.lit("unknown"))
    segments = {"plan": "current_plan", "industry": "industry", "country": "country", "channel": "acquisition_channel"}
    groups = [(F.lit("all"), F.lit("all")), *[(F.lit(name), tidy(column)) for name, column in segments.items()]]
    scores = [("stored", F.coalesce("p", F.lit(0.0))), ("rules", 1 - marts.health_score().cast("double") / 100)]
    scored = rows.select(
        F.col("account_id").alias("id"), F.col("is_churned").cast("int").alias("label"),
        F.explode(F.array(*[F.struct(F.lit(name).alias("model"), score.alias("score")) for name, score in scores])).alias("m"),
        F.array(*[F.struct(dimension.alias("dimension"), value.alias("value")) for dimension, value in groups]).alias("groups"),
    ).select("id", "label", "m.*", F.inline("groups"))
    return evaluation.grouped_model_reports(scored, ["model", "dimension", "value"])


def bootstrap_ci_job(spark: SparkSession, data_dir: str, resamples: int = 1000, seed: int = 42) -> DataFrame:
    return evaluation.bootstrap_ci(scored_labels(spark, data_dir), resamples=resamples, seed=seed)


def confusion_at_k_job(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return evaluation.confusion_at_k(scored_labels(spark, data_dir), k)


def classification_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return evaluation.classification_quality(wh.predictions, wh.accounts)


# -------------------------------------------------------------------- quality

def run_raw_quality_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 raw-table checks; results and pass and fail totals are also written as JSON."""
    wh = Warehouse(spark, data_dir)
    results = reported(quality.run_checks(spark, quality.raw_tables(wh), quality.RAW_SUITE), "raw-checks")
    reported(quality.suite_totals(results), "raw-check-totals")
    return results


def suite_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw-table checks passed and failed."""
    return quality.suite_totals(run_raw_quality_suite_job(spark, data_dir))


def quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_scorecard(run_raw_quality_suite_job(spark, data_dir))


def mrr_reconciliation_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnscope.plans.marts_jobs import mrr_movements_job

    return quality.mrr_reconciliation_check(mrr_movements_job(spark, data_dir))


def future_events_check_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return quality.future_events_check(Warehouse(spark, data_dir).events, report_date)


def subscription_overlap_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.subscription_overlap_check(Warehouse(spark, data_dir).subscriptions)


def churned_open_subscription_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return quality.churned_open_subscription_check(wh.accounts, wh.subscriptions)


def freshness_check_job(spark: SparkSession, data_dir: str, now: str = OPS_NOW) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return quality.freshness_check({name: wh.table(name) for name in RAW_TABLES}, now)


# ---------------------------------------------------------------------- drift

def drift_report_job(spark: SparkSession, data_dir: str, approximate: bool = False) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    training, health = stored(_training(wh), "training-set"), stored(_health(wh), "account-health")
    reported(drift.drift_summary(training, health, wh.predictions), "drift-summary")
    return reported(drift.drift_report(training, health, approximate=approximate), "drift")


def drift_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and churn rates of the training population and today's active accounts."""
    wh = Warehouse(spark, data_dir)
    return drift.drift_summary(_training(wh), _health(wh), wh.predictions)


def approx_psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_report_job(spark, data_dir, approximate=True)


def feature_drift_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return drift.feature_drift_tests(_training(wh), _health(wh))


def target_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return drift.target_drift(_training(wh), _health(wh), wh.predictions)


def drift_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.drift_status(drift_report_job(spark, data_dir))


def retrain_signal_job(spark: SparkSession, data_dir: str, now: str = REPORT_DATE) -> DataFrame:
    return drift.retrain_signal(drift_report_job(spark, data_dir), Warehouse(spark, data_dir).predictions, now)


# ----------------------------------------------------------------- operations

def table_volumes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return operations.table_volumes({name: wh.table(name) for name in RAW_TABLES})


def ingestion_activity_job(spark: SparkSession, data_dir: str, now: str = OPS_NOW) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return operations.ingestion_activity(wh.accounts, wh.predictions, now)


def run_stats_job(spark: SparkSession, data_dir: str, last: int = 50) -> DataFrame:
    return operations.run_stats(Warehouse(spark, data_dir).flow_runs, last)


def request_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.request_rate(Warehouse(spark, data_dir).api_requests)


def latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.latency_quantiles(Warehouse(spark, data_dir).api_requests)


def error_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.error_rate(Warehouse(spark, data_dir).api_requests)


def error_budget_job(spark: SparkSession, data_dir: str, now: str = REPORT_DATE) -> DataFrame:
    return operations.error_budget(Warehouse(spark, data_dir).api_requests, now)


def job_health_status_job(spark: SparkSession, data_dir: str, now: str = OPS_NOW) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return operations.job_health_status(wh.flow_runs, wh.accounts, wh.predictions, now)
