"""Jobs over the staging views, marts and revenue analytics.

Each job takes a session and a warehouse folder (one Parquet dataset per raw
table) and returns a lazy DataFrame; nothing is collected. The two account marts
are written and returned as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import marts, revenue, staging
from churnscope.operators.marts import REPORT_DATE, SPINE_START
from churnscope.sources.tables import Warehouse, stored


def stage_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_accounts(Warehouse(spark, data_dir).accounts)


def stage_subscriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_subscriptions(Warehouse(spark, data_dir).subscriptions)


def stage_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_invoices(Warehouse(spark, data_dir).invoices)


def stage_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_events(Warehouse(spark, data_dir).events)


def stage_tickets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_tickets(Warehouse(spark, data_dir).tickets)


def dim_account_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return marts.dim_account(Warehouse(spark, data_dir).accounts, report_date)


def dim_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_industry(Warehouse(spark, data_dir).accounts)


def subscription_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.subscription_history(Warehouse(spark, data_dir).subscriptions)


def subscription_as_of_job(spark: SparkSession, data_dir: str, at: str = REPORT_DATE) -> DataFrame:
    history = marts.subscription_history(Warehouse(spark, data_dir).subscriptions)
    return marts.subscription_as_of(history, at)


def mrr_monthly_job(
    spark: SparkSession, data_dir: str, start: str = SPINE_START, report_date: str = REPORT_DATE
) -> DataFrame:
    history = marts.subscription_history(Warehouse(spark, data_dir).subscriptions)
    return marts.mrr_monthly(history, start, report_date)


def mrr_movements_job(
    spark: SparkSession, data_dir: str, start: str = SPINE_START, report_date: str = REPORT_DATE
) -> DataFrame:
    return marts.mrr_movements(mrr_monthly_job(spark, data_dir, start, report_date))


def billing_schedule_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return marts.billing_schedule(Warehouse(spark, data_dir).subscriptions, report_date)


def account_engagement_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return marts.account_engagement(wh.accounts, wh.events, report_date)


def billing_history_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return marts.billing_history(wh.accounts, wh.invoices, report_date)


def engagement_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.engagement_daily(Warehouse(spark, data_dir).events)


def tickets_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.tickets_monthly(Warehouse(spark, data_dir).tickets)


def support_rollup_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return marts.support_rollup(marts.tickets_monthly(Warehouse(spark, data_dir).tickets), report_date)


def account_health_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    health = marts.account_health(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)
    return stored(health, "account-health")


def churn_labels_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return marts.churn_labels(Warehouse(spark, data_dir).accounts, report_date)


def training_set_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    training = marts.training_set(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)
    return stored(training, "training-set")


def stable_account_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stable_account_keys(Warehouse(spark, data_dir).accounts)


# ------------------------------------------------------------------ revenue

def mrr_waterfall_job(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    return revenue.mrr_waterfall(mrr_movements_job(spark, data_dir), months)


def revenue_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_kpis(mrr_waterfall_job(spark, data_dir))


def top_movements_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return revenue.top_movements(mrr_movements_job(spark, data_dir), Warehouse(spark, data_dir).accounts, k)


def latest_mrr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month and its total MRR."""
    return revenue.latest_mrr(mrr_monthly_job(spark, data_dir))


def mrr_trend_job(spark: SparkSession, data_dir: str, now: str = REPORT_DATE, months: int = 12) -> DataFrame:
    return revenue.mrr_trend(mrr_monthly_job(spark, data_dir), now, months)


def movement_pivot_job(spark: SparkSession, data_dir: str, now: str = REPORT_DATE, months: int = 6) -> DataFrame:
    return revenue.movement_pivot(mrr_movements_job(spark, data_dir), now, months)


def logo_churn_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.logo_churn_rate(mrr_movements_job(spark, data_dir))


def reconcile_billing_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    """What each subscription version should have been charged against what was invoiced and paid.

    Invoices that no version covers are listed in a table of this run.
    """
    wh = Warehouse(spark, data_dir)
    matched = stored(marts.match_invoices(wh.subscriptions, wh.invoices, report_date), "matched-invoices")
    stored(matched.where(F.col("subscription_id").isNull()), "uncovered-invoices")
    return marts.reconcile_billing(wh.subscriptions, matched, report_date)
