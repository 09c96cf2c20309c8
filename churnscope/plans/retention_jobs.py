"""Jobs over retention, product use and account health through time.

Each takes a session and a warehouse folder and returns a lazy DataFrame; the
health history is written and returned as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import health_history as history
from churnscope.operators import retention
from churnscope.operators.marts import REPORT_DATE
from churnscope.plans.marts_jobs import mrr_monthly_job
from churnscope.sources.tables import Warehouse, stored


def cohort_retention_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return retention.cohort_retention(mrr_monthly_job(spark, data_dir, report_date=report_date))


def annual_retention_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return retention.annual_retention(mrr_monthly_job(spark, data_dir, report_date=report_date))


def monthly_active_users_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return retention.monthly_active_users(Warehouse(spark, data_dir).events, report_date)


def feature_usage_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    return retention.feature_usage(Warehouse(spark, data_dir).events, report_date)


def health_history_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    months = history.health_history(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date=report_date)
    return stored(months, "health-history")
