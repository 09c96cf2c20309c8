"""Health of every account at the start of each month, from one pass over each fact table.

Every fact is placed in the months whose window covers it: an event in at most
two, an invoice or ticket in a few. So no month reads the tables again, and facts
dated later never change a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import clean_text, ts
from churnscope.operators.marts import REPORT_DATE, health_score, subscription_history
from churnscope.operators.staging import stage_events, stage_invoices, stage_tickets

FIRST_MONTH = "2025-02-01"


def _months(first: Column, last: Column, start: str, end: str) -> Column:
    """The first days of months from one date to another, both included, within the history."""
    begin = F.greatest(F.add_months(F.trunc(F.date_sub(first, 1), "month"), 1), F.lit(start).cast("date"))
    stop = F.least(F.trunc(last, "month"), F.to_date(ts(end)))
    every = F.sequence(begin, F.greatest(begin, stop), F.expr("interval 1 month"))
    return F.explode(F.when(begin <= stop, every)).alias("month_start")


def health_history(
    accounts: DataFrame, subscriptions: DataFrame, invoices: DataFrame, events: DataFrame, tickets: DataFrame,
    start: str = FIRST_MONTH, report_date: str = REPORT_DATE,
) -> DataFrame:
    """One row per month and account that was a customer then, with the score's change since the month before.

    Revenue, engagement, billing, support and score are those of the account-health
    mart at that month's start. ``start`` is the first of a month.
    """
    months = lambda first, last: _months(first, last, start, report_date)
    key = ["month_start", "account_id"]
    far = F.to_date(ts(report_date))

    signup, churned = F.col("signup_ts"), F.col("churned_ts")
    at = F.col("month_start").cast("timestamp")
    customers = (
        accounts.select("account_id", signup, churned, months(F.to_date(signup), F.coalesce(F.to_date(churned), far)))
        .where((signup <= at) & (churned.isNull() | (churned > at)))
        .select(*key).distinct()
    )
    versions = subscription_history(subscriptions)
    versions = versions.select("*", months(F.to_date("valid_from"), F.to_date("valid_to_eff")))
    mrr = versions.where((F.col("valid_from") <= at) & (at < F.col("valid_to_eff"))).groupBy(*key).agg(
        F.max(F.struct("valid_from", "subscription_id", "plan", "seats", "mrr")).alias("v")
    )
    day = F.col("event_date")
    activity = stage_events(events).groupBy("event_date", "account_id", "user_id").agg(F.count(F.lit(1)).alias("events"))
    engagement = activity.select("*", months(day, F.date_add(day, 30))).groupBy(*key).agg(
        F.sum("events").alias("events_30d"),
        F.count_distinct("user_id").alias("dau_30d_distinct"),
        F.count_distinct("event_date").alias("active_days_30d"),
    )
    issued, status = F.to_date("issued_ts"), clean_text("status")
    billing = stage_invoices(invoices).select("account_id", "status", months(issued, F.date_add(issued, 90))).groupBy(*key).agg(
        F.count_if(status == "overdue").alias("invoices_overdue_count"), F.count_if(status == "failed").alias("invoices_failed_count")
    )
    opened = F.to_date("opened_ts")
    # support is counted by whole opening months
    support = stage_tickets(tickets).select("account_id", "priority", months(opened, F.date_add(F.trunc(opened, "month"), 90)))
    support = support.groupBy(*key).agg(
        F.count(F.lit(1)).alias("tickets_90d"), F.count_if(clean_text("priority") == "urgent").alias("urgent_tickets_90d")
    )
    joined = customers
    for facts in (mrr, engagement, billing, support):
        joined = joined.join(facts, key, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    health = joined.select(
        *key,
        F.coalesce("v.mrr", F.lit(0)).cast("decimal(12,2)").alias("mrr"),
        count("events_30d"),
        count("dau_30d_distinct"),
        (F.coalesce("active_days_30d", F.lit(0)) / F.lit(30.0)).alias("stickiness_30d"),
        count("invoices_overdue_count"),
        count("invoices_failed_count"),
        count("tickets_90d"),
        count("urgent_tickets_90d"),
    ).withColumn("rule_based_health_score", health_score())
    before = F.lag("rule_based_health_score").over(Window.partitionBy("account_id").orderBy("month_start"))  # a row per month
    return health.withColumn("score_change", (F.col("rule_based_health_score") - before).cast("decimal(6,2)"))
