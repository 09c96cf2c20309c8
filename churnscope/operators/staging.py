"""Staging projections of the raw tables.

Raw loads may repeat rows (exact copies) and product events may be delivered
twice. Staging removes those repeats once, so every later count is per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import clean_text, days_between, hours_between


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """One row per distinct account row, with the staging column names and a churn flag."""
    return accounts.distinct().select(
        "account_id",
        "company_name",
        "industry",
        "country",
        F.col("plan").alias("current_plan"),
        F.col("seats").alias("current_seats"),
        "signup_ts",
        "churned_ts",
        F.col("acquisition_ch").alias("acquisition_channel"),
        F.col("churned_ts").isNotNull().alias("is_churned"),
        F.col("created_at").alias("ingested_at"),
    )


def distinct_account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id").distinct()


def stage_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscription versions with ``is_active`` = no recorded end."""
    return subscriptions.select(
        "subscription_id",
        "account_id",
        "plan",
        "seats",
        "mrr",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_active"),
    )


def stage_invoices(invoices: DataFrame) -> DataFrame:
    """Distinct invoices with fractional days taken to pay (paid invoices only)."""
    base = invoices.drop("created_at").distinct()
    return base.select(
        "invoice_id",
        "account_id",
        "amount",
        "issued_ts",
        "paid_ts",
        "status",
        F.when(
            (clean_text("status") == "paid") & F.col("paid_ts").isNotNull(),
            days_between("issued_ts", "paid_ts"),
        ).alias("days_to_pay"),
    )


def stage_events(events: DataFrame) -> DataFrame:
    """One row per event_id with its UTC event date; payload and arrival time dropped.

    Repeated deliveries of an event differ only in arrival time, so keeping any
    one of them is exact. The de-duplication shuffles on event_id, which is
    uniformly spread even when one account produces a large share of events.
    Events that are staged already are returned as they are.
    """
    if "event_date" in events.columns:
        return events
    return (
        events.select("event_id", "account_id", "user_id", "event_type", "event_ts")
        .dropDuplicates(["event_id"])
        .withColumn("event_date", F.to_date("event_ts"))
    )


def stage_tickets(tickets: DataFrame) -> DataFrame:
    """Distinct tickets with fractional hours to close (NULL while open)."""
    base = tickets.drop("created_at").distinct()
    return base.select(
        "ticket_id",
        "account_id",
        "category",
        "opened_ts",
        "closed_ts",
        "priority",
        "csat",
        hours_between("opened_ts", "closed_ts").alias("hours_to_close"),
    )
