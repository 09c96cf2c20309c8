"""How much of the customer base stays: cohorts, annual recurring revenue, active users and feature adoption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import ts
from churnscope.operators.marts import REPORT_DATE

MONEY = "decimal(32,2)"


def paying_accounts(monthly: DataFrame) -> DataFrame:
    """``month_start, account_id, mrr`` of the accounts with revenue, from the monthly versions in force."""
    total = F.sum(F.coalesce("mrr", F.lit(0).cast("decimal(12,2)"))).cast("decimal(22,2)")
    return monthly.groupBy("month_start", "account_id").agg(total.alias("mrr")).where("mrr > 0")


def _share(part, whole):
    return F.when(whole > 0, part.cast("double") / whole.cast("double"))


def cohort_retention(monthly: DataFrame) -> DataFrame:
    """Accounts and revenue left of each starting month's cohort, for every month since.

    An account belongs to the first month in which it pays; one that returns counts
    in its old cohort again. Months in which nobody of a cohort is left have zeros.
    """
    paying = paying_accounts(monthly)
    starts = paying.groupBy("account_id").agg(F.min(F.struct("month_start", "mrr")).alias("s")).select(
        "account_id", F.col("s.month_start").alias("cohort_month"), F.col("s.mrr").alias("first_mrr")
    )
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    left = paying.join(starts, "account_id").groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.sum("mrr").cast(MONEY).alias("mrr"),
        F.sum(F.least("mrr", "first_mrr")).cast(MONEY).alias("kept"),
    )
    last = monthly.agg(F.max("month_start")).scalar()
    cohorts = starts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("accounts"), F.sum("first_mrr").cast(MONEY).alias("first_mrr"))
    every_month = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))))
    none = F.lit(0).cast(MONEY)
    mrr, kept, active = F.coalesce("mrr", none), F.coalesce("kept", none), F.coalesce("active_accounts", F.lit(0).cast("bigint"))
    return every_month.join(left, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "accounts",
        active.alias("active_accounts"),
        mrr.alias("mrr"),
        _share(active, F.col("accounts")).alias("logo_retention"),
        _share(mrr, F.col("first_mrr")).alias("net_retention"),
        _share(kept, F.col("first_mrr")).alias("gross_retention"),
    )


def annual_retention(monthly: DataFrame) -> DataFrame:
    """Annual recurring revenue per month, with net and gross retention of the revenue of twelve months before.

    Each account's revenue is placed in its own month and in the month a year
    later, so one aggregation compares both. Months up to the last one follow also
    where every account has left.
    """
    paying = paying_accounts(monthly)
    zero = F.lit(0).cast("decimal(22,2)")
    now = paying.select("month_start", "account_id", F.col("mrr").alias("now"), zero.alias("then"))
    year_ago = paying.select(F.add_months("month_start", 12).alias("month_start"), "account_id", zero.alias("now"), F.col("mrr").alias("then"))
    accounts = now.unionByName(year_ago).groupBy("month_start", "account_id").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    had = F.col("then") > 0
    totals = accounts.groupBy("month_start").agg(
        F.sum("now").alias("mrr"),
        F.sum("then").alias("then"),
        F.sum(F.when(had, F.col("now"))).alias("still"),
        F.sum(F.least("now", "then")).alias("kept"),
    )
    months = monthly.select("month_start").distinct()
    last = monthly.agg(F.max("month_start")).scalar()
    months = months.unionByName(months.select(F.add_months("month_start", 1).alias("month_start"))).where(F.col("month_start") <= last).distinct()
    return months.join(totals, "month_start", "left").select(
        "month_start",
        (F.coalesce("mrr", F.lit(0)) * 12).cast("decimal(34,2)").alias("arr"),
        F.coalesce("then", F.lit(0)).cast(MONEY).alias("starting_mrr"),
        _share(F.col("still"), F.col("then")).alias("nrr"),
        _share(F.col("kept"), F.col("then")).alias("grr"),
    )


def monthly_active_users(events: DataFrame, report_date: str = REPORT_DATE) -> DataFrame:
    """Distinct users and accounts per UTC month, mean daily users over all its days, and stickiness.

    Only distinct values are counted, so repeated deliveries need no removal.
    """
    seen = events.where(F.col("event_ts") < ts(report_date)).select(F.to_date("event_ts").alias("day"), "user_id", "account_id").distinct()
    months = seen.groupBy(F.trunc("day", "month").alias("month_start")).agg(
        F.count_distinct("user_id").alias("mau"),
        F.count_distinct(F.struct("day", "user_id")).alias("user_days"),
        F.count_distinct("account_id").alias("active_accounts"),
    )
    avg_dau = F.col("user_days") / F.day(F.last_day("month_start"))
    return months.select(
        "month_start", "mau", avg_dau.alias("avg_dau"), (avg_dau / F.col("mau")).alias("stickiness"), "active_accounts"
    )


def used_feature(properties: str = "properties"):
    """The text under ``feature`` of a valid JSON object; NULL for anything else.

    The parser ignores what follows a complete value. Inside a list and inside an
    object such a rest is an error or a second entry, and no rest closes both.
    """
    text = F.col(properties)
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"only":'), text, F.lit("}")))
    feature = F.variant_get(in_list, "$[0].feature", "variant")
    whole = F.variant_get(in_list, "$[1]", "variant").isNull() & (
        F.size(F.map_keys(F.try_variant_get(in_object, "$", "map<string,variant>"))) == 1
    )
    return F.when(whole & (F.schema_of_variant(feature) == "STRING"), F.variant_get(feature, "$", "string"))


def feature_usage(events: DataFrame, report_date: str = REPORT_DATE) -> DataFrame:
    """Uses, users and accounts of each product feature per UTC month, and the share of active accounts that used it."""
    month = F.trunc(F.to_date("event_ts"), "month").alias("month_start")
    past = events.where(F.col("event_ts") < ts(report_date))
    active = past.groupBy(month).agg(F.count_distinct("account_id").alias("active"))  # one row per month
    used = past.select(month, "event_id", "user_id", "account_id", used_feature().alias("feature")).where(F.col("feature").isNotNull())
    usage = used.groupBy("month_start", "feature").agg(
        F.count_distinct("event_id").alias("uses"), F.count_distinct("user_id").alias("users"), F.count_distinct("account_id").alias("accounts")
    )
    return usage.join(active, "month_start").select(
        "month_start", "feature", "uses", "users", "accounts", (F.col("accounts") / F.col("active")).alias("adoption")
    )
