"""Revenue analytics over MRR movements: waterfall, KPIs, top movers, trends and logo churn.

Month-level outputs have one row per month, so after the per-month
aggregation every remaining step (ordering, lag over months) touches a few
hundred rows at most, whatever the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import ts

MOVEMENT_TYPES = ["new", "expansion", "contraction", "churn"]


def _sum_delta(kind: str, sign: int = 1):
    d = F.when(F.col("movement_type") == kind, F.col("delta_mrr"))
    total = F.coalesce(F.sum(d), F.lit(0))
    return (total if sign > 0 else -total).cast("decimal(33,2)")


def mrr_waterfall(movements: DataFrame, months: int = 12) -> DataFrame:
    """Per month: starting, new, expansion, contraction, churned (losses positive), ending, net new."""
    per_month = movements.groupBy("month_start").agg(
        F.sum("prev_mrr").cast("decimal(32,2)").alias("starting_mrr"),
        _sum_delta("new").alias("new_mrr"),
        _sum_delta("expansion").alias("expansion_mrr"),
        _sum_delta("contraction", -1).alias("contraction_mrr"),
        _sum_delta("churn", -1).alias("churned_mrr"),
        F.sum("mrr").cast("decimal(32,2)").alias("ending_mrr"),
    )
    latest = per_month.orderBy(F.col("month_start").desc()).limit(months)
    return latest.select(
        "month_start",
        "starting_mrr",
        "new_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_mrr",
        "ending_mrr",
        (F.col("ending_mrr") - F.col("starting_mrr")).cast("decimal(33,2)").alias("net_new_mrr"),
    )


def revenue_kpis(waterfall: DataFrame) -> DataFrame:
    """Latest month: gross MRR, net new, growth, quick ratio and net revenue retention."""
    by_month = Window.orderBy("month_start")  # at most `months` rows: one tiny partition is fine

    def d(name: str):
        return F.col(name).cast("double")

    with_prev = waterfall.withColumn("_prev_end", F.lag(d("ending_mrr")).over(by_month)).withColumn(
        "_rn", F.row_number().over(Window.orderBy(F.col("month_start").desc()))
    )
    growth = F.when(F.col("_prev_end").isNull(), F.lit(0.0)).otherwise(
        (d("ending_mrr") - F.col("_prev_end")) / F.greatest(F.col("_prev_end"), F.lit(1.0))
    )
    return with_prev.where(F.col("_rn") == 1).select(
        "month_start",
        d("ending_mrr").alias("gross_mrr"),
        d("net_new_mrr").alias("net_new_mrr"),
        growth.alias("mrr_growth"),
        ((d("new_mrr") + d("expansion_mrr")) / F.greatest(d("churned_mrr") + d("contraction_mrr"), F.lit(1.0))).alias(
            "quick_ratio"
        ),
        (
            (d("starting_mrr") + d("expansion_mrr") - d("contraction_mrr") - d("churned_mrr"))
            / F.greatest(d("starting_mrr"), F.lit(1.0))
        ).alias("nrr"),
    )


def top_movements(movements: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The latest month's k largest non-steady movements by |delta|, with company names."""
    latest = movements.agg(F.max("month_start")).scalar()
    moves = movements.where((F.col("month_start") == latest) & (F.col("movement_type") != "steady"))
    top = moves.orderBy(F.abs("delta_mrr").desc(), F.col("account_id").asc()).limit(k)
    names = accounts.select("account_id", "company_name").distinct()
    ranked = top.join(names, "account_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.abs("delta_mrr").desc(), F.col("account_id").asc())).cast("int"),
    )
    return ranked.select(
        "rank",
        "month_start",
        "account_id",
        F.coalesce("company_name", "account_id").alias("company_name"),
        "movement_type",
        "prev_mrr",
        "mrr",
        "delta_mrr",
    )


def latest_mrr(monthly: DataFrame) -> DataFrame:
    """The last month present and its total MRR, as one row (NULLs without any month)."""
    latest = monthly.agg(F.max("month_start")).scalar()
    in_latest = monthly.where(F.col("month_start") == latest)
    return in_latest.agg(F.max("month_start").alias("month_start"), F.sum("mrr").cast("decimal(22,2)").alias("total_mrr"))


def mrr_trend(monthly: DataFrame, now: str = "2026-06-01 00:00:00", months: int = 12) -> DataFrame:
    """Total MRR per month since now - months (NULL mrr ignored)."""
    since = F.add_months(F.to_date(ts(now)), -months)
    return (
        monthly.where(F.col("month_start") >= since)
        .groupBy("month_start")
        .agg(F.sum("mrr").cast("decimal(22,2)").alias("total_mrr"))
    )


def movement_pivot(movements: DataFrame, now: str = "2026-06-01 00:00:00", months: int = 6) -> DataFrame:
    """Signed delta per month and movement type (columns), NULL when a type is absent."""
    since = F.add_months(F.to_date(ts(now)), -months)
    recent = movements.where((F.col("month_start") >= since) & (F.col("movement_type") != "steady"))
    pivoted = recent.groupBy("month_start").pivot("movement_type", MOVEMENT_TYPES).agg(F.sum("delta_mrr"))
    return pivoted.select("month_start", *[F.col(t).cast("decimal(33,2)").alias(t) for t in MOVEMENT_TYPES])


def logo_churn_rate(movements: DataFrame) -> DataFrame:
    """Churned accounts over the previous month's active (non-churn) accounts."""
    per_month = movements.groupBy("month_start").agg(
        F.count_distinct(F.when(F.col("movement_type") == "churn", F.col("account_id"))).alias("churned_accounts"),
        F.count_distinct(F.when(F.col("movement_type") != "churn", F.col("account_id"))).alias("active_accounts"),
    )
    prev_active = F.lag("active_accounts").over(Window.orderBy("month_start"))  # one row per month
    return per_month.select(
        "month_start",
        "churned_accounts",
        "active_accounts",
        F.when(prev_active > 0, F.col("churned_accounts") / prev_active).alias("logo_churn_rate"),
    )
