"""Operational analytics: table volumes, load activity, job runs and service-level metrics.

Service metrics are computed from the scoring service's request log
``(request_id, ts, handler, status, duration_ms, batch_size)`` in 5-minute
tumbling windows aligned to the epoch; job metrics from the run log
``(run_id, flow_name, status, start_ts, end_ts)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import seconds_between, ts
from churnscope.operators.ranking import attach_row

WINDOW = "5 minutes"
WINDOW_SECONDS = 300.0
# Latency histogram bucket upper bounds in milliseconds (a final +Inf bucket is implied).
LATENCY_BUCKETS_MS = [5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000]
QUANTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


def table_volumes(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows per table (repeats included), largest first, plus a 'total' row last."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("table").asc())).cast("int")
    )  # one row per table
    total = counts.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("table"), "rows", F.lit(len(tables) + 1).cast("int").alias("rank")
    )
    return ranked.unionByName(total)


def _whole_minutes(start: Column, end: Column) -> Column:
    return F.floor(seconds_between(start, end) / 60.0).cast("bigint")


def ingestion_activity(accounts: DataFrame, predictions: DataFrame, now: str = "2026-06-01 06:00:00") -> DataFrame:
    """Accounts loaded in the last and previous 24 h, predictions in 24 h, minutes since the last update."""
    t = ts(now)
    day = F.expr("interval 24 hours")
    acc = accounts.groupBy("account_id").agg(F.max("created_at").alias("created_at"))
    loads = acc.agg(
        F.count_if((F.col("created_at") > t - day) & (F.col("created_at") <= t)).alias("loaded_24h"),
        F.count_if((F.col("created_at") > t - day - day) & (F.col("created_at") <= t - day)).alias("loaded_prev_24h"),
        F.max("created_at").alias("_last_load"),
    )
    preds = predictions.agg(
        F.count_if((F.col("predicted_at") > t - day) & (F.col("predicted_at") <= t)).alias("predictions_24h"),
        F.max("predicted_at").alias("_last_prediction"),
    )
    both = attach_row(loads, preds)
    last = F.coalesce(F.col("_last_prediction"), F.col("_last_load"))
    return both.select(
        "loaded_24h",
        "loaded_prev_24h",
        "predictions_24h",
        F.coalesce(_whole_minutes(last, t), F.lit(9999)).cast("bigint").alias("minutes_since_update"),
    )


def latest_runs(runs: DataFrame, last: int) -> DataFrame:
    """The ``last`` runs with the latest start (ties by run_id descending)."""
    return runs.orderBy(F.col("start_ts").desc(), F.col("run_id").desc()).limit(last)


def run_stats(runs: DataFrame, last: int = 50) -> DataFrame:
    """Share of completed runs and their mean minutes over the latest runs."""
    recent = latest_runs(runs, last)
    done = F.col("status") == "COMPLETED"
    minutes = seconds_between(F.col("start_ts"), F.col("end_ts")) / 60.0
    return recent.agg(
        F.count(F.lit(1)).alias("runs"),
        F.bround(100.0 * F.count_if(done) / F.count(F.lit(1)), 1).alias("success_pct"),
        F.bround(F.avg(F.when(done & F.col("end_ts").isNotNull(), minutes)), 1).alias("mean_minutes"),
    )


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (shipped copies of a request are identical)."""
    return requests.dropDuplicates(["request_id"])


def _window_start(col: str = "ts") -> Column:
    return F.window(col, WINDOW).start


def request_rate(requests: DataFrame) -> DataFrame:
    """Requests and requests per second per 5-minute window, per handler and 'all'."""
    per_handler = (
        unique_requests(requests)
        .groupBy(_window_start().alias("window_start"), "handler")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    overall = per_handler.groupBy("window_start").agg(F.sum("requests").cast("bigint").alias("requests")).select(
        "window_start", F.lit("all").alias("handler"), "requests"
    )
    return per_handler.unionByName(overall).withColumn("rate", F.col("requests") / WINDOW_SECONDS)


def bucket_counts(duration: Column) -> list[Column]:
    """Cumulative bucket counts: requests with duration <= each finite bound."""
    return [F.count_if(duration <= b).alias(f"le_{i}") for i, b in enumerate(LATENCY_BUCKETS_MS)]


def histogram_quantile(q: float, total: Column, cumulative: list[Column]) -> Column:
    """Quantile from cumulative bucket counts, interpolated linearly inside its bucket.

    The target rank is q * total; the first bucket whose cumulative count
    reaches it holds the quantile. The first bucket starts at 0, and a rank
    beyond the last finite bucket reports that bucket's bound.
    """
    rank = F.lit(q) * total
    expr = None
    for i, bound in enumerate(LATENCY_BUCKETS_MS):
        lower = 0.0 if i == 0 else float(LATENCY_BUCKETS_MS[i - 1])
        below = F.lit(0) if i == 0 else cumulative[i - 1]
        value = F.lit(lower) + (F.lit(float(bound)) - F.lit(lower)) * (rank - below) / (cumulative[i] - below)
        cond = cumulative[i] >= rank
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(float(LATENCY_BUCKETS_MS[-1])))


def latency_from_buckets(counts: DataFrame) -> DataFrame:
    """Quantile columns from a frame holding ``requests`` and cumulative ``le_i`` counts."""
    cumulative = [F.col(f"le_{i}") for i in range(len(LATENCY_BUCKETS_MS))]
    return counts.select(
        "window_start",
        "requests",
        *[histogram_quantile(q, F.col("requests"), cumulative).alias(name) for name, q in QUANTILES.items()],
    )


def latency_quantiles(requests: DataFrame) -> DataFrame:
    """p50, p95 and p99 latency per 5-minute window from histogram buckets."""
    counts = (
        unique_requests(requests)
        .groupBy(_window_start().alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), *bucket_counts(F.col("duration_ms")))
    )
    return latency_from_buckets(counts)


def is_server_error(status: Column) -> Column:
    return status.between(500, 599)


def error_rate(requests: DataFrame) -> DataFrame:
    """Server-error rate per 5-minute window; the request rate is floored at 0.001/s."""
    counts = (
        unique_requests(requests)
        .groupBy(_window_start().alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_server_error(F.col("status"))).alias("errors"))
    )
    return counts.withColumn("error_rate", error_rate_expr(F.col("requests"), F.col("errors")))


def error_rate_expr(requests: Column, errors: Column) -> Column:
    return (errors / WINDOW_SECONDS) / F.greatest(requests / WINDOW_SECONDS, F.lit(0.001))


def error_budget(
    requests: DataFrame, now: str = "2026-06-01 00:00:00", days: int = 30, slo: float = 0.995
) -> DataFrame:
    """Remaining error budget and uptime over the last ``days`` against an availability objective."""
    t = ts(now)
    recent = unique_requests(requests.where((F.col("ts") >= t - F.make_interval(days=F.lit(days))) & (F.col("ts") < t)))
    counts = recent.agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_server_error(F.col("status"))).alias("errors")
    )
    share = F.col("errors") / F.greatest(F.col("requests"), F.lit(1))
    with_share = counts.withColumn("error_share", share)
    return with_share.select(
        "requests",
        "errors",
        "error_share",
        # rounded, so that a budget used up exactly reads 0
        F.round(F.lit(1.0) - F.col("error_share") / F.lit(1.0 - slo), 12).alias("budget_left"),
        (F.lit(1.0) - F.col("error_share")).alias("uptime"),
    )


def job_health_status(
    runs: DataFrame,
    accounts: DataFrame,
    predictions: DataFrame,
    now: str = "2026-06-01 06:00:00",
    last: int = 5,
    degraded_minutes: int = 360,
    watch_minutes: int = 180,
) -> DataFrame:
    """incident / degraded / watch / ok from recent run failures and data staleness."""
    failed = latest_runs(runs, last).agg(
        F.count_if(F.col("status").isin("FAILED", "CRASHED")).alias("failed_recent")
    )
    staleness = ingestion_activity(accounts, predictions, now).select(
        F.col("minutes_since_update").alias("staleness_minutes")
    )
    both = attach_row(failed, staleness)
    status = (
        F.when(F.col("failed_recent") > 0, "incident")
        .when(F.col("staleness_minutes") > degraded_minutes, "degraded")
        .when(F.col("staleness_minutes") > watch_minutes, "watch")
        .otherwise("ok")
    )
    return both.select(status.alias("status"), F.col("failed_recent").cast("bigint"), "staleness_minutes")
