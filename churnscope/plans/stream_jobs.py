"""Runnable streaming jobs over a warehouse folder.

Each job streams a stored table as its file source, runs until all available
data is processed (``availableNow``), and returns the sink read back as a
table. Sinks and checkpoints live in a fresh folder under the shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.operations import latency_from_buckets
from churnscope.plans.model_jobs import train_churn_model
from churnscope.session import run_folder
from churnscope.sources.tables import Warehouse
from churnscope.streaming import jobs

EVENT_COLUMNS = ["event_id", "account_id", "user_id", "event_type", "event_ts", "properties", "created_at"]


def stream_ingest_events_job(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    folder = run_folder(spark, "stream-events")
    query = jobs.stream_ingest_events(
        spark, wh.path("product_events"), f"{folder}/table", f"{folder}/checkpoint", wh.events.schema, max_files
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table").select(*EVENT_COLUMNS)


def stream_request_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    folder = run_folder(spark, "stream-requests")
    query = jobs.stream_request_metrics(
        spark, wh.path("api_requests"), f"{folder}/table", f"{folder}/checkpoint", wh.api_requests.schema
    )
    query.awaitTermination()
    return jobs.windows_so_far(spark, f"{folder}/table", f"{folder}/checkpoint", jobs.metric_counts(), jobs.request_metrics)


def stream_latency_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    folder = run_folder(spark, "stream-latency")
    query = jobs.stream_latency_quantiles(
        spark, wh.path("api_requests"), f"{folder}/table", f"{folder}/checkpoint", wh.api_requests.schema
    )
    query.awaitTermination()
    return jobs.windows_so_far(spark, f"{folder}/table", f"{folder}/checkpoint", jobs.latency_counts(), latency_from_buckets)


def stream_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    trained = train_churn_model(spark, data_dir)
    folder = run_folder(spark, "stream-scoring")
    query = jobs.stream_score_requests(
        spark,
        wh.path("scoring_requests"),
        f"{folder}/scores",
        f"{folder}/rejected",
        f"{folder}/checkpoint",
        wh.scoring_requests.schema,
        trained["bundle"],
    )
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/scores").select(
        "request_id", "row_no", "account_id", "churn_probability", "churn_risk_score", "churn_risk_tier"
    )


def rejected_requests(folder: str, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(f"{folder}/rejected").select("request_id", "row_no", "account_id", F.col("errors"))
