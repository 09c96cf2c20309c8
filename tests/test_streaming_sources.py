"""Streams survive a stop and restart; snapshots round-trip; syncs are idempotent."""

import tempfile

from pyspark.sql import functions as F

from churnscope.operators import operations
from churnscope.sources import predictions
from churnscope.streaming import jobs


def test_request_metrics_stream_restarts_to_batch_result(spark, sf0001):
    requests = spark.read.parquet(f"{sf0001}/api_requests.parquet")
    base = tempfile.mkdtemp(prefix="stream-req-")
    src = f"{base}/source"
    # stage the first half in shipping (file) order, run, then add the rest and
    # resume from the checkpoint
    ranked = requests.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    ranked = ranked.withColumn("_h", (F.col("_pos") >= requests.count() // 2).cast("int")).drop("_pos")
    ranked.where(F.col("_h") == 0).drop("_h").coalesce(1).write.parquet(f"{src}/a")
    q = jobs.stream_request_metrics(spark, f"{src}/*", f"{base}/sink", f"{base}/ckpt", requests.schema)
    q.awaitTermination()
    ranked.where(F.col("_h") != 0).drop("_h").coalesce(1).write.parquet(f"{src}/b")
    q = jobs.stream_request_metrics(spark, f"{src}/*", f"{base}/sink", f"{base}/ckpt", requests.schema)
    q.awaitTermination()
    streamed = {r.window_start: (r.requests, r.errors) for r in jobs.windows_so_far(spark, f"{base}/sink", f"{base}/ckpt", jobs.metric_counts(), jobs.request_metrics).collect()}
    batch = {r.window_start: (r.requests, r.errors) for r in operations.error_rate(requests).collect()}
    assert streamed == batch


def test_event_ingestion_keeps_each_event_once_across_restarts(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/product_events.parquet")
    base = tempfile.mkdtemp(prefix="stream-evt-")
    src = f"{base}/source"
    events.coalesce(1).write.parquet(f"{src}/a")
    # the same deliveries arrive again in a later file
    events.limit(50).coalesce(1).write.parquet(f"{src}/b")
    for _ in range(2):
        q = jobs.stream_ingest_events(spark, f"{src}/*", f"{base}/table", f"{base}/ckpt", events.schema, max_files=1)
        q.awaitTermination()
    stored = spark.read.parquet(f"{base}/table")
    assert stored.count() == events.select("event_id").distinct().count()
    assert stored.groupBy("event_id").count().where("count > 1").count() == 0
    earliest = events.groupBy("event_id").agg(F.min("created_at").alias("first"))
    mismatched = stored.join(earliest, "event_id").where(F.col("created_at") != F.col("first"))
    assert mismatched.count() == 0


def _accounts(spark, rows):
    return spark.createDataFrame(rows, "account_id string, plan string, created_at timestamp")


def test_upsert_predictions_replaces_batch_accounts_only(spark):
    import datetime as dt

    stored = spark.createDataFrame(
        [("a", 10.0, "low", "m", "v1", None, dt.datetime(2026, 5, 1)), ("b", 90.0, "critical", "m", "v1", None, dt.datetime(2026, 5, 1))],
        "account_id string, churn_risk_score double, churn_risk_tier string, model_name string, model_version string, top_drivers string, predicted_at timestamp",
    ).withColumn("churn_risk_score", F.col("churn_risk_score").cast("decimal(5,2)"))
    batch = spark.createDataFrame([("b", 20.0, "low", "n", "v2", None)], "account_id string, churn_risk_score double, churn_risk_tier string, model_name string, model_version string, top_drivers string")
    out = {r.account_id: r for r in predictions.upsert_predictions(stored, batch, "2026-06-01 04:00:00").collect()}
    assert out["a"].model_version == "v1" and out["b"].model_version == "v2"
    assert out["b"].predicted_at == dt.datetime(2026, 6, 1, 4)
