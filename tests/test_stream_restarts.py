"""Every stream, stopped and resumed over several files, gives the rows of the batch job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope.operators import operations, scoring
from churnscope.streaming import jobs


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "source"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")


def in_parts(df, source, n, run):
    """Write ``df`` in its stored order as ``n`` files, with a run of the stream after each."""
    rows = df.coalesce(1).withColumn("_at", F.monotonically_increasing_id()).cache()
    size = -(-rows.count() // n)
    for i in range(n):
        rows.where((F.col("_at") >= i * size) & (F.col("_at") < (i + 1) * size)).drop("_at").coalesce(1).write.parquet(f"{source}/{i}")
        run().awaitTermination()


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("start, counts, shown, batch", [
    (jobs.stream_request_metrics, jobs.metric_counts, jobs.request_metrics,
     lambda r: operations.error_rate(r).join(operations.request_rate(r).where("handler = 'all'").select("window_start", "rate"), "window_start")),
    (jobs.stream_latency_quantiles, jobs.latency_counts, operations.latency_from_buckets, operations.latency_quantiles),
])
def test_each_window_is_written_once_and_open_ones_are_read_from_the_state(spark, sf0001, folders, start, counts, shown, batch):
    source, sink, checkpoint = folders
    requests = spark.read.parquet(f"{sf0001}/api_requests.parquet")
    in_parts(requests, source, 3, lambda: start(spark, f"{source}/*", sink, checkpoint, requests.schema))
    closed, everything = spark.read.parquet(sink), jobs.windows_so_far(spark, sink, checkpoint, counts(), shown)
    assert closed.count() == closed.select("window_start").distinct().count() < everything.count()
    assert rows_of(everything) == rows_of(batch(requests).select(*everything.columns))


def test_records_of_a_request_are_numbered_across_files_and_restarts(spark, sf0001, folders):
    source, sink, checkpoint = folders
    records = spark.read.parquet(f"{sf0001}/scoring_requests.parquet")

    def run():
        numbered = jobs.number_arriving_records(jobs.read_stream(spark, f"{source}/*", records.schema, 1))
        return numbered.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    in_parts(records, source, 4, run)
    got, want = spark.read.parquet(sink), scoring.number_records(records)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_requests_are_counted_many_at_a_time(spark, sf0001, folders, monkeypatch):
    source, sink, checkpoint = folders
    monkeypatch.setattr(jobs, "REQUEST_GROUPS", 4)
    records = spark.read.parquet(f"{sf0001}/scoring_requests.parquet")
    runs = []

    def run():
        numbered = jobs.number_arriving_records(jobs.read_stream(spark, f"{source}/*", records.schema, 1))
        runs.append(numbered.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        return runs[-1]

    in_parts(records, source, 2, run)
    assert max(p["stateOperators"][0]["numRowsTotal"] for q in runs for p in q.recentProgress) == 4
    got, want = spark.read.parquet(sink), scoring.number_records(records)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_an_earlier_delivery_that_arrives_late_replaces_the_stored_one(spark, folders):
    source, sink, checkpoint = folders
    schema = "event_id string, account_id string, user_id string, event_type string, event_ts timestamp, properties string, created_at timestamp"
    day, hour = dt.datetime(2026, 5, 1), dt.timedelta(hours=1)
    event = lambda i, arrived: (i, "a", "u", "login", day, f"delivered {arrived}", day + arrived * hour)
    for n, rows in enumerate([[event("x", 5), event("y", 1)], [event("x", 2), event("y", 3), event("z", 9)], [event("x", 2)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/{n}")
        jobs.stream_ingest_events(spark, f"{source}/*", sink, checkpoint, spark.createDataFrame([], schema).schema).awaitTermination()
    table = spark.read.parquet(sink)
    assert {(r.event_id, r.properties) for r in table.collect()} == {("x", "delivered 2"), ("y", "delivered 1"), ("z", "delivered 9")}
    assert table.count() == 3
