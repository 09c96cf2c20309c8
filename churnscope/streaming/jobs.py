"""Structured Streaming versions of ingestion, service metrics and scoring.

All streams read files as they land in a folder (arrival order), checkpoint
their progress, and can be stopped and restarted at any point:

* event ingestion appends each event id once, keeping its earliest delivery,
  to a table partitioned by event date;
* request metrics keep 5-minute windows in watermark-bounded state and emit
  each window once, when the watermark has passed it;
* record scoring numbers the records of each request across batches and writes
  each micro-batch idempotently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from churnscope.operators import operations, scoring
from churnscope.sources.tables import stored

LATENESS = "2 hours"
REQUEST_GROUPS = 4096


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source``: a folder, or a single file (watched in its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(source)


def _sink_has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(s.getPath().getName().startswith("event_date=") for s in fs.listStatus(p))


def ingest_events_batch(batch: DataFrame, sink: str) -> None:
    """Add the batch's events to the table, which holds the earliest delivery of each event id.

    New events are appended. Where a delivery turns out to be earlier than the
    stored one, that event's date is written anew. Only the table's folders of
    the batch's dates are read (deliveries of one event share its timestamp).
    Replaying a batch after a failure changes nothing.
    """
    spark = batch.sparkSession
    firsts = (
        batch.groupBy("event_id")
        .agg(F.min_by(F.struct(*[c for c in batch.columns if c != "event_id"]), F.col("created_at")).alias("r"))
        .select("event_id", "r.*")
        .withColumn("event_date", F.to_date("event_ts"))
    )
    if not _sink_has_data(spark, sink):
        _by_date(firsts).mode("append").parquet(sink)
        return
    dates = [r["event_date"] for r in firsts.select("event_date").distinct().collect()]  # one per day
    known = spark.read.parquet(sink).where(F.col("event_date").isin(dates)).select("event_id", F.col("created_at").alias("stored_at"))
    earlier = stored(firsts.join(known, "event_id").where("created_at < stored_at").drop("stored_at"), "earlier-deliveries")
    _by_date(firsts.join(known, "event_id", "left_anti")).mode("append").parquet(sink)
    changed = [r["event_date"] for r in earlier.select("event_date").distinct().collect()]
    if changed:
        others = spark.read.parquet(sink).where(F.col("event_date").isin(changed)).join(earlier, "event_id", "left_anti")
        anew = stored(others.unionByName(earlier), "event-dates")
        _by_date(anew).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(sink)


def _by_date(events: DataFrame) -> DataFrameWriter:
    """Few files per date, while a very large date is still shared by several tasks."""
    return events.hint("rebalance", "event_date").write.partitionBy("event_date")


def stream_ingest_events(
    spark: SparkSession, source: str, sink: str, checkpoint: str, schema, max_files: int | None = None
):
    """Start the event-ingestion stream (trigger: all data available now)."""
    events = read_stream(spark, source, schema, max_files)
    return (
        events.writeStream.foreachBatch(lambda df, _id: ingest_events_batch(df, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def request_windows(requests: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Watermarked, de-duplicated 5-minute windows with the given counts."""
    unique = requests.withWatermark("ts", LATENESS).dropDuplicatesWithinWatermark(["request_id"])
    windows = unique.groupBy(F.window("ts", operations.WINDOW).alias("w")).agg(*[count.alias(name) for name, count in counts.items()])
    return windows.withColumn("window_start", F.col("w.start")).drop("w")


def metric_counts() -> dict[str, Column]:
    return {"requests": F.count(F.lit(1)), "errors": F.count_if(operations.is_server_error(F.col("status")))}


def latency_counts() -> dict[str, Column]:
    buckets = operations.bucket_counts(F.col("duration_ms"))
    return {"requests": F.count(F.lit(1))} | {f"le_{i}": count for i, count in enumerate(buckets)}


def request_metrics(windows: DataFrame) -> DataFrame:
    requests, errors = F.col("requests"), F.col("errors")
    return windows.select(
        "window_start", "requests", "errors",
        (requests / operations.WINDOW_SECONDS).alias("rate"), operations.error_rate_expr(requests, errors).alias("error_rate"),
    )


def _start_window_stream(out: DataFrame, sink: str, checkpoint: str):
    """Append each window to the table once, when the watermark has passed it."""
    return (
        out.writeStream.outputMode("append").format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def open_windows(spark: SparkSession, checkpoint: str, counts: dict[str, Column]) -> DataFrame:
    """Counts so far of the windows that can still change, from the stream's saved state."""
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint)
    named = F.col("value").cast(f"struct<{', '.join(f'{name}: bigint' for name in counts)}>")  # kept in the order of the counts
    return state.select(F.col("key.window.start").alias("window_start"), named.alias("counts")).select("window_start", "counts.*")


def windows_so_far(spark: SparkSession, sink: str, checkpoint: str, counts: dict[str, Column], shown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All windows of a stream: the closed ones it has written and, as they stand, the open ones."""
    still_open = shown(open_windows(spark, checkpoint, counts))
    return spark.read.schema(still_open.schema).parquet(sink).unionByName(still_open)


def stream_request_metrics(
    spark: SparkSession, source: str, sink: str, checkpoint: str, schema, max_files: int | None = None
):
    """Start the request-metrics stream: rate and error rate per window."""
    windows = request_windows(read_stream(spark, source, schema, max_files), metric_counts())
    return _start_window_stream(request_metrics(windows), sink, checkpoint)


def stream_latency_quantiles(
    spark: SparkSession, source: str, sink: str, checkpoint: str, schema, max_files: int | None = None
):
    """Start the latency stream: p50/p95/p99 per window from bucket counts."""
    windows = request_windows(read_stream(spark, source, schema, max_files), latency_counts())
    return _start_window_stream(operations.latency_from_buckets(windows), sink, checkpoint)


def number_arriving_records(records: DataFrame) -> DataFrame:
    """``row_no`` of each record among all records of its request, also across batches and restarts.

    The stream's state keeps the number of records seen of each request, however
    late more of them arrive. Records are ordered by file and place in the file;
    files that arrive later come after those before. Requests are counted many at a
    time, in ``REQUEST_GROUPS`` groups, as each call of a Python function on state
    costs far more than a record.
    """
    request = F.coalesce(F.concat(F.lit("="), F.col("request_id").cast("string")), F.lit(""))
    packed = records.select(
        F.pmod(F.xxhash64("request_id"), F.lit(REQUEST_GROUPS)).alias("requests"), request.alias("request"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"),
        F.to_json(F.struct(*records.columns)).alias("record"),
    )

    def number(key, parts, seen):
        # tasks import nothing of this package
        import pandas

        arrived = pandas.concat(list(parts)).sort_values(["file", "place"])
        counts = dict(zip(*seen.get)) if seen.exists else {}
        before = arrived["request"].map(lambda r: counts.get(r, 0))
        row_no = before + arrived.groupby("request").cumcount().to_numpy()
        counts.update(zip(arrived["request"], (row_no + 1).tolist()))  # a request's last record has its highest number
        seen.update((list(counts), list(counts.values())))
        yield pandas.DataFrame({"record": arrived["record"], "row_no": row_no})

    numbered = packed.groupBy("requests").applyInPandasWithState(
        number, "record string, row_no int", "requests array<string>, records array<bigint>", "append", GroupStateTimeout.NoTimeout
    )
    return numbered.select(F.from_json("record", records.schema).alias("record"), "row_no").select("record.*", "row_no")


def score_batch(batch: DataFrame, batch_id: int, bundle, scores_sink: str, rejected_sink: str) -> None:
    """Score one micro-batch of numbered records; each batch goes to its own folder, so a replay overwrites itself."""
    numbered = stored(batch, "posted-records")
    scored = scoring.score_records(batch.sparkSession, numbered, bundle).drop("top_drivers")  # nothing is explained
    scored.write.mode("overwrite").parquet(f"{scores_sink}/batch={batch_id}")
    scoring.rejected_records(numbered).write.mode("overwrite").parquet(f"{rejected_sink}/batch={batch_id}")


def stream_score_requests(
    spark: SparkSession,
    source: str,
    scores_sink: str,
    rejected_sink: str,
    checkpoint: str,
    schema,
    bundle,
    max_files: int | None = None,
):
    """Start the scoring stream: valid records scored, invalid ones quarantined with errors."""
    records = number_arriving_records(read_stream(spark, source, schema, max_files))
    return (
        records.writeStream.foreachBatch(
            lambda df, batch_id: score_batch(df, batch_id, bundle, scores_sink, rejected_sink)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
