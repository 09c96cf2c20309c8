"""What a company owes the people behind its records: erasure, access and limited retention.

Jobs that delete write new versions of the tables and switch to them in one step.
The versions before stay readable until an operator removes them from
``<warehouse>/versions``; an erasure is complete only then.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from io import TextIOWrapper
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import ts
from churnscope.sources.tables import RAW_TABLES, Part, Warehouse, stored, write_tables

PERSONAL_TABLES = [*RAW_TABLES, "churn_predictions"]
AUDIT_LOG = "audit_log"
REDACTED = "[redacted]"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
UNSAFE_IN_FOLDER = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""  # what Spark writes as %XX in the names of partition folders
RECORDS_PER_TASK = 50_000  # exported records read back by one task


class Retention(NamedTuple):
    """How long a table's rows are kept after the time in ``column``."""

    column: str
    months: int = 0
    days: int = 0


RETENTION = {
    "product_events": Retention("event_ts", months=13),
    "tickets": Retention("closed_ts", months=36),
    "churn_predictions": Retention("predicted_at", days=90),
    "invoices": Retention("issued_ts", months=120),
    "subscriptions": Retention("valid_to", months=120),
}


def erase_accounts(spark: SparkSession, warehouse_dir: str, requests: DataFrame, actor: str, at: str) -> DataFrame:
    """Delete everything stored about the requested accounts, keeping their account rows without the name.

    All tables change together, and with them the audit log gets one entry per
    erased account. Requests for accounts that aren't stored change nothing.
    Returns each table's rows before and after, and those deleted (of accounts:
    redacted). Marts built earlier have to be built again.
    """
    wh = Warehouse(spark, warehouse_dir)
    asked = requests.select("account_id").where("account_id IS NOT NULL").distinct().withColumn("_erase", F.lit(True))
    kept, counts = {}, {}
    for table in PERSONAL_TABLES:
        rows = wh.table(table)
        counts[table] = Observation(f"erasure from {table}")
        # counted in the tasks that write the rows, so a task run again counts once
        marked = rows.join(asked, "account_id", "left").observe(
            counts[table], F.count(F.lit(1)).alias("rows"), F.count_if("_erase").alias("erased")
        )
        if table == "accounts":
            name = F.when(F.col("_erase"), REDACTED).otherwise(F.col("company_name"))
            kept[table] = marked.withColumn("company_name", name).select(*rows.columns)
        else:
            kept[table] = marked.where(F.col("_erase").isNull()).select(*rows.columns)
    run = uuid.uuid4().hex
    entries = f"{wh.root}/versions/{run}/{AUDIT_LOG}.parquet"
    erased = wh.accounts.select("account_id").distinct().join(asked, "account_id", "left_semi")
    erased.select(
        F.lit(actor).alias("actor"), F.lit("erase").alias("action"), F.col("account_id").alias("target"), ts(at).alias("at")
    ).write.parquet(entries)
    write_tables(spark, warehouse_dir, kept, {AUDIT_LOG: {run: Part(entries)}})
    found = {table: (seen.get["rows"], seen.get["erased"]) for table, seen in counts.items()}
    report = [(t, rows, gone, rows if t == "accounts" else rows - gone) for t, (rows, gone) in found.items()]
    return spark.createDataFrame(report, "table string, rows_before bigint, rows_erased bigint, rows_after bigint")


def account_records(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Every distinct stored row of the requested accounts, as a JSON object with all its columns.

    Times are ISO 8601 in UTC with microseconds, numbers keep all digits, and text is as stored.
    """
    asked = requests.select("account_id").distinct()
    found = None
    for table in PERSONAL_TABLES:
        rows = wh.table(table)
        record = F.to_json(F.struct(*rows.columns), JSON_OPTIONS)
        rows = rows.join(asked, "account_id", "left_semi").select(
            "account_id", F.lit(table).alias("source"), F.col(rows.columns[0]).cast("string").alias("record_id"), record.alias("record")
        )
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()


def export_account_data(wh: Warehouse, requests: DataFrame, path: str) -> DataFrame:
    """Write the requested accounts' records as JSON lines, a folder per account; return them as written.

    Tasks write the accounts' files, list them, and read them back from that list, so
    the cost of a further account doesn't depend on how many folders there are.
    ``path`` may be any location that pyarrow reaches. Unfinished files are kept
    apart from the accounts' folders.
    """
    columns = ["account_id", "source", "record_id", "record"]
    lines = account_records(wh, requests).select("account_id", F.to_json(F.struct(*columns)).alias("line"))
    apart = lines.hint("rebalance", "account_id").sortWithinPartitions("account_id")
    files = stored(apart.mapInArrow(_account_writer(path), "file string, records bigint"), "account-files")
    total = files.agg(F.sum("records")).first()[0] or 0
    read = files.select("file").repartition(1 + total // RECORDS_PER_TASK).mapInArrow(_line_reader(path), "line string")
    return read.select(F.from_json("line", ", ".join(f"{c} string" for c in columns)).alias("r")).select("r.*")


def _account_writer(path: str):
    """A task that writes rows ``(account_id, line)``, sorted by account, to a file per account and lists the files."""
    unsafe, listed_at_once = UNSAFE_IN_FOLDER, 10_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        name = f"part-{TaskContext.get().partitionId():05d}.json"  # a task run again replaces its files
        unfinished = f"{root}/_unfinished/{uuid.uuid4().hex}"
        store.create_dir(f"{root}/_unfinished", recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        files, counts = [], []

        def listed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64())], names=["file", "records"])

        for account, records in groupby(rows, itemgetter(0)):
            count = 0
            with store.open_output_stream(unfinished, buffer_size=1 << 16) as sink:
                for count, (_, line) in enumerate(records, 1):
                    sink.write(f"{line}\n".encode())
            value = re.sub(unsafe, lambda c: f"%{ord(c[0]):02X}", account) or "__HIVE_DEFAULT_PARTITION__"
            folder = f"account={value}"
            store.create_dir(f"{root}/{folder}")
            store.move(unfinished, f"{root}/{folder}/{name}")
            files.append(f"{folder}/{name}")
            counts.append(count)
            if len(files) == listed_at_once:
                yield listed()
                files.clear()
                counts.clear()
        yield listed()

    return run


def _line_reader(path: str):
    """A task that reads the lines of listed files, some thousand at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)

        def lines() -> Iterator[str]:
            for batch in batches:
                for file in batch.column(0).to_pylist():
                    with store.open_input_stream(f"{root}/{file}") as source:
                        yield from TextIOWrapper(source, encoding="utf-8", newline="\n")

        found = lines()
        while some := list(islice(found, 5_000)):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], names=["line"])

    return run


def _expired(period: Retention, now: str) -> Column:
    limit = ts(now) - F.make_interval(months=F.lit(period.months), days=F.lit(period.days))
    return F.coalesce(F.col(period.column) < limit, F.lit(False))


def enforce_retention(
    spark: SparkSession, warehouse_dir: str, now: str, guard: float = 0.01, periods: dict[str, Retention] = RETENTION
) -> DataFrame:
    """Delete rows past their table's retention period, unless that is more than a share ``guard`` of the table.

    Such a table is left as it is and reported as blocked, for someone to look
    at; the others are cleaned together. A row without a time never expires, and
    one exactly at the limit is kept. Tables without expired rows aren't written.
    """
    wh = Warehouse(spark, warehouse_dir)
    report, cleaned = [], {}
    for table, period in periods.items():
        expired = _expired(period, now)
        rows, gone = wh.table(table).agg(F.count(F.lit(1)), F.count_if(expired)).first()
        blocked = gone > guard * rows
        if gone and not blocked:
            cleaned[table] = wh.table(table).where(~expired)
        report.append((table, rows, gone, blocked, 0 if blocked else gone))
    if cleaned:
        write_tables(spark, warehouse_dir, cleaned)
    return spark.createDataFrame(report, "table string, rows_before bigint, expired bigint, blocked boolean, deleted bigint")
