"""Access to the stored raw tables and written marts.

A warehouse folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Jobs that replace tables write new versions elsewhere and then record them, all
in one step, in ``<dir>/table_versions``; from then on readers find the new ones.
A table may also be stored in parts (hash buckets or days), each in a folder of its
own, so that a job writes only the parts that change. One job at a time may do so.
Reads are lazy, so filters and column choices made later reach the scan as
pushed filters and a pruned read schema.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import run_folder, use_utc

RAW_TABLES = ["accounts", "subscriptions", "invoices", "product_events", "tickets"]

VERSIONS = "table_versions"
VERSION_COLUMNS = "recorded_at string, table string, path string, part string, mark string, rows bigint"


class Part(NamedTuple):
    """One stored part of a table: its folder, a mark of its content and its number of rows."""

    path: str | None
    mark: str | None = None
    rows: int | None = None


REMOVED = Part(None)  # recorded for a part that a table no longer has


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def record_versions(
    spark: SparkSession, root: str, paths: dict[str, str], parts: dict[str, dict[str, Part]] | None = None
) -> None:
    """Make the given table paths, and parts of tables, current in a warehouse: all of them or none.

    One small file holds the whole switch. Earlier versions stay where they are,
    for jobs that still read them. A table's first parts take the place of its
    whole version; later ones replace only the parts of the same name.
    """
    at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    rows = [(at, table, path, None, None, None) for table, path in paths.items()]
    for table, changed in (parts or {}).items():
        rows += [(at, table, part.path, name, part.mark, part.rows) for name, part in changed.items()]
    frame = spark.createDataFrame(rows, VERSION_COLUMNS)
    frame.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{VERSIONS}")


def by_part(df: DataFrame, part: Column) -> DataFrame:
    """Rows laid out for ``write_parts``: few files per part, a very large part shared by several tasks."""
    return df.withColumn("part", part).hint("rebalance", "part")


def write_parts(root: str, table: str, df: DataFrame) -> str:
    """Write rows to a new folder, apart by their column ``part``; ``part_path`` finds each. Nothing becomes current yet."""
    folder = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}/{table}.parquet"
    df.write.option("compression", "zstd").partitionBy("part").parquet(folder)
    return folder


def part_path(folder: str, part: str) -> str:
    return f"{folder}/part={part}"


def write_tables(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], parts: dict[str, dict[str, Part]] | None = None
) -> None:
    """Replace tables of a warehouse: write new versions of all, then make them (and any written parts) current together."""
    folder = f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"
    paths = {name: f"{folder}/{name}.parquet" for name in tables}
    for name, df in tables.items():
        df.write.option("compression", "zstd").parquet(paths[name])
    record_versions(spark, root, paths, parts)


class Warehouse:
    """Lazy handles on the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    @cached_property
    def _current(self) -> dict[str, dict[str | None, Part]]:
        """The parts of every table that has been replaced, as they were when first asked for.

        A table stored whole has one part without a name.
        """
        found = read_if_stored(self.spark, f"{self.root}/{VERSIONS}", VERSION_COLUMNS)
        if found is None:
            return {}
        latest = found.groupBy("table", "part").agg(F.max(F.struct("recorded_at", "path", "mark", "rows")).alias("last"))
        records = latest.collect()  # one row per part
        whole = {r["table"]: r["last"]["recorded_at"] for r in records if r["part"] is None}
        tables: dict[str, dict[str | None, Part]] = {}
        for r in records:
            table, part, last = r["table"], r["part"], r["last"]
            if part is None or last["recorded_at"] > whole.get(table, ""):
                tables.setdefault(table, {})[part] = Part(last["path"], last["mark"], last["rows"])
        for parts in tables.values():
            if len(parts) > 1:
                parts.pop(None, None)  # newer parts take the place of the whole version
        return {table: {name: part for name, part in parts.items() if part.path} for table, parts in tables.items()}

    @property
    def versions(self) -> dict[str, str]:
        """Paths of the replaced tables that are stored whole."""
        return {table: parts[None].path for table, parts in self._current.items() if None in parts}

    @property
    def state(self) -> tuple[tuple[str, str], ...]:
        """Names the exact content of all replaced tables; it changes with every replacement."""
        return tuple(sorted((table, part.path) for table, parts in self._current.items() for part in parts.values()))

    def parts(self, name: str) -> dict[str, Part]:
        """The parts of a table by name; none when it is stored whole or not at all."""
        return {part: stored for part, stored in self._current.get(name, {}).items() if part is not None}

    def path(self, name: str) -> str:
        if self.parts(name):
            raise ValueError(f"{name} is stored in parts and has no single path")
        return self.versions.get(name, f"{self.root}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        parts = self.parts(name)
        return self.spark.read.parquet(*[p.path for p in parts.values()] if parts else [self.path(name)])

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def events(self) -> DataFrame:
        return self.table("product_events")

    @property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @property
    def predictions(self) -> DataFrame:
        return self.table("churn_predictions")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")

    @property
    def scoring_requests(self) -> DataFrame:
        return self.table("scoring_requests")

    @property
    def flow_runs(self) -> DataFrame:
        return self.table("flow_runs")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return the written table.

    The written table has no lineage: a lost executor costs a re-read, never a
    recomputation, and several later steps can read it without repeating work.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
