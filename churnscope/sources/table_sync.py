"""Bring stored raw tables up to date with a day's snapshots, writing only what changed.

Each table is stored in buckets by a hash of its key, with a digest of each
bucket's content. One pass over a snapshot gives its digests; only buckets whose
digest differs from the stored one are read, merged and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import ts
from churnscope.schemas import RAW_TABLE_NAMES
from churnscope.sources.snapshots import constraint_violations
from churnscope.sources.tables import REMOVED, Part, Warehouse, part_path, read_if_stored, record_versions, write_parts

SLOTS = 2**16  # the finest division of a table; buckets join whole slots
ROWS_PER_BUCKET = 2_000_000
TASKS_PER_BUCKET = 8  # at most so many tasks share a bucket, and write a file each
REPORTED_VIOLATIONS = 20


class ConstraintError(ValueError):
    """Snapshots that break a key, NOT NULL or account-reference constraint."""


def _slot(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def _digests(snapshot: DataFrame) -> dict[int, tuple[int, int, int]]:
    """Per slot: rows and two sums of row hashes, which no order of rows changes."""
    # a hash skips NULLs, so their places are hashed as well
    values = [*snapshot.columns, *[F.col(c).isNull() for c in snapshot.columns]]
    total = lambda value: F.sum(value.cast("decimal(20,0)"))
    slots = snapshot.groupBy(_slot(snapshot.columns[0]).alias("slot")).agg(
        F.count(F.lit(1)).alias("rows"), total(F.xxhash64(*values)).alias("a"), total(F.xxhash64(F.lit(1), *values)).alias("b")
    )
    return {r["slot"]: (r["rows"], int(r["a"]), int(r["b"])) for r in slots.collect()}  # at most SLOTS rows


def _bucket_count(rows: int, stored: int | None, rows_per_bucket: int) -> int:
    """A power of two; a stored table keeps its own until it is four times too small or too large."""
    wanted = 1
    while wanted < SLOTS and wanted * rows_per_bucket < rows:
        wanted *= 2
    return stored if stored and wanted / 4 < stored < wanted * 4 else wanted


def merge_by_bucket(fresh: DataFrame, before: DataFrame, count: int) -> DataFrame:
    """One row per key of either table, laid out by ``part``, the name of its bucket among ``count``.

    ``_new``: the row comes from ``fresh``; ``_all_new``: ``before`` lacks its key;
    ``_first``: the earliest ``created_at`` there. One shuffle brings a key's rows
    together in the tasks that can write its bucket.
    """
    key = fresh.columns[0]
    known = before.select(key, F.col("created_at").alias("_first"), F.lit(False).alias("_new"))
    both = fresh.withColumn("_new", F.lit(True)).unionByName(known, allowMissingColumns=True)
    part = F.concat((_slot(key) % count).cast("string"), F.lit(f"-of-{count}"))
    piece = F.floor(_slot(key) / count) % TASKS_PER_BUCKET
    laid_out = both.withColumn("part", part).withColumn("_piece", piece).repartition("part", "_piece")
    same_key = Window.partitionBy("part", "_piece", key).orderBy(F.desc("_new"))
    all_rows = same_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return laid_out.withColumns({
        "_place": F.row_number().over(same_key), "_first": F.min("_first").over(all_rows), "_all_new": F.min("_new").over(all_rows),
    }).where("_place = 1")


def _write_changes(
    wh: Warehouse, table: str, snapshot: DataFrame, slots: dict[int, tuple[int, int, int]], now: str, rows_per_bucket: int
) -> tuple[dict[str, Part], tuple[int, int, int, int]]:
    """Write the buckets that differ from the stored ones; return them with the table's counts."""
    key = snapshot.columns[0]
    stored = wh.parts(table)
    stored_count = int(next(iter(stored)).split("-of-")[1]) if stored else None
    count = _bucket_count(sum(rows for rows, _, _ in slots.values()), stored_count, rows_per_bucket)
    buckets: dict[str, tuple[int, int, int]] = {}
    for slot, sums in slots.items():
        name = f"{slot % count}-of-{count}"
        buckets[name] = tuple(x + y for x, y in zip(buckets.get(name, (0, 0, 0)), sums))
    marks = {name: f"{a}:{b}" for name, (_, a, b) in buckets.items()}
    same = {n for n, part in stored.items() if marks.get(n) == part.mark and buckets[n][0] == part.rows}
    unchanged = sum(buckets[n][0] for n in same)
    rows_after = sum(rows for rows, _, _ in buckets.values())
    changed = {n: REMOVED for n in stored if n not in same} | {n: Part(None, marks[n], buckets[n][0]) for n in buckets if n not in same}
    if not changed:
        return {}, (0, unchanged, 0, rows_after)

    if stored:
        replaced = [part.path for n, part in stored.items() if n not in same]
        before = wh.spark.read.parquet(*replaced) if replaced else None
    else:
        before = read_if_stored(wh.spark, wh.path(table))
    if before is None:
        before = snapshot.limit(0).withColumn("created_at", ts(now))
    bucket = _slot(key) % count
    numbers = [int(n.split("-of-")[0]) for n in changed if n.endswith(f"-of-{count}")]
    fresh = snapshot if len(same) == 0 else snapshot.where(bucket.isin(numbers))
    merged = merge_by_bucket(fresh, before, count)
    # rows are counted in the tasks that write them, so a task run again counts once
    counts = Observation(f"sync of {table}")
    counted = merged.observe(
        counts,
        F.count_if(F.col("_all_new")).alias("inserted"),
        F.count_if(F.col("_new") & ~F.col("_all_new")).alias("updated"),
        F.count_if(~F.col("_new")).alias("deleted"),
    )
    synced = counted.where("_new").select(*snapshot.columns, F.coalesce("_first", ts(now)).alias("created_at"), "part")
    folder = write_parts(wh.root, table, synced)
    found = counts.get
    parts = {n: Part(part_path(folder, n), p.mark, p.rows) if p.mark else REMOVED for n, p in changed.items()}
    return parts, (found["inserted"], found["updated"] + unchanged, found["deleted"], rows_after)


def sync_raw_tables(
    spark: SparkSession, warehouse_dir: str, snapshots: dict[str, DataFrame], now: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Make the stored raw tables equal to their snapshots, all of them or none.

    ``snapshots`` maps stored table names to rows without ``created_at``. Keys
    stored before keep theirs, new ones get ``now``. An empty snapshot leaves its
    table as it is. Raises ``ConstraintError`` before anything is written if a
    snapshot repeats a key, lacks a required value or names an unknown account.

    Returns one row per table: keys only in the snapshot (inserted), in both
    (updated), only in the stored table (deleted), and rows stored afterwards.
    """
    wh = Warehouse(spark, warehouse_dir)
    digests = {table: _digests(snapshot) for table, snapshot in snapshots.items()}
    filled = {table: snapshots[table] for table in snapshots if digests[table]}
    checked = dict(filled)
    if "accounts" not in checked:
        checked = {"accounts": wh.accounts.drop("created_at").distinct()} | checked
    broken = constraint_violations(checked).limit(REPORTED_VIOLATIONS).collect() if filled else []
    if broken:
        raise ConstraintError("; ".join(f"{r['table']} {r['row_key']}: {r['violation']} {r['column'] or ''}".strip() for r in broken))

    changes, rows = {}, []
    for table in [t for t in RAW_TABLE_NAMES.values() if t in snapshots]:
        if table in filled:
            changes[table], counts = _write_changes(wh, table, filled[table], digests[table], now, rows_per_bucket)
        else:
            counts = (0, 0, 0, wh.table(table).count())
        rows.append((table, *counts))
    if any(changes.values()):
        record_versions(spark, warehouse_dir, {}, changes)
    return spark.createDataFrame(rows, "table string, inserted bigint, updated bigint, deleted bigint, rows_after bigint")
