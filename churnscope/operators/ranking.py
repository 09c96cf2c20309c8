"""Exact global ranks and running sums without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead the rows
are range-partitioned on the full ordering (Spark samples the keys to pick
balanced boundaries; a unique tie-breaker column keeps a hot score value from
collapsing into one partition), numbered or summed inside each partition, and
shifted by the totals of all earlier partitions. The per-partition totals have
one row per partition, so they are broadcast.

Spark draws the boundaries from a sample, anew for every shuffle. The numbered
rows and the totals must agree on them, so the partitioned rows are written once
and both are read from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.sources.tables import stored

_PART = "_range_part"


def _partitioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()), "ranges")


def running_totals(
    df: DataFrame, order: list[Column], sums: dict[str, Column], partitions: int | None = None
) -> DataFrame:
    """Add inclusive running sums (by ``order``) of each expression in ``sums``.

    ``order`` must be a total order (end it with a unique key) for the result to
    be deterministic.
    """
    parted = _partitioned(df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()]), order, partitions)
    within = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted.select("*", *[F.sum(f"_v_{name}").over(within).alias(f"_l_{name}") for name in sums])
    totals = parted.groupBy(_PART).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums]
    )
    joined = local.join(F.broadcast(offsets), _PART)
    out = joined.select(
        *df.columns, *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).alias(name) for name in sums]
    )
    return out


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Add a zero-based position in ``order`` (a total order) as column ``name``."""
    ranked = running_totals(df, order, {name: F.lit(1).cast("bigint")}, partitions)
    return ranked.withColumn(name, F.col(name) - 1)


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str, name: str = "version") -> DataFrame:
    """Add to each fact the last version of its ``key`` that began at or before its own time.

    ``versions`` are ordered by ``since``; at most one may begin at any instant of
    a key. The version is added as the struct ``name``, NULL where there is none.
    Facts keep all their columns, also those with a NULL key or time.

    Facts and versions are merged in (key, time) order over all tasks, and each
    fact takes the version carried forward to it. A task's first facts take the
    last version of the tasks before. So neither the facts nor the versions of
    one key have to fit in a task, and no pair of them is ever formed.
    """
    no_version = F.lit(None).cast(versions.schema)
    no_fact = F.lit(None).cast(facts.schema)
    merged = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_is_fact"), F.lit(0).cast("bigint").alias("_spread"),
        no_fact.alias("_fact"), F.struct("*").alias("_version"),
    ).unionByName(facts.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_is_fact"), F.xxhash64("*").alias("_spread"),
        F.struct("*").alias("_fact"), no_version.alias("_version"),
    ))
    order = [F.col(c) for c in ("_key", "_at", "_is_fact", "_spread")]
    parted = _partitioned(merged, order, None)

    version = F.when(F.col("_is_fact") == 0, F.struct("_key", "_version"))
    so_far = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = parted.select(_PART, "_key", "_at", "_is_fact", "_fact", F.last(version, ignorenulls=True).over(so_far).alias("_here"))
    last = parted.groupBy(_PART).agg(F.max_by(version, F.when(F.col("_is_fact") == 0, F.struct("_key", "_at"))).alias("_last"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    earlier = last.select(_PART, F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    found = F.coalesce("_here", "_earlier")
    of_key = F.when((found["_key"] == F.col("_key")) & F.col("_at").isNotNull(), found["_version"])
    return carried.where("_is_fact = 1").join(F.broadcast(earlier), _PART).select("_fact.*", of_key.alias(name))


def attach_row(base: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``base``.

    The single row is read as a scalar subquery (no join, no cartesian product).
    An empty ``one_row`` gives NULLs.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return base.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """Linear interpolation written as numpy writes it, so edges agree to the last bit."""
    return F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)


def exact_percentiles(
    long_df: DataFrame, key: str, value: str, tiebreak: list[str], probs: list[float]
) -> DataFrame:
    """Exact linear-interpolation percentiles of ``value`` per ``key``, fully distributed.

    Values are numbered in (key, value, tiebreak) order with the range-partitioned
    numbering; only the rows at the needed positions (two per percentile) are then
    looked up, so no group of values is ever held in one task. Returns
    ``(key, q_index, q, quantile)`` with NULL-free values only.
    """
    vals = long_df.where(F.col(value).isNotNull())
    numbered = global_row_number(vals.select(key, value, *tiebreak), [F.col(key), F.col(value), *[F.col(c) for c in tiebreak]], "_g")
    bounds = numbered.groupBy(key).agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # one row per (key, percentile): bounds has one row per key and qs is a short literal list
    needed = bounds.select(key, "_first", "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q_index"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)
    ])).alias("p")).select(key, "_first", "_n", "p.q_index", "p.q")
    h = (F.col("_n") - 1).cast("double") * F.col("q")
    needed = needed.select(
        key, "q_index", "q", "_first",
        F.floor(h).cast("bigint").alias("_lo"),
        F.ceil(h).cast("bigint").alias("_hi"),
        (h - F.floor(h)).alias("_t"),
    )
    lo = numbered.select(F.col("_g").alias("_glo"), F.col(value).alias("_vlo"))
    hi = numbered.select(F.col("_g").alias("_ghi"), F.col(value).alias("_vhi"))
    picked = (
        needed.join(lo, F.col("_first") + F.col("_lo") == F.col("_glo"))
        .join(hi, F.col("_first") + F.col("_hi") == F.col("_ghi"))
    )
    return picked.select(key, "q_index", "q", _lerp(F.col("_vlo"), F.col("_vhi"), F.col("_t")).alias("quantile"))
