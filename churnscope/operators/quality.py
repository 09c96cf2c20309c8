"""Data-quality checks that run as fused aggregations.

Every check yields one result row ``(table, check, column, success, observed,
n)``. Checks on the same table are evaluated in a single aggregation pass
(one scan, one job), and a check that cannot be evaluated -- unknown kind,
missing column, bad argument -- becomes a failed row instead of an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnscope.functions.columns import clean_text, hours_between, ts
from churnscope.schemas import CHANNELS, EVENT_TYPES, INVOICE_STATUSES, PLANS, PRIORITIES

RESULT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("observed", T.LongType()),
    T.StructField("n", T.LongType()),
])


@dataclass(frozen=True)
class Check:
    """One declared check: table, kind, column and keyword arguments."""

    table: str
    kind: str
    column: str | None = None
    args: dict[str, Any] = field(default_factory=dict)


def _num(col: str) -> Column:
    """Numeric view of a column: non-numbers and NaN become NULL."""
    c = F.col(col).try_cast("double")
    return F.when(~F.isnan(c), c)


def _exprs(check: Check, df: DataFrame) -> tuple[Column, Column, Column]:
    """(success, observed, n) aggregate expressions for one check."""
    kind, col, a = check.kind, check.column, check.args
    rows = F.count(F.lit(1))
    if kind == "row_count_between":
        lo, hi = a.get("min", 0), a.get("max")
        ok = rows >= lo if hi is None else rows.between(lo, hi)
        return ok, rows, rows
    if kind == "column_exists":
        present = col in df.columns
        return F.lit(present), F.lit(1 if present else 0).cast("bigint"), rows
    missing = {col or a.get("later")} - set(df.columns)
    if missing:
        raise KeyError(f"columns {missing} not in table {check.table!r}")
    c = F.col(col or a["later"])
    if kind == "not_null":
        bad = c.isNull()
        if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(c)
        observed = F.count_if(bad)
        return observed == 0, observed, rows
    if kind == "unique":
        # rows beyond the first per value; NULL values count as equal to each other
        observed = rows - F.count_distinct(F.struct(c))
        return observed == 0, observed, rows
    if kind == "in_set":
        values = list(a["values"])
        bad = c.isNull() | ~c.isin(values) if a.get("null_fails", True) else c.isNotNull() & ~c.isin(values)
        observed = F.count_if(bad)
        return observed == 0, observed, rows
    if kind == "between":
        lo, hi, mostly = a.get("min"), a.get("max"), float(a.get("mostly", 1.0))
        x = _num(col)
        out_of_range = F.lit(False)
        if lo is not None:
            out_of_range = out_of_range | (x < lo)
        if hi is not None:
            out_of_range = out_of_range | (x > hi)
        bad_expr = x.isNotNull() & out_of_range
        measured = F.count(x) if a.get("ignore_missing", False) else rows
        observed = F.count_if(bad_expr)
        return (1 - observed / F.greatest(measured, F.lit(1))) >= mostly, observed, rows
    if kind == "pair_order":
        other = F.col(a["earlier"])
        or_equal = a.get("or_equal", True)
        both = c.isNotNull() & other.isNotNull()
        fine = c >= other if or_equal else c > other
        bad = both & ~fine if a.get("ignore_missing", False) else ~both | ~fine
        observed = F.count_if(F.coalesce(bad, F.lit(True)))
        return observed == 0, observed, rows
    if kind == "expression":
        pred = a["predicate"]
        pred = F.expr(pred) if isinstance(pred, str) else pred
        # SQL semantics: a NULL predicate passes
        observed = F.count_if(F.coalesce(~pred, F.lit(False)))
        return observed == 0, observed, rows
    raise ValueError(f"unknown check kind {kind!r}")


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate checks, fusing all checks of a table into one aggregation.

    Returns one row per check, in declaration order. Relationship and
    composite-key checks need their own shuffles and are evaluated separately.
    """
    results: list[DataFrame] = []
    failed_rows: list[tuple] = []
    by_table: dict[str, list[tuple[int, Check, tuple[Column, Column, Column]]]] = {}
    for i, check in enumerate(checks):
        try:
            df = tables[check.table]
            if check.kind == "relationship":
                results.append(_relationship(check, df, tables[check.args["parent"]], i))
                continue
            if check.kind == "unique_combination":
                results.append(_unique_combination(check, df, i))
                continue
            exprs = _exprs(check, df)
            df.agg(*exprs)  # an unknown column or a broken predicate fails here, alone
            by_table.setdefault(check.table, []).append((i, check, exprs))
        except Exception:
            failed_rows.append((i, check.table, check.kind, check.column, False, None, None))
    for table, items in by_table.items():
        aggs = []
        for i, _check, (ok, observed, n) in items:
            aggs += [ok.alias(f"s{i}"), observed.cast("bigint").alias(f"o{i}"), n.cast("bigint").alias(f"n{i}")]
        fused = tables[table].agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(check.table).alias("table"),
                F.lit(check.kind).alias("check"),
                F.lit(check.column).cast("string").alias("column"),
                F.col(f"s{i}").alias("success"),
                F.col(f"o{i}").alias("observed"),
                F.col(f"n{i}").alias("n"),
            )
            for i, check, _ in items
        ])
        results.append(fused.select(F.inline(rows)))
    if failed_rows:
        results.append(
            spark.createDataFrame(
                failed_rows, "ord int, table string, check string, column string, success boolean, observed bigint, n bigint"
            )
        )
    if not results:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = results[0]
    for frame in results[1:]:
        out = out.unionByName(frame)
    return out.orderBy("ord").drop("ord")


def _relationship(check: Check, child: DataFrame, parent: DataFrame, i: int) -> DataFrame:
    col = check.column
    parent_key = parent.select(F.col(check.args.get("parent_column", col)).alias(col)).distinct()
    keys = child.select(col).where(F.col(col).isNotNull())
    orphans = keys.join(parent_key, col, "left_anti")
    observed = orphans.agg(F.count(F.lit(1)).alias("o")).select("o").scalar()
    return child.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(i).alias("ord"),
        F.lit(check.table).alias("table"),
        F.lit("relationship").alias("check"),
        F.lit(col).alias("column"),
        (observed == 0).alias("success"),
        observed.cast("bigint").alias("observed"),
        F.col("n").cast("bigint").alias("n"),
    )


def _unique_combination(check: Check, df: DataFrame, i: int) -> DataFrame:
    cols = list(check.args["columns"])
    repeated = df.groupBy(*cols).count().where(F.col("count") > 1)
    observed = repeated.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("o")).select("o").scalar()
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(i).alias("ord"),
        F.lit(check.table).alias("table"),
        F.lit("unique_combination").alias("check"),
        F.lit(",".join(cols)).alias("column"),
        (observed == 0).alias("success"),
        observed.cast("bigint").alias("observed"),
        F.col("n").cast("bigint").alias("n"),
    )


# The 20 raw-table checks, in order.
RAW_SUITE: list[Check] = [
    Check("accounts", "row_count_between", None, {"min": 100, "max": 200_000}),
    Check("accounts", "column_exists", "account_id"),
    Check("accounts", "not_null", "account_id"),
    Check("accounts", "unique", "account_id"),
    Check("accounts", "not_null", "signup_ts"),
    Check("accounts", "in_set", "plan", {"values": PLANS}),
    Check("accounts", "in_set", "acquisition_ch", {"values": CHANNELS}),
    Check("accounts", "between", "seats", {"min": 1, "max": 100_000, "mostly": 0.99}),
    Check("subscriptions", "unique", "subscription_id"),
    Check("subscriptions", "not_null", "account_id"),
    Check("subscriptions", "between", "mrr", {"min": 0, "max": 5_000_000}),
    Check("subscriptions", "pair_order", None, {"later": "valid_to", "earlier": "valid_from", "or_equal": True, "ignore_missing": True}),
    Check("invoices", "unique", "invoice_id"),
    Check("invoices", "in_set", "status", {"values": INVOICE_STATUSES}),
    Check("invoices", "between", "amount", {"min": 0, "max": 5_000_000}),
    Check("product_events", "unique", "event_id"),
    Check("product_events", "in_set", "event_type", {"values": EVENT_TYPES}),
    Check("tickets", "unique", "ticket_id"),
    Check("tickets", "in_set", "priority", {"values": PRIORITIES}),
    Check("tickets", "between", "csat", {"min": 1, "max": 5, "mostly": 0.99, "ignore_missing": True}),
]

# Category of each check kind in the quality scorecard.
CHECK_CATEGORIES = {
    "not_null": "completeness",
    "column_exists": "schema",
    "row_count_between": "schema",
    "unique": "uniqueness",
    "in_set": "value_set",
    "between": "value_range",
    "pair_order": "value_range",
    "relationship": "referential",
    "unique_combination": "uniqueness",
    "expression": "value_range",
}


def raw_tables(warehouse) -> dict[str, DataFrame]:
    return {
        "accounts": warehouse.accounts,
        "subscriptions": warehouse.subscriptions,
        "invoices": warehouse.invoices,
        "product_events": warehouse.events,
        "tickets": warehouse.tickets,
    }


def quality_scorecard(results: DataFrame) -> DataFrame:
    """Checks, passes, fails, failing rows and a 0-100 score per category, plus 'all'."""
    cat_map = F.create_map(*[F.lit(x) for kv in CHECK_CATEGORIES.items() for x in kv])
    tagged = results.withColumn("category", F.coalesce(F.try_element_at(cat_map, F.col("check")), F.lit("other")))
    counts_rows = ~F.col("check").isin("row_count_between", "column_exists")
    failing = F.when(~F.col("success") & counts_rows, F.coalesce(F.col("observed"), F.lit(0)))

    def summarise(df: DataFrame, key) -> DataFrame:
        return df.groupBy(key.alias("category")).agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("success")).alias("passed"),
            F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
            F.coalesce(F.sum(failing), F.lit(0)).cast("bigint").alias("failing_rows"),
        )

    both = summarise(tagged, F.col("category")).unionByName(summarise(tagged, F.lit("all")))
    return both.withColumn("score", 100.0 * F.col("passed") / F.greatest(F.col("checks"), F.lit(1)))


def suite_totals(results: DataFrame) -> DataFrame:
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("passed"),
        F.count_if(~F.coalesce(F.col("success"), F.lit(False))).alias("failed"),
    )


# ------------------------------------------------------ business invariants

def mrr_reconciliation_check(movements: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Months where the sum of deltas differs from the change in total MRR by more than a cent."""
    sums = movements.groupBy("month_start").agg(
        F.sum("delta_mrr").cast("decimal(33,2)").alias("sum_delta"),
        (F.sum("mrr") - F.sum("prev_mrr")).cast("decimal(33,2)").alias("sum_change"),
    )
    return sums.where(F.abs(F.col("sum_delta") - F.col("sum_change")) > tolerance)


def future_events_check(events: DataFrame, report_date: str = "2026-06-01 00:00:00") -> DataFrame:
    """Distinct events stamped after the reporting instant."""
    return events.where(F.col("event_ts") > ts(report_date)).select("event_id", "event_ts").dropDuplicates(["event_id"])


def subscription_overlap_check(subscriptions: DataFrame) -> DataFrame:
    """Closed versions that end after the account's next version starts."""
    order = Window.partitionBy("account_id").orderBy("valid_from", "subscription_id")
    with_next = subscriptions.select(
        "account_id", "subscription_id", "valid_from", "valid_to", F.lead("valid_from").over(order).alias("next_from")
    )
    return with_next.where(
        F.col("valid_to").isNotNull() & F.col("next_from").isNotNull() & (F.col("valid_to") > F.col("next_from"))
    )


def churned_open_subscription_check(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Churned accounts that still have an open version (superseded ones included)."""
    churned = accounts.where(F.col("churned_ts").isNotNull()).select("account_id", "churned_ts").distinct()
    open_subs = subscriptions.where(F.col("valid_to").isNull()).select("account_id", "subscription_id")
    return churned.join(open_subs, "account_id").select("account_id", "churned_ts", "subscription_id")


def freshness_check(
    tables: dict[str, DataFrame], now: str = "2026-06-01 06:00:00", warn_hours: float = 25, error_hours: float = 72
) -> DataFrame:
    """Age of the newest created_at per table: error past 72 h, warn past 25 h."""
    frames = [
        df.agg(F.max("created_at").alias("newest")).select(F.lit(name).alias("table"), "newest")
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = hours_between(F.col("newest"), ts(now))
    return out.select(
        "table",
        "newest",
        age.alias("age_hours"),
        F.when(age > error_hours, "error").when(age > warn_hours, "warn").otherwise("pass").alias("status"),
    )
