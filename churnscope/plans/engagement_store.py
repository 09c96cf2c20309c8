"""Daily engagement kept up to date from newly arrived events.

Two tables are stored by day. ``user_activity_daily`` has one row per day,
account and user; such rows can be added up, so distinct users over any days
follow from it exactly, without the event log. ``engagement_daily`` has each
account's events and distinct users per day. An update writes only the days that
gained events and makes both tables current in one step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import to_datetime, ts
from churnscope.operators.marts import REPORT_DATE, with_quiet_accounts
from churnscope.sources.tables import Part, Warehouse, by_part, part_path, record_versions, stored, write_parts

ACTIVITY, ENGAGEMENT = "user_activity_daily", "engagement_daily"
ACTIVITY_COLUMNS = "event_date date, account_id string, user_id string, events bigint, last_event_ts timestamp"
ENGAGEMENT_COLUMNS = "event_date date, account_id string, events bigint, dau bigint"
ARRIVAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"  # sorts as text


def _days(wh: Warehouse, table: str, columns: str, days: set[str]) -> DataFrame:
    """The stored rows of some days."""
    paths = [part.path for day, part in wh.parts(table).items() if day in days]
    return wh.spark.read.schema(columns).parquet(*paths) if paths else wh.spark.createDataFrame([], columns)


def new_events(events: DataFrame, counted_until: str | None) -> DataFrame:
    """First deliveries of the events that arrived after ``counted_until``, each with its UTC date.

    Of the log's older rows only the ids are read, and only those that arrived again are kept.
    """
    fresh = events if counted_until is None else events.where(F.col("created_at") > ts(counted_until))
    first = F.min_by(F.struct("account_id", "user_id", "event_ts"), "created_at")
    arrived = fresh.groupBy("event_id").agg(first.alias("e"), F.min("created_at").alias("created_at")).select("event_id", "e.*", "created_at")
    arrived = arrived.withColumn("event_date", F.to_date("event_ts"))
    if counted_until is None:
        return arrived
    arrived = stored(arrived, "new-events")
    known = events.where(F.col("created_at") <= ts(counted_until)).select("event_id")
    again = known.join(arrived.select("event_id"), "event_id", "left_semi")
    return arrived.join(again, "event_id", "left_anti")


def update_engagement(spark: SparkSession, warehouse_dir: str, events: DataFrame) -> DataFrame:
    """Count the events that arrived since the last update; return the days and accounts that gained some.

    The first update counts all events. Later ones take those with a
    ``created_at`` after the latest counted, however old or far ahead their own
    time is, so a load has to appear in the log as a whole. Repeated deliveries
    count once. Running again without new events changes nothing and returns no rows.
    """
    wh = Warehouse(spark, warehouse_dir)
    counted_until = max((part.mark for part in wh.parts(ACTIVITY).values()), default=None)
    keys = ["event_date", "account_id", "user_id"]
    gained = stored(
        new_events(events, counted_until).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("events"), F.max("event_ts").alias("last_event_ts"), F.max("created_at").alias("arrived")
        ),
        "gained-activity",
    )
    latest = gained.groupBy("event_date").agg(F.date_format(F.max("arrived"), ARRIVAL_FORMAT).alias("arrived"))
    arrivals = {str(r["event_date"]): r["arrived"] for r in latest.collect()}  # one row per day
    before = _days(wh, ENGAGEMENT, ENGAGEMENT_COLUMNS, set(arrivals))
    after = before
    if arrivals:
        day = F.col("event_date").cast("string")
        activity = _days(wh, ACTIVITY, ACTIVITY_COLUMNS, set(arrivals)).unionByName(gained.drop("arrived"))
        activity = activity.groupBy(*keys).agg(F.sum("events").alias("events"), F.max("last_event_ts").alias("last_event_ts"))
        folders = {ACTIVITY: write_parts(warehouse_dir, ACTIVITY, by_part(activity, day))}
        written = spark.read.schema(ACTIVITY_COLUMNS).parquet(folders[ACTIVITY])
        # a user has one row per day and account
        engagement = written.groupBy("event_date", "account_id").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("dau"))
        folders[ENGAGEMENT] = write_parts(warehouse_dir, ENGAGEMENT, by_part(engagement, day))
        changed = {table: {d: Part(part_path(folder, d), at) for d, at in arrivals.items()} for table, folder in folders.items()}
        record_versions(spark, warehouse_dir, {}, changed)
        after = spark.read.schema(ENGAGEMENT_COLUMNS).parquet(folders[ENGAGEMENT])
    counts = lambda df, when: df.select("event_date", "account_id", F.col("events").alias(f"events_{when}"), F.col("dau").alias(f"dau_{when}"))
    both = counts(after, "after").join(counts(before, "before"), ["event_date", "account_id"], "left").fillna(0)
    return both.where("events_after > events_before").select(
        "event_date", "account_id", "events_before", "events_after", "dau_before", "dau_after"
    )


def stored_engagement(
    spark: SparkSession, warehouse_dir: str, accounts: DataFrame, report_date: str = REPORT_DATE, days: int = 30
) -> DataFrame:
    """``marts.account_engagement`` from the stored daily activity: the event log isn't read."""
    last = to_datetime(report_date).date()
    window = {str(last - dt.timedelta(days=n)) for n in range(days + 1)}
    engagement = _days(Warehouse(spark, warehouse_dir), ACTIVITY, ACTIVITY_COLUMNS, window).groupBy("account_id").agg(
        F.sum("events").alias("events_30d"),
        F.count_distinct("user_id").alias("dau_30d_distinct"),
        F.count_distinct("event_date").alias("active_days_30d"),
        F.max("last_event_ts").alias("last_event_ts"),
    )
    return with_quiet_accounts(accounts, engagement, days)
