"""Dimensions, facts and point-in-time marts.

Everything is keyed on ``account_id``. Aggregations run before joins, so each
join combines one row per account from every side; Spark's partial (map-side)
aggregation keeps a very active account from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import clean_text, days_between, seconds_between, strip_space, ts
from churnscope.operators.ranking import as_of_join
from churnscope.operators.staging import (
    distinct_account_ids,
    stage_accounts,
    stage_events,
    stage_tickets,
)
from churnscope.schemas import PLAN_SEAT_PRICES

REPORT_DATE = "2026-06-01 00:00:00"
SPINE_START = "2023-01-01"
OPEN_END = "9999-12-31 00:00:00"
SECONDS_PER_DAY = 86_400.0


def _date(value: str):
    return F.to_date(ts(value))


# ---------------------------------------------------------------- dimensions

def dim_account(accounts: DataFrame, report_date: str = REPORT_DATE) -> DataFrame:
    """Account dimension: tenure in 30-day months (to churn, else T) and days since signup (to T)."""
    t = ts(report_date)
    staged = stage_accounts(accounts)
    return staged.select(
        "account_id",
        "company_name",
        "industry",
        "country",
        "current_plan",
        "current_seats",
        "acquisition_channel",
        "signup_ts",
        "churned_ts",
        "is_churned",
        (seconds_between(F.col("signup_ts"), F.coalesce(F.col("churned_ts"), t)) / (30 * SECONDS_PER_DAY)).alias(
            "tenure_months"
        ),
        (seconds_between(F.col("signup_ts"), t) / SECONDS_PER_DAY).alias("days_since_signup"),
    )


def dim_date(spark, start: str = "2024-01-01", end: str = "2027-01-01") -> DataFrame:
    """Inclusive calendar spine with date parts (day_of_week: Sunday = 0)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias(
            "date_day"
        )
    )
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        (F.dayofweek("date_day") - 1).alias("day_of_week"),
        F.quarter("date_day").alias("quarter"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
    )


def dim_plan(spark, prices: dict[str, int] | None = None) -> DataFrame:
    """Plan dimension: id, label and monthly seat price."""
    prices = prices or PLAN_SEAT_PRICES
    rows = [(plan, plan.capitalize(), float(price)) for plan, price in prices.items()]
    return spark.createDataFrame(rows, "plan_id string, plan_name string, seat_price double")


def dim_industry(accounts: DataFrame) -> DataFrame:
    """Distinct industries: id = lower-case text without white space around it; name = its most used spelling."""
    spelled = (
        accounts.select("account_id", "industry")
        .distinct()
        .select(strip_space("industry").alias("spelling"))
        .where(F.col("spelling") != "")
        .withColumn("industry_id", F.lower("spelling"))
    )
    counted = spelled.groupBy("industry_id", "spelling").count()
    best = counted.groupBy("industry_id").agg(
        F.min(F.struct((-F.col("count")).alias("neg_count"), F.col("spelling"))).alias("best")
    )
    return best.select("industry_id", F.col("best.spelling").alias("industry_name"))


# ------------------------------------------------------------- subscriptions

def subscription_history(subscriptions: DataFrame) -> DataFrame:
    """Versions with an effective end: own end, else the next version's start, else 9999-12-31.

    The ordering window is per account; an account has few versions, so each
    window partition stays small.
    """
    order = Window.partitionBy("account_id").orderBy("valid_from", "subscription_id")
    return subscriptions.select(
        "subscription_id",
        "account_id",
        "plan",
        "seats",
        "mrr",
        "valid_from",
        "valid_to",
        F.coalesce(F.col("valid_to"), F.lead("valid_from").over(order), ts(OPEN_END)).alias("valid_to_eff"),
    )


def mrr_monthly(
    history: DataFrame, start: str = SPINE_START, report_date: str = REPORT_DATE
) -> DataFrame:
    """Versions in force on each 1st of the month: date(valid_from) <= m < date(valid_to_eff), m <= date(T).

    Instead of a range join against a month spine (a nested loop in Spark),
    each version expands to exactly the months it covers: its first 1st on or
    after the start date (but not before the spine start) through the last 1st
    before its end date (but not after T). Open ends are clamped to T before
    expanding, so the 9999 sentinel never generates rows.
    """
    d_from = F.to_date("valid_from")
    d_to = F.to_date("valid_to_eff")
    first_1st = F.when(F.dayofmonth(d_from) == 1, d_from).otherwise(F.add_months(F.trunc(d_from, "month"), 1))
    first = F.greatest(first_1st, F.to_date(F.lit(start)))
    last = F.least(F.trunc(F.date_sub(d_to, 1), "month"), F.trunc(_date(report_date), "month"))
    return (
        history.select("account_id", "subscription_id", "plan", "seats", "mrr", first.alias("_first"), last.alias("_last"))
        .where(F.col("_first") <= F.col("_last"))
        .select(
            F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month_start"),
            "account_id",
            "subscription_id",
            "plan",
            "seats",
            "mrr",
        )
    )


def mrr_movements(monthly: DataFrame) -> DataFrame:
    """Month-over-month MRR per account, classified new / churn / expansion / contraction / steady.

    Each account-month total appears twice: as the current month's MRR and as
    the next month's previous MRR. One aggregation over that union gives both
    sides (a full outer join in one shuffle), and a month whose account vanished
    still gets its churn row. Months after the last observed month are cut off.
    """
    per_month = monthly.groupBy("month_start", "account_id").agg(
        F.sum(F.coalesce(F.col("mrr"), F.lit(0).cast("decimal(12,2)"))).cast("decimal(22,2)").alias("mrr")
    )
    zero = F.lit(0).cast("decimal(22,2)")
    current = per_month.select("month_start", "account_id", F.col("mrr").alias("cur"), zero.alias("prev"))
    following = per_month.select(
        F.add_months("month_start", 1).alias("month_start"), "account_id", zero.alias("cur"), F.col("mrr").alias("prev")
    )
    last_month = monthly.agg(F.max("month_start")).scalar()
    both = (
        current.unionByName(following)
        .where(F.col("month_start") <= last_month)
        .groupBy("month_start", "account_id")
        .agg(
            F.sum("cur").cast("decimal(22,2)").alias("mrr"),
            F.sum("prev").cast("decimal(22,2)").alias("prev_mrr"),
        )
    )
    mrr, prev = F.col("mrr"), F.col("prev_mrr")
    return both.select(
        "month_start",
        "account_id",
        "mrr",
        "prev_mrr",
        (mrr - prev).alias("delta_mrr"),
        F.when((prev == 0) & (mrr > 0), "new")
        .when((prev > 0) & (mrr == 0), "churn")
        .when(mrr > prev, "expansion")
        .when(mrr < prev, "contraction")
        .otherwise("steady")
        .alias("movement_type"),
    )


def subscription_as_of(history: DataFrame, at: str = REPORT_DATE) -> DataFrame:
    """The version in force per account at instant ``at`` (latest valid_from, then largest id).

    The pick is a max over a struct per account: partial aggregation keeps it
    one small row per account per task before the shuffle.
    """
    t = ts(at)
    in_force = history.where((F.col("valid_from") <= t) & (t < F.col("valid_to_eff")))
    best = in_force.groupBy("account_id").agg(
        F.max(F.struct("valid_from", "subscription_id", "plan", "seats", "mrr")).alias("v")
    )
    return best.select(
        "account_id",
        F.col("v.subscription_id").alias("subscription_id"),
        F.col("v.plan").alias("plan"),
        F.col("v.seats").alias("seats"),
        F.col("v.mrr").alias("mrr"),
        F.col("v.valid_from").alias("valid_from"),
    )


def versions_in_force(history: DataFrame) -> DataFrame:
    """Stretches of time with the one version in force: ``account_id, since, until, subscription_id``.

    Where versions overlap, the one with the latest valid_from counts, then the
    largest id; when it ends first, an earlier one still open counts again. So an
    account's stretches never overlap. Versions are read in order of their start;
    only those that can come back later are remembered.
    """
    columns = ["account_id", "subscription_id", "since", "until"]

    def stretches(batches):
        # tasks import nothing of this package
        import pyarrow

        account, now, open_versions = None, None, []

        def advance(limit):
            """Stretches from ``now`` to ``limit``; the newest open version comes last in the list."""
            nonlocal now
            while open_versions and (limit is None or now < limit):
                version, until = open_versions[-1]
                stop = until if limit is None else min(until, limit)
                if stop > now:
                    yield account, version, now, stop
                    now = stop
                if until <= now:
                    open_versions.pop()

        for batch in batches:
            found = []
            for of_account, version, since, until in zip(*(c.to_pylist() for c in batch.columns)):
                if of_account != account:
                    found += advance(None)
                    account, open_versions = of_account, []
                else:
                    found += advance(since)
                now = since
                if until > since:
                    while open_versions and open_versions[-1][1] <= until:
                        open_versions.pop()  # ends before the new one does
                    open_versions.append((version, until))
            if found:
                yield pyarrow.RecordBatch.from_pylist([dict(zip(columns, f)) for f in found])
        found = list(advance(None))
        if found:
            yield pyarrow.RecordBatch.from_pylist([dict(zip(columns, f)) for f in found])

    ordered = history.where("account_id IS NOT NULL AND valid_from IS NOT NULL").repartition("account_id").sortWithinPartitions(
        "account_id", "valid_from", "subscription_id"
    ).select("account_id", "subscription_id", F.unix_micros("valid_from").alias("since"), F.unix_micros("valid_to_eff").alias("until"))
    found = ordered.mapInArrow(stretches, ordered.schema)
    return found.select("account_id", "subscription_id", F.timestamp_micros("since").alias("since"), F.timestamp_micros("until").alias("until"))


def match_invoices(subscriptions: DataFrame, invoices: DataFrame, report_date: str = REPORT_DATE) -> DataFrame:
    """Every invoice issued before T with the version in force when it was issued, NULL where none was."""
    issued = invoices.where(F.col("issued_ts") < ts(report_date)).drop("created_at").distinct()
    in_force = versions_in_force(subscription_history(subscriptions))
    matched = as_of_join(issued, in_force, "account_id", "issued_ts", "since")
    covered = F.col("issued_ts") < F.col("version.until")
    return matched.select(*issued.columns, F.when(covered, F.col("version.subscription_id")).alias("subscription_id"))


def reconcile_billing(subscriptions: DataFrame, matched: DataFrame, report_date: str = REPORT_DATE) -> DataFrame:
    """Per subscription version: charges due every 30 days against what was invoiced and paid.

    ``matched`` holds the invoices with their version. A version without an MRR
    has no amount due; invoices without an amount count as 0.
    """
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(12,2)")
    billed = matched.where(F.col("subscription_id").isNotNull()).groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("invoices"), money(amount).alias("invoiced"), money(F.when(clean_text("status") == "paid", amount)).alias("paid")
    )
    end = F.least("valid_to_eff", ts(report_date))
    step = 30 * 86_400 * 1_000_000  # microseconds
    charges = F.greatest(F.ceil((F.unix_micros(end) - F.unix_micros("valid_from")) / step), F.lit(0)).cast("int")
    zero = F.lit(0).cast("decimal(22,2)")
    return (
        subscription_history(subscriptions).withColumn("due_charges", charges).join(billed, "subscription_id", "left")
        .withColumn("due", (F.col("due_charges") * F.col("mrr")).cast("decimal(22,2)"))
        .select(
            "subscription_id", "account_id", "due_charges", "due", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
            F.coalesce("invoiced", zero).alias("invoiced"), F.coalesce("paid", zero).alias("paid"),
            (F.col("due") - F.coalesce("invoiced", zero)).cast("decimal(23,2)").alias("gap"),
        )
    )


def billing_schedule(subscriptions: DataFrame, report_date: str = REPORT_DATE) -> DataFrame:
    """Expected charges: one of ``mrr`` every 30 days from valid_from, before the end and before T."""
    t = ts(report_date)
    end = F.least(F.coalesce(F.col("valid_to"), t), t)
    span_days = seconds_between(F.col("valid_from"), end) / SECONDS_PER_DAY
    # charges k with valid_from + 30k < end  <=>  k < span/30; k = 0..ceil(span/30)-1
    n_charges = F.ceil(span_days / 30.0).cast("int")
    return (
        subscriptions.where(F.col("mrr").isNotNull())
        .select("subscription_id", "account_id", "valid_from", "mrr", n_charges.alias("_n"))
        .where(F.col("_n") > 0)
        .select(
            "subscription_id",
            "account_id",
            "valid_from",
            "mrr",
            F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("charge_no"),
        )
        .select(
            "subscription_id",
            "account_id",
            F.col("charge_no").cast("int").alias("charge_no"),
            (F.col("valid_from") + F.make_interval(days=F.col("charge_no") * 30)).alias("charge_ts"),
            F.col("mrr").alias("amount"),
        )
    )


# ------------------------------------------------------------ activity facts

def account_engagement(
    accounts: DataFrame, events: DataFrame, report_date: str = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Engagement over UTC dates date(T)-days .. date(T) inclusive; zero-filled for quiet accounts."""
    t_date = _date(report_date)
    lo = F.date_sub(t_date, days).cast("timestamp")
    hi = F.date_add(t_date, 1).cast("timestamp")
    window_events = stage_events(events.where((F.col("event_ts") >= lo) & (F.col("event_ts") < hi)))
    agg = window_events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events_30d"),
        F.count_distinct("user_id").alias("dau_30d_distinct"),
        F.count_distinct("event_date").alias("active_days_30d"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return with_quiet_accounts(accounts, agg, days)


def with_quiet_accounts(accounts: DataFrame, engagement: DataFrame, days: int = 30) -> DataFrame:
    """Engagement of every account, with stickiness; zeros for those without events."""
    return (
        distinct_account_ids(accounts)
        .join(engagement, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("events_30d", F.lit(0)).cast("bigint").alias("events_30d"),
            F.coalesce("dau_30d_distinct", F.lit(0)).cast("bigint").alias("dau_30d_distinct"),
            F.coalesce("active_days_30d", F.lit(0)).cast("bigint").alias("active_days_30d"),
            "last_event_ts",
            (F.coalesce("active_days_30d", F.lit(0)) / F.lit(float(days))).alias("stickiness_30d"),
        )
    )


def _invoice_outcomes(invoices: DataFrame, lo, hi) -> DataFrame:
    window = invoices.where((F.col("issued_ts") >= lo) & (F.col("issued_ts") < hi)).drop("created_at").distinct()
    status = clean_text("status")
    return window.groupBy("account_id").agg(
        F.count_if(status == "paid").alias("invoices_paid_count"),
        F.count_if(status == "overdue").alias("invoices_overdue_count"),
        F.count_if(status == "failed").alias("invoices_failed_count"),
        F.avg(F.when((status == "paid") & F.col("paid_ts").isNotNull(), days_between("issued_ts", "paid_ts"))).alias(
            "avg_days_to_pay"
        ),
    )


def billing_history(
    accounts: DataFrame, invoices: DataFrame, report_date: str = REPORT_DATE, days: int = 90
) -> DataFrame:
    """Invoice outcomes for issue times in [T - days, T + 1 day); counts zero-filled."""
    t = ts(report_date)
    agg = _invoice_outcomes(invoices, t - F.make_interval(days=F.lit(days)), t + F.expr("interval 1 day"))
    return (
        distinct_account_ids(accounts)
        .join(agg, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("invoices_paid_count", F.lit(0)).cast("bigint").alias("invoices_paid_count"),
            F.coalesce("invoices_overdue_count", F.lit(0)).cast("bigint").alias("invoices_overdue_count"),
            F.coalesce("invoices_failed_count", F.lit(0)).cast("bigint").alias("invoices_failed_count"),
            "avg_days_to_pay",
        )
    )


def engagement_daily(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and account, over all events."""
    return (
        stage_events(events)
        .groupBy("event_date", "account_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("dau"))
    )


def tickets_monthly(tickets: DataFrame) -> DataFrame:
    """Support activity per opening month and account."""
    staged = stage_tickets(tickets)
    return (
        staged.withColumn("month_start", F.trunc(F.to_date("opened_ts"), "month"))
        .groupBy("month_start", "account_id")
        .agg(
            F.count(F.lit(1)).alias("tickets_opened"),
            F.count_if(clean_text("priority") == "urgent").alias("urgent_tickets"),
            F.count("csat").alias("rated_tickets"),
            F.avg(F.col("csat").cast("double")).alias("avg_csat"),
            F.avg("hours_to_close").alias("avg_hours_to_close"),
        )
    )


def support_rollup(monthly: DataFrame, report_date: str = REPORT_DATE, days: int = 90) -> DataFrame:
    """Sums monthly ticket rows whose month starts on or after date(T - days); no upper bound.

    Satisfaction is weighted by rated tickets and is NULL with no ratings.
    """
    cutoff = F.to_date(ts(report_date) - F.make_interval(days=F.lit(days)))
    recent = monthly.where(F.col("month_start") >= cutoff)
    rated = F.col("rated_tickets")
    return recent.groupBy("account_id").agg(
        F.sum("tickets_opened").cast("bigint").alias("tickets_90d"),
        F.sum("urgent_tickets").cast("bigint").alias("urgent_tickets_90d"),
        (
            F.sum(F.when(rated > 0, F.col("avg_csat") * rated))
            / F.sum(F.when(rated > 0, rated).cast("double"))
        ).alias("avg_csat_90d"),
    )


# ---------------------------------------------------------------- health mart

def health_score(
    stickiness: str = "stickiness_30d",
    overdue: str = "invoices_overdue_count",
    failed: str = "invoices_failed_count",
    urgent: str = "urgent_tickets_90d",
    base: float = 50.0,
    weights: tuple[float, float, float, float] = (20.0, 5.0, 8.0, 3.0),
) -> DataFrame:
    """Rule-based health: base + w0*(stickiness - 0.2) - w1*overdue - w2*failed - w3*urgent, in [0, 100]."""
    w_stick, w_overdue, w_failed, w_urgent = weights
    raw = (
        F.lit(base)
        + F.lit(w_stick) * (F.col(stickiness) - F.lit(0.2))
        - F.lit(w_overdue) * F.col(overdue)
        - F.lit(w_failed) * F.col(failed)
        - F.lit(w_urgent) * F.col(urgent)
    )
    clamped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return F.round(clamped, 2).cast("decimal(5,2)")


def account_health(
    accounts: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    report_date: str = REPORT_DATE,
) -> DataFrame:
    """One row per account (churned included): revenue, engagement, billing, support and health score."""
    dim = dim_account(accounts, report_date)
    as_of = subscription_as_of(subscription_history(subscriptions), report_date).select(
        "account_id", F.col("mrr").alias("_mrr")
    )
    engagement = account_engagement(accounts, events, report_date)
    billing = billing_history(accounts, invoices, report_date).drop("avg_days_to_pay")
    support = support_rollup(tickets_monthly(tickets), report_date)
    joined = (
        dim.join(as_of, "account_id", "left")
        .join(engagement, "account_id", "left")
        .join(billing, "account_id", "left")
        .join(support, "account_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "account_id",
        "company_name",
        "industry",
        "country",
        "current_plan",
        "current_seats",
        "acquisition_channel",
        "is_churned",
        "tenure_months",
        "days_since_signup",
        F.coalesce("_mrr", F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("mrr"),
        "events_30d",
        "dau_30d_distinct",
        "active_days_30d",
        "stickiness_30d",
        "last_event_ts",
        "invoices_paid_count",
        "invoices_overdue_count",
        "invoices_failed_count",
        F.coalesce("tickets_90d", zero).alias("tickets_90d"),
        F.coalesce("urgent_tickets_90d", zero).alias("urgent_tickets_90d"),
        "avg_csat_90d",
    )
    return out.withColumn("rule_based_health_score", health_score())


# ----------------------------------------------------------- training marts

def churn_labels(accounts: DataFrame, report_date: str = REPORT_DATE, horizon_days: int = 180) -> DataFrame:
    """Cohort alive at cut = T - horizon, labelled by churn in (cut, T]."""
    t = ts(report_date)
    cut = t - F.make_interval(days=F.lit(horizon_days))
    acc = accounts.select("account_id", "signup_ts", "churned_ts").distinct()
    churned = F.col("churned_ts")
    return acc.where(
        F.col("signup_ts").isNotNull() & (F.col("signup_ts") <= cut) & (churned.isNull() | (churned > cut))
    ).select(
        "account_id",
        F.coalesce((churned > cut) & (churned <= t), F.lit(False)).alias("is_churned"),
        F.to_date(cut).alias("as_of_date"),
    )


def training_set(
    accounts: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    events: DataFrame,
    tickets: DataFrame,
    report_date: str = REPORT_DATE,
    horizon_days: int = 180,
) -> DataFrame:
    """Point-in-time features at the cut: only facts known at the cut are read.

    Every fact table is filtered to its window relative to the cut before it is
    aggregated, so the filters reach the Parquet scans and later rows never
    change a feature.
    """
    t = ts(report_date)
    cut = t - F.make_interval(days=F.lit(horizon_days))
    labels = churn_labels(accounts, report_date, horizon_days)

    today = F.date_trunc("day", cut)
    ev = stage_events(events.where(
        (F.col("event_ts") >= today - F.expr("interval 29 days")) & (F.col("event_ts") < today + F.expr("interval 1 day"))
    ))
    ev_agg = ev.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events_30d"),
        F.count_distinct("user_id").alias("dau_30d_distinct"),
        F.count_distinct("event_date").alias("active_days_30d"),
    )
    lo, hi = cut - F.expr("interval 90 days"), cut + F.expr("interval 1 day")
    inv_agg = _invoice_outcomes(invoices, lo, hi).drop("avg_days_to_pay")
    tk = tickets.where((F.col("opened_ts") >= lo) & (F.col("opened_ts") < hi)).drop("created_at").distinct()
    tk_agg = tk.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tickets_90d"),
        F.count_if(clean_text("priority") == "urgent").alias("urgent_tickets_90d"),
    )
    history = subscription_history(subscriptions)
    in_force = history.where((F.col("valid_from") <= cut) & (cut < F.col("valid_to_eff")))
    version = in_force.groupBy("account_id").agg(
        F.max(F.struct("valid_from", "subscription_id", "plan", "seats", "mrr")).alias("v")
    )
    attrs = accounts.select("account_id", "industry", "country", "acquisition_ch", "signup_ts").distinct()

    joined = (
        labels.join(attrs, "account_id", "left")
        .join(version, "account_id", "left")
        .join(ev_agg, "account_id", "left")
        .join(inv_agg, "account_id", "left")
        .join(tk_agg, "account_id", "left")
    )
    zero = F.lit(0).cast("bigint")

    def count(name: str):
        return F.coalesce(F.col(name), zero).cast("bigint").alias(name)

    return joined.select(
        "account_id",
        "industry",
        "country",
        F.col("acquisition_ch").alias("acquisition_channel"),
        F.coalesce("v.plan", F.lit("starter")).alias("current_plan"),
        F.coalesce("v.seats", F.lit(1)).cast("int").alias("current_seats"),
        F.coalesce(F.col("v.mrr"), F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("mrr"),
        (seconds_between(F.col("signup_ts"), cut) / (30 * SECONDS_PER_DAY)).alias("tenure_months"),
        (seconds_between(F.col("signup_ts"), cut) / SECONDS_PER_DAY).alias("days_since_signup"),
        count("events_30d"),
        count("dau_30d_distinct"),
        count("active_days_30d"),
        (F.coalesce(F.col("active_days_30d"), zero) / F.lit(30.0)).alias("stickiness_30d"),
        count("invoices_paid_count"),
        count("invoices_overdue_count"),
        count("invoices_failed_count"),
        count("tickets_90d"),
        count("urgent_tickets_90d"),
        "is_churned",
        "as_of_date",
    )


def stable_account_keys(accounts: DataFrame, length: int = 12) -> DataFrame:
    """Deterministic surrogate keys from (company_name, country)."""
    from churnscope.functions.columns import stable_key

    pairs = accounts.select("company_name", "country").where(F.col("company_name").isNotNull()).distinct()
    return pairs.select(
        "company_name", "country", stable_key("acc_", F.col("company_name"), F.col("country"), length=length).alias(
            "surrogate_key"
        )
    )
