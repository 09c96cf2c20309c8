"""MRR monthly snapshot, movements and waterfall on a small hand-checked case."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnscope.operators import marts, revenue, quality

# Versions cover: an open version closed by its successor, churn, a return,
# a midday start on the 1st, and a version that spans no 1st of a month.
ROWS = [
    ("s1", "a", 100, "2026-01-01 00:00:00", "2026-03-01 00:00:00"),
    ("s2", "a", 150, "2026-03-01 00:00:00", None),
    ("s3", "a", 120, "2026-05-01 00:00:00", None),
    ("s4", "b", 200, "2026-01-15 00:00:00", "2026-03-10 00:00:00"),
    ("s5", "b", 80, "2026-05-01 12:00:00", None),
    ("s6", "c", 50, "2026-02-05 00:00:00", "2026-02-20 00:00:00"),
]

EXPECTED = {
    "2026-01-01": (0, 100, 0, 0, 0, 100),
    "2026-02-01": (100, 200, 0, 0, 0, 300),
    "2026-03-01": (300, 0, 50, 0, 0, 350),
    "2026-04-01": (350, 0, 0, 0, 200, 150),
    "2026-05-01": (150, 80, 0, 30, 0, 200),
    "2026-06-01": (200, 0, 0, 0, 0, 200),
}


def subscriptions(spark):
    df = spark.createDataFrame(
        [(s, a, "pro", 1, Decimal(m), f, t) for s, a, m, f, t in ROWS],
        "subscription_id string, account_id string, plan string, seats int, mrr decimal(12,2), "
        "valid_from string, valid_to string",
    )
    return df.withColumn("valid_from", F.col("valid_from").cast("timestamp")).withColumn(
        "valid_to", F.col("valid_to").cast("timestamp")
    )


def test_waterfall_matches_hand_computed_bridge(spark):
    monthly = marts.mrr_monthly(marts.subscription_history(subscriptions(spark)), start="2023-01-01")
    movements = marts.mrr_movements(monthly)
    wf = {r["month_start"].isoformat(): r for r in revenue.mrr_waterfall(movements, 12).collect()}
    assert set(wf) == set(EXPECTED)
    for month, (start, new, exp, con, churn, end) in EXPECTED.items():
        r = wf[month]
        got = (r.starting_mrr, r.new_mrr, r.expansion_mrr, r.contraction_mrr, r.churned_mrr, r.ending_mrr)
        assert tuple(float(x) for x in got) == (start, new, exp, con, churn, end), month


def test_waterfall_balances_and_chains(spark):
    monthly = marts.mrr_monthly(marts.subscription_history(subscriptions(spark)), start="2023-01-01")
    movements = marts.mrr_movements(monthly)
    rows = sorted(revenue.mrr_waterfall(movements, 12).collect(), key=lambda r: r.month_start)
    for r in rows:
        assert r.ending_mrr == r.starting_mrr + r.new_mrr + r.expansion_mrr - r.contraction_mrr - r.churned_mrr
    for prev, cur in zip(rows, rows[1:]):
        assert cur.starting_mrr == prev.ending_mrr
    assert quality.mrr_reconciliation_check(movements).count() == 0


def test_version_spanning_no_first_never_appears(spark):
    monthly = marts.mrr_monthly(marts.subscription_history(subscriptions(spark)), start="2023-01-01")
    assert monthly.where(F.col("subscription_id") == "s6").count() == 0
    # s5 starts at noon on May 1st: by date it is in force on May 1st
    assert monthly.where((F.col("subscription_id") == "s5") & (F.col("month_start") == dt.date(2026, 5, 1))).count() == 1


def test_as_of_compares_timestamps(spark):
    history = marts.subscription_history(subscriptions(spark))
    at_midnight = {r.account_id: r.subscription_id for r in marts.subscription_as_of(history, "2026-05-01 00:00:00").collect()}
    assert "b" not in at_midnight  # s5 starts at noon
    assert at_midnight["a"] == "s3"  # overlapping versions: latest start wins


def test_billing_schedule_every_30_days_before_end(spark):
    charges = marts.billing_schedule(subscriptions(spark), "2026-06-01 00:00:00")
    s4 = [r.charge_ts for r in charges.where(F.col("subscription_id") == "s4").orderBy("charge_no").collect()]
    assert [c.isoformat() for c in s4] == ["2026-01-15T00:00:00", "2026-02-14T00:00:00"]
    s6 = charges.where(F.col("subscription_id") == "s6").count()
    assert s6 == 1
