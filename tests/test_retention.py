"""Retention worked out by hand, and health histories that equal the health mart of each month."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.operators import marts, retention
from churnscope.operators.health_history import health_history
from churnscope.sources.tables import Warehouse


@pytest.fixture(scope="module")
def monthly(spark):
    """a grows and leaves, b pauses and returns smaller, c starts with a free month."""
    revenue = {"a": {1: 100, 2: 150}, "b": {1: 50, 3: 20, 13: 20}, "c": {1: 0, 2: 30, 3: 30, 13: 90}}
    months = [dt.date(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(14)]
    rows = [(months[m], account, Decimal(mrr)) for account, by_month in revenue.items() for m, mrr in by_month.items()]
    return spark.createDataFrame([*rows, (months[2], "never", None)], "month_start date, account_id string, mrr decimal(12,2)")


def test_cohorts_keep_accounts_that_return(monthly):
    got = {(r.cohort_month.month, r.months_since): r for r in retention.cohort_retention(monthly).collect()}
    assert len(got) == 13 + 12
    assert [got[1, n].active_accounts for n in range(4)] == [2, 1, 1, 0]
    assert [got[1, n].mrr for n in (0, 1, 2, 3, 12)] == [150, 150, 20, 0, 20]
    assert (got[1, 1].net_retention, got[1, 1].gross_retention, got[1, 1].logo_retention) == (1.0, pytest.approx(100 / 150), 0.5)
    assert (got[2, 11].accounts, got[2, 11].net_retention, got[2, 11].gross_retention) == (1, 3.0, 1.0)


def test_annual_retention_leaves_out_accounts_won_since(monthly):
    got = {r.month_start: r for r in retention.annual_retention(monthly).collect()}
    last = got[dt.date(2026, 1, 1)]
    assert (last.arr, last.starting_mrr) == (12 * 110, 150)
    assert (last.nrr, last.grr) == (pytest.approx(20 / 150), pytest.approx(20 / 150))
    first = got[dt.date(2025, 1, 1)]
    assert (first.arr, first.starting_mrr, first.nrr, first.grr) == (1800, 0, None, None)
    assert got[dt.date(2025, 4, 1)].arr == 0 and len(got) == 5


@pytest.mark.parametrize("properties, feature", [
    ('{"feature": "reports"}', "reports"), (' {"a": [1], "feature": "a \\u0042"} ', "a B"), ('{"feature": "2026-01-01"}', "2026-01-01"),
    ('{"feature": 5}', None), ('{"feature": null}', None), ('{"inner": {"feature": "x"}}', None), ('["feature"]', None), (None, None), ("", None),
    *[('{"feature": "x"' + rest, None) for rest in ("", "} y", "}}", "}]", '}, "b": 2', "}, 1", "}] y", "}, null")],
])
def test_only_whole_objects_name_a_feature(spark, properties, feature):
    row = spark.createDataFrame([(properties,)], "properties string").select(retention.used_feature().alias("feature")).first()
    assert row.feature == feature


@pytest.mark.parametrize("month", ["2025-02-01", "2025-11-01", "2026-06-01"])
def test_a_month_of_history_is_the_health_mart_of_its_day(spark, sf0001, month):
    wh = Warehouse(spark, sf0001)
    facts = [(wh.invoices, "issued_ts"), (wh.events, "event_ts"), (wh.tickets, "opened_ts")]
    history = health_history(wh.accounts, wh.subscriptions, *[df for df, _ in facts])
    known = [df.where(F.col(at) < F.lit(month).cast("timestamp") + F.expr("interval 1 day")) for df, at in facts]
    mart = marts.account_health(wh.accounts, wh.subscriptions, *known, report_date=month)
    customers = wh.accounts.where(
        (F.col("signup_ts") <= month) & (F.col("churned_ts").isNull() | (F.col("churned_ts") > month))
    ).select("account_id").distinct()
    columns = [c for c in history.columns if c not in ("month_start", "score_change")]
    expected = mart.join(customers, "account_id", "left_semi").select(*columns)
    got = history.where(F.col("month_start") == month).select(*columns)
    assert expected.count() > 0 and sorted(got.collect()) == sorted(expected.collect())


def test_score_changes_follow_the_months(spark, sf0001):
    wh = Warehouse(spark, sf0001)
    rows = health_history(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets).collect()
    scores = {(r.account_id, r.month_start): r.rule_based_health_score for r in rows}
    assert len(scores) == len(rows)
    for r in rows:
        before = scores.get((r.account_id, (r.month_start - dt.timedelta(days=1)).replace(day=1)))
        assert r.score_change == (None if before is None else r.rule_based_health_score - before)
