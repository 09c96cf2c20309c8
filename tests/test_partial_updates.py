"""Table syncs and engagement updates that write only what changed, on small made-up rows."""

import datetime as dt
import random

import pytest

from churnscope.operators.marts import account_engagement, engagement_daily
from churnscope.plans.engagement_store import ACTIVITY, ENGAGEMENT, stored_engagement, update_engagement
from churnscope.sources.table_sync import ConstraintError, merge_by_bucket, sync_raw_tables
from churnscope.sources.tables import Warehouse, write_tables

ACCOUNTS = "account_id string, company_name string, churned_ts timestamp"
TICKETS = "ticket_id string, account_id string, csat int"
EVENTS = "event_id string, account_id string, user_id string, event_type string, event_ts timestamp, created_at timestamp"
FIRST, SECOND = "2026-06-01 02:00:00", "2026-06-02 02:00:00"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def snapshots(spark, names, tickets):
    return {
        "accounts": spark.createDataFrame([(i, name, None) for i, name in names.items()], ACCOUNTS),
        "tickets": spark.createDataFrame(tickets, TICKETS),
    }


def counts(result):
    return {r.table: (r.inserted, r.updated, r.deleted, r.rows_after) for r in result.collect()}


def test_a_changed_row_rewrites_one_bucket(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    names = {f"a{i}": f"Company {i}" for i in range(100)}
    tickets = [(f"t{i}", f"a{i}", None if i % 2 else i % 5) for i in range(100)]
    old = spark.createDataFrame([("a1", "Old name", None), ("gone", "Gone", None)], ACCOUNTS)
    write_tables(spark, root, {"accounts": old.selectExpr("*", "timestamp'2025-01-01' AS created_at")})

    first = sync_raw_tables(spark, root, snapshots(spark, names, tickets), FIRST, rows_per_bucket=10)
    assert counts(first) == {"accounts": (99, 1, 1, 100), "tickets": (100, 0, 0, 100)}
    before = Warehouse(spark, root)
    assert len(before.parts("accounts")) == 16
    stamps = {r.account_id: str(r.created_at) for r in before.accounts.collect()}
    assert stamps == {a: "2025-01-01 00:00:00" if a == "a1" else FIRST for a in names}

    again = sync_raw_tables(spark, root, snapshots(spark, names, tickets), SECOND, rows_per_bucket=10)
    assert counts(again) == {"accounts": (0, 100, 0, 100), "tickets": (0, 100, 0, 100)}
    assert Warehouse(spark, root).state == before.state

    moved = [("t7", "a7", 3) if t[0] == "t7" else t for t in tickets if t[0] != "t9"] + [("new", "a9", None)]
    third = sync_raw_tables(spark, root, snapshots(spark, names | {"a5": "Renamed"}, moved), SECOND, rows_per_bucket=10)
    assert counts(third) == {"accounts": (0, 100, 0, 100), "tickets": (1, 99, 1, 100)}
    after = Warehouse(spark, root)
    assert sum(after.parts("accounts")[n] != part for n, part in before.parts("accounts").items()) == 1
    assert rows(after.accounts.drop("created_at")) == rows(snapshots(spark, names | {"a5": "Renamed"}, [])["accounts"])
    assert rows(after.tickets) == sorted(
        ((*t, dt.datetime.fromisoformat(SECOND if t[0] == "new" else FIRST)) for t in moved), key=str
    )

    # a table that has outgrown its buckets is divided anew
    many = names | {f"b{i}": "B" for i in range(900)}
    grown = sync_raw_tables(spark, root, snapshots(spark, many, []), SECOND, rows_per_bucket=10)
    assert counts(grown) == {"accounts": (900, 100, 0, 1000), "tickets": (0, 0, 0, 100)}
    final = Warehouse(spark, root)
    assert len(final.parts("accounts")) > 100 and final.accounts.count() == 1000


def test_a_sync_moves_each_row_once_to_write_it(spark, capsys):
    fresh = spark.createDataFrame([("a", "A", None), ("b", "B", None)], ACCOUNTS)
    stored = spark.createDataFrame([("b", FIRST), ("b", SECOND), ("c", FIRST), ("c", FIRST)], "account_id string, created_at string")
    merged = merge_by_bucket(fresh, stored, 4)
    assert rows(merged.select("account_id", "company_name", "_new", "_all_new", "_first")) == [
        ("a", "A", True, True, None), ("b", "B", True, False, FIRST), ("c", None, False, False, FIRST)
    ]
    capsys.readouterr()
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("tickets", [
    [("t1", "a1", 1), ("t1", "a2", 1)], [("t1", None, 1)], [(None, "a1", 1)], [("t1", "unknown", 1)],
])
def test_a_broken_snapshot_changes_no_table(spark, tmp_path, tickets):
    root = str(tmp_path / "warehouse")
    sync_raw_tables(spark, root, snapshots(spark, {"a1": "One", "a2": "Two"}, [("t0", "a1", 5)]), FIRST)
    before = Warehouse(spark, root).state
    with pytest.raises(ConstraintError):
        sync_raw_tables(spark, root, snapshots(spark, {"a1": "New", "a2": "Two"}, tickets), SECOND)
    assert Warehouse(spark, root).state == before


def test_engagement_updates_equal_a_full_count(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    rng = random.Random(3)
    start = dt.datetime(2026, 5, 1)
    log = []
    for n in range(600):
        happened = start + dt.timedelta(hours=rng.randrange(24 * 35))
        event = (f"e{n}", rng.choice(["hot", "hot", "hot", "a", "b"]), f"u{rng.randrange(12)}", "login", happened)
        arrivals = rng.sample(range(1, 40), rng.choice([1, 1, 2]))  # some are delivered twice
        log += [(*event, start + dt.timedelta(days=day)) for day in arrivals]
    for loaded_until in (10, 25, 40):
        seen = spark.createDataFrame([e for e in log if e[5] <= start + dt.timedelta(days=loaded_until)], EVENTS)
        wh = Warehouse(spark, root)
        old = {(r.event_date, r.account_id): (r.events, r.dau) for r in wh.table(ENGAGEMENT).collect()} if wh.parts(ENGAGEMENT) else {}
        gained = update_engagement(spark, root, seen).collect()
        new = {(r.event_date, r.account_id): (r.events, r.dau) for r in engagement_daily(seen).collect()}
        changes = {(r.event_date, r.account_id): ((r.events_before, r.dau_before), (r.events_after, r.dau_after)) for r in gained}
        assert changes == {k: (old.get(k, (0, 0)), v) for k, v in new.items() if old.get(k) != v}
        now = Warehouse(spark, root)
        assert {(r.event_date, r.account_id): (r.events, r.dau) for r in now.table(ENGAGEMENT).collect()} == new
        days = {str(day) for day, _ in changes}
        assert all(part == now.parts(ACTIVITY)[day] for day, part in wh.parts(ACTIVITY).items() if day not in days)
        assert update_engagement(spark, root, seen).count() == 0 and Warehouse(spark, root).state == now.state
    accounts = spark.createDataFrame([("hot",), ("a",), ("quiet",)], "account_id string")
    assert rows(stored_engagement(spark, root, accounts)) == rows(account_engagement(accounts, seen))
