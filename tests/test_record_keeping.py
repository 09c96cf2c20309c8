"""Erasure, access requests and retention on small made-up warehouses."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from churnscope.sources.record_keeping import AUDIT_LOG, PERSONAL_TABLES, Retention, enforce_retention, erase_accounts, export_account_data
from churnscope.sources.tables import Warehouse, write_tables

NOON = dt.datetime(2025, 3, 31, 12, 0, 0, 120)


@pytest.fixture
def root(spark, tmp_path):
    folder = str(tmp_path / "warehouse")
    tables = {}
    for table in PERSONAL_TABLES:
        key = "" if table in ("accounts", "churn_predictions") else f"{table}_id string, "
        rows = [("gone", ' "Ünï" {', Decimal("10.50"), NOON), ("gone", None, None, None), ("Gone", "Other", Decimal(1), NOON), ("stays", None, None, NOON)]
        rows = [row if not key else (f"{table}-{n}", *row) for n, row in enumerate(rows)]
        tables[table] = spark.createDataFrame([*rows, rows[0], rows[3]], f"{key}account_id string, company_name string, amount decimal(12,2), at timestamp")
    write_tables(spark, folder, tables)
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_erasure_leaves_other_accounts_as_they_were(spark, root):
    before = Warehouse(spark, root)
    requests = spark.createDataFrame([("gone",), ("gone",), ("unknown",), (None,)], "account_id string")
    got = {r.table: (r.rows_before, r.rows_erased, r.rows_after) for r in erase_accounts(spark, root, requests, "desk", "2026-01-01").collect()}
    assert got == {t: (6, 3, 6 if t == "accounts" else 3) for t in PERSONAL_TABLES}
    after = Warehouse(spark, root)
    for table in PERSONAL_TABLES:
        assert after.table(table).columns == before.table(table).columns
        others = "account_id != 'gone'"
        assert rows(after.table(table).where(others)) == rows(before.table(table).where(others))
    assert {r.company_name for r in after.accounts.where("account_id = 'gone'").collect()} == {"[redacted]"}
    assert rows(after.table(AUDIT_LOG)) == [("desk", "erase", "gone", dt.datetime(2026, 1, 1))]
    erase_accounts(spark, root, spark.createDataFrame([("stays",)], "account_id string"), "desk", "2026-01-02")
    assert [r.target for r in Warehouse(spark, root).table(AUDIT_LOG).orderBy("at").collect()] == ["gone", "stays"]


def test_an_export_gives_back_the_stored_rows(spark, root, tmp_path):
    wh = Warehouse(spark, root)
    requests = spark.createDataFrame([("gone",), ("Gone",)], "account_id string")
    found = export_account_data(wh, requests, str(tmp_path / "export")).collect()
    assert len(found) == 3 * len(PERSONAL_TABLES)
    for r in found:
        record = json.loads(r.record, parse_float=Decimal)
        assert list(record) == wh.table(r.source).columns
        key = wh.table(r.source).columns[0]
        assert record[key] == r.record_id and record["account_id"] == r.account_id
    first = next(json.loads(r.record, parse_float=Decimal) for r in found if r.record_id == "tickets-0")
    assert (first["company_name"], first["amount"], first["at"]) == (' "Ünï" {', Decimal("10.50"), "2025-03-31T12:00:00.000120Z")
    alone = spark.read.json(str(tmp_path / "export" / "account=gone")).select("account_id").distinct().collect()
    assert [r.account_id for r in alone] == ["gone"]


def test_an_export_to_many_folders_is_read_back_without_listing_them(spark, tmp_path):
    # account names made up for the test, with characters that folder names can't hold as they are
    names = ["a/b", "Ü n", "x=1%", 'q"[{', "", *(f"account-{n}" for n in range(35))]
    stored = spark.createDataFrame([(name, f"line one\nline\u2028two\r{n}") for n, name in enumerate(names)], "account_id string, note string")
    folder, path = str(tmp_path / "warehouse"), str(tmp_path / "export")
    write_tables(spark, folder, {table: stored for table in PERSONAL_TABLES})
    found = export_account_data(Warehouse(spark, folder), stored, path)
    assert len(found.inputFiles()) < len(names)
    assert {(r.account_id, json.loads(r.record)["note"]) for r in found.collect()} == set(map(tuple, stored.collect()))
    assert found.count() == len(names) * len(PERSONAL_TABLES)
    apart = spark.read.json(path).select("account", "account_id").distinct().collect()
    assert {(r.account or "", r.account_id) for r in apart} == {(name, name) for name in names}


def test_retention_stops_before_a_mass_deletion(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    limit = dt.datetime(2025, 2, 28)  # 13 months before the last of March 2026
    ages = [limit - dt.timedelta(microseconds=1), limit, None, *[limit + dt.timedelta(days=1)] * 97]
    frame = spark.createDataFrame([(n, at) for n, at in enumerate(ages)], "id int, at timestamp")
    write_tables(spark, root, {"few": frame, "many": frame.where("id < 50"), "fresh": frame.where("id > 1")})
    before = Warehouse(spark, root)
    periods = {t: Retention("at", months=13) for t in ("few", "many", "fresh")}
    run = lambda: rows(enforce_retention(spark, root, "2026-03-31", periods=periods))
    assert run() == [("few", 100, 1, False, 1), ("fresh", 98, 0, False, 0), ("many", 50, 1, True, 0)]
    after = Warehouse(spark, root)
    assert rows(after.table("few")) == rows(frame.where("id > 0"))
    assert after.path("many") == before.path("many") and after.path("fresh") == before.path("fresh")
    assert run()[0] == ("few", 99, 0, False, 0)
