"""Versions over time, billing, per-group evaluation and the exact terms of several jobs, on small made-up rows."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnscope.operators import evaluation, marts, operations, portfolio, quality
from churnscope.operators.ranking import as_of_join
from churnscope.plans import model_jobs
from churnscope.plans.refresh import MODEL_SUITE
from churnscope.sources.tables import record_versions

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 1)
SUBSCRIPTIONS = "subscription_id string, account_id string, plan string, seats int, mrr decimal(12,2), valid_from timestamp, valid_to timestamp"
EVENTS = "event_id string, account_id string, user_id string, event_type string, event_ts timestamp"
INVOICES = "invoice_id string, account_id string, amount decimal(12,2), issued_ts timestamp, paid_ts timestamp, status string, created_at timestamp"


def test_each_fact_gets_the_version_of_its_own_time(spark):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", "never"]
    versions = {(k, rng.randrange(400)) for k in keys[:-1] for _ in range(120)}
    facts = [(i, rng.choice([*keys, None]), rng.choice([None, *range(0, 420, 7)])) for i in range(900)]
    joined = as_of_join(
        spark.createDataFrame(facts, "id int, key string, at int"),
        spark.createDataFrame([(k, t, f"{k}{t}") for k, t in versions] + [(None, 3, "x"), ("a", None, "x")], "key string, since int, label string"),
        "key", "at", "since",
    )
    got = {r.id: (r.key, r["at"], r.version and r.version.label) for r in joined.collect()}

    def expected(key, at):
        begun = [t for k, t in versions if k == key and at is not None and t <= at]
        return f"{key}{max(begun)}" if begun else None

    assert got == {i: (key, at, expected(key, at)) for i, key, at in facts}


def test_stretches_hold_the_version_in_force(spark):
    rng = random.Random(2)
    rows = []
    for account in range(25):
        for n in range(rng.randint(1, 12)):
            begin = rng.randrange(40)
            end = rng.choice([None, begin + rng.randint(-3, 30)])
            rows.append((f"s{account}-{n}", str(account), "pro", 1, Decimal(1), START + begin * DAY, None if end is None else START + end * DAY))
    history = marts.subscription_history(spark.createDataFrame(rows, SUBSCRIPTIONS))
    versions, stretches = history.collect(), marts.versions_in_force(history).collect()
    for account in {v.account_id for v in versions}:
        for day in range(75):
            at = START + day * DAY
            in_force = [(v.valid_from, v.subscription_id) for v in versions if v.account_id == account and v.valid_from <= at < v.valid_to_eff]
            found = [s.subscription_id for s in stretches if s.account_id == account and s.since <= at < s.until]
            assert found == [max(in_force)[1]] if in_force else not found


def test_billing_gap_of_each_version(spark):
    day = lambda n: START + n * DAY
    subscriptions = spark.createDataFrame([
        ("s1", "a", "pro", 1, Decimal("100.00"), day(0), None),  # until s2 begins: charges on days 0 and 30
        ("s2", "a", "pro", 1, Decimal("150.00"), day(60), day(61)),
        ("s3", "b", "pro", 1, None, day(0), day(90)),
        ("s4", "c", "pro", 1, Decimal("10.00"), day(10), day(5)),
    ], SUBSCRIPTIONS)
    invoice = lambda i, account, amount, n, status: (i, account, amount and Decimal(amount), day(n), None, status, day(n))
    rows = [
        invoice("i1", "a", "100.00", 0, " Paid "), invoice("i1", "a", "100.00", 0, " Paid "), invoice("i2", "a", "90.00", 59, "failed"),
        invoice("i3", "a", "150.00", 60, "paid"), invoice("i4", "a", "5.00", 61, "paid"), invoice("i5", "b", None, 3, "void"),
        invoice("i6", "a", "1.00", 400, "paid"), invoice("i7", "nobody", "1.00", 3, "paid"),
    ]
    matched = marts.match_invoices(subscriptions, spark.createDataFrame(rows, INVOICES))
    assert {r.invoice_id: r.subscription_id for r in matched.collect()} == {"i1": "s1", "i2": "s1", "i3": "s2", "i4": None, "i5": "s3", "i7": None}
    got = {r.subscription_id: tuple(r)[2:] for r in marts.reconcile_billing(subscriptions, matched).collect()}
    money = lambda *values: tuple(None if v is None else Decimal(v) for v in values)
    assert got == {
        "s1": (2, *money("200.00"), 2, *money("190.00", "100.00", "10.00")),
        "s2": (1, *money("150.00"), 1, *money("150.00", "150.00", "0.00")),
        "s3": (3, None, 1, *money("0.00", "0.00"), None),
        "s4": (0, *money("0.00"), 0, *money("0.00", "0.00", "0.00")),
    }


def test_reports_per_group_equal_separate_reports(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "y", None]), int(rng.random() < 0.3), rng.randrange(12) / 12) for i in range(600)]
    rows += [(1000 + i, "one class", 0, 0.5) for i in range(4)]
    scored = spark.createDataFrame(rows, "id int, segment string, label int, score double")
    got = {r.segment: r.asDict() for r in evaluation.grouped_model_reports(scored, ["segment"]).collect()}
    assert set(got) == {"x", "y", None, "one class"}
    for segment, report in got.items():
        alone = evaluation.model_report(scored.where(F.col("segment").eqNullSafe(F.lit(segment)))).first().asDict()
        assert {k: report[k] for k in alone} == {k: v if v is None else pytest.approx(v) for k, v in alone.items()}


def test_training_window_and_defaults(spark):
    cut = dt.datetime(2026, 6, 1) - 180 * DAY  # 2025-12-03
    accounts = spark.createDataFrame([("a", "A", "Retail", "FR", "pro", 1, cut - 60 * DAY, None, "paid", cut)],
        "account_id string, company_name string, industry string, country string, plan string, seats int, signup_ts timestamp, churned_ts timestamp, acquisition_ch string, created_at timestamp")
    second = dt.timedelta(seconds=1)
    times = [cut - 29 * DAY - second, cut - 29 * DAY, cut, cut + DAY - second, cut + DAY]  # the first and last lie outside
    events = spark.createDataFrame([(str(i), "a", f"u{i}", "login", t) for i, t in enumerate(times)], EVENTS)
    subscriptions = spark.createDataFrame([("s", "a", None, None, None, cut - DAY, None)], SUBSCRIPTIONS)
    tickets = spark.createDataFrame([], "ticket_id string, account_id string, category string, opened_ts timestamp, closed_ts timestamp, priority string, csat int, created_at timestamp")
    row = marts.training_set(accounts, subscriptions, spark.createDataFrame([], INVOICES), events, tickets).first()
    assert (row.events_30d, row.dau_30d_distinct, row.active_days_30d) == (3, 3, 2)
    assert (row.current_plan, row.current_seats, row.mrr) == ("starter", 1, Decimal("0.00"))


def test_checks_count_all_rows_and_pairs_have_no_column(spark):
    rows = spark.createDataFrame([(1, 2, 1), (9, None, 1), (None, 0, 1), (3, 4, 5)], "csat int, b int, a int")
    checks = [
        quality.Check("t", "between", "csat", {"min": 1, "max": 5, "mostly": 0.6, "ignore_missing": True}),
        quality.Check("t", "pair_order", None, {"later": "b", "earlier": "a", "ignore_missing": True}),
        quality.Check("t", "pair_order", None, {"later": "gone", "earlier": "a"}),
    ]
    got = [tuple(r) for r in quality.run_checks(spark, {"t": rows}, checks).collect()]
    # two of three rated rows are in range; of four pairs one is incomplete and two are reversed
    assert got == [("t", "between", "csat", True, 1, 4), ("t", "pair_order", None, False, 2, 4), ("t", "pair_order", None, False, None, None)]


def test_the_model_suite_has_its_sixty_checks():
    assert Counter(c.kind for c in MODEL_SUITE) == {"not_null": 23, "unique": 11, "in_set": 7, "relationship": 6, "unique_combination": 2, "expression": 11}


def test_a_budget_used_up_exactly_is_zero(spark):
    rows = [(i, START, "/predict/churn", 500 if i < 5 else 200, 1.0, 1) for i in range(1000)]
    requests = spark.createDataFrame(rows, "request_id bigint, ts timestamp, handler string, status int, duration_ms double, batch_size int")
    assert operations.error_budget(requests, now=str(START + DAY)).first().budget_left == 0


def test_only_whole_valid_lists_hold_drivers(spark):
    one = '{"feature":"mrr","value":1,"shap":0.5,"direction":"x"}'
    texts = [f"[{one}]", f'[{one}],"a":2', one, f"[{one}", None, "[]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "account_id int, top_drivers string")
    got = [r.driver_status for r in portfolio.primary_driver(rows).orderBy("account_id").collect()]
    assert got == ["found", *["no_drivers"] * 5]


def test_industries_without_white_space_around_them(spark):
    rows = spark.createDataFrame([("1", "Retail"), ("2", "\t Retail \n"), ("3", "retail"), ("4", " \t"), ("5", None)], "account_id string, industry string")
    assert [tuple(r) for r in marts.dim_industry(rows).collect()] == [("retail", "Retail")]


def test_a_published_champion_is_found_from_any_working_folder(spark, sf0001, tmp_path, monkeypatch):
    published = str(tmp_path / "warehouse")
    trained = model_jobs.train_churn_model(spark, sf0001, out_path=f"{published}/model", trees=3)
    record_versions(spark, published, {model_jobs.CHAMPION: trained["path"]})
    monkeypatch.setattr(model_jobs, "checkpoint_root", lambda _: str(tmp_path / "elsewhere"))
    found = model_jobs.saved_champion(spark, sf0001, published_in=published)
    assert found["path"] == trained["path"] and found["bundle"].model_name == trained["champion"]
