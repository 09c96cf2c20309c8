"""Surrogate keys, histogram quantiles and service-level metrics on small known inputs."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from churnscope.functions.columns import stable_key
from churnscope.operators import operations


def test_stable_key_equals_uuid5_prefix(spark):
    # made-up company names, including padding, case and non-ASCII text
    pairs = [("Acme GmbH", "DE"), ("  acme gmbh ", None), ("Études Ltd", "FR"), ("", "")]
    df = spark.createDataFrame(pairs, "company_name string, country string")
    got = [r.k for r in df.select(stable_key("acc_", F.col("company_name"), F.col("country")).alias("k")).collect()]
    want = ["acc_" + uuid.uuid5(uuid.NAMESPACE_DNS, f"{n}|{c or ''}").hex[:12] for n, c in pairs]
    assert got == want and all(len(k) == 16 for k in got)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 5, 1, 10, m), "/predict/churn", s, float(d)) for i, (m, s, d) in enumerate(rows)],
        "request_id long, ts timestamp, handler string, status int, duration_ms double",
    )


def test_histogram_quantiles_interpolate_inside_buckets(spark):
    # four requests in one window: 2 ms, 7 ms, 30 ms, 9000 ms
    df = _requests(spark, [(0, 200, 2), (1, 200, 7), (2, 500, 30), (3, 200, 9000)])
    r = operations.latency_quantiles(df).first()
    assert r.requests == 4
    # rank 2 falls in the (5, 10] bucket holding 1 of the 2 cumulative: 5 + 5 * (2 - 1) / 1
    assert r.p50_ms == pytest.approx(10.0)
    # rank 3.8 lies beyond the last finite bucket -> its bound
    assert r.p95_ms == pytest.approx(5000.0)


def test_error_rate_and_budget(spark):
    df = _requests(spark, [(0, 200, 5), (1, 503, 5), (2, 200, 5), (2, 200, 5)])
    w = operations.error_rate(df).first()
    assert (w.requests, w.errors) == (4, 1)
    assert w.error_rate == pytest.approx((1 / 300) / max(4 / 300, 0.001))
    b = operations.error_budget(df, now="2026-05-02 00:00:00").first()
    assert b.error_share == pytest.approx(0.25)
    assert b.budget_left == pytest.approx(1 - 0.25 / 0.005)
    assert b.uptime == pytest.approx(0.75)


def test_repeated_request_counts_once(spark):
    df = _requests(spark, [(0, 200, 5)])
    doubled = df.unionByName(df)
    assert operations.request_rate(doubled).where(F.col("handler") == "all").first().requests == 1


def test_run_stats_latest_runs(spark):
    rows = [(i, "rescore", "COMPLETED" if i % 4 else "FAILED", dt.datetime(2026, 5, 1) + dt.timedelta(hours=i),
             dt.datetime(2026, 5, 1) + dt.timedelta(hours=i, minutes=3)) for i in range(60)]
    runs = spark.createDataFrame(rows, "run_id long, flow_name string, status string, start_ts timestamp, end_ts timestamp")
    r = operations.run_stats(runs, 50).first()
    assert r.runs == 50 and r.success_pct == 76.0 and r.mean_minutes == 3.0
