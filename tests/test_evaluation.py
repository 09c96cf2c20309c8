"""Curve metrics, precision at k, rank tiers and the distributed ranking helpers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import evaluation, portfolio, ranking


def scored(spark, labels, scores):
    rows = [(f"id{i:03d}", int(y), float(s)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "id string, label int, score double")


def test_small_case_metrics(spark):
    df = scored(spark, [1, 0, 1, 0, 0], [0.9, 0.8, 0.7, 0.2, 0.1])
    r = evaluation.model_report(df, ks_at=(2, 5)).first()
    assert r.roc_auc == pytest.approx(5 / 6)
    assert r.pr_auc == pytest.approx(5 / 6)
    assert r.ks == pytest.approx(2 / 3)
    assert r.brier == pytest.approx(0.158)


def test_precision_at_k(spark):
    df = scored(spark, [1, 1, 0, 0, 0], [0.9, 0.8, 0.3, 0.2, 0.1])
    got = {k: evaluation.precision_at_k(df, k).first()[0] for k in (2, 5, 0, 6)}
    assert got == {2: 1.0, 5: 0.4, 0: 0.0, 6: 0.0}


def test_auc_ties_count_half(spark):
    df = scored(spark, [1, 0], [0.5, 0.5])
    assert evaluation.model_report(df, ks_at=()).first().roc_auc == pytest.approx(0.5)


def test_auc_null_with_one_class(spark):
    df = scored(spark, [0, 0, 0], [0.1, 0.2, 0.3])
    r = evaluation.model_report(df, ks_at=()).first()
    assert r.roc_auc is None and r.pr_auc is None


def test_ks_perfect_separation(spark):
    df = scored(spark, [1] * 10 + [0] * 10, [0.9 + i / 1000 for i in range(10)] + [0.1 + i / 1000 for i in range(10)])
    assert evaluation.model_report(df, ks_at=()).first().ks == pytest.approx(1.0)


def test_rank_tiers_on_101_scores(spark):
    rows = [(f"a{i:03d}", i / 100) for i in range(101)]
    df = spark.createDataFrame(rows, "account_id string, p double")
    tiers = {r.tier: r.c for r in portfolio.tier_by_rank(df).groupBy("tier").agg(F.count("*").alias("c")).collect()}
    assert tiers == {"critical": 5, "high": 10, "medium": 15, "low": 71}


def test_single_account_is_critical(spark):
    df = spark.createDataFrame([("a", 0.1)], "account_id string, p double")
    assert portfolio.tier_by_rank(df).first().tier == "critical"


def test_global_row_number_matches_sort_with_ties(spark):
    # many ties on the score; account id breaks them
    rows = [(f"k{i:04d}", float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "account_id string, p double").repartition(5)
    got = {r.account_id: r.rank for r in ranking.global_row_number(df, [F.col("p").desc(), F.col("account_id")], "rank", 6).collect()}
    want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_running_totals_across_partitions(spark):
    rows = [(i, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = ranking.running_totals(df, [F.col("k")], {"cum": F.col("v").cast("bigint")}, partitions=7)
    got = {r.k: r.cum for r in out.collect()}
    total = 0
    for k, v in rows:
        total += v
        assert got[k] == total


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    values = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    df = spark.createDataFrame([("f", f"r{i}", v) for i, v in enumerate(values)], "key string, rid string, v double")
    probs = [float(q) for q in np.linspace(0, 1, 11)]
    got = sorted(ranking.exact_percentiles(df, "key", "v", ["rid"], probs).collect(), key=lambda r: r.q_index)
    want = np.quantile(values, probs)
    assert [r.quantile for r in got] == pytest.approx(list(want))


def test_bootstrap_is_seeded_and_brackets_estimate(spark):
    import random

    rng = random.Random(7)
    labels = [1 if rng.random() < 0.3 else 0 for _ in range(120)]
    scores = [min(1.0, max(0.0, 0.3 * y + rng.random() * 0.7)) for y in labels]
    df = scored(spark, labels, scores)
    a = {r.metric: r for r in evaluation.bootstrap_ci(df, resamples=200, seed=42).collect()}
    b = {r.metric: r for r in evaluation.bootstrap_ci(df, resamples=200, seed=42).collect()}
    for m in ("roc_auc", "pr_auc"):
        assert a[m].lower == b[m].lower and a[m].upper == b[m].upper
        assert a[m].lower <= a[m].estimate <= a[m].upper
        assert a[m].resamples_kept == 200


def test_bootstrap_without_positives_gives_nan(spark):
    df = scored(spark, [0, 0, 0], [0.1, 0.2, 0.3])
    r = {x.metric: x for x in evaluation.bootstrap_ci(df, resamples=20).collect()}
    assert math.isnan(r["roc_auc"].lower) and r["roc_auc"].resamples_kept == 0


def test_bootstrap_bounds_agree_with_row_by_row_resampling(spark):
    rng = np.random.default_rng(4)
    label = (rng.random(400) < 0.25).astype(int)
    score = np.round(np.clip(0.3 * label + rng.random(400) * 0.7, 0, 1), 4)
    aucs = []
    for _ in range(1500):
        pick = rng.integers(0, 400, 400)
        up, down = score[pick][label[pick] == 1], score[pick][label[pick] == 0]
        aucs.append(((up[:, None] > down) + 0.5 * (up[:, None] == down)).mean())
    rows = spark.createDataFrame([(i, int(y), float(s)) for i, (y, s) in enumerate(zip(label, score))], "id int, label int, score double")
    got = {r.metric: r for r in evaluation.bootstrap_ci(rows, resamples=1500).collect()}["roc_auc"]
    assert abs(got.lower - np.quantile(aucs, 0.025)) < 0.02 and abs(got.upper - np.quantile(aucs, 0.975)) < 0.02
    assert got.resamples_kept == 1500
