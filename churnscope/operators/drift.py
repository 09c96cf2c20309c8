"""Drift between the training population and today's active accounts.

Both populations are turned into one long table ``(feature, side, account_id,
value)`` so that every statistic is a grouped aggregation over all features at
once (one scan shared by every feature) instead of one pass per feature.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import ts
from churnscope.operators.ranking import attach_row, exact_percentiles, running_totals
from churnscope.schemas import DRIFT_FEATURES
from churnscope.sources.tables import stored

DECILES = [float(q) for q in np.linspace(0, 1, 11)]
SHARE_FLOOR = 1e-4


def drift_populations(training: DataFrame, health: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Long table of feature values: baseline = training rows, current = active accounts.

    Values are doubles; NULL and NaN are dropped.
    """
    features = features or DRIFT_FEATURES
    current = health.where(~F.col("is_churned"))

    def longify(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return df.select("account_id", F.inline(pairs)).select(F.lit(side).alias("side"), "account_id", "feature", "value")

    both = longify(training, "baseline").unionByName(longify(current, "current"))
    # every statistic reads this table several times
    return stored(both.where(F.col("value").isNotNull() & ~F.isnan("value")), "drift-populations")


def _cuts_from_quantiles(qs) -> F.Column:
    """Interior bin cuts from sorted baseline quantiles (min..max) after de-duplication."""
    uniq = F.array_distinct(qs)
    return F.when(F.size(uniq) < 3, F.slice(uniq, 1, 1)).otherwise(F.slice(uniq, 2, F.size(uniq) - 2))


def baseline_cuts(pop: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per feature: the interior decile cuts of the baseline (-inf and +inf are implicit)."""
    base = pop.where(F.col("side") == "baseline")
    if approximate:
        qs = base.groupBy("feature").agg(F.percentile_approx("value", DECILES, accuracy).alias("qs"))
    else:
        exact = exact_percentiles(base, "feature", "value", ["account_id"], DECILES)
        qs = exact.groupBy("feature").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("q_index", "quantile"))), lambda s: s["quantile"]).alias(
                "qs"
            )
        )
    return qs.select("feature", _cuts_from_quantiles(F.col("qs")).alias("cuts"))


def psi_table(pop: DataFrame, cuts: DataFrame) -> DataFrame:
    """PSI per feature from left-closed bins on the cuts, shares floored at 1e-4 (not renormalised)."""
    # cuts: at most 9 numbers per feature, a handful of features -> broadcast
    binned = pop.join(F.broadcast(cuts), "feature").select(
        "feature", "side", F.size(F.filter("cuts", lambda c: c <= F.col("value"))).alias("bin")
    )
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == "baseline").alias("nb"),
        F.count_if(F.col("side") == "current").alias("nc"),
    )
    totals = pop.groupBy("feature").agg(
        F.count_if(F.col("side") == "baseline").alias("n_baseline"),
        F.count_if(F.col("side") == "current").alias("n_current"),
    )
    shares = counts.join(totals, "feature").select(
        "feature",
        F.greatest(F.try_divide(F.col("nb"), F.col("n_baseline")), F.lit(SHARE_FLOOR)).alias("r"),
        F.greatest(F.try_divide(F.col("nc"), F.col("n_current")), F.lit(SHARE_FLOOR)).alias("c"),
    )
    return shares.groupBy("feature").agg(
        F.sum((F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r"))).alias("psi_raw")
    )


def drift_report(
    training: DataFrame,
    health: DataFrame,
    features: list[str] | None = None,
    approximate: bool = False,
) -> DataFrame:
    """PSI (4 decimals, half-even), mean shift and both sizes per feature."""
    features = features or DRIFT_FEATURES
    pop = drift_populations(training, health, features)
    stats = pop.groupBy("feature").agg(
        F.count_if(F.col("side") == "baseline").alias("n_baseline"),
        F.count_if(F.col("side") == "current").alias("n_current"),
        (
            F.avg(F.when(F.col("side") == "current", F.col("value")))
            - F.avg(F.when(F.col("side") == "baseline", F.col("value")))
        ).alias("mean_shift"),
    )
    psi = psi_table(pop, baseline_cuts(pop, approximate))
    names = pop.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(stats, "feature", "left").join(psi, "feature", "left")
    both_sides = (F.coalesce("n_baseline", F.lit(0)) > 0) & (F.coalesce("n_current", F.lit(0)) > 0)
    return out.select(
        "feature",
        F.when(both_sides, F.bround(F.col("psi_raw"), 4)).otherwise(F.lit(0.0)).alias("psi"),
        "mean_shift",
        F.coalesce("n_baseline", F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
    )


def feature_drift_tests(
    training: DataFrame, health: DataFrame, features: list[str] | None = None, ks_threshold: float = 0.1
) -> DataFrame:
    """Two-sample KS statistic and baseline-std-scaled Wasserstein-1 distance per feature.

    Both come from the two empirical CDFs evaluated at every distinct value,
    built with range-partitioned running counts; the gap to the next distinct
    value is found by an equi-join on position rather than an ordered window.
    """
    features = features or DRIFT_FEATURES
    pop = drift_populations(training, health, features)
    per_value = pop.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == "baseline").alias("cb"),
        F.count_if(F.col("side") == "current").alias("cc"),
    )
    cum = running_totals(
        per_value, [F.col("feature"), F.col("value")], {"gb": F.col("cb"), "gc": F.col("cc"), "g": F.lit(1).cast("bigint")}
    )
    starts = cum.groupBy("feature").agg(
        F.min(F.col("gb") - F.col("cb")).alias("ob"),
        F.min(F.col("gc") - F.col("cc")).alias("oc"),
    )
    sizes = pop.groupBy("feature").agg(
        F.count_if(F.col("side") == "baseline").alias("nb"),
        F.count_if(F.col("side") == "current").alias("nc"),
        F.stddev_pop(F.when(F.col("side") == "baseline", F.col("value"))).alias("sd"),
    )
    cdf = cum.join(starts, "feature").join(sizes, "feature").select(
        "feature",
        "value",
        "g",
        F.try_divide(F.col("gb") - F.col("ob"), F.col("nb")).alias("fb"),
        F.try_divide(F.col("gc") - F.col("oc"), F.col("nc")).alias("fc"),
        "nb",
        "nc",
        "sd",
    )
    nxt = cdf.select(F.col("feature").alias("_f"), (F.col("g") - 1).alias("g"), F.col("value").alias("next_value"))
    paired = cdf.join(nxt, (cdf["g"] == nxt["g"]) & (cdf["feature"] == nxt["_f"]), "left")
    gap = F.abs(F.col("fb") - F.col("fc"))
    stats = paired.groupBy("feature").agg(
        F.max(gap).alias("ks"),
        F.sum(F.coalesce(gap * (F.col("next_value") - F.col("value")), F.lit(0.0))).alias("w1"),
        F.first("sd").alias("sd"),
        F.first("nb").alias("nb"),
        F.first("nc").alias("nc"),
    )
    names = pop.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(stats, "feature", "left")
    ok = (F.coalesce("nb", F.lit(0)) > 0) & (F.coalesce("nc", F.lit(0)) > 0)
    ks = F.when(ok, F.col("ks"))
    return out.select(
        "feature",
        ks.alias("ks_statistic"),
        F.when(ok & (F.col("sd") > 0), F.col("w1") / F.col("sd")).alias("wasserstein"),
        F.when(ok, ks > ks_threshold).alias("drifted"),
    )


def current_scores(health: DataFrame, predictions: DataFrame) -> DataFrame:
    """Active accounts with their stored probability (0 when unscored)."""
    active = health.where(~F.col("is_churned")).select("account_id")
    p = predictions.select("account_id", (F.col("churn_risk_score").cast("double") / 100).alias("p"))
    return active.join(p, "account_id", "left").select("account_id", F.coalesce("p", F.lit(0.0)).alias("p"))


def target_drift(training: DataFrame, health: DataFrame, predictions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Training churn rate against the current share predicted to churn; two-proportion z test."""
    base = training.agg(
        F.avg(F.col("is_churned").cast("double")).alias("base_rate"), F.count(F.lit(1)).alias("n_b")
    )
    cur = current_scores(health, predictions).agg(
        F.avg((F.col("p") >= threshold).cast("double")).alias("current_rate"), F.count(F.lit(1)).alias("n_c")
    )
    has_predictions = predictions.agg(F.count(F.lit(1)) > 0).scalar()
    both = attach_row(base, cur)
    nb, nc = F.col("n_b").cast("double"), F.col("n_c").cast("double")
    pooled = (F.col("base_rate") * nb + F.col("current_rate") * nc) / (nb + nc)
    den = F.sqrt(pooled * (1 - pooled) * (1 / nb + 1 / nc))
    z = F.when(den > 0, (F.col("current_rate") - F.col("base_rate")) / den)
    return both.select(
        "base_rate",
        F.when(has_predictions, F.col("current_rate")).alias("current_rate"),
        F.when(has_predictions, z).alias("z"),
        F.when(has_predictions, F.abs(z) > 1.96).alias("drifted"),
    )


def drift_summary(
    training: DataFrame, health: DataFrame, predictions: DataFrame, now: str = "2026-06-01 00:00:00", threshold: float = 0.5
) -> DataFrame:
    """One row: sizes of both populations, baseline churn rate, current share scoring at least the threshold.

    Unscored accounts count as below. The current share is NULL without any
    predictions or current accounts.
    """
    base = training.agg(
        F.count(F.lit(1)).alias("n_baseline"), F.avg(F.col("is_churned").cast("double")).alias("baseline_churn_rate")
    )
    cur = current_scores(health, predictions).agg(
        F.count(F.lit(1)).alias("n_current"), F.avg((F.col("p") >= threshold).cast("double")).alias("share")
    )
    has_predictions = predictions.agg(F.count(F.lit(1)) > 0).scalar()
    return attach_row(base, cur).select(
        F.to_date(ts(now)).alias("as_of"),
        "n_baseline",
        "n_current",
        "baseline_churn_rate",
        F.when(has_predictions, F.col("share")).alias("current_churn_rate"),
    )


def drift_status(report: DataFrame, threshold: float = 0.2, watch_ratio: float = 0.6) -> DataFrame:
    """PSI clamped to [0, 1.5] and labelled Drift / Watch / OK; rank 1 = largest PSI."""
    from pyspark.sql.window import Window

    psi = F.col("psi")
    status = F.when(psi >= threshold, "Drift").when(psi >= threshold * watch_ratio, "Watch").otherwise("OK")
    order = Window.orderBy(psi.desc(), F.col("feature").asc())  # one row per feature
    return report.select(
        "feature",
        F.least(F.greatest(psi, F.lit(0.0)), F.lit(1.5)).alias("psi_shown"),
        status.alias("status"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def retrain_signal(
    report: DataFrame,
    predictions: DataFrame,
    now: str = "2026-06-01 00:00:00",
    threshold: float = 0.2,
    min_features: int = 2,
    max_age_days: int = 14,
) -> DataFrame:
    """Retrain when enough features drift and the model behind the latest batch is old."""
    latest = predictions.agg(F.max("predicted_at")).scalar()
    version = predictions.where(F.col("predicted_at") == latest).agg(F.max("model_version").alias("v"))
    model_date = F.to_date(F.col("v"), "yyyy.MM.dd")
    drifted = report.agg(F.count_if(F.col("psi") >= threshold).alias("drifted_features"))
    out = attach_row(drifted, version.select(model_date.alias("model_date")))
    age = F.datediff(F.to_date(ts(now)), F.col("model_date"))
    return out.select(
        F.col("drifted_features").cast("bigint"),
        "model_date",
        age.cast("int").alias("model_age_days"),
        F.coalesce((F.col("drifted_features") >= min_features) & (age > max_age_days), F.lit(False)).alias("retrain"),
    )


