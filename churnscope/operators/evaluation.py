"""Binary-classifier evaluation on (id, label, score) rows.

All curve metrics come from one table with a row per distinct score: its
positive and negative counts plus running totals from the highest score down.
That table is built with a distributed aggregation and the range-partitioned
running sum, so no step holds all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.operators.ranking import attach_row, running_totals


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: its positive and negative rows."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def score_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: pos, neg and cumulative cum_pos, cum_neg from the top."""
    per_score = score_counts(scored, score, label)
    return running_totals(per_score, [F.col("score").desc()], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})


def curve_metrics(curve: DataFrame) -> DataFrame:
    """ROC-AUC (ties half), average precision and KS from a score curve; one row."""
    totals = curve.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    c = attach_row(curve, totals)
    p, n = F.col("P").cast("double"), F.col("N").cast("double")
    neg_below = F.col("N") - F.col("cum_neg")
    auc_term = F.col("pos") * (neg_below + 0.5 * F.col("neg"))
    ap_term = F.try_divide(F.col("pos"), F.col("P")) * (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg")))
    ks_term = F.abs(F.col("cum_pos") / F.greatest(p, F.lit(1.0)) - F.col("cum_neg") / F.greatest(n, F.lit(1.0)))
    both = (F.first("P") > 0) & (F.first("N") > 0)
    return c.agg(
        F.when(both, F.try_divide(F.sum(auc_term), F.first(p) * F.first(n))).alias("roc_auc"),
        F.when(both, F.sum(ap_term)).alias("pr_auc"),
        F.coalesce(F.max(ks_term), F.lit(0.0)).alias("ks"),
    )


def precision_at_k(scored: DataFrame, k: int, score: str = "score", label: str = "label", id_col: str = "id"):
    """Positives among the top k (score desc, ties by id) over k; 0 when k <= 0 or k > n.

    Returns a one-row DataFrame with column ``precision_at_k``. The top k is a
    distributed take-ordered (each task keeps its best k).
    """
    if k <= 0:
        return scored.sparkSession.range(1).select(F.lit(0.0).alias("precision_at_k"))
    top = scored.orderBy(F.col(score).desc(), F.col(id_col).asc()).limit(k)
    hits = top.agg(F.sum(F.col(label).cast("double")).alias("hits"))
    n = scored.agg(F.count(F.lit(1)).alias("n"))
    return attach_row(hits, n).select(
        F.when(F.col("n") >= k, F.coalesce(F.col("hits"), F.lit(0.0)) / k).otherwise(F.lit(0.0)).alias(
            "precision_at_k"
        )
    )


def model_report(scored: DataFrame, ks_at: tuple[int, int] = (50, 100)) -> DataFrame:
    """ROC-AUC, PR-AUC, Brier, KS, precision at 50 and 100, base rate and n; one row."""
    basics = scored.agg(
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"),
        F.avg(F.col("label").cast("double")).alias("base_rate"),
        F.count(F.lit(1)).alias("n"),
    )
    curve = curve_metrics(score_curve(scored))
    out = attach_row(curve, basics)
    for k in ks_at:
        out = attach_row(out, precision_at_k(scored, k).withColumnRenamed("precision_at_k", f"precision_at_{k}"))
    return out.select(
        "roc_auc", "pr_auc", "brier", "ks", *[f"precision_at_{k}" for k in ks_at], "base_rate", "n"
    )


def grouped_model_reports(scored: DataFrame, by: list[str], ks_at: tuple[int, ...] = (50, 100)) -> DataFrame:
    """The metrics of ``model_report`` for every group of rows, all in one pass.

    One set of running totals in (group, score) order serves every group: a
    group's own totals are what has been added since its first row. So there is
    no job per group, and a group may be larger than a task.
    """
    hit = F.when(F.col("label") == 1, 1).otherwise(0).cast("bigint")
    per_score = scored.groupBy(*by, "score").agg(
        F.sum(hit).alias("pos"), F.sum(1 - hit).alias("neg"), F.sum(F.pow(F.col("score") - F.col("label"), 2)).alias("squares")
    )
    totals = running_totals(per_score, [*[F.col(c) for c in by], F.col("score").desc()], {"all_pos": F.col("pos"), "all_neg": F.col("neg")})
    groups = totals.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("squares").alias("squares"),
        F.min(F.col("all_pos") - F.col("pos")).alias("pos_before"), F.min(F.col("all_neg") - F.col("neg")).alias("neg_before"),
    )
    same = lambda left, right: [left[c].eqNullSafe(right[c]) for c in by]
    curve = totals.drop("squares").join(groups.withColumnsRenamed({c: f"_{c}" for c in by}), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    cum_pos, cum_neg = F.col("all_pos") - F.col("pos_before"), F.col("all_neg") - F.col("neg_before")
    pos, neg, P, N = (F.col(c).cast("double") for c in ("pos", "neg", "P", "N"))
    both = (F.first("P") > 0) & (F.first("N") > 0)
    metrics = curve.groupBy(*by).agg(
        (F.first("P") + F.first("N")).alias("n"),
        (F.first(P) / (F.first("P") + F.first("N"))).alias("base_rate"),
        F.when(both, F.try_divide(F.sum(pos * (N - cum_neg + 0.5 * neg)), F.first(P) * F.first(N))).alias("roc_auc"),
        F.when(both, F.sum(F.try_divide(pos, P) * cum_pos / (cum_pos + cum_neg))).alias("pr_auc"),
        (F.first("squares") / (F.first("P") + F.first("N"))).alias("brier"),
        F.max(F.abs(cum_pos / F.greatest(P, F.lit(1.0)) - cum_neg / F.greatest(N, F.lit(1.0)))).alias("ks"),
    )
    if not ks_at:
        return metrics
    best_first = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    top = scored.select(*by, "label", F.row_number().over(best_first).alias("place")).where(F.col("place") <= max(ks_at))
    hits = top.groupBy(*by).agg(*[F.count_if((F.col("label") == 1) & (F.col("place") <= k)).alias(f"hits_{k}") for k in ks_at])
    precision = [F.when(F.col("n") >= k, F.col(f"hits_{k}") / k).otherwise(0.0).alias(f"precision_at_{k}") for k in ks_at]
    return metrics.join(hits, same(metrics, hits)).select(*[metrics[c] for c in by], *metrics.columns[len(by):], *precision)


def confusion_at_k(scored: DataFrame, k: int = 50) -> DataFrame:
    """Top min(k, n) scores (ties by id) as predicted churners: counts and rates."""
    top = scored.orderBy(F.col("score").desc(), F.col("id").asc()).limit(max(k, 0)).select(
        "id", F.lit(1).alias("_predicted")
    )
    marked = scored.join(F.broadcast(top), "id", "left")  # top holds at most k rows
    pred = F.col("_predicted").isNotNull()
    pos = F.col("label") == 1
    cells = marked.agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )
    return _rates(cells)


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _rates(cells: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    with_pr = cells.select("tp", "fp", "fn", "tn", precision.alias("precision"), recall.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return with_pr.select(
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        _ratio(2 * p * r, p + r).alias("f1"),
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def classification_quality(predictions: DataFrame, accounts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Stored predictions against observed churn after the prediction time."""
    acc = accounts.select("account_id", "churned_ts").distinct()
    rows = predictions.join(acc, "account_id")
    outcome = F.coalesce(F.col("churned_ts") > F.col("predicted_at"), F.lit(False))
    predicted = F.col("churn_risk_score") / 100 >= threshold
    cells = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(predicted & outcome).alias("tp"),
        F.count_if(predicted & ~outcome).alias("fp"),
        F.count_if(~predicted & outcome).alias("fn"),
        F.count_if(~predicted & ~outcome).alias("tn"),
    )
    rated = _rates(cells.drop("n")).select("*", cells.select("n").scalar().alias("n"))
    both = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("fp") + F.col("tn")) > 0)
    return rated.select(
        "n",
        "tp",
        "fp",
        "fn",
        "tn",
        *[F.when(both, F.col(c)).alias(c) for c in ("precision", "recall", "f1", "accuracy")],
    )


def compare_models(reports: dict[str, DataFrame]) -> DataFrame:
    """One report row per model name."""
    frames = [df.select(F.lit(name).alias("model_name"), "*") for name, df in reports.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def bootstrap_ci(
    scored: DataFrame,
    resamples: int = 1000,
    alpha: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Percentile bootstrap intervals for ROC-AUC and PR-AUC.

    A resample of n rows is fully described by how many of them fall on each
    score and label, and those numbers follow a multinomial distribution. So each
    resample is drawn from the counts, not row by row: the work does not grow
    with n. Scores are probabilities and counted by 0.0001, which bounds the
    counts at 10,001 per label. The result depends only on the seed; resamples
    with a single class are skipped.
    """
    spark = scored.sparkSession
    share = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    cells = score_counts(scored.select(F.round(share, 4).alias("score"), "label")).orderBy(F.desc("score")).collect()
    estimate = curve_metrics(score_curve(scored))
    counts = [[c["pos"] for c in cells], [c["neg"] for c in cells]]
    if not cells:
        return _bootstrap_rows(spark, estimate, None)

    def draw(batches):
        # tasks import nothing of this package
        import numpy
        import pandas

        held = numpy.array(counts, dtype=float)
        n = int(held.sum())
        for batch in batches:
            found = []
            for rep in batch["id"]:
                pos, neg = numpy.random.default_rng([seed, rep]).multinomial(n, held.ravel() / n).reshape(held.shape)
                if not pos.any() or not neg.any():
                    continue
                so_far, below = pos.cumsum() / numpy.maximum((pos + neg).cumsum(), 1), neg.sum() - neg.cumsum()
                found.append(((pos * (below + neg / 2)).sum() / pos.sum() / neg.sum(), (pos * so_far).sum() / pos.sum()))
            yield pandas.DataFrame(found, columns=["roc_auc", "pr_auc"], dtype=float)

    per_rep = spark.range(resamples).mapInPandas(draw, "roc_auc double, pr_auc double")
    lo, hi = alpha / 2, 1 - alpha / 2
    bounds = per_rep.agg(
        F.count(F.lit(1)).alias("kept"),
        F.percentile("roc_auc", lo).alias("roc_lo"),
        F.percentile("roc_auc", hi).alias("roc_hi"),
        F.percentile("pr_auc", lo).alias("pr_lo"),
        F.percentile("pr_auc", hi).alias("pr_hi"),
    )
    return _bootstrap_rows(spark, estimate, bounds)


def _bootstrap_rows(spark, estimate: DataFrame, bounds: DataFrame | None) -> DataFrame:
    nan = F.lit(float("nan"))
    if bounds is None:
        bounds = spark.range(1).select(
            F.lit(0).cast("bigint").alias("kept"), *[F.lit(None).cast("double").alias(c) for c in ("roc_lo", "roc_hi", "pr_lo", "pr_hi")]
        )
    both = attach_row(estimate, bounds)

    def row(metric: str, est: str, lo: str, hi: str):
        return both.select(
            F.lit(metric).alias("metric"),
            F.col(est).alias("estimate"),
            F.coalesce(F.col(lo), nan).alias("lower"),
            F.coalesce(F.col(hi), nan).alias("upper"),
            F.col("kept").cast("bigint").alias("resamples_kept"),
        )

    return row("roc_auc", "roc_auc", "roc_lo", "roc_hi").unionByName(row("pr_auc", "pr_auc", "pr_lo", "pr_hi"))
