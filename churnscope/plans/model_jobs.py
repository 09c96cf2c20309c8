"""Training, scoring and explanation jobs.

Training reads the point-in-time training mart, encodes it, splits it with a
seeded stratified split, fits both candidates, evaluates them on the holdout,
and saves the champion bundle. A trained bundle is kept per (warehouse, report
date) within the process so that scoring and explanation jobs reuse it; jobs in
other processes find the latest saved champion through a record beside it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import to_datetime
from churnscope.operators import evaluation, explain, features, marts, models, scoring
from churnscope.operators.marts import REPORT_DATE
from churnscope.session import checkpoint_root, run_folder
from churnscope.sources.predictions import upsert_predictions, write_version
from churnscope.sources.tables import Warehouse, read_if_stored, stored

CHAMPION = "churn_model"  # name under which a warehouse records the current champion's folder
_TRAINED: dict[tuple, dict] = {}


def training_frame(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE, training: DataFrame | None = None):
    """Encoded training rows with their encoding; ``training`` is the stored training mart, if there is one."""
    if training is None:
        wh = Warehouse(spark, data_dir)
        rows = marts.training_set(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)
        training = stored(rows, "training-rows")  # read for the categories, then encoded
    return features.build_features(training)


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_frame(spark, data_dir)[0]


def stratified_split_job(spark: SparkSession, data_dir: str, holdout: float = 0.2, seed: int = 42) -> DataFrame:
    encoded, _ = training_frame(spark, data_dir)
    return features.stratified_split(encoded.select("account_id", "label"), holdout, seed)


def _split(spark: SparkSession, data_dir: str, report_date: str, training: DataFrame | None = None):
    encoded, spec = training_frame(spark, data_dir, report_date, training)
    checkpoint_root(spark)  # reliable checkpoints go to the shared folder
    parts = features.stratified_split(encoded, 0.2, 42).checkpoint(eager=True)
    return parts.where(F.col("split") == "train"), parts.where(F.col("split") == "holdout"), spec


def _holdout_metrics(holdout_scored: DataFrame) -> DataFrame:
    scored = stored(holdout_scored.select(F.col("account_id").alias("id"), "label", F.col("p").alias("score")), "holdout-scores")
    report = evaluation.model_report(scored, ks_at=())
    return report.select("roc_auc", "pr_auc", "brier", "ks", "base_rate", F.col("n").alias("n_holdout"))


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    report_date: str = REPORT_DATE,
    out_path: str | None = None,
    trees: int = 300,
    training: DataFrame | None = None,
) -> dict:
    """Fit both candidates, pick the higher holdout PR-AUC (ties to logistic), save the champion.

    With an ``out_path`` of its own a call always trains; without one it may
    return what this process has trained on the same versions of the tables.
    A job that has stored the training mart of these tables gives it as ``training``.
    """
    versions = Warehouse(spark, data_dir).state
    key = (spark.sparkContext.applicationId, data_dir, versions, report_date, trees)
    if out_path is None and key in _TRAINED:
        return _TRAINED[key]
    train, holdout, spec = _split(spark, data_dir, report_date, training)
    n_features = len(spec.names)
    version = models.model_version(to_datetime(report_date).date())
    base_rate = train.union(holdout).agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0
    trained_at = to_datetime(report_date).isoformat()

    logistic = models.train_logistic(train, n_features)
    lr_bundle = models.Bundle("logistic", version, spec, base_rate, trained_at, logistic=logistic)
    boosted = models.train_boosted(train, trees=trees)
    gbt_bundle = models.Bundle("boosted_trees", version, spec, base_rate, trained_at, boosted=boosted)

    reports = {
        "logistic": _holdout_metrics(lr_bundle.probability(holdout)),
        "boosted_trees": _holdout_metrics(gbt_bundle.probability(holdout)),
    }
    metrics = stored(evaluation.compare_models(reports), "holdout-metrics")
    rows = {r["model_name"]: r.asDict() for r in metrics.collect()}
    lr_ap = rows["logistic"]["pr_auc"] or 0.0
    gbt_ap = rows["boosted_trees"]["pr_auc"] or 0.0
    champion = "boosted_trees" if gbt_ap > lr_ap else "logistic"
    bundle = gbt_bundle if champion == "boosted_trees" else lr_bundle
    bundle.extra = {"holdout": rows[champion]}
    path = out_path or run_folder(spark, "churn-model")
    models.save_bundle(spark, bundle, path)
    # the saved tree model also gives the node table needed for explanations
    gbt_path = f"{path}/candidates/boosted_trees"
    boosted.write().overwrite().save(gbt_path)
    leaves = explain.tree_leaves(explain.read_tree_nodes(spark, gbt_path), list(boosted.treeWeights))
    metrics_out = metrics.select(
        "model_name", "roc_auc", "pr_auc", "brier", "ks", "base_rate", "n_holdout",
        (F.col("model_name") == champion).alias("is_champion"),
        F.lit(version).alias("model_version"),
    )
    report_rows = [r.asDict() for r in metrics_out.collect()]
    spark.createDataFrame([(json.dumps(report_rows, default=str),)], "report string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/metrics_report")
    result = {
        "path": path,
        "bundle": models.load_bundle(spark, path),
        "champion": champion,
        "metrics": metrics_out,
        "metric_rows": report_rows,
        "logistic": logistic,
        "boosted": boosted,
        "boosted_leaves": leaves,
        "spec": spec,
        "train": train,
        "holdout": holdout,
    }
    saved_at = dt.datetime.now(dt.timezone.utc).isoformat()
    record = spark.createDataFrame([(saved_at, path)], "saved_at string, path string")
    record.coalesce(1).write.mode("append").parquet(_champion_record(spark, data_dir, report_date))
    _TRAINED[key] = result
    return result


def _champion_record(spark: SparkSession, data_dir: str, report_date: str) -> str:
    name = hashlib.sha256(f"{data_dir.rstrip('/')}|{report_date}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/churnscope/champions/{name}"


def saved_champion(
    spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE, trees: int = 300, published_in: str | None = None
) -> dict:
    """The current champion, read from storage; trained first if there is none.

    A refresh records its champion in the warehouse it publishes to (``published_in``,
    or ``data_dir``), where every process finds it. Without one, the model trained
    last by jobs that share this session's working folder is taken.
    """
    published = [Warehouse(spark, folder).versions.get(CHAMPION) for folder in (published_in, data_dir) if folder]
    path = next(filter(None, published), None)
    if path is None:
        last = read_if_stored(spark, _champion_record(spark, data_dir, report_date))
        path = last.orderBy(F.desc("saved_at")).first()["path"] if last is not None else train_churn_model(spark, data_dir, report_date, trees=trees)["path"]
    bundle = models.load_bundle(spark, path)
    leaves = None
    if bundle.boosted is not None:
        leaves = explain.tree_leaves(explain.read_tree_nodes(spark, f"{path}/model"), list(bundle.boosted.treeWeights))
    return {"path": path, "bundle": bundle, "boosted_leaves": leaves}


def model_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, version, training date, features and base rate of the saved champion."""
    return models.model_info(spark, saved_champion(spark, data_dir)["bundle"])


def champion_leaves(trained: dict):
    return trained["boosted_leaves"] if trained["bundle"].boosted is not None else None


def train_churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = train_churn_model(spark, data_dir)
    return spark.createDataFrame(trained["metric_rows"], trained["metrics"].schema)


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = train_churn_model(spark, data_dir)
    fit = trained["logistic"]
    rows = list(zip(trained["spec"].names, fit.coefficients)) + [("(intercept)", fit.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def train_boosted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the fitted boosted model, with its holdout metrics."""
    trained = train_churn_model(spark, data_dir)
    imp = trained["boosted"].featureImportances.toArray()
    names = trained["spec"].names
    m = [r for r in trained["metric_rows"] if r["model_name"] == "boosted_trees"][0]
    rows = [(n, float(v), m["roc_auc"], m["pr_auc"]) for n, v in zip(names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, holdout_roc_auc double, holdout_pr_auc double")


def _active_features(spark: SparkSession, data_dir: str, spec, report_date: str = REPORT_DATE) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    health = marts.account_health(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)
    active = health.where(~F.col("is_churned"))
    return active.select("account_id", features.feature_array(spec, active).alias("features"))


def tree_shap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account, per-feature contributions of the boosted candidate for active accounts."""
    trained = train_churn_model(spark, data_dir)
    rows = explain.dealt_to_all_cores(_active_features(spark, data_dir, trained["spec"]))
    explained = explain.tree_shap(rows, trained["boosted_leaves"], len(trained["spec"].names), ["account_id"])
    return explain.shap_long(explained, trained["spec"].names)


def global_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.global_importance(tree_shap_job(spark, data_dir))


def score_portfolio_job(spark: SparkSession, data_dir: str, report_date: str = REPORT_DATE) -> DataFrame:
    trained = train_churn_model(spark, data_dir, report_date)
    wh = Warehouse(spark, data_dir)
    health = marts.account_health(wh.accounts, wh.subscriptions, wh.invoices, wh.events, wh.tickets, report_date)
    run_time = dt.datetime.now(dt.timezone.utc).isoformat()
    scores = stored(scoring.score_portfolio(spark, health, trained["bundle"], run_time, champion_leaves(trained)), "scores")
    write_version(upsert_predictions(wh.predictions, scores, run_time), run_folder(spark, "predictions"))
    return scores


def validate_scoring_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = Warehouse(spark, data_dir).scoring_requests
    return features.validate_records(records).drop("request_id")


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trained = train_churn_model(spark, data_dir)
    records = scoring.number_records(Warehouse(spark, data_dir).scoring_requests)
    return scoring.score_records(spark, records, trained["bundle"], champion_leaves(trained))
