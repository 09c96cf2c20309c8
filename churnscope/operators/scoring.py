"""Scoring with a saved bundle: the active portfolio (rank tiers) and posted records (threshold tiers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.functions.columns import tier_by_probability
from churnscope.operators import explain
from churnscope.operators.features import feature_array, validate_records
from churnscope.operators.models import Bundle
from churnscope.operators.portfolio import tier_by_rank
from churnscope.schemas import DRIVER_TYPE


def _with_drivers(bundle: Bundle, scored: DataFrame, keys: list[str], n: int, leaves) -> DataFrame:
    """Add ``top_drivers`` (NULL for a logistic bundle) to rows with their probability ``p``."""
    if bundle.boosted is None or leaves is None:
        return scored.withColumn("top_drivers", F.lit(None).cast(DRIVER_TYPE))
    explained = explain.tree_shap(scored, leaves, len(bundle.feature_names), keys + ["p"])
    return explained.withColumn("top_drivers", explain.top_drivers(bundle.feature_names, n))


def score_portfolio(
    spark: SparkSession,
    health: DataFrame,
    bundle: Bundle,
    predicted_at: str,
    leaves=None,
    drivers: int = 5,
) -> DataFrame:
    """Score active accounts: 0-100 score, rank tier, model identity and top drivers.

    Accounts are ranked first, so each is explained once.
    """
    active = health.where(~F.col("is_churned"))
    encoded = active.select("account_id", feature_array(bundle.spec, active).alias("features"))
    tiered = tier_by_rank(bundle.probability(encoded).select("account_id", "p", "features"))
    return _with_drivers(bundle, explain.dealt_to_all_cores(tiered), ["account_id", "tier"], drivers, leaves).select(
        "account_id",
        F.bround(F.col("p") * 100, 2).cast("decimal(5,2)").alias("churn_risk_score"),
        F.col("tier").alias("churn_risk_tier"),
        F.lit(bundle.model_name).alias("model_name"),
        F.lit(bundle.model_version).alias("model_version"),
        "top_drivers",
        F.lit(predicted_at).cast("timestamp").alias("predicted_at"),
    )


def number_records(records: DataFrame) -> DataFrame:
    """row_no = 0-based position of each record of a stored table among its request's records.

    Records are ordered by file name and place in the file, however Spark deals
    the files to tasks. The window is per request, and a request carries a
    bounded batch of records.
    """
    placed = records.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    w = Window.partitionBy("request_id").orderBy("_place")
    return placed.withColumn("row_no", (F.row_number().over(w) - 1).cast("int")).drop("_place")


def score_records(spark: SparkSession, records: DataFrame, bundle: Bundle, leaves=None, drivers: int = 3) -> DataFrame:
    """Score valid posted records independently: probability, threshold tier, top drivers.

    ``records`` must carry ``request_id`` and ``row_no``. Each output row depends
    only on its input row, so the same plan serves batch and streaming input.
    """
    valid = validate_records(records).where(F.col("valid"))
    encoded = valid.select("request_id", "row_no", "account_id", feature_array(bundle.spec, valid).alias("features"))
    scored = _with_drivers(bundle, bundle.probability(encoded), ["request_id", "row_no", "account_id"], drivers, leaves)
    empty = F.array().cast(DRIVER_TYPE)
    return scored.select(
        "request_id",
        "row_no",
        "account_id",
        F.col("p").alias("churn_probability"),
        F.bround(F.col("p") * 100, 2).cast("decimal(5,2)").alias("churn_risk_score"),
        tier_by_probability(F.col("p")).alias("churn_risk_tier"),
        F.coalesce(F.col("top_drivers"), empty).alias("top_drivers"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Invalid posted records with their validation errors."""
    return validate_records(records).where(~F.col("valid")).select("request_id", "row_no", "account_id", "errors")
