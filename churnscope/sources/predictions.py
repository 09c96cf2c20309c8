"""Stored churn predictions: upsert a scoring batch and write it as a new version.

Parquet has no in-place MERGE, and a job must never overwrite a path its own
plan is still reading. Each upsert therefore writes a complete new version
folder; readers switch to it only after the write has committed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.columns import ts

PREDICTION_COLUMNS = [
    "account_id",
    "churn_risk_score",
    "churn_risk_tier",
    "model_name",
    "model_version",
    "top_drivers",
    "predicted_at",
]


def upsert_predictions(target: DataFrame, batch: DataFrame, now: str) -> DataFrame:
    """Batch accounts take the batch values stamped ``now``; other stored rows stay as they are."""
    stamped = batch.select(
        "account_id",
        F.col("churn_risk_score").cast("decimal(5,2)"),
        "churn_risk_tier",
        "model_name",
        "model_version",
        F.col("top_drivers").cast("string") if dict(batch.dtypes)["top_drivers"] == "string" else F.to_json("top_drivers").alias("top_drivers"),
        ts(now).alias("predicted_at"),
    ).dropDuplicates(["account_id"])
    kept = target.select(*PREDICTION_COLUMNS).join(stamped.select("account_id"), "account_id", "left_anti")
    return kept.unionByName(stamped)


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version folder under ``table_root`` and return its path."""
    path = f"{table_root.rstrip('/')}/version={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path
