"""Jobs over raw-table loading: constraint validation of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.snapshots import constraint_violations
from churnscope.sources.tables import RAW_TABLES, Warehouse


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored raw row that breaks its table's key, NOT NULL or account-reference constraint."""
    wh = Warehouse(spark, data_dir)
    return constraint_violations({name: wh.table(name) for name in RAW_TABLES})
