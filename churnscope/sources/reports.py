"""JSON reports for quality, drift and model results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnscope.session import run_folder
from churnscope.sources.tables import stored


def write_report(df: DataFrame, path: str) -> None:
    """Write result rows as JSON lines in one file (reports are small summaries)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def reported(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Work out a small result once, write it as a JSON report (of this run, or to ``path``), and return its rows."""
    rows = stored(df, name)
    write_report(rows, path or run_folder(df.sparkSession, f"{name}-report"))
    return rows
