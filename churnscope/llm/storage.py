"""Sends this package's code to the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parent.parent
_SHIPPED: set[str] = set()


def ship_task_code(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that tasks can import it."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    archive = Path(os.path.realpath(tempfile.mkdtemp(prefix="churnscope-code-"))) / "churnscope.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(_PACKAGE.rglob("*.py")):
            out.write(source, source.relative_to(_PACKAGE.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)
