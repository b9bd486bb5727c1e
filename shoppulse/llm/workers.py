"""What Python workers on the executors need: this package, and models that outlive a task."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application."""
    sc = spark.sparkContext
    if sc.applicationId not in _shared:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        name = os.path.basename(package)
        folder = tempfile.mkdtemp(prefix=f"{name}-package-")
        sc.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", os.path.dirname(package), name))
        _shared.add(sc.applicationId)
