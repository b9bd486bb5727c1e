"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUTS
from ..session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a file stream.

    A folder is watched as it is; a single file is picked out of its
    parent folder, since a stream watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path))
    return reader.parquet(path)
