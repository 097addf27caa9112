"""Run functions of this package on Arrow batches inside Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import carelake

_served: set[str] = set()


def serve_package(spark: SparkSession) -> None:
    """Give the workers this package's source, once per application, whether or not it is installed there."""
    context = spark.sparkContext
    if context.applicationId in _served:
        return
    root = os.path.dirname(os.path.abspath(carelake.__file__))
    archive = os.path.join(tempfile.mkdtemp(), "carelake-source.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _served.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    serve_package(df.sparkSession)
    return df.mapInArrow(function, schema)
