"""Python functions that run in Spark tasks, with this package sent along."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@cache
def _send_package(application_id: str) -> None:
    """Give executors this package, once per application, so that they need no installation."""
    root = os.path.dirname(PACKAGE)
    archive = os.path.join(tempfile.mkdtemp(prefix="tillroll-package-"), "tillroll_tasks.zip")
    with zipfile.ZipFile(archive, "w") as zipped:
        for folder, _, names in os.walk(PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zipped.write(path, os.path.relpath(path, root))
    SparkSession.active().sparkContext.addPyFile(archive)


def column_function(kind: str) -> Callable:
    """Decorator: a function from Arrow arrays to one Arrow array, as a column function of Spark type ``kind``."""
    _send_package(SparkSession.active().sparkContext.applicationId)
    return F.arrow_udf(kind)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df`` with each partition's Arrow batches put through ``function``."""
    _send_package(df.sparkSession.sparkContext.applicationId)
    return df.mapInArrow(function, schema)
