"""Schema conformance: pick columns by name, cast to a target layout, drop extras."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """A required input column is absent."""


def select_by_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns picked by name into the given order; anything else is dropped.

    A missing column is an error, never a column of NULLs.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    select_by_name(df, schema.fieldNames())
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns; names that do not exist are ignored."""
    return df.drop(*columns)
