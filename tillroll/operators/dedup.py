"""Keep one whole row per key: the earliest in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """One row per distinct non-NULL key: the row that sorts first by ``order_by``.

    All columns come from that same row. Rows with a NULL key are dropped.
    ``order_by`` must be a total order within a key (a source position), so
    the result never depends on file splits or partitioning.

    Written as ``row_number() = 1``: Spark plans it with a partial
    ``WindowGroupLimit`` before the shuffle, so a key repeated on many rows
    (a hot key) is cut down to one row per map task before it moves.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    non_null = df
    for k in keys:
        non_null = non_null.filter(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return non_null.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
