"""Relational database connectors (optional; the warehouse itself is Parquet).

These wrap Spark's JDBC data source. The database driver jar must be on the
cluster's classpath; nothing here starts or embeds a database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_INSERT_BATCH = 200_000


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = DEFAULT_INSERT_BATCH,
) -> None:
    """Replace a table's rows through JDBC, keeping its definition.

    ``truncate`` empties an existing table instead of dropping it (its column
    types, keys and grants stay); a missing table is created. Each executor
    inserts its partition in batches of ``batch_size`` rows.
    """
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .options(**dict(properties or {}))
        .mode("overwrite")
        .save()
    )


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table (one connection, one partition)."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**dict(properties or {}))
        .load()
    )


def read_table_ranged(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a large table in parallel ranges of one orderable column.

    The bounds only decide the stride: the first range also takes values below
    ``lower_bound`` and NULLs, the last one values above ``upper_bound``, so
    every row is read exactly once. Unlike offset paging, each range is one
    indexed scan, never a re-read of earlier rows.
    """
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .options(**dict(properties or {}))
        .load()
    )
