"""Totals and runs over rows in one global order, without sorting them all in one task.

Rows are dealt to parts that follow each other in the order. Each part is
sorted on its own; what the parts before it add is a table of one row per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_run_dir

PART = "part"


def split_by_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with the number of each row's part; stored, so that parts stay the same whenever it is read."""
    path = new_run_dir(df.sparkSession, "ordered")
    df.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_total(parts: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """``parts`` with the sum of ``amount`` over all rows up to each one, which is counted too."""
    amounts = parts.withColumn(name, amount)
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    before = amounts.groupBy(PART).agg(F.sum(name).alias("total")).select(
        PART, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    within = F.sum(name).over(Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return amounts.withColumn(name, within).join(F.broadcast(before), PART).withColumn(name, F.col(name) + F.col("before")).drop("before")


def number_runs(df: DataFrame, order: str, value: str, name: str = "run") -> DataFrame:
    """``df`` with the number, from 1, of each row's run: neighbours in ``order`` (unique) of equal ``value``.

    NULL equals NULL, and runs go on from part to part.
    """
    parts = split_by_order(df, order)
    held = F.struct(value)
    lasts = parts.groupBy(PART).agg(F.max_by(held, order).alias("last"))
    lasts = lasts.select(PART, F.lag("last").over(Window.orderBy(PART)).alias("before"))
    previous = F.coalesce(F.lag(held).over(Window.partitionBy(PART).orderBy(order)), F.col("before"))
    starts = parts.join(F.broadcast(lasts), PART).withColumn("starts", (~held.eqNullSafe(previous)).cast("long")).drop("before")
    return running_total(starts, [order], F.col("starts"), name).drop("starts", PART)
