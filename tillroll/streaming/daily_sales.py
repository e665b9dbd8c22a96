"""Daily sales per channel, kept up to date while purchase lines arrive.

A source file covers one week, so a line is late when its day lies more than
six days before the latest day of its file. More of a file can still arrive and
make earlier lines late. The store therefore holds sums per file, day and
channel, to which every update only adds, and lateness is decided on reading:
order of arrival, stops and restarts change nothing, and no watermark drops a
line. The store grows with files and days, not with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import TOTAL_TYPE, exact_total, price_amount
from tillroll.streaming.ingest import committed_lines

WEEK_DAYS = 7
DAILY_SCHEMA = (
    "micro_batch_time timestamp, source_file string, sale_date date, sales_channel_id smallint, "
    "transaction_count bigint, amount decimal(38,2)"
)


def _store(output_dir: str) -> str:
    return f"{output_dir}_daily_sales"


def update_daily_sales(spark: SparkSession, output_dir: str) -> None:
    """Add the kept lines of the micro-batches since the last update to the store beside the ingest's output.

    Every update adds one file, so it counts as a whole or not at all; what a
    stopped run left out is caught up by the next.
    """
    path = _store(output_dir)
    spark.createDataFrame([], DAILY_SCHEMA).write.mode("ignore").parquet(path)
    last = spark.read.schema(DAILY_SCHEMA).parquet(path).agg(F.max("micro_batch_time")).first()[0]
    new = committed_lines(spark, output_dir).filter("kept")
    if last is not None:
        new = new.filter(F.col("micro_batch_time") > F.lit(last))
    channel = F.nullif("sales_channel_id", F.lit(0)).cast("smallint").alias("sales_channel_id")
    sums = new.groupBy("micro_batch_time", "source_file", F.col("t_dat").alias("sale_date"), channel).agg(
        F.count("*").alias("transaction_count"), exact_total(price_amount("price")).alias("amount")
    )
    sums.repartition(1).write.mode("append").parquet(path)


def daily_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines and amount per day and channel, those of late lines apart."""
    sums = spark.read.schema(DAILY_SCHEMA).parquet(_store(output_dir))
    by_file = sums.groupBy("source_file", "sale_date", "sales_channel_id").agg(
        F.sum("transaction_count").alias("transaction_count"), exact_total("amount").alias("amount")
    )
    latest = F.max("sale_date").over(Window.partitionBy("source_file"))
    marked = by_file.withColumn("late", F.datediff(latest, "sale_date") >= WEEK_DAYS)
    lines = lambda late: F.coalesce(F.sum(F.when(late, F.col("transaction_count"))), F.lit(0))
    amount = lambda late: F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(TOTAL_TYPE)
    late = F.col("late")
    return marked.groupBy("sale_date", "sales_channel_id").agg(
        lines(~late).alias("transaction_count"),
        amount(~late).alias("total_sales_amount"),
        lines(late).alias("late_count"),
        amount(late).alias("late_amount"),
    )
