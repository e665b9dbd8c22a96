"""Prices over time: the last one known on a day, and their spread per product type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import price_amount

#: Values a summary keeps per level: ranks are off by under 1% of the lines.
SUMMARY_SIZE = 800
QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def daily_prices(lines: DataFrame) -> DataFrame:
    """Per article and day the amount that most lines carry, the highest of several."""
    amounts = lines.groupBy("article_id", "t_dat", price_amount("price").alias("amount")).agg(F.count("*").alias("n"))
    return amounts.groupBy("article_id", "t_dat").agg(F.max(F.struct("n", "amount"))["amount"].alias("known_amount"))


def last_known_price(lines: DataFrame, history: DataFrame) -> DataFrame:
    """``lines`` with the article's price on the latest day of ``history`` up to theirs, and the change since.

    Days are matched per article before they meet the lines, so an article
    that sells on many lines is one row a day.
    """
    known = daily_prices(history).select("article_id", "t_dat", F.struct(F.col("t_dat").alias("known_date"), "known_amount").alias("known"))
    asked = lines.select("article_id", "t_dat").distinct().withColumn("asked", F.lit(True))
    days = known.join(asked, ["article_id", "t_dat"], "full")
    until = Window.partitionBy("article_id").orderBy("t_dat").rowsBetween(Window.unboundedPreceding, 0)
    found = days.withColumn("known", F.last("known", ignorenulls=True).over(until)).filter("asked").select("article_id", "t_dat", "known.*")
    amounts = lines.select("line_no", "article_id", "t_dat", price_amount("price").alias("price_amount"))
    change = (F.col("price_amount") - F.col("known_amount")).cast("decimal(18,2)").alias("price_change")
    return amounts.join(found, ["article_id", "t_dat"]).select(
        "line_no", "article_id", "t_dat", "price_amount", "known_date", "known_amount", change
    )


def price_summaries(fact: DataFrame, dim_articles: DataFrame) -> DataFrame:
    """Per month and product type, lines and a mergeable summary of their amounts (in cents) of bounded size."""
    types = dim_articles.select("article_id", "product_type_name")
    cents = (F.col("price_amount") * 100).cast("long")
    typed = fact.select("transaction_ym", "article_id", cents.alias("cents")).join(types, "article_id", "left")
    return typed.groupBy("transaction_ym", "product_type_name").agg(
        F.count("*").alias("lines"), F.kll_sketch_agg_bigint("cents", SUMMARY_SIZE).alias("summary")
    )


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per product type for every month, every year and the whole time, from the monthly summaries alone."""
    periods = F.explode(F.array("transaction_ym", F.left("transaction_ym", F.lit(4)), F.lit("all")))
    merged = summaries.withColumn("period", periods).groupBy("period", "product_type_name").agg(
        F.sum("lines").alias("transaction_count"), F.kll_merge_agg_bigint("summary").alias("summary")
    )
    amount = lambda q: (F.kll_sketch_get_quantile_bigint("summary", F.lit(q)) / F.lit(100).cast("decimal(3,0)")).cast("decimal(18,2)")
    return merged.select("period", "product_type_name", "transaction_count", *(amount(q).alias(name) for name, q in QUANTILES.items()))
