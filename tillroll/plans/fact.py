"""The purchase-line fact: interior calendar months only.

The first and last calendar month present in staging are always dropped,
even when complete, so every month in the fact is whole. Bounds are global
(one pair for the whole load) and come from a one-row aggregate used as a
scalar subquery, so no join is needed to apply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import first_day_of_next_month, last_day_of_previous_month, year_month_key
from tillroll.functions.numbers import PRICE_TYPE, price_amount, round_price6
from tillroll.operators.conform import drop_columns

LINEAGE_COLUMNS = ("batch_id", "row_num_in_batch", "load_time")


def date_bounds(staged: DataFrame, date_col: str = "t_dat") -> DataFrame:
    """One row: min_date, max_date and the interior full-month range.

    keep_start_date is the first day of the month after min_date's month;
    keep_end_date the last day of the month before max_date's month. All
    NULL when nothing is staged.
    """
    b = staged.agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))
    return b.select(
        "min_date",
        "max_date",
        first_day_of_next_month("min_date").alias("keep_start_date"),
        last_day_of_previous_month("max_date").alias("keep_end_date"),
    )


def full_month_trim(staged: DataFrame, date_col: str = "t_dat") -> DataFrame:
    """Rows whose date lies in [keep_start_date, keep_end_date], both inclusive.

    Empty when the data spans two calendar months or fewer.
    """
    bounds = date_bounds(staged, date_col)
    start = bounds.select("keep_start_date").scalar()
    end = bounds.select("keep_end_date").scalar()
    return staged.filter(F.col(date_col).between(start, end))


def with_calendar_columns(df: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {
            "transaction_year": F.year(d).cast("int"),
            "transaction_month": F.month(d).cast("int"),
            "transaction_ym": year_month_key(d),
        }
    )


def fact_transactions(staged: DataFrame) -> DataFrame:
    """fact_transactions from stg_transactions.

    Price is rounded half up to six places (kept as decimal(18,10)); the
    amount is that times 1,000 rounded to cents; a zero channel is NULL.
    Identical lines stay separate rows; nothing is joined to dimensions.
    """
    kept = drop_columns(full_month_trim(staged, "t_dat"), *LINEAGE_COLUMNS)
    fact = kept.select(
        F.col("t_dat").alias("transaction_date"),
        "customer_id",
        "article_id",
        round_price6("price").cast(PRICE_TYPE).alias("price"),
        price_amount("price").alias("price_amount"),
        F.nullif(F.col("sales_channel_id"), F.lit(0)).cast("smallint").alias("sales_channel_id"),
    )
    return with_calendar_columns(fact, "transaction_date")
