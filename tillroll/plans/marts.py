"""Monthly sales marts over the fact.

Distinct counts are exact (``count(DISTINCT ...)``), totals exact decimals,
averages truncated to six places. Marts with dimension attributes aggregate
first and join afterwards: dimension keys are unique, so joining the small
aggregate gives the same result as joining every line, and a hot key (the
guest account) is collapsed before it reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import exact_total, truncated_average
from tillroll.functions.text import restored, shortened

ARTICLE_ATTRIBUTES = ("prod_name", "product_group_name", "product_type_name", "colour_group_name")
CUSTOMER_ATTRIBUTES = ("age", "club_member_status", "fashion_news_frequency")


def monthly_cells(fact: DataFrame, tasks: int) -> DataFrame:
    """Per month, channel and article: lines, amount and customers, from which both the sales and the article mart follow.

    A customer counts once among a month's lines of an article
    (``article_customers``) and once among those of a channel
    (``channel_customers``), in one of the cells concerned, so that sums over cells
    count distinct customers. Customer ids are shuffled once for both marts.
    Lines are dealt to ``tasks`` tasks, which bounds what each one sorts.
    """
    customer = shortened("customer_id").alias("_customer")
    dealt = fact.select("transaction_ym", customer, "sales_channel_id", "article_id", "price_amount")
    dealt = dealt.repartition(tasks, "transaction_ym", "_customer")
    bought = dealt.groupBy("transaction_ym", "_customer", "sales_channel_id", "article_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price_amount").alias("_amount")
    )
    first = lambda unit, other: F.row_number().over(Window.partitionBy("transaction_ym", "_customer", unit).orderBy(other)) == 1
    flagged = bought.withColumns({"_in_channel": first("sales_channel_id", "article_id"), "_in_article": first("article_id", "sales_channel_id")})
    known = F.col("_customer").isNotNull()
    return flagged.groupBy("transaction_ym", "sales_channel_id", "article_id").agg(
        F.sum("_lines").alias("lines"),
        exact_total("_amount").alias("amount"),
        F.count_if(known & F.col("_in_channel")).alias("channel_customers"),
        F.count_if(known & F.col("_in_article")).alias("article_customers"),
    )


def agg_sales_monthly(fact: DataFrame) -> DataFrame:
    """Per month and channel (a NULL channel is its own group): lines, distinct
    customers and articles, exact total and truncated average amount."""
    g = fact.groupBy("transaction_ym", "sales_channel_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct(shortened("customer_id")).alias("customer_count"),
        F.count_distinct("article_id").alias("article_count"),
        exact_total("price_amount").alias("total_sales_amount"),
    )
    return _sales_columns(g)


def sales_of_cells(cells: DataFrame) -> DataFrame:
    """The sales mart from :func:`monthly_cells`."""
    g = cells.groupBy("transaction_ym", "sales_channel_id").agg(
        F.sum("lines").alias("transaction_count"),
        F.sum("channel_customers").alias("customer_count"),
        F.count("article_id").alias("article_count"),
        exact_total("amount").alias("total_sales_amount"),
    )
    return _sales_columns(g)


def _sales_columns(g: DataFrame) -> DataFrame:
    return g.select(
        "transaction_ym",
        F.col("sales_channel_id").cast("smallint"),
        F.col("transaction_count").cast("long"),
        F.col("customer_count").cast("long"),
        F.col("article_count").cast("long"),
        "total_sales_amount",
        truncated_average(F.col("total_sales_amount"), F.col("transaction_count")).alias("avg_price_amount"),
    )


def approx_sales_monthly(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sales mart with sketched distinct counts for dashboards.

    Lines, totals and averages are exact; distinct customers and articles
    come from HyperLogLog sketches (one pass, mergeable partial aggregates,
    no per-value shuffle). Small groups are counted exactly by the sketch's
    list mode; larger ones have a relative error around 1%.
    """
    g = fact.groupBy("transaction_ym", "sales_channel_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_cust"),
        F.hll_sketch_agg("article_id", lg_config_k).alias("_art"),
        exact_total("price_amount").alias("total_sales_amount"),
    )
    return g.select(
        "transaction_ym",
        F.col("sales_channel_id").cast("smallint"),
        F.col("transaction_count").cast("long"),
        F.hll_sketch_estimate("_cust").cast("long").alias("customer_count_est"),
        F.hll_sketch_estimate("_art").cast("long").alias("article_count_est"),
        "total_sales_amount",
        truncated_average(F.col("total_sales_amount"), F.col("transaction_count")).alias("avg_price_amount"),
    )


def agg_article_monthly(fact: DataFrame, dim_articles: DataFrame) -> DataFrame:
    """Per month and article: lines, distinct customers, exact total, plus the
    article's name, group, type and colour (NULL for unknown articles)."""
    g = fact.groupBy("transaction_ym", "article_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct(shortened("customer_id")).alias("customer_count"),
        exact_total("price_amount").alias("total_sales_amount"),
    )
    return _article_columns(g, dim_articles)


def articles_of_cells(cells: DataFrame, dim_articles: DataFrame) -> DataFrame:
    """The article mart from :func:`monthly_cells`."""
    g = cells.groupBy("transaction_ym", "article_id").agg(
        F.sum("lines").alias("transaction_count"),
        F.sum("article_customers").alias("customer_count"),
        exact_total("amount").alias("total_sales_amount"),
    )
    return _article_columns(g, dim_articles)


def _article_columns(g: DataFrame, dim_articles: DataFrame) -> DataFrame:
    attrs = dim_articles.select("article_id", *ARTICLE_ATTRIBUTES)
    j = g.join(attrs, "article_id", "left")
    return j.select(
        "transaction_ym",
        "article_id",
        *ARTICLE_ATTRIBUTES,
        F.col("transaction_count").cast("long"),
        F.col("customer_count").cast("long"),
        "total_sales_amount",
    )


def agg_customer_monthly(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per month and customer: lines, distinct articles, exact total, truncated
    average, plus age, club status and news frequency (NULL when unknown)."""
    bought = fact.groupBy("transaction_ym", shortened("customer_id").alias("customer_id"), "article_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price_amount").alias("_amount")
    )
    # Dealt by customer alone, the rows stay in place for the months and for the join. Lines of one article are already one row.
    g = bought.repartition("customer_id").groupBy("transaction_ym", "customer_id").agg(
        F.sum("_lines").alias("transaction_count"),
        F.count("article_id").alias("article_count"),
        exact_total("_amount").alias("total_sales_amount"),
    )
    attrs = dim_customers.select(shortened("customer_id").alias("customer_id"), *CUSTOMER_ATTRIBUTES)
    j = g.join(attrs, "customer_id", "left")
    return j.select(
        "transaction_ym",
        restored("customer_id").alias("customer_id"),
        F.col("age").cast("int"),
        "club_member_status",
        "fashion_news_frequency",
        F.col("transaction_count").cast("long"),
        F.col("article_count").cast("long"),
        "total_sales_amount",
        truncated_average(F.col("total_sales_amount"), F.col("transaction_count")).alias("avg_price_amount"),
    )


def join_articles(fact: DataFrame, dim_articles: DataFrame) -> DataFrame:
    """Every fact line with its article attributes; unknown articles keep NULLs."""
    attrs = dim_articles.select("article_id", *ARTICLE_ATTRIBUTES)
    lines = fact.select("transaction_ym", "customer_id", "article_id", "price_amount")
    return lines.join(attrs, "article_id", "left").select(
        "transaction_ym", "customer_id", "article_id", "price_amount", *ARTICLE_ATTRIBUTES
    )


def join_customers(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every fact line with its customer attributes; unknown customers keep NULLs."""
    attrs = dim_customers.select("customer_id", *CUSTOMER_ATTRIBUTES, "clean_age")
    lines = fact.select("transaction_ym", "customer_id", "article_id", "price_amount")
    return lines.join(attrs, "customer_id", "left").select(
        "transaction_ym", "customer_id", "article_id", "price_amount", *CUSTOMER_ATTRIBUTES, "clean_age"
    )


def sales_preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` sales-mart rows by month, then channel with NULL first."""
    top = mart.orderBy(F.col("transaction_ym").asc(), F.col("sales_channel_id").asc_nulls_first()).limit(n)
    # At most n rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(F.col("transaction_ym").asc(), F.col("sales_channel_id").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *mart.columns)
