"""Customer and product analyses over the purchase-line fact.

All counts and sums are exact. Lines are aggregated before they are joined or
put in windows, so busy customers and articles are a few rows by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month_key
from tillroll.functions.numbers import TOTAL_TYPE, exact_total, price_amount, truncated_average
from tillroll.operators.ranges import number_runs, running_total, split_by_order
from tillroll.plans.fact import full_month_trim
from tillroll.plans.staging import parse_transaction_lines
from tillroll.schemas import LINE_NO, TRANSACTION_COLUMNS
from tillroll.session import new_run_dir

HIERARCHY = ("index_group_name", "product_group_name", "product_type_name")


def customer_first_purchase(fact: DataFrame) -> DataFrame:
    """Per customer: first and latest purchase day, lines, active months and lines per active month (truncated)."""
    monthly = fact.groupBy("customer_id", "transaction_ym").agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("latest"), F.count("*").alias("lines")
    )
    return (
        monthly.groupBy("customer_id")
        .agg(
            F.min("first").alias("first_purchase_date"),
            F.max("latest").alias("latest_purchase_date"),
            F.sum("lines").alias("transaction_count"),
            F.count("*").alias("active_months"),
        )
        .withColumn("lines_per_month", truncated_average(F.col("transaction_count").cast(TOTAL_TYPE), F.col("active_months")))
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many buy, and how much, in each month from then on.

    Every cohort has a row for each month up to the last one of the fact's
    range, also for months in which none of its customers bought.
    """
    month = F.trunc("transaction_date", "month")
    monthly = fact.groupBy("customer_id", month.alias("month")).agg(
        F.count("*").alias("lines"), F.sum("price_amount").alias("amount")
    )
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    bought = (
        monthly.join(firsts, "customer_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    )
    last = fact.agg(F.max(month)).scalar()
    months = (
        firsts.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))))
    )
    active = F.coalesce("active", F.lit(0))
    return months.join(bought, ["cohort", "month"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_ym"),
        F.date_format("month", "yyyy-MM").alias("transaction_ym"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        active.alias("active_customers"),
        (active / F.col("cohort_size")).alias("retention_ratio"),
        F.coalesce("lines", F.lit(0)).alias("transaction_count"),
        F.coalesce("amount", F.lit(0)).cast(TOTAL_TYPE).alias("total_sales_amount"),
    )


def article_markdowns(fact: DataFrame) -> DataFrame:
    """Per article: the regular price, and how many lines sold below it since when and for how much less.

    The regular price is the most frequent one, the highest of several.
    """
    prices = fact.groupBy("article_id", "price_amount").agg(
        F.count("*").alias("lines"), F.min("transaction_date").alias("first")
    )
    regular = F.max(F.struct("lines", "price_amount")).over(Window.partitionBy("article_id"))["price_amount"]
    below = F.col("price_amount") < F.col("regular_amount")
    less = (F.col("regular_amount") - F.col("price_amount")) * F.col("lines")
    return (
        prices.withColumn("regular_amount", regular)
        .groupBy("article_id", "regular_amount")
        .agg(
            F.sum("lines").alias("transaction_count"),
            F.sum(F.when(below, F.col("lines")).otherwise(0)).alias("markdown_count"),
            F.sum(F.when(below, less).otherwise(0)).cast(TOTAL_TYPE).alias("markdown_amount"),
            F.min(F.when(below, F.col("first"))).alias("first_markdown_date"),
            F.sum(F.col("price_amount") * F.col("lines")).cast(TOTAL_TYPE).alias("total_sales_amount"),
        )
    )


def sales_hierarchy(fact: DataFrame, dim_articles: DataFrame) -> DataFrame:
    """Monthly sales for the whole month (level 0), index groups (1), product groups (2) and product types (3).

    Names below a row's level are NULL; articles without a name form a group
    of their own. An article has one place in the hierarchy, so its lines and
    amount are summed per month before they are added up. A customer counts
    once per group: the groups of a customer's month meet in one row, bounded
    by the hierarchy, and only counts per group are shuffled after that.
    """
    names = dim_articles.select("article_id", *HIERARCHY)
    levels = lambda group: F.array(
        *(
            F.struct(F.lit(level).alias("level"), *((group[n] if i < level else F.lit(None).cast("string")).alias(n) for i, n in enumerate(HIERARCHY)))
            for level in range(len(HIERARCHY) + 1)
        )
    )
    place = ("transaction_ym", "level", *HIERARCHY)
    sold = fact.groupBy("transaction_ym", "article_id").agg(F.count("*").alias("lines"), F.sum("price_amount").alias("amount"))
    sales = sold.join(names, "article_id", "left").select("transaction_ym", "article_id", F.inline(levels(F.struct(*HIERARCHY))), "lines", "amount")
    sales = sales.groupBy(*place).agg(
        F.sum("lines").alias("lines"), F.lit(0).cast("long").alias("customers"), F.count("article_id").alias("articles"), exact_total("amount").alias("amount")
    )
    bought = fact.select("transaction_ym", "customer_id", "article_id").join(names, "article_id", "left")
    groups = bought.groupBy("transaction_ym", "customer_id").agg(F.collect_set(F.struct(*HIERARCHY)).alias("groups"))
    seen = F.array_distinct(F.flatten(F.transform("groups", levels)))
    customers = groups.filter("customer_id IS NOT NULL").select("transaction_ym", F.inline(seen)).groupBy(*place).agg(F.count("*").alias("customers"))
    return (
        sales.unionByName(customers, allowMissingColumns=True)
        .groupBy(*place)
        .agg(
            F.sum("lines").alias("transaction_count"),
            F.sum("customers").alias("customer_count"),
            F.sum("articles").alias("article_count"),
            exact_total("amount").alias("total_sales_amount"),
        )
    )


def types_bought_together(fact: DataFrame, dim_articles: DataFrame) -> DataFrame:
    """Pairs of product types that share a basket (one customer on one day), and how much oftener than by chance.

    A basket's pairs grow with its number of types, which the catalogue bounds.
    """
    types = dim_articles.select("article_id", "product_type_name").filter("product_type_name IS NOT NULL")
    articles = fact.select("customer_id", "transaction_date", "article_id").distinct()
    baskets = (
        articles.join(types, "article_id")
        .groupBy("customer_id", "transaction_date")
        .agg(F.sort_array(F.collect_set("product_type_name")).alias("types"))
    )
    single = baskets.select(F.explode("types").alias("type")).groupBy("type").agg(F.count("*").alias("baskets"))
    pairs = (
        baskets.select("types", F.posexplode("types").alias("at", "type_a"))
        .select("type_a", F.explode(F.slice("types", F.col("at") + 2, F.size("types"))).alias("type_b"))
        .groupBy("type_a", "type_b")
        .agg(F.count("*").alias("baskets_both"))
    )
    a = single.select(F.col("type").alias("type_a"), F.col("baskets").alias("baskets_a"))
    b = single.select(F.col("type").alias("type_b"), F.col("baskets").alias("baskets_b"))
    lift = F.col("baskets_both").cast("double") * F.col("basket_count") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    counted = pairs.join(a, "type_a").join(b, "type_b").withColumn("basket_count", baskets.agg(F.count("*")).scalar())
    return counted.select("type_a", "type_b", "baskets_a", "baskets_b", "baskets_both", "basket_count", lift.alias("lift"))


SCORES = 5


def customer_value_scores(fact: DataFrame, last_day: Column) -> DataFrame:
    """Customers scored 1 (worst) to 5 on days since their latest purchase, purchase days and total amount.

    The score is 1 + the whole part of 5 x the share of all customers whose
    value is worse, so equal values score alike. Ranks come from counts per
    distinct value; only the lowest value of every score is sent back to the
    customers.
    """
    daily = fact.groupBy("customer_id", "transaction_date").agg(F.sum("price_amount").alias("amount"))
    path = new_run_dir(fact.sparkSession, "customer-values")
    daily.groupBy("customer_id").agg(
        F.date_diff(last_day, F.max("transaction_date")).alias("recency_days"),
        F.count("*").alias("purchase_days"),
        exact_total("amount").alias("total_sales_amount"),
    ).write.parquet(path)
    customers = fact.sparkSession.read.parquet(path)
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("purchase_days"),
        "amount_score": F.col("total_sales_amount"),
    }
    values = F.array(*(F.struct(F.lit(i).alias("measure"), m.cast(TOTAL_TYPE).alias("value")) for i, m in enumerate(measures.values())))
    counts = customers.select(F.inline(values)).groupBy("measure", "value").agg(F.count("*").alias("holders"))
    up_to = running_total(split_by_order(counts, "measure", "value"), ["measure", "value"], F.col("holders"), "up_to")
    total = F.lit(customers.count())
    worse = F.col("up_to") - F.col("holders") - F.col("measure") * total  # earlier measures count every customer once
    scored = up_to.withColumn("worse", worse).withColumn("total", total).withColumn("score", F.expr(f"1 + {SCORES} * worse div total"))
    lowest = scored.groupBy("measure", "score").agg(F.min("value").alias("value")).collect()  # a row per measure and score
    score = lambda i, m: F.greatest(F.lit(1), *(F.when(m >= F.lit(r["value"]), F.lit(r["score"])) for r in lowest if r["measure"] == i), F.lit(1))
    return customers.withColumns({name: score(i, m).cast("int") for i, (name, m) in enumerate(measures.items())})


def resent_sales(raw: DataFrame) -> DataFrame:
    """Per month, fact lines and amount, and how much of it was sent before in an earlier block of the same file.

    A block is a run of neighbouring raw lines of one source file. Lines that
    repeat within a block are units of one purchase. Raw texts are compared.
    """
    lines = number_runs(raw.select(LINE_NO, *TRANSACTION_COLUMNS, "source_file"), LINE_NO, "source_file", "block")
    same = Window.partitionBy("source_file", *TRANSACTION_COLUMNS)
    marked = lines.withColumn("resent", F.col("block") > F.min("block").over(same))
    kept = parse_transaction_lines(marked, carry=("resent",)).filter("kept").select("t_dat", "price", "resent")
    amounts = full_month_trim(kept).select(year_month_key(F.col("t_dat")).alias("transaction_ym"), price_amount("price").alias("amount"), "resent")
    return amounts.groupBy("transaction_ym").agg(
        F.count("*").alias("transaction_count"),
        exact_total("amount").alias("total_sales_amount"),
        F.count_if("resent").alias("resent_count"),
        F.coalesce(F.sum(F.when(F.col("resent"), F.col("amount"))), F.lit(0)).cast(TOTAL_TYPE).alias("resent_amount"),
    )
