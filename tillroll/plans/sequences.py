"""Product types that many customers buy one after another on different days.

Sequences grow by one type at a time. Whoever follows a sequence follows each
part of it, so only frequent sequences grow, and only by frequent types. For
each customer and sequence one day matters: the earliest on which the sequence
can be complete. The next type must be bought after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

LEAST_PERCENT = 3
LEAST_CUSTOMERS = 10


def frequent_sequences(purchases: DataFrame, least: int) -> DataFrame:
    """Sequences (types, customer_count) of two or more types that at least ``least`` customers follow.

    ``purchases`` has customer_id, type and day; repeated rows don't matter.
    A customer's frequent types lie in one row with their days, so the busiest
    customer is bounded by the calendar. Each length reads these rows anew and
    follows the sequences found so far inside them: only counts are shuffled.
    """
    days = purchases.groupBy("customer_id", "type").agg(F.array_sort(F.collect_set("day")).alias("days"))
    days = stored(days, "type-days")
    common = days.groupBy("type").agg(F.count("*").alias("customer_count")).filter(F.col("customer_count") >= least)
    types = stored(common.select("type", F.monotonically_increasing_id().alias("type_id")), "frequent-types")
    bought = days.join(F.broadcast(types), "type").groupBy("customer_id").agg(F.collect_list(F.struct("type_id", "days")).alias("bought"))
    bought = stored(bought.select("bought"), "customer-types")
    found = types.select(F.col("type_id").alias("sequence"), F.array("type").alias("types"))
    followed = bought.select("bought", F.inline("bought")).select("bought", F.col("type_id").alias("sequence"), F.col("days")[0].alias("day"))
    longer = []
    while not found.isEmpty():
        later = followed.select("*", F.inline("bought")).filter(F.element_at("days", -1) > F.col("day"))
        counts = later.groupBy("sequence", "type_id").agg(F.count("*").alias("customer_count")).filter(F.col("customer_count") >= least)
        grown = counts.join(found.select("sequence", "types"), "sequence").join(types, "type_id")
        found = grown.select(
            F.col("sequence").alias("begin"), "type_id", F.monotonically_increasing_id().alias("sequence"), F.concat("types", F.array("type")).alias("types"), "customer_count"
        )
        found = stored(found, "sequences")
        reached = later.join(F.broadcast(found.select(F.col("begin").alias("sequence"), "type_id", F.col("sequence").alias("next"))), ["sequence", "type_id"])
        followed = reached.select("bought", F.col("next").alias("sequence"), F.expr("array_min(filter(days, d -> d > day))").alias("day"))
        longer.append(found.select("types", "customer_count"))
    return reduce(DataFrame.union, longer) if longer else common.select(F.array("type").alias("types"), "customer_count").limit(0)


def purchase_sequences(
    fact: DataFrame, dim_articles: DataFrame, least_percent: int = LEAST_PERCENT, least_customers: int = LEAST_CUSTOMERS
) -> DataFrame:
    """Sequences of product types that at least ``least_percent`` of all customers follow, and ``least_customers``.

    Returns types, customer_count and customer_share. Lines of unknown
    articles, or of articles without type, add nothing.
    """
    customers = fact.agg(F.count_distinct("customer_id")).first()[0]
    types = dim_articles.select("article_id", F.col("product_type_name").alias("type")).dropna()
    bought = fact.select("customer_id", "article_id", F.col("transaction_date").alias("day")).join(types, "article_id")
    found = frequent_sequences(bought, max(least_customers, -(-customers * least_percent // 100)))
    return found.withColumn("customer_share", F.col("customer_count") / F.lit(customers))
