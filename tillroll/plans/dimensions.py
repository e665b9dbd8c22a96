"""Dimensions: one row per article id and per customer id.

Repeated ids keep their first occurrence in source order (smallest
``source_position``), whole. Ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import lenient_int_text, strict_int, strict_int_text
from tillroll.functions.text import nullif_empty, restored, shortened, zero_pad_id
from tillroll.operators.dedup import first_per_key
from tillroll.schemas import ARTICLE_CODE_COLUMNS, ARTICLE_COLUMNS, SOURCE_POSITION


def dim_articles(stg_articles: DataFrame, pad_ids: bool = False) -> DataFrame:
    """dim_articles from stg_articles.

    The nine code columns are cast strictly to int; other columns stay text.
    With ``pad_ids`` the id is zero-padded (as purchase lines are) before
    deduplication, so '108775015' and '0108775015' are the same article.
    """
    src = stg_articles
    if pad_ids:
        src = src.withColumn("article_id", zero_pad_id("article_id"))
    first = first_per_key(src, "article_id", SOURCE_POSITION)
    return first.select(
        *[(strict_int(c) if c in ARTICLE_CODE_COLUMNS else F.col(c)).alias(c) for c in ARTICLE_COLUMNS]
    )


def customer_flags_and_age(stg: DataFrame, lenient_flags: bool = False) -> DataFrame:
    """Missing-value rules for customer attributes.

    Flags cast strictly to int and written back as text ('1.0' -> NULL), or
    leniently ('1.0' -> '1'); empty text NULL; zero age NULL; clean_age is
    age or 0.
    """
    flag = lenient_int_text if lenient_flags else strict_int_text
    age = F.nullif(F.col("age"), F.lit(0))
    return stg.select(
        "customer_id",
        flag("FN").alias("FN"),
        flag("Active").alias("Active"),
        nullif_empty("club_member_status").alias("club_member_status"),
        nullif_empty("fashion_news_frequency").alias("fashion_news_frequency"),
        age.alias("age"),
        nullif_empty("postal_code").alias("postal_code"),
        F.coalesce(age, F.lit(0)).alias("clean_age"),
        SOURCE_POSITION,
    )


def dim_customers(stg_customers: DataFrame, lenient_flags: bool = False) -> DataFrame:
    """dim_customers from stg_customers, with ``clean_age`` never NULL."""
    long = ("customer_id", "postal_code")
    first = first_per_key(stg_customers.withColumns({c: shortened(c) for c in long}), "customer_id", SOURCE_POSITION)
    first = first.withColumns({c: restored(c) for c in long})
    return customer_flags_and_age(first, lenient_flags).drop(SOURCE_POSITION)
