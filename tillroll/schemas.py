"""Table layouts of the warehouse.

Column lists and ``StructType`` constants for the raw files, staging tables,
dimensions, fact and marts. Raw business columns are always text; types are
assigned explicitly during staging, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw files -------------------------------------------------------------

ARTICLE_COLUMNS = (
    "article_id",
    "product_code",
    "prod_name",
    "product_type_no",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_no",
    "graphical_appearance_name",
    "colour_group_code",
    "colour_group_name",
    "perceived_colour_value_id",
    "perceived_colour_value_name",
    "perceived_colour_master_id",
    "perceived_colour_master_name",
    "department_no",
    "department_name",
    "index_code",
    "index_name",
    "index_group_no",
    "index_group_name",
    "section_no",
    "section_name",
    "garment_group_no",
    "garment_group_name",
    "detail_desc",
)

# Article attributes holding integer codes; product_code and index_code stay text.
ARTICLE_CODE_COLUMNS = (
    "product_type_no",
    "graphical_appearance_no",
    "colour_group_code",
    "perceived_colour_value_id",
    "perceived_colour_master_id",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
)

CUSTOMER_COLUMNS = (
    "customer_id",
    "FN",
    "Active",
    "club_member_status",
    "fashion_news_frequency",
    "age",
    "postal_code",
)

TRANSACTION_COLUMNS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id")

# Position of a record in its delivery; unique, gaps allowed.
LINE_NO = "line_no"
SOURCE_POSITION = "source_position"
LOAD_TIME = "load_time"

# --- staging ---------------------------------------------------------------

STG_ARTICLES = T.StructType(
    [T.StructField(SOURCE_POSITION, T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ARTICLE_COLUMNS]
    + [T.StructField(LOAD_TIME, T.TimestampNTZType())]
)

STG_CUSTOMERS = T.StructType(
    [
        T.StructField(SOURCE_POSITION, T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("FN", T.StringType()),
        T.StructField("Active", T.StringType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField(LOAD_TIME, T.TimestampNTZType()),
    ]
)

STG_TRANSACTIONS = T.StructType(
    [
        T.StructField("t_dat", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DecimalType(18, 10)),
        T.StructField("sales_channel_id", T.ShortType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("row_num_in_batch", T.IntegerType()),
        T.StructField(LOAD_TIME, T.TimestampNTZType()),
    ]
)

STG_TRANSACTION_PROFILE_COLUMNS = (
    "t_dat",
    "customer_id",
    "article_id",
    "price",
    "sales_channel_id",
    "batch_id",
    "row_num_in_batch",
)

# --- dimensions and fact ---------------------------------------------------

DIM_ARTICLES = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in ARTICLE_CODE_COLUMNS else T.StringType())
        for c in ARTICLE_COLUMNS
    ]
)

DIM_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("FN", T.StringType()),
        T.StructField("Active", T.StringType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("clean_age", T.IntegerType()),
    ]
)

FACT_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("price", T.DecimalType(18, 10)),
        T.StructField("price_amount", T.DecimalType(18, 2)),
        T.StructField("sales_channel_id", T.ShortType()),
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("transaction_month", T.IntegerType()),
        T.StructField("transaction_ym", T.StringType()),
    ]
)

# --- marts -----------------------------------------------------------------

AGG_SALES_MONTHLY = T.StructType(
    [
        T.StructField("transaction_ym", T.StringType()),
        T.StructField("sales_channel_id", T.ShortType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("customer_count", T.LongType()),
        T.StructField("article_count", T.LongType()),
        T.StructField("total_sales_amount", T.DecimalType(38, 2)),
        T.StructField("avg_price_amount", T.DecimalType(38, 6)),
    ]
)

AGG_ARTICLE_MONTHLY = T.StructType(
    [
        T.StructField("transaction_ym", T.StringType()),
        T.StructField("article_id", T.StringType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("product_group_name", T.StringType()),
        T.StructField("product_type_name", T.StringType()),
        T.StructField("colour_group_name", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("customer_count", T.LongType()),
        T.StructField("total_sales_amount", T.DecimalType(38, 2)),
    ]
)

AGG_CUSTOMER_MONTHLY = T.StructType(
    [
        T.StructField("transaction_ym", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("article_count", T.LongType()),
        T.StructField("total_sales_amount", T.DecimalType(38, 2)),
        T.StructField("avg_price_amount", T.DecimalType(38, 6)),
    ]
)

BATCH_LEDGER = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("raw_count", T.LongType()),
        T.StructField("clean_count", T.LongType()),
        T.StructField("removed_count", T.LongType()),
    ]
)

# Schemas of the stored warehouse tables, by table name.
TABLE_SCHEMAS = {
    "stg_articles": STG_ARTICLES,
    "stg_customers": STG_CUSTOMERS,
    "stg_transactions": STG_TRANSACTIONS,
    "dim_articles": DIM_ARTICLES,
    "dim_customers": DIM_CUSTOMERS,
    "fact_transactions": FACT_TRANSACTIONS,
    "agg_sales_monthly": AGG_SALES_MONTHLY,
    "agg_article_monthly": AGG_ARTICLE_MONTHLY,
    "agg_customer_monthly": AGG_CUSTOMER_MONTHLY,
}

# Declared maximum lengths (characters) checked before publishing.
DECLARED_LENGTHS = {
    "dim_articles": dict(
        {c: 255 for c in ARTICLE_COLUMNS if c not in ARTICLE_CODE_COLUMNS and c != "detail_desc"},
        article_id=20,
        product_code=20,
        index_code=20,
    ),
    "dim_customers": {
        "customer_id": 100,
        "FN": 20,
        "Active": 20,
        "club_member_status": 100,
        "fashion_news_frequency": 100,
        "postal_code": 100,
    },
    "fact_transactions": {"customer_id": 100, "article_id": 20, "transaction_ym": 7},
}

# Columns that must never be NULL, per table.
NOT_NULL_COLUMNS = {
    "dim_articles": ("article_id",),
    "dim_customers": ("customer_id",),
    "fact_transactions": ("transaction_date", "customer_id", "article_id", "price"),
}

PRIMARY_KEYS = {"dim_articles": "article_id", "dim_customers": "customer_id"}
