"""Runnable jobs: each takes a SparkSession and the folder of raw deliveries.

The raw folder holds one Parquet file per delivered table
(``articles``, ``customers``, ``transactions_train``, ``transactions_delta``),
every business column as text plus ``line_no`` (and ``source_file`` for
purchase lines). Jobs that store results write them under a warehouse folder
(by default inside the session's shared work folder, see
:func:`tillroll.session.shared_work_dir`) and return the stored table read
back; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_purchase_date
from tillroll.functions.numbers import (
    parse_age,
    parse_channel,
    parse_price,
    price_amount,
    round_price6,
    strict_int,
    strict_int_text,
)
from tillroll.functions.text import normalize_text, nullif_empty, zero_pad_id
from tillroll.operators.conform import select_by_name
from tillroll.operators.constraints import raise_on_violations
from tillroll.operators.dedup import first_per_key
from tillroll.operators.positions import DEFAULT_BATCH_SIZE, drop_internal, number_within_batches, with_batches
from tillroll.plans import analytics, demand, dimensions, marts, monthly, prices, quality, recommend, refresh, sequences, similar, staging
from tillroll.plans.fact import date_bounds as _date_bounds
from tillroll.plans.fact import fact_transactions as _fact
from tillroll.plans.fact import full_month_trim as _trim
from tillroll.plans.fact import with_calendar_columns
from tillroll.schemas import (
    ARTICLE_CODE_COLUMNS,
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    LINE_NO,
    TRANSACTION_COLUMNS,
)
from tillroll.session import new_run_dir, raw_table, stored
from tillroll.sources.exports import export_large, export_pieces, export_small, export_tables, read_export
from tillroll.sources.ledgers import append_ledger, read_ledger, write_reports
from tillroll.sources.warehouse import Warehouse

# --- shared building blocks -------------------------------------------------


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.default(spark)


def _staging(spark: SparkSession, raw_dir: str, load_time=None, batch_size: int = DEFAULT_BATCH_SIZE):
    """Purchase lines staged once into a fresh run folder and read back."""
    return staging.write_transaction_staging(
        raw_table(spark, raw_dir, "transactions_train"), f"{new_run_dir(spark, 'staging')}/lines", load_time, batch_size
    )


def _staged(spark: SparkSession, raw_dir: str, load_time=None, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    return _staging(spark, raw_dir, load_time, batch_size).staged


def _stg_articles(spark: SparkSession, raw_dir: str, load_time=None) -> DataFrame:
    return staging.stage_articles(raw_table(spark, raw_dir, "articles"), load_time)


def _stg_customers(spark: SparkSession, raw_dir: str, load_time=None) -> DataFrame:
    return staging.stage_customers(raw_table(spark, raw_dir, "customers"), load_time)


def _clean_lines(spark: SparkSession, raw_dir: str, *tables: str) -> DataFrame:
    """Kept purchase lines of the history, or of ``tables`` together, without batches."""
    raws = [raw_table(spark, raw_dir, name) for name in tables or ("transactions_train",)]
    return staging.clean_lines(staging.union_deliveries(*raws))


def _fact_df(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _fact(_clean_lines(spark, raw_dir))


# --- cleaning expressions -------------------------------------------------------


def normalize_customer_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer rows with every text column (age included) normalized."""
    raw = raw_table(spark, raw_dir, "customers")
    return raw.select(F.col(LINE_NO).cast("long"), *[normalize_text(c).alias(c) for c in CUSTOMER_COLUMNS])


def pad_article_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase-line article ids before and after zero padding to ten characters."""
    raw = raw_table(spark, raw_dir, "transactions_train")
    ids = raw.select(F.col(LINE_NO).cast("long"), normalize_text("article_id").alias("article_id_raw"))
    return ids.filter(F.col("article_id_raw").isNotNull()).withColumn(
        "article_id_padded", zero_pad_id("article_id_raw")
    )


def parse_numbers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Price (decimal(18,10)) and sales channel (smallint) read from text."""
    raw = raw_table(spark, raw_dir, "transactions_train")
    return raw.select(
        F.col(LINE_NO).cast("long"),
        parse_price("price").alias("price_value"),
        parse_channel("sales_channel_id").alias("channel_value"),
    )


def parse_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase day parsed in the strict year-month-day format."""
    raw = raw_table(spark, raw_dir, "transactions_train")
    return raw.select(F.col(LINE_NO).cast("long"), parse_purchase_date("t_dat").alias("purchase_date"))


def cast_article_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nine article code columns cast strictly to integers."""
    raw = raw_table(spark, raw_dir, "articles")
    return raw.select(F.col(LINE_NO).cast("long"), *[strict_int(c).alias(c) for c in ARTICLE_CODE_COLUMNS])


def customer_missing_value_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer attributes under the dimension's missing-value rules."""
    raw = raw_table(spark, raw_dir, "customers")
    return raw.select(
        F.col(LINE_NO).cast("long"),
        strict_int_text("FN").alias("fn_flag"),
        strict_int_text("Active").alias("active_flag"),
        nullif_empty(normalize_text("club_member_status")).alias("club_member_status"),
        nullif_empty(normalize_text("fashion_news_frequency")).alias("fashion_news_frequency"),
        nullif_empty(normalize_text("postal_code")).alias("postal_code"),
        F.nullif(parse_age("age"), F.lit(0)).alias("age"),
    )


def customer_clean_age(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension ids with age and the never-NULL clean age."""
    return dimensions.dim_customers(_stg_customers(spark, raw_dir)).select("customer_id", "age", "clean_age")


def fact_price_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged price, price rounded to six places and the amount in cents."""
    return _staged(spark, raw_dir).select(
        "batch_id",
        "row_num_in_batch",
        "price",
        round_price6("price").alias("price6"),
        price_amount("price").alias("price_amount"),
    )


def purchase_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Year, month and 'yyyy-MM' key of every staged purchase line."""
    staged = _staged(spark, raw_dir).select(
        "batch_id", "row_num_in_batch", F.col("t_dat").alias("transaction_date")
    )
    return with_calendar_columns(staged, "transaction_date")


def article_load_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every article row with the single load time of its load."""
    return _stg_articles(spark, raw_dir).select(F.col("source_position").alias(LINE_NO), "load_time")


# --- staging ------------------------------------------------------------------


def stage_articles(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, load_time=None) -> DataFrame:
    """Write stg_articles and its QA report; return the stored table."""
    wh = _wh(spark, warehouse)
    stg = wh.publish("stg_articles", _stg_articles(spark, raw_dir, load_time))
    write_reports(quality.table_report_lines(stg, ARTICLE_COLUMNS, "articles_summary"), wh.folder("qa_reports/articles"))
    return stg


def stage_customers(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, load_time=None) -> DataFrame:
    """Write stg_customers and its QA report; return the stored table."""
    wh = _wh(spark, warehouse)
    stg = wh.publish("stg_customers", _stg_customers(spark, raw_dir, load_time))
    write_reports(quality.table_report_lines(stg, CUSTOMER_COLUMNS, "customers_summary"), wh.folder("qa_reports/customers"))
    return stg


def stage_transactions(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse | None = None,
    load_time=None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    run_id: str | None = None,
) -> DataFrame:
    """Write stg_transactions, quarantine, ledger rows and QA reports."""
    wh = _wh(spark, warehouse)
    settings = refresh.RefreshSettings(load_time=load_time, run_id=run_id, batch_size=batch_size).resolved()
    stg_t, ledger, counts = refresh.stage_transactions_with_outputs(
        raw_table(spark, raw_dir, "transactions_train"), wh, settings
    )
    refresh.keep_ledger(wh, ledger, settings.run_id)
    write_reports(quality.transaction_report_lines(counts), wh.folder("qa_reports/transactions"))
    return stg_t


def batch_ledger(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, run_id: str | None = None) -> DataFrame:
    """Raw, kept and removed lines per batch; stored under this run's id."""
    wh = _wh(spark, warehouse)
    run_id = run_id or refresh.RefreshSettings().resolved().run_id
    ledger = _staging(spark, raw_dir).ledger
    append_ledger(ledger, wh.folder(refresh.LEDGER_FOLDER), run_id)
    stored = read_ledger(spark, wh.folder(refresh.LEDGER_FOLDER))
    return stored.filter(F.col("run_id") == run_id).drop("run_id")


def run_qa_summary(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run totals and per-column null profile of the purchase-line load."""
    wh = _wh(spark, warehouse)
    wh.write("run_qa_summary", quality.run_qa_summary(_staging(spark, raw_dir).counts))
    stored = wh.read("run_qa_summary")
    write_reports(quality.summary_report_lines(stored), wh.folder("qa_reports/summary"))
    return stored


def batch_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null counts and ratios per batch, stage and column."""
    return quality.batch_null_profile(_staging(spark, raw_dir).counts).drop("column_order", "row_count")


def transaction_rejects(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantine of rejected purchase lines with reason flags (stored)."""
    wh = _wh(spark, warehouse)
    return wh.publish(refresh.QUARANTINE_TABLE, staging.rejected_lines(_staging(spark, raw_dir).lines))


def reject_reasons_by_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per batch: removed purchase lines and the count of each reject reason."""
    return quality.reject_reasons_by_batch(_staging(spark, raw_dir).lines)


def required_filter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchase lines whose date, customer, article and price all parse."""
    lines = staging.parse_transaction_lines(raw_table(spark, raw_dir, "transactions_train"))
    return lines.filter("kept").select(LINE_NO, "t_dat", "customer_id", "article_id", "price", "sales_channel_id")


def assign_batches(spark: SparkSession, raw_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Position and batch of every raw purchase line."""
    raw = raw_table(spark, raw_dir, "transactions_train").select(F.col(LINE_NO).cast("long"))
    return drop_internal(with_batches(raw, LINE_NO, batch_size)).select(LINE_NO, "position", "batch_id")


def row_num_in_batch(spark: SparkSession, raw_dir: str, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Gap-free numbers of the surviving lines within each batch."""
    parsed = staging.parse_transaction_lines(raw_table(spark, raw_dir, "transactions_train")).select(LINE_NO, "kept")
    numbered = number_within_batches(with_batches(parsed, LINE_NO, batch_size), F.col("kept"), LINE_NO)
    return numbered.select(LINE_NO, "batch_id", "row_num_in_batch")


def drop_lineage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged purchase lines without their load lineage columns."""
    return _clean_lines(spark, raw_dir)


def conform_delta(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The new delivery's columns picked by name into the fixed source order."""
    return select_by_name(raw_table(spark, raw_dir, "transactions_delta"), (LINE_NO, *TRANSACTION_COLUMNS))


def staging_load(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, load_time=None) -> DataFrame:
    """Write stg_customers twice in a row; the table holds exactly one copy."""
    wh = _wh(spark, warehouse)
    stg = _stg_customers(spark, raw_dir, load_time)
    wh.write("stg_customers", stg)
    return wh.publish("stg_customers", stg)


def staging_append(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, load_time=None) -> DataFrame:
    """Start stg_transactions anew, then append the staged batches to it.

    All batches are appended by one parallel job (clustered by batch, so each
    file covers a contiguous run of batches); append mode never rewrites rows
    already stored. The new content becomes current when it is complete.
    """
    wh = _wh(spark, warehouse)
    staged = _staged(spark, raw_dir, load_time)
    with wh.together():
        wh.write("stg_transactions", staged.limit(0))
        (
            staged.repartitionByRange("batch_id", "row_num_in_batch")
            .sortWithinPartitions("batch_id", "row_num_in_batch")
            .write.mode("append")
            .parquet(wh.path("stg_transactions"))
        )
    return wh.read("stg_transactions")


def null_profile_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null counts and ratios of every stg_customers column."""
    return quality.customer_null_profile(_stg_customers(spark, raw_dir))


def null_profile_articles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Null counts and ratios of every stg_articles column (25 columns)."""
    return quality.article_null_profile(_stg_articles(spark, raw_dir))


def dedup_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One normalized customer row per id: the earliest in source order."""
    norm = normalize_customer_text(spark, raw_dir)
    first = first_per_key(norm, "customer_id", LINE_NO)
    return first.select("customer_id", LINE_NO, *[c for c in CUSTOMER_COLUMNS if c != "customer_id"])


# --- dimensions, fact, marts ----------------------------------------------------


def _check_and_publish(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Store a table as a new version, which becomes current only if it breaks no constraint."""
    with wh.together():
        stored = wh.publish_fact(df) if name == "fact_transactions" else wh.publish(name, df)
        raise_on_violations(quality.declared_violations(name, stored), name)
    return stored


def dim_articles(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Article dimension (checked, then stored)."""
    return _check_and_publish(_wh(spark, warehouse), "dim_articles", dimensions.dim_articles(_stg_articles(spark, raw_dir)))


def dim_customers(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Customer dimension (checked, then stored)."""
    return _check_and_publish(_wh(spark, warehouse), "dim_customers", dimensions.dim_customers(_stg_customers(spark, raw_dir)))


def dim_customers_lenient_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension keeping flags written as decimals ('1.0' -> '1')."""
    return dimensions.dim_customers(_stg_customers(spark, raw_dir), lenient_flags=True)


def fact_transactions(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The purchase-line fact (checked, then stored partitioned by month)."""
    return _check_and_publish(_wh(spark, warehouse), "fact_transactions", _fact_df(spark, raw_dir))


def date_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last purchase day and the interior full-month range."""
    return _date_bounds(_clean_lines(spark, raw_dir))


def full_month_trim(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged lines of the interior calendar months."""
    return _trim(_staged(spark, raw_dir)).select("batch_id", "row_num_in_batch", "t_dat")


def agg_sales_monthly(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Sales mart per month and channel (stored)."""
    return _wh(spark, warehouse).publish("agg_sales_monthly", marts.agg_sales_monthly(_fact_df(spark, raw_dir)))


def approx_sales_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales mart with sketched distinct counts."""
    return marts.approx_sales_monthly(_fact_df(spark, raw_dir))


def agg_article_monthly(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Article mart per month and article (stored)."""
    dim = dimensions.dim_articles(_stg_articles(spark, raw_dir))
    mart = marts.agg_article_monthly(_fact_df(spark, raw_dir), dim)
    return _wh(spark, warehouse).publish("agg_article_monthly", mart)


def agg_article_monthly_padded(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Article mart with catalogue ids padded like purchase-line ids."""
    dim = dimensions.dim_articles(_stg_articles(spark, raw_dir), pad_ids=True)
    return marts.agg_article_monthly(_fact_df(spark, raw_dir), dim)


def agg_customer_monthly(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Customer mart per month and customer (stored)."""
    dim = dimensions.dim_customers(_stg_customers(spark, raw_dir))
    mart = marts.agg_customer_monthly(_fact_df(spark, raw_dir), dim)
    return _wh(spark, warehouse).publish("agg_customer_monthly", mart)


def join_articles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact lines with article attributes (unknown articles kept)."""
    return marts.join_articles(_fact_df(spark, raw_dir), dimensions.dim_articles(_stg_articles(spark, raw_dir)))


def join_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact lines with customer attributes (unknown customers kept)."""
    return marts.join_customers(_fact_df(spark, raw_dir), dimensions.dim_customers(_stg_customers(spark, raw_dir)))


def sales_preview(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The first ten sales-mart rows in month order."""
    return marts.sales_preview(marts.agg_sales_monthly(_fact_df(spark, raw_dir)), n)


def page_fetch(spark: SparkSession, raw_dir: str, offset: int = 0, size: int = 100) -> DataFrame:
    """One page of the fact under a total order, with 0-based row positions."""
    if offset < 0 or size <= 0:
        raise ValueError("offset must be >= 0 and size > 0")
    order = [
        F.col("transaction_date").asc(),
        F.col("customer_id").asc(),
        F.col("article_id").asc(),
        F.col("price").asc(),
        F.col("sales_channel_id").asc_nulls_first(),
        F.col("price_amount").asc(),
    ]
    fact = _fact_df(spark, raw_dir)
    # Top-(offset + size) per task, merged: bounded by the page end, never a full sort.
    page = fact.orderBy(*order).offset(offset).limit(size)
    # At most `size` rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) - 1 + offset).cast("long").alias("row_position"), *fact.columns)


# --- analyses -----------------------------------------------------------------------


def customer_first_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer, first and latest purchase day and lines per active month."""
    return analytics.customer_first_purchase(_fact_df(spark, raw_dir))


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many customers of each first-purchase month still buy in later months."""
    return analytics.cohort_retention(_fact_df(spark, raw_dir))


def article_markdowns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per article, the regular price and what was sold below it."""
    return analytics.article_markdowns(_fact_df(spark, raw_dir))


def sales_hierarchy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales with subtotals along the product hierarchy."""
    return analytics.sales_hierarchy(_fact_df(spark, raw_dir), dimensions.dim_articles(_stg_articles(spark, raw_dir)))


def types_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product types that customers buy on the same day."""
    return analytics.types_bought_together(_fact_df(spark, raw_dir), dimensions.dim_articles(_stg_articles(spark, raw_dir)))


def customer_value_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer scored from 1 to 5 on how recently, how often and for how much they bought."""
    end = _date_bounds(_clean_lines(spark, raw_dir)).select("keep_end_date").scalar()
    return analytics.customer_value_scores(_fact_df(spark, raw_dir), end)


def resent_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month, fact lines and amount that count twice because their file was delivered again."""
    return analytics.resent_sales(raw_table(spark, raw_dir, "transactions_train"))


def recommend_articles(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Ten articles for every customer (stored), tested on what they bought after the fact's last month.

    The table ``recommendation_report`` tells which share of later buyers
    bought a recommended article, and which share the best-sellers reach.
    """
    wh = _wh(spark, warehouse)
    fact = wh.publish("recommendation_history", _fact_df(spark, raw_dir).select(*recommend.HISTORY))
    lines = _clean_lines(spark, raw_dir, "transactions_train", "transactions_delta")
    end = _date_bounds(_clean_lines(spark, raw_dir)).select("keep_end_date").scalar()
    recommended = wh.publish("recommended_articles", recommend.recommend_articles(fact))
    later = lines.filter(F.col("t_dat") > end).select("customer_id", "article_id").distinct()
    wh.write("recommendation_report", recommend.share_reached(recommended, fact, later))
    return recommended


def last_known_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every newly delivered line with the price last charged for its article in the history."""
    delivered = staging.parse_transaction_lines(raw_table(spark, raw_dir, "transactions_delta")).filter("kept")
    return prices.last_known_price(delivered.withColumn("article_id", zero_pad_id("article_id")), _clean_lines(spark, raw_dir))


def price_quantiles(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Spread of prices per product type and period, from monthly summaries stored as ``price_summaries``."""
    found = prices.price_summaries(_fact_df(spark, raw_dir), dimensions.dim_articles(_stg_articles(spark, raw_dir)))
    return prices.price_quantiles(_wh(spark, warehouse).publish("price_summaries", found))


def similar_articles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of catalogue articles whose name and description say nearly the same."""
    return similar.similar_articles(dimensions.dim_articles(_stg_articles(spark, raw_dir)))


def purchase_sequences(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product types that many customers buy one after another on different days."""
    return sequences.purchase_sequences(_fact_df(spark, raw_dir), dimensions.dim_articles(_stg_articles(spark, raw_dir)))


def forecast_article_demand(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines expected per article in each of the next four weeks, and a test on the latest four.

    The table ``forecast_report`` tells the test's error and that of a plain average.
    """
    wh = _wh(spark, warehouse)
    sold = stored(_clean_lines(spark, raw_dir).select("t_dat", "article_id"), "sold-articles")  # lines are parsed once
    bounds = _date_bounds(sold)
    start, end = (bounds.select(f"keep_{side}_date").scalar() for side in ("start", "end"))
    fact = _trim(sold).withColumnRenamed("t_dat", "transaction_date")
    forecast = wh.publish("article_forecast", demand.forecast_demand(fact, start, end))
    wh.write("forecast_report", demand.forecast_errors(forecast))
    return forecast.drop("average_count")


# --- QA and checks ----------------------------------------------------------------


def constraint_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key, NOT NULL and length violations of the dimensions and fact."""
    return quality.constraint_violations(
        dimensions.dim_articles(_stg_articles(spark, raw_dir)),
        dimensions.dim_customers(_stg_customers(spark, raw_dir)),
        _fact_df(spark, raw_dir),
    )


def layer_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of staging, dimensions and fact."""
    stg_a, stg_c = _stg_articles(spark, raw_dir), _stg_customers(spark, raw_dir)
    staged = _staged(spark, raw_dir)
    return quality.layer_row_counts(
        {
            "stg_articles": stg_a,
            "stg_customers": stg_c,
            "stg_transactions": staged,
            "dim_articles": dimensions.dim_articles(stg_a),
            "dim_customers": dimensions.dim_customers(stg_c),
            "fact_transactions": _fact(staged),
        }
    )


def qa_report_lines(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every QA report of a load as text lines (also written as text files)."""
    wh = _wh(spark, warehouse)
    counts = stored(_staging(spark, raw_dir).counts, "batch-counts")
    lines = quality.qa_report_lines(_stg_articles(spark, raw_dir), _stg_customers(spark, raw_dir), counts)
    wh.write("qa_report_lines", lines)
    reports = wh.read("qa_report_lines")
    write_reports(reports, wh.folder(refresh.REPORTS_FOLDER))
    return reports


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged ids repeated in the catalogue or the customer file."""
    return quality.duplicate_keys(_stg_articles(spark, raw_dir), _stg_customers(spark, raw_dir))


def orphan_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month, fact lines referring to unknown articles or customers."""
    return quality.orphan_lines(
        _fact_df(spark, raw_dir),
        dimensions.dim_articles(_stg_articles(spark, raw_dir)),
        dimensions.dim_customers(_stg_customers(spark, raw_dir)),
    )


def mart_reconciliation(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per mart and month: mart sums against the fact (over stored tables)."""
    wh = _wh(spark, warehouse)
    with wh.together():
        staged = {
            "stg_articles": wh.publish("stg_articles", _stg_articles(spark, raw_dir)),
            "stg_customers": wh.publish("stg_customers", _stg_customers(spark, raw_dir)),
            "stg_transactions": wh.publish("stg_transactions", _staged(spark, raw_dir)),
        }
        star = refresh.publish_star(wh, staged)
    return quality.mart_reconciliation(
        star["fact_transactions"], star["agg_sales_monthly"], star["agg_article_monthly"], star["agg_customer_monthly"]
    )


def ledger_append(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Two runs ('r1', then 'r2') appended to one ledger store, read back."""
    wh = _wh(spark, warehouse)
    path = f"{new_run_dir(spark, 'ledger')}/{refresh.LEDGER_FOLDER}"
    ledger = _staging(spark, raw_dir).ledger
    append_ledger(ledger, path, "r1")
    append_ledger(ledger, path, "r2")
    return read_ledger(spark, path)


# --- exports and layout --------------------------------------------------------------


def export_small_sales(spark: SparkSession, raw_dir: str, export_root: str | None = None) -> DataFrame:
    """The sales mart exported as a single Parquet file, read back."""
    root = export_root or new_run_dir(spark, "export")
    export_small(marts.agg_sales_monthly(_fact_df(spark, raw_dir)), root, "agg_sales_monthly")
    return read_export(spark, root, "agg_sales_monthly")


def export_large_fact(spark: SparkSession, raw_dir: str, export_root: str | None = None) -> DataFrame:
    """The fact exported in files of at most 200,000 rows, read back."""
    root = export_root or new_run_dir(spark, "export")
    export_large(_fact_df(spark, raw_dir), root, "fact_transactions")
    return read_export(spark, root, "fact_transactions")


def export_progress(spark: SparkSession, raw_dir: str, export_root: str | None = None) -> DataFrame:
    """Rows per exported fact file and the running total."""
    root = export_root or new_run_dir(spark, "export")
    export_large(_fact_df(spark, raw_dir), root, "fact_transactions")
    return export_pieces(spark, root, "fact_transactions")


def export_manifest(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, export_root: str | None = None) -> DataFrame:
    """Publish the six tables as Parquet datasets; rows per dataset."""
    wh = _wh(spark, warehouse)
    settings = refresh.RefreshSettings().resolved()
    with wh.together():
        staged = refresh.stage_all(spark, raw_dir, wh, settings)
        star = refresh.publish_star(wh, staged)
    root = export_root or new_run_dir(spark, "export")
    return export_tables(spark, {t: star[t] for t in refresh.EXPORTED_TABLES}, root)


def full_refresh(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None, load_time=None, run_id=None) -> DataFrame:
    """One run from raw files to every stored table; row counts per table."""
    settings = refresh.RefreshSettings(load_time=load_time, run_id=run_id)
    return refresh.full_refresh(spark, raw_dir, _wh(spark, warehouse), settings)


def refresh_idempotence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Two full refreshes with one load time; per table, are contents equal?"""
    run = new_run_dir(spark, "rerun")
    return refresh.refresh_idempotence(spark, raw_dir, Warehouse(spark, f"{run}/warehouse"), f"{run}/first")


def refresh_after_delta(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Sales mart rebuilt over the main history and the new delivery together."""
    raws = [raw_table(spark, raw_dir, "transactions_train"), raw_table(spark, raw_dir, "transactions_delta")]
    return refresh.refresh_after_delta(spark, raws, _wh(spark, warehouse))


def delta_month_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month: fact lines and amount from the main history alone and after
    adding the new delivery, and whether the month was already published."""
    after = _fact(_clean_lines(spark, raw_dir, "transactions_train", "transactions_delta"))
    return quality.delta_month_changes(_fact_df(spark, raw_dir), after)


def publish_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the history, then add the new delivery to staging, fact and marts in one commit."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'delivery')}/warehouse")
    settings = refresh.RefreshSettings().resolved()
    with wh.together():
        refresh.publish_star(wh, refresh.stage_all(spark, raw_dir, wh, settings))
    return refresh.publish_delivery(spark, raw_dir, raw_table(spark, raw_dir, "transactions_delta"), wh)


def update_changed_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the history month by month, then add the new delivery and rewrite only the months it changes."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'months')}/warehouse")
    dim_articles(spark, raw_dir, wh)
    dim_customers(spark, raw_dir, wh)
    history, delivery = (raw_table(spark, raw_dir, f"transactions_{part}") for part in ("train", "delta"))
    return monthly.update_changed_months(history, delivery, wh)


def fact_lookup(
    spark: SparkSession,
    raw_dir: str,
    month: str | None = None,
    customer_id: str | None = None,
    article_id: str | None = None,
    channel: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fact lines of one month, optionally narrowed by customer, article, channel.

    The fact is built and stored first (partitioned by month, see
    :meth:`Warehouse.write_fact`); the lookup then reads the stored fact: the
    month filter prunes to that month's folder and id filters use row-group
    statistics and Bloom filters. Without a month, the latest stored month
    is used.
    """
    fact = fact_transactions(spark, raw_dir, _wh(spark, warehouse))
    if month is None:
        latest = fact.agg(F.max("transaction_ym")).first()[0]
        month = latest if latest is not None else ""
    return lookup_fact(fact, month, customer_id, article_id, channel)


def lookup_fact(fact: DataFrame, month: str, customer_id=None, article_id=None, channel=None) -> DataFrame:
    """Filter the stored fact; every filter is a literal, so all push down."""
    out = fact.filter(F.col("transaction_ym") == F.lit(month))
    if customer_id is not None:
        out = out.filter(F.col("customer_id") == F.lit(customer_id))
    if article_id is not None:
        out = out.filter(F.col("article_id") == F.lit(article_id))
    if channel is not None:
        out = out.filter(F.col("sales_channel_id") == F.lit(channel).cast("smallint"))
    return out


def fact_storage_layout(spark: SparkSession, raw_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the fact with its lookup layout; report files and rows per month."""
    wh = _wh(spark, warehouse)
    stored = fact_transactions(spark, raw_dir, wh)
    return (
        stored.select("transaction_ym", "transaction_date", F.col("_metadata.file_name").alias("file_name"))
        .groupBy("transaction_ym")
        .agg(
            F.count_distinct("file_name").cast("long").alias("file_count"),
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.min("transaction_date").alias("min_date"),
            F.max("transaction_date").alias("max_date"),
        )
    )

