"""Physical-plan checks: built-in expressions only, pruning, bounded shuffles."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import analytics, demand, dimensions, jobs, marts, staging
from tillroll.plans.fact import fact_transactions
from tillroll.session import raw_table
from tillroll.sources.warehouse import Warehouse

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw_dir():
    return os.path.join(data_root(), "sf0.01")


def test_no_python_in_core_plans(spark, raw_dir):
    ts = staging.stage_transactions(raw_table(spark, raw_dir, "transactions_train"), "2024-01-01 00:00:00")
    stg_a = staging.stage_articles(raw_table(spark, raw_dir, "articles"))
    stg_c = staging.stage_customers(raw_table(spark, raw_dir, "customers"))
    fact = fact_transactions(ts.staged)
    for df in (
        ts.staged,
        ts.ledger,
        marts.agg_sales_monthly(fact),
        marts.agg_article_monthly(fact, dimensions.dim_articles(stg_a)),
        marts.agg_customer_monthly(fact, dimensions.dim_customers(stg_c)),
    ):
        text = plan(df)
        assert not any(op in text for op in PYTHON_OPERATORS), text[:2000]


def test_staging_shuffles_full_rows_once(spark, raw_dir):
    ts = staging.stage_transactions(raw_table(spark, raw_dir, "transactions_train"), "2024-01-01 00:00:00")
    text = plan(ts.staged)
    # One exchange moves whole rows by bucket; numbering inside batches reuses it.
    lines = text.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(" in line and "Broadcast" not in line]
    full_row = [i for i in exchanges if re.search(r"Project \[line_no#\d+L, t_dat#", lines[i + 1])]
    # Exactly one exchange carries whole rows (by bucket). The others move
    # partial aggregates of the small bucket/batch tables, or only line
    # numbers and keep flags for the straddling-batch correction.
    assert len(full_row) == 1, [lines[i] for i in full_row]
    assert "hashpartitioning(_bucket" in lines[full_row[0]]
    assert not any("hashpartitioning(_bucket" in lines[i] and "batch_id" in lines[i] for i in exchanges)


def test_dedup_uses_partial_group_limit(spark, raw_dir):
    dim = dimensions.dim_customers(staging.stage_customers(raw_table(spark, raw_dir, "customers")))
    dim.collect()
    assert "WindowGroupLimit" in plan(dim)


def test_fact_lookup_prunes_months_and_pushes_ids(spark, raw_dir, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    jobs.fact_transactions(spark, raw_dir, wh)
    stored = wh.read("fact_transactions")
    some = stored.select("transaction_ym", "customer_id").first()
    looked = jobs.lookup_fact(stored, some.transaction_ym, customer_id=some.customer_id)
    text = plan(looked)
    assert "PartitionFilters: [isnotnull(transaction_ym" in text and some.transaction_ym in text
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id," in text
    assert looked.count() >= 1
    assert looked.filter(looked.transaction_ym != some.transaction_ym).count() == 0


def test_scans_read_only_needed_columns(spark, raw_dir):
    df = jobs.parse_dates(spark, raw_dir)
    text = plan(df)
    assert "ReadSchema: struct<line_no:bigint,t_dat:string>" in text


def test_sales_hierarchy_counts_customers_without_copying_lines(spark):
    lines = [("2023-02", "c1", "a1", 1), ("2023-02", "c1", "a2", 2), ("2023-02", "c2", "a1", 4), ("2023-02", "c2", "x", 8), ("2023-02", "c2", "x", 8)]
    fact = spark.createDataFrame(lines, "transaction_ym string, customer_id string, article_id string, price_amount int")
    fact = fact.withColumn("price_amount", fact.price_amount.cast("decimal(18,2)"))
    articles = spark.createDataFrame(
        [("a1", "I", "G", "T"), ("a2", "I", "G", None)], "article_id string, index_group_name string, product_group_name string, product_type_name string"
    )
    found = analytics.sales_hierarchy(fact, articles)
    assert "Expand" not in plan(found)
    got = {(r[1], *r[2:5]): (r[5], r[6], r[7], int(r[8])) for r in found.collect()}
    assert got == {
        (0, None, None, None): (5, 2, 3, 23),
        (1, "I", None, None): (3, 2, 2, 7),
        (1, None, None, None): (2, 1, 1, 16),
        (2, "I", "G", None): (3, 2, 2, 7),
        (2, None, None, None): (2, 1, 1, 16),
        (3, "I", "G", "T"): (2, 2, 1, 5),
        (3, "I", "G", None): (1, 1, 1, 2),
        (3, None, None, None): (2, 1, 1, 16),
    }


def test_points_in_time_are_not_shuffled(spark):
    fact = spark.createDataFrame([], "article_id string, transaction_date date")
    text = plan(demand.weekly_averages(fact, F.lit("2023-01-01").cast("date"), F.lit("2023-12-31").cast("date")))
    assert "Exchange hashpartitioning(article_id" in text
    assert not re.search(r"Exchange hashpartitioning\([^)]*weeks_back", text)


def test_customer_mart_moves_lines_twice_whatever_the_size_of_the_dimension(spark):
    fact = spark.createDataFrame([], "transaction_ym string, customer_id string, article_id string, price_amount decimal(18,2)")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customers = spark.createDataFrame([], "customer_id string, age int, club_member_status string, fashion_news_frequency string")
        text = plan(marts.agg_customer_monthly(fact.union(fact), customers))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Of lines, then of bought articles; the third one moves the dimension.
    assert len(re.findall(r"Exchange hashpartitioning\(", text)) == 3


def test_both_marts_count_customers_from_one_table_of_cells(spark):
    lines = [
        ("2024-01", "c1", 1, "a", "1.00"), ("2024-01", "c1", 1, "a", "1.00"), ("2024-01", "c1", 2, "a", "2.00"), ("2024-01", "c1", 1, "b", "3.00"),
        ("2024-01", "c2", None, "a", "4.00"), ("2024-01", "c2", None, "b", "5.00"), ("2024-02", "c1", 1, "a", "6.00"), ("2024-01", None, 1, "a", None),
    ]
    fact = spark.createDataFrame(lines, "transaction_ym string, customer_id string, sales_channel_id int, article_id string, price_amount string")
    cells = marts.monthly_cells(fact.withColumn("price_amount", F.col("price_amount").cast("decimal(18,2)")), 3)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*_customer", plan(cells))) == 1
    sales = {(r[0], r[1]): (r[2], r[3], r[4], str(r[5])) for r in marts.sales_of_cells(cells).collect()}
    assert sales == {
        ("2024-01", 1): (4, 1, 2, "5.00"), ("2024-01", 2): (1, 1, 1, "2.00"),
        ("2024-01", None): (2, 1, 2, "9.00"), ("2024-02", 1): (1, 1, 1, "6.00"),
    }
    articles = spark.createDataFrame([], "article_id string, prod_name string, product_group_name string, product_type_name string, colour_group_name string")
    found = {(r[0], r[1]): (r[6], r[7], str(r[8])) for r in marts.articles_of_cells(cells, articles).collect()}
    assert found == {("2024-01", "a"): (5, 2, "8.00"), ("2024-01", "b"): (2, 2, "8.00"), ("2024-02", "a"): (1, 1, "6.00")}
