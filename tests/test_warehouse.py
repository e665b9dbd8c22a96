"""Stored tables switch together, and only when all is well."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numbers import parse_age, parse_channel
from tillroll.plans import analytics
from tillroll.sources.warehouse import Warehouse


def ids(df):
    return sorted(r.id for r in df.collect())


def test_failed_write_keeps_the_earlier_rows(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.write("numbers", spark.range(3))
    broken = spark.range(5).withColumn("id", F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        wh.write("numbers", broken)
    assert ids(wh.read("numbers")) == [0, 1, 2]


def test_tables_of_a_block_switch_at_once_or_not_at_all(spark, tmp_dir):
    wh, other = Warehouse(spark, f"{tmp_dir}/wh"), Warehouse(spark, f"{tmp_dir}/wh")
    wh.write("a", spark.range(1))
    earlier = wh.read("a")
    with pytest.raises(ValueError):
        with wh.together():
            wh.write("a", spark.range(2))
            assert ids(wh.read("a")) == [0, 1]
            raise ValueError
    assert ids(wh.read("a")) == [0]
    with wh.together():
        wh.write("a", spark.range(3))
        wh.write("b", spark.range(4))
        assert ids(other.read("a")) == [0] and not other.has("b")
    assert ids(other.read("a")) == [0, 1, 2] and ids(other.read("b")) == [0, 1, 2, 3]
    assert ids(earlier) == [0]


def test_long_fractions_are_cut_not_rounded(spark):
    texts = ["1.9999999999999999999", "-0.99999999999999999999", "25.7", "1e2", ".5", "-.5", "+7.", "-12", "99999999999", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_age("t"), parse_channel("t")).collect()
    assert [r[0] for r in rows] == [1, 0, 25, 100, 0, 0, 7, -12, None, None]
    assert [r[1] for r in rows] == [1, 0, 25, 100, 0, 0, 7, -12, None, None]


FACT = "transaction_date date, customer_id string, article_id string, price_amount decimal(18,2)"


@pytest.fixture()
def fact(spark):
    lines = [
        ("2024-01-05", "c1", "a", "9.00"), ("2024-01-05", "c1", "a", "9.00"), ("2024-01-05", "c1", "b", "5.00"),
        ("2024-01-20", "c2", "a", "7.00"), ("2024-03-01", "c1", "b", "4.00"), ("2024-03-02", "c3", "x", "1.00"),
    ]
    rows = spark.createDataFrame(lines, "d string, customer_id string, article_id string, p string")
    typed = rows.selectExpr("date(d) transaction_date", "customer_id", "article_id", "cast(p as decimal(18,2)) price_amount")
    return typed.withColumn("transaction_ym", F.date_format("transaction_date", "yyyy-MM"))


def rows_of(df, *order):
    return [tuple(str(v) if v is not None else None for v in r) for r in df.orderBy(*order).collect()]


def test_customers_and_cohorts(fact):
    assert rows_of(analytics.customer_first_purchase(fact), "customer_id") == [
        ("c1", "2024-01-05", "2024-03-01", "4", "2", "2.000000"),
        ("c2", "2024-01-20", "2024-01-20", "1", "1", "1.000000"),
        ("c3", "2024-03-02", "2024-03-02", "1", "1", "1.000000"),
    ]
    assert rows_of(analytics.cohort_retention(fact), "cohort_ym", "transaction_ym") == [
        ("2024-01", "2024-01", "0", "2", "2", "1.0", "4", "30.00"),
        ("2024-01", "2024-02", "1", "2", "0", "0.0", "0", "0.00"),
        ("2024-01", "2024-03", "2", "2", "1", "0.5", "1", "4.00"),
        ("2024-03", "2024-03", "0", "1", "1", "1.0", "1", "1.00"),
    ]


def test_markdowns_take_the_highest_of_equally_frequent_prices(fact):
    assert rows_of(analytics.article_markdowns(fact), "article_id") == [
        ("a", "9.00", "3", "1", "2.00", "2024-01-20", "25.00"),
        ("b", "5.00", "2", "1", "1.00", "2024-03-01", "9.00"),
        ("x", "1.00", "1", "0", "0.00", None, "1.00"),
    ]


def test_hierarchy_and_pairs(spark, fact):
    names = "article_id string, index_group_name string, product_group_name string, product_type_name string"
    articles = spark.createDataFrame([("a", "Ladies", "Upper", "Top"), ("b", "Ladies", "Lower", "Skirt")], names)
    levels = rows_of(analytics.sales_hierarchy(fact, articles).filter("transaction_ym = '2024-03'"), "level", "index_group_name")
    assert levels[:3] == [
        ("2024-03", "0", None, None, None, "2", "2", "2", "5.00"),
        ("2024-03", "1", None, None, None, "1", "1", "1", "1.00"),
        ("2024-03", "1", "Ladies", None, None, "1", "1", "1", "4.00"),
    ]
    assert rows_of(analytics.types_bought_together(fact, articles), "type_a") == [("Skirt", "Top", "2", "2", "1", "3", "0.75")]
