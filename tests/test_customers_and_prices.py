"""Runs and ranks across part borders, re-sent files, recommendations and price quantiles on small and odd tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.functions.numbers import parse_age
from tillroll.operators.ranges import number_runs, running_total, split_by_order
from tillroll.plans import analytics, jobs, prices
from tillroll.sources.warehouse import Warehouse


def test_numbers_with_exponents_are_cut_exactly(spark):
    cases = {"1.9999999999999999999e0": 1, "12345e-2": 123, ".5e1": 5, "-1.5e1": -15, "1e40": None, "0e99999999999": 0, "7e-99999999999": 0}
    rows = spark.createDataFrame([(c,) for c in cases], "age string").select("age", parse_age("age").alias("value")).collect()
    assert {r.age: r.value for r in rows} == cases


def test_runs_and_totals_go_on_over_parts(spark):
    values = ["a"] * 50 + ["b", "a", None, None, "b"] * 20 + ["b"] * 70
    table = spark.createDataFrame([(3 * i, v) for i, v in enumerate(values)], "n long, v string").repartition(5)
    run, expected = 0, []
    for i, v in enumerate(values):
        run += i == 0 or v != values[i - 1]
        expected.append(run)
    assert [r.run for r in number_runs(table, "n", "v").orderBy("n").collect()] == expected
    totals = running_total(split_by_order(table, "n"), ["n"], F.col("n"), "total").orderBy("n").collect()
    assert [r.total for r in totals] == [3 * i * (i + 1) // 2 for i in range(len(values))]


def test_only_later_blocks_of_a_file_are_resent(spark):
    line = lambda day, file, price="0.01": (f"2024-0{day}", "c", "1", price, "1", file)
    rows = [line("1-05", "f"), line("2-05", "f"), line("2-05", "f"), line("2-05", "g"), line("2-05", "f"), line("2-06", "f"), line("2-05", "g"), line("2-05", "f", "0.02"), line("3-05", "f"), line("2-05", "f")]
    names = "line_no long, t_dat string, customer_id string, article_id string, price string, sales_channel_id string, source_file string"
    raw = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], names)
    (row,) = analytics.resent_sales(raw).collect()
    assert (row.transaction_ym, row.transaction_count, row.resent_count, str(row.resent_amount)) == ("2024-02", 8, 3, "30.00")
    assert analytics.resent_sales(raw.limit(0)).count() == 0


def test_recommendations(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    rows = jobs.recommend_articles(spark, os.path.join(data_root(), "odd"), wh).collect()
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        lists[r.customer_id].append(r)
    for listed in lists.values():
        assert [r.rank for r in listed] == list(range(1, 11)) and len({r.article_id for r in listed}) == 10
        assert all(a.score >= b.score for a, b in zip(listed, listed[1:]))
    assert len({tuple(r.article_id for r in listed) for listed in lists.values()}) > 1
    report = wh.read("recommendation_report").first()
    assert report.later_customers > 0 and report.share_reached >= report.best_seller_share / 3


def test_price_quantiles_keep_their_bound(spark, tmp_dir):
    raw_dir = os.path.join(data_root(), "odd")
    fact = jobs.fact_transactions(spark, raw_dir, Warehouse(spark, tmp_dir))
    typed = fact.join(jobs.dim_articles(spark, raw_dir).select("article_id", "product_type_name"), "article_id", "left")
    amounts = defaultdict(list)
    for r in typed.select("transaction_ym", "product_type_name", "price_amount").collect():
        for period in (r.transaction_ym, r.transaction_ym[:4], "all"):
            amounts[period, r.product_type_name].append(r.price_amount)
    rows = jobs.price_quantiles(spark, raw_dir, Warehouse(spark, tmp_dir)).collect()
    assert Counter((r.period, r.product_type_name) for r in rows) == Counter(amounts.keys())
    for r in rows:
        own = amounts[r.period, r.product_type_name]
        assert r.transaction_count == len(own)
        for name, q in prices.QUANTILES.items():
            assert sum(a < r[name] for a in own) <= (q + 0.02) * len(own)
            assert sum(a <= r[name] for a in own) >= (q - 0.02) * len(own)
