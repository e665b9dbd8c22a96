"""Sketched distinct counts stay within 5% of exact and are exact below 100."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import jobs, marts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, folder):
    fact = jobs._fact_df(spark, os.path.join(data_root(), folder))
    approx = marts.approx_sales_monthly(fact).alias("a")
    exact = marts.agg_sales_monthly(fact).alias("e")
    j = approx.join(
        exact,
        (F.col("a.transaction_ym") == F.col("e.transaction_ym"))
        & F.col("a.sales_channel_id").eqNullSafe(F.col("e.sales_channel_id")),
        "full",
    )
    rows = j.collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        for est, ex in ((r.customer_count_est, r.customer_count), (r.article_count_est, r.article_count)):
            assert est is not None and ex is not None and est >= 1
            assert abs(est - ex) <= 0.05 * ex
            if ex < 100:
                assert est == ex
    same = j.filter(
        (F.col("a.transaction_count") != F.col("e.transaction_count"))
        | (F.col("a.total_sales_amount") != F.col("e.total_sales_amount"))
        | (F.col("a.avg_price_amount") != F.col("e.avg_price_amount"))
    )
    assert same.count() == 0
