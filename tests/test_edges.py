"""Edge cases: empty deliveries and data spanning too few months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.conform import MissingColumnsError, select_by_name
from tillroll.plans import marts, quality, staging
from tillroll.plans.fact import date_bounds, fact_transactions

COLUMNS = "line_no long, t_dat string, customer_id string, article_id string, price string, sales_channel_id string"


def test_empty_delivery(spark):
    raw = spark.createDataFrame([], COLUMNS)
    ts = staging.stage_transactions(raw, "2024-01-01 00:00:00", batch_size=5, rows_per_bucket=3)
    assert ts.staged.count() == 0 and ts.ledger.count() == 0
    summary = quality.run_qa_summary(ts.counts).collect()
    assert len(summary) == 7
    assert all(r.null_count == 0 and r.null_ratio == 0.0 and r.raw_count == 0 for r in summary)
    bounds = date_bounds(ts.staged).first()
    assert bounds.min_date is None and bounds.keep_start_date is None
    fact = fact_transactions(ts.staged)
    assert fact.count() == 0
    assert marts.agg_sales_monthly(fact).count() == 0


def test_two_adjacent_months_give_an_empty_fact(spark):
    # Made-up purchase lines covering only January and February.
    rows = [(i, f"2024-0{1 + i % 2}-1{i % 9}", "c1", "108775015", "0.05", "1") for i in range(20)]
    ts = staging.stage_transactions(spark.createDataFrame(rows, COLUMNS), "2024-01-01 00:00:00")
    b = date_bounds(ts.staged).first()
    assert b.keep_start_date > b.keep_end_date
    assert fact_transactions(ts.staged).count() == 0


def test_three_months_keep_the_middle_one_whole(spark):
    rows = [(1, "2024-01-31", "c1", "1", "0.01", "1"), (2, "2024-02-01", "c1", "1", "0.01", "1"),
            (3, "2024-02-29", "c2", "1", "0.02", "2"), (4, "2024-03-01", "c1", "1", "0.01", "1")]
    ts = staging.stage_transactions(spark.createDataFrame(rows, COLUMNS), "2024-01-01 00:00:00")
    fact = fact_transactions(ts.staged)
    assert sorted(str(r.transaction_date) for r in fact.collect()) == ["2024-02-01", "2024-02-29"]
    assert fact.select(F.countDistinct("transaction_ym")).first()[0] == 1


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([(1, "2024-01-01")], "line_no long, t_dat string")
    with pytest.raises(MissingColumnsError):
        select_by_name(df, ("line_no", "t_dat", "customer_id"))
    assert select_by_name(df, ("t_dat", "line_no")).columns == ["t_dat", "line_no"]
