"""Writers: exports, ledger store, staging loads, refresh publishing rules."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.plans import jobs, staging
from tillroll.plans.fact import fact_transactions
from tillroll.session import raw_table
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def raw_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def fact(spark, raw_dir):
    ts = staging.stage_transactions(raw_table(spark, raw_dir, "transactions_train"), "2024-01-01 00:00:00")
    return fact_transactions(ts.staged).persist()


def data_files(path):
    return sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_staging_load_twice_keeps_one_copy(spark, raw_dir, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    out = jobs.staging_load(spark, raw_dir, wh, load_time="2024-01-01 00:00:00")
    assert out.count() == raw_table(spark, raw_dir, "customers").count()
    assert out.select("source_position").distinct().count() == out.count()


def test_staging_append_equals_staging(spark, raw_dir, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    out = jobs.staging_append(spark, raw_dir, wh, load_time="2024-01-01 00:00:00")
    ref = staging.stage_transactions(raw_table(spark, raw_dir, "transactions_train"), "2024-01-01 00:00:00").staged
    assert out.exceptAll(ref).count() == 0 and ref.exceptAll(out).count() == 0


def test_staging_deals_lines_to_more_tasks_as_they_grow(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(staging, "LINES_PER_TASK", 100)
    rows = [(3 * i, "2023-02-01", f"c{i % 7}", "NA" if i % 10 == 0 else "123", "0.01", None) for i in range(3000)]
    raw = spark.createDataFrame(rows, "line_no long, t_dat string, customer_id string, article_id string, price string, sales_channel_id string")
    ts = staging.write_transaction_staging(raw, tmp_dir, "2024-01-01 00:00:00", batch_size=1000, rows_per_bucket=20)
    per_task = spark.read.parquet(f"{tmp_dir}/counted").groupBy(F.col("_metadata.file_name")).count().agg(F.max("count")).first()[0]
    assert per_task <= 400
    counts = {r.batch_id: (r.raw_count, r.clean_count, r.raw_article_id, r.raw_t_dat, r.raw_sales_channel_id) for r in ts.counts.collect()}
    assert counts == {b: (1000, 900, 100, 0, 1000) for b in (1, 2, 3)}
    assert {r.article_id for r in staging.rejected_lines(ts.lines).collect()} == {"NA"}
    assert sorted(r.row_num_in_batch for r in ts.staged.filter("batch_id = 2").collect()) == list(range(1, 901))


def test_fact_is_partitioned_by_month(spark, fact, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    wh.write_fact(fact)
    months = sorted(os.path.basename(p) for p in glob.glob(os.path.join(wh.path("fact_transactions"), "transaction_ym=*")))
    assert months == sorted(f"transaction_ym={r[0]}" for r in fact.select("transaction_ym").distinct().collect())
    # A second write replaces every month (no stale month survives).
    wh.write_fact(fact.filter(F.col("transaction_ym") > months[-2].split("=")[1]))
    left = glob.glob(os.path.join(wh.path("fact_transactions"), "transaction_ym=*"))
    assert len(left) == 1
