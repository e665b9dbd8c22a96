"""Each deterministic job equals its DuckDB statement on real and odd tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from tillroll.plans import jobs
from tillroll.plans.duckdb_sql import ORACLE_SQL

JOBS = {
    "normalize_text": jobs.normalize_customer_text,
    "zero_pad_id": jobs.pad_article_ids,
    "coerce_numeric": jobs.parse_numbers,
    "coerce_date": jobs.parse_dates,
    "safe_int_cast": jobs.cast_article_codes,
    "nullif_rules": jobs.customer_missing_value_rules,
    "clean_age": jobs.customer_clean_age,
    "price_amount": jobs.fact_price_amounts,
    "calendar_columns": jobs.purchase_calendar,
    "batch_ledger": jobs.batch_ledger,
    "run_qa_summary": jobs.run_qa_summary,
    "dim_articles": jobs.dim_articles,
    "dim_customers": jobs.dim_customers,
    "dim_customers_lenient_flags": jobs.dim_customers_lenient_flags,
    "fact_transactions": jobs.fact_transactions,
    "agg_sales_monthly": jobs.agg_sales_monthly,
    "agg_article_monthly": jobs.agg_article_monthly,
    "agg_article_monthly_padded": jobs.agg_article_monthly_padded,
    "agg_customer_monthly": jobs.agg_customer_monthly,
    "sales_preview": jobs.sales_preview,
    "export_small": jobs.export_small_sales,
    "export_large": jobs.export_large_fact,
    "refresh_after_delta": jobs.refresh_after_delta,
    "delta_month_changes": jobs.delta_month_changes,
    "required_filter": jobs.required_filter,
    "transaction_rejects": jobs.transaction_rejects,
    "reject_reasons_by_batch": jobs.reject_reasons_by_batch,
    "assign_batches": jobs.assign_batches,
    "row_num_in_batch": jobs.row_num_in_batch,
    "date_bounds": jobs.date_bounds,
    "full_month_trim": jobs.full_month_trim,
    "drop_lineage": jobs.drop_lineage,
    "join_articles": jobs.join_articles,
    "join_customers": jobs.join_customers,
    "null_profile": jobs.null_profile_customers,
    "article_null_profile": jobs.null_profile_articles,
    "dedup_by_key": jobs.dedup_customers,
    "conform_schema": jobs.conform_delta,
    "layer_row_counts": jobs.layer_row_counts,
    "batch_null_profile": jobs.batch_null_profile,
    "qa_report_lines": jobs.qa_report_lines,
    "duplicate_keys": jobs.duplicate_keys,
    "orphan_lines": jobs.orphan_lines,
    "mart_reconciliation": jobs.mart_reconciliation,
    "constraint_check": jobs.constraint_check,
    "page_fetch": jobs.page_fetch,
    "fact_lookup": jobs.fact_lookup,
    "export_manifest": jobs.export_manifest,
    "full_refresh": jobs.full_refresh,
    "customer_value_scores": jobs.customer_value_scores,
    "resent_sales": jobs.resent_sales,
    "last_known_price": jobs.last_known_price,
    "similar_articles": jobs.similar_articles,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    raw_dir = os.path.join(data_root(), folder)
    assert_same_rows(JOBS[name](spark, raw_dir), raw_dir, ORACLE_SQL[name])
