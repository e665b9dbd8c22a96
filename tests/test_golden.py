"""A hand-worked twelve-line load, checked end to end (batch size 5).

All ids, names and values below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.plans import dimensions, marts, quality, staging
from tillroll.plans.fact import fact_transactions
from tillroll.schemas import ARTICLE_COLUMNS

LOAD_TIME = "2024-05-01 08:00:00"

TRANSACTIONS = [
    ("2020-01-01", "c1", "108775015", "0.05", "1"),
    ("2020-02-01", "c1", "108775015", "0.0508305084745763", "1"),
    ("2020-02-01", "c1", "108775015", "0.0508305084745763", "1"),
    ("2020-02-30", "c1", "108775015", "0.01", "1"),
    ("2020-02-29", " c2 ", "0108775044", "0.0123545", "1"),
    ("2020-02-15", "None", "108775015", "0.02", "2"),
    ("2020-02-15", "c2", "108775044", "abc", "2"),
    ("2020-03-01", "c3", "999", "0.03", "0"),
    ("2020-03-31", "c9", "12345678901", "0.04", "x"),
    ("2020-03-10", "c2", "", "0.02", "2"),
    ("2020-03-10", "c2", "108775044", "0.02", "2"),
    ("2020-04-30", "c1", "108775015", "0.05", "2"),
]

CUSTOMERS = [
    ("c1", "1", "1", "ACTIVE", "Regularly", "25", "p1"),
    ("c1", "", "", "LEFT", "NONE", "26", "p9"),
    (" c2 ", "1.0", "1.0", " ACTIVE ", "None", "0", "p2"),
    ("c3", "", "", "", "NONE", "abc", "p3"),
    ("", "1", "1", "ACTIVE", "NONE", "40", "p4"),
]

# article_id, prod_name, product_type_no, product_type_name, product_group_name, colour_group_name, detail_desc
ARTICLES = [
    ("0108775015", "Vest", "253", "Top", "Upper", "Black", 'Soft, with "thin" straps'),
    ("0108775015", "Vest v2", "253", "Top", "Upper", "White", ""),
    ("0108775044", " Tee ", "-1", "Top", "Upper", "White", "<NA>"),
    ("999", "Sock", "n7", "Socks", "Legs", "Grey", " NA "),
    ("", "Keyless", "1", "Top", "Upper", "Red", "NA"),
]


def _raw(spark, rows, columns):
    data = [(i * 10 + 3, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ["line_no", *columns])


@pytest.fixture(scope="module")
def load(spark):
    tx = _raw(spark, TRANSACTIONS, ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"])
    cu = _raw(spark, CUSTOMERS, ["customer_id", "FN", "Active", "club_member_status", "fashion_news_frequency", "age", "postal_code"])
    given = ["article_id", "prod_name", "product_type_no", "product_type_name", "product_group_name", "colour_group_name", "detail_desc"]
    ar = _raw(spark, ARTICLES, given)
    for c in ARTICLE_COLUMNS:
        if c not in given:
            ar = ar.withColumn(c, F.lit("").cast("string"))
    ts = staging.stage_transactions(tx, LOAD_TIME, batch_size=5, rows_per_bucket=3)
    stg_a = staging.stage_articles(ar, LOAD_TIME)
    stg_c = staging.stage_customers(cu, LOAD_TIME)
    dim_a = dimensions.dim_articles(stg_a)
    dim_c = dimensions.dim_customers(stg_c)
    fact = fact_transactions(ts.staged)
    return dict(ts=ts, stg_a=stg_a, stg_c=stg_c, dim_a=dim_a, dim_c=dim_c, fact=fact)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_staging_counts(load):
    assert load["stg_a"].count() == 5
    assert load["stg_c"].count() == 5
    assert load["ts"].staged.count() == 8


def test_ledger(load):
    assert rows(load["ts"].ledger, "batch_id", "raw_count", "clean_count", "removed_count") == [
        (1, 5, 4, 1),
        (2, 5, 2, 3),
        (3, 2, 2, 0),
    ]


def test_row_numbers_have_no_gaps(load):
    got = rows(load["ts"].staged, "batch_id", "row_num_in_batch")
    assert got == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (3, 1), (3, 2)]


def test_fact(load):
    fact = load["fact"]
    assert fact.count() == 6
    assert fact.agg(F.sum("price_amount")).first()[0] == Decimal("204.02")
    bounds = fact.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    assert str(bounds[0]) == "2020-02-01" and str(bounds[1]) == "2020-03-31"


def test_dim_articles(load):
    got = rows(load["dim_a"], "article_id", "prod_name", "product_type_no", "detail_desc")
    assert got == [
        ("0108775015", "Vest", 253, 'Soft, with "thin" straps'),
        ("0108775044", "Tee", -1, None),
        ("999", "Sock", None, "NA"),
    ]


def test_dim_customers(load):
    got = rows(load["dim_c"], *load["dim_c"].columns)
    assert got == [
        ("c1", "1", "1", "ACTIVE", "Regularly", 25, "p1", 25),
        ("c2", None, None, "ACTIVE", None, None, "p2", 0),
        ("c3", None, None, None, "NONE", None, "p3", 0),
    ]


def test_sales_mart(load):
    got = rows(marts.agg_sales_monthly(load["fact"]), "*")
    assert got == [
        ("2020-02", 1, 3, 2, 2, Decimal("114.02"), Decimal("38.006666")),
        ("2020-03", 2, 1, 1, 1, Decimal("20.00"), Decimal("20.000000")),
        ("2020-03", None, 2, 2, 2, Decimal("70.00"), Decimal("35.000000")),
    ]


def test_article_mart(load):
    got = rows(marts.agg_article_monthly(load["fact"], load["dim_a"]), "*")
    assert got == [
        ("2020-02", "0108775015", "Vest", "Upper", "Top", "Black", 2, 1, Decimal("101.66")),
        ("2020-02", "0108775044", "Tee", "Upper", "Top", "White", 1, 1, Decimal("12.36")),
        ("2020-03", "0000000999", None, None, None, None, 1, 1, Decimal("30.00")),
        ("2020-03", "0108775044", "Tee", "Upper", "Top", "White", 1, 1, Decimal("20.00")),
        ("2020-03", "12345678901", None, None, None, None, 1, 1, Decimal("40.00")),
    ]


def test_padded_article_mart_matches_short_catalogue_id(load):
    padded = marts.agg_article_monthly(load["fact"], dimensions.dim_articles(load["stg_a"], pad_ids=True))
    got = padded.filter(F.col("article_id") == "0000000999").select("prod_name").first()[0]
    assert got == "Sock"


def test_customer_mart(load):
    got = rows(marts.agg_customer_monthly(load["fact"], load["dim_c"]), "*")
    assert got == [
        ("2020-02", "c1", 25, "ACTIVE", "Regularly", 2, 1, Decimal("101.66"), Decimal("50.830000")),
        ("2020-02", "c2", None, "ACTIVE", None, 1, 1, Decimal("12.36"), Decimal("12.360000")),
        ("2020-03", "c2", None, "ACTIVE", None, 1, 1, Decimal("20.00"), Decimal("20.000000")),
        ("2020-03", "c3", None, None, "NONE", 1, 1, Decimal("30.00"), Decimal("30.000000")),
        ("2020-03", "c9", None, None, None, 1, 1, Decimal("40.00"), Decimal("40.000000")),
    ]


def test_run_summary_line(load):
    ts = load["ts"]
    summary = quality.run_qa_summary(ts.counts)
    lines = quality.summary_report_lines(summary)
    got = dict((r.item, r.value_text) for r in lines.collect())
    assert got["sales_channel_id"] == "Null=1, Ratio=12.5000%"
    assert got["t_dat"] == "Null=0, Ratio=0.0000%"
    assert (got["raw_count"], got["clean_count"], got["removed_count"]) == ("12", "8", "4")


def test_marts_reconcile_with_fact(load):
    fact = load["fact"]
    rec = quality.mart_reconciliation(
        fact,
        marts.agg_sales_monthly(fact),
        marts.agg_article_monthly(fact, load["dim_a"]),
        marts.agg_customer_monthly(fact, load["dim_c"]),
    )
    assert rec.count() == 6
    assert rec.filter(~F.col("matches")).count() == 0


def test_rejects_carry_reasons(load):
    rej = rows(staging.rejected_lines(load["ts"].lines), "batch_id", "bad_date", "no_customer", "no_article", "bad_price")
    assert rej == [
        (1, True, False, False, False),
        (2, False, False, False, True),
        (2, False, False, True, False),
        (2, False, True, False, False),
    ]
