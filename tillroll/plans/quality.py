"""Data-quality outputs of a load.

Null profiles per table, per batch and per run, the batch QA reports as text
lines, repeated keys in staging, fact lines pointing at unknown dimension
rows, mart-to-fact reconciliation, layer row counts and pre-publication
constraint checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.formatting import null_line, thousands
from tillroll.functions.numbers import TOTAL_TYPE, ratio_or_zero
from tillroll.operators.constraints import table_violations
from tillroll.operators.profile import null_counts, null_profile, to_long_profile
from tillroll.plans.staging import batch_ledger
from tillroll.schemas import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    DECLARED_LENGTHS,
    LOAD_TIME,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    SOURCE_POSITION,
    STG_TRANSACTION_PROFILE_COLUMNS,
    TRANSACTION_COLUMNS,
)

# --- null profiles ---------------------------------------------------------


def customer_null_profile(stg_customers: DataFrame) -> DataFrame:
    """(column_order, column_name, null_count, null_ratio) over stg_customers."""
    return null_profile(stg_customers, CUSTOMER_COLUMNS).drop("row_count")


def article_null_profile(stg_articles: DataFrame) -> DataFrame:
    """(column_order, column_name, null_count, null_ratio) over stg_articles."""
    return null_profile(stg_articles, ARTICLE_COLUMNS).drop("row_count")


def _missing(stage: str, columns: tuple[str, ...], rows: str) -> Column:
    """One struct per column of a stage, from the counts of :func:`tillroll.plans.staging.batch_counts`."""
    entry = lambda i, c: F.struct(
        F.lit(stage).alias("stage"),
        F.lit(i).alias("column_order"),
        F.lit(c).alias("column_name"),
        F.col(f"{stage}_{c}").alias("null_count"),
        ratio_or_zero(F.col(f"{stage}_{c}"), F.col(rows)).alias("null_ratio"),
        F.col(rows).alias("row_count"),
    )
    return F.array(*(entry(i, c) for i, c in enumerate(columns, 1)))


def run_qa_summary(counts: DataFrame) -> DataFrame:
    """Per staged column: nulls over all staged lines, plus the run totals, summed over the batches.

    The ratio is summed nulls over summed clean lines, never a mean of batch
    ratios. A run without lines has zeros.
    """
    summed = [c for c in counts.columns if c != "batch_id"]
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summed])
    total = total.withColumn("removed_count", F.col("raw_count") - F.col("clean_count"))
    profile = total.select("raw_count", "clean_count", "removed_count", F.inline(_missing("clean", STG_TRANSACTION_PROFILE_COLUMNS, "clean_count")))
    return profile.select("column_order", "column_name", "null_count", "null_ratio", "raw_count", "clean_count", "removed_count")


def batch_null_profile(counts: DataFrame) -> DataFrame:
    """Null counts and ratios per batch, stage ('raw' / 'clean') and column.

    A batch whose lines were all rejected still has its clean rows, with 0 and 0.0.
    """
    raw = _missing("raw", TRANSACTION_COLUMNS, "raw_count")
    clean = _missing("clean", STG_TRANSACTION_PROFILE_COLUMNS, "clean_count")
    return counts.select("batch_id", F.inline(F.concat(raw, clean)))


# --- QA report lines ---------------------------------------------------------


def _count_lines(report: Column, raw: Column, clean: Column, removed: Column) -> list[Column]:
    return [
        F.explode(
            F.array(
                F.struct(report.alias("report"), F.lit("raw_count").alias("item"), F.lit(1).alias("line_no"), thousands(raw).alias("value_text")),
                F.struct(report.alias("report"), F.lit("clean_count").alias("item"), F.lit(2).alias("line_no"), thousands(clean).alias("value_text")),
                F.struct(report.alias("report"), F.lit("removed_count").alias("item"), F.lit(3).alias("line_no"), thousands(removed).alias("value_text")),
            )
        ).alias("x")
    ]


def _lines_from_counts(df: DataFrame, report: Column) -> DataFrame:
    return df.select(*_count_lines(report, F.col("raw_count"), F.col("clean_count"), F.col("removed_count"))).select("x.*")


def _lines_from_profile(profile: DataFrame, report: Column) -> DataFrame:
    return profile.select(
        report.alias("report"),
        F.col("column_name").alias("item"),
        (F.col("column_order") + F.lit(3)).cast("int").alias("line_no"),
        null_line(F.col("null_count"), F.col("row_count")).alias("value_text"),
    )


def table_report_lines(stg: DataFrame, columns, name: str) -> DataFrame:
    """Report lines of a staging table that keeps every row (removed = 0)."""
    wide = null_counts(stg, columns)
    counts = wide.select(
        F.col("_rows").alias("raw_count"), F.col("_rows").alias("clean_count"), F.lit(0).alias("removed_count")
    )
    return _lines_from_counts(counts, F.lit(name)).unionByName(
        _lines_from_profile(to_long_profile(wide, columns), F.lit(name))
    )


def batch_report_name(batch_id: Column) -> Column:
    return F.concat(F.lit("transactions_batch_"), batch_id.cast("string"), F.lit("_summary"))


def summary_report_lines(summary: DataFrame) -> DataFrame:
    """Lines of the run summary report, from :func:`run_qa_summary` output."""
    counts = summary.groupBy().agg(
        *[F.max(c).alias(c) for c in ("raw_count", "clean_count", "removed_count")]
    ).fillna(0)
    return _lines_from_counts(counts, F.lit("summary")).unionByName(
        _lines_from_profile(summary.withColumn("row_count", F.col("clean_count")), F.lit("summary"))
    )


def transaction_report_lines(counts: DataFrame) -> DataFrame:
    """One report per batch (clean-stage profile) plus the run summary."""
    name = batch_report_name(F.col("batch_id"))
    batch_counts = _lines_from_counts(batch_ledger(counts), name)
    batch_cols = _lines_from_profile(batch_null_profile(counts).filter("stage = 'clean'"), name)
    return reduce(DataFrame.unionByName, [batch_counts, batch_cols, summary_report_lines(run_qa_summary(counts))])


def qa_report_lines(stg_articles: DataFrame, stg_customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Every QA report of a load as (report, item, line_no, value_text).

    ``counts`` holds the counts per batch of purchase lines. Reports:
    articles_summary, customers_summary, one transactions_batch_<b>_summary
    per batch (clean-stage profile) and the run summary. Counts carry
    thousands separators; columns read
    'Null=<count>, Ratio=<percent with 4 decimals>%'.
    """
    articles = table_report_lines(stg_articles, ARTICLE_COLUMNS, "articles_summary")
    customers = table_report_lines(stg_customers, CUSTOMER_COLUMNS, "customers_summary")
    return articles.unionByName(customers).unionByName(transaction_report_lines(counts))


# --- keys and references ------------------------------------------------------


def _duplicates(stg: DataFrame, table_name: str, key: str) -> DataFrame:
    compared = [c for c in stg.columns if c not in (SOURCE_POSITION, LOAD_TIME)]
    repeated = stg.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key)
    versions = (
        stg.join(repeated, key, "left_semi")
        .groupBy(*compared)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(SOURCE_POSITION).alias("_pos"))
    )
    return (
        versions.groupBy(key)
        .agg(
            F.sum("_n").cast("long").alias("copies"),
            F.count(F.lit(1)).cast("long").alias("versions"),
            F.min("_pos").cast("long").alias("kept_position"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_value"),
            "copies",
            "versions",
            "kept_position",
        )
    )


def duplicate_keys(stg_articles: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Staged ids occurring on two or more rows, with copies and distinct versions.

    Ids are counted first, without the other columns, so that only the few
    rows of repeated ids are compared. Identical rows collapse on each task
    before they move, then versions are counted per id.
    """
    return _duplicates(stg_articles, "stg_articles", "article_id").unionByName(
        _duplicates(stg_customers, "stg_customers", "customer_id")
    )


def _unknown_by_month(fact: DataFrame, dim: DataFrame, key: str, prefix: str) -> DataFrame:
    # Aggregate to (month, key) first: the join then sees one row per key and
    # month instead of every line, and a hot key is already collapsed.
    per_key = fact.groupBy("transaction_ym", key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price_amount").alias("_amt")
    )
    known = dim.select(key, F.lit(True).alias("_known"))
    j = per_key.join(known, key, "left")
    unknown = F.col("_known").isNull()
    return j.groupBy("transaction_ym").agg(
        F.sum("_n").cast("long").alias("total_lines"),
        F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("long").alias(f"unknown_{prefix}_lines"),
        F.coalesce(F.sum(F.when(unknown, F.col("_amt"))), F.lit(0)).cast(TOTAL_TYPE).alias(f"unknown_{prefix}_amount"),
    )


def orphan_lines(fact: DataFrame, dim_articles: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per month: lines and amount referring to ids missing from each dimension."""
    a = _unknown_by_month(fact, dim_articles, "article_id", "article")
    c = _unknown_by_month(fact, dim_customers, "customer_id", "customer").drop("total_lines")
    return a.join(c, "transaction_ym", "full").select(
        "transaction_ym",
        F.coalesce("total_lines", F.lit(0)).cast("long").alias("total_lines"),
        "unknown_article_lines",
        "unknown_article_amount",
        "unknown_customer_lines",
        "unknown_customer_amount",
    )


def mart_reconciliation(
    fact: DataFrame, sales: DataFrame, articles: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per mart and fact month: mart sums against the fact's lines and amount."""
    fact_month = fact.groupBy("transaction_ym").agg(
        F.count(F.lit(1)).cast("long").alias("fact_lines"),
        F.sum("price_amount").cast(TOTAL_TYPE).alias("fact_amount"),
    )
    parts = []
    for name, mart in (
        ("agg_sales_monthly", sales),
        ("agg_article_monthly", articles),
        ("agg_customer_monthly", customers),
    ):
        sums = mart.groupBy("transaction_ym").agg(
            F.sum("transaction_count").cast("long").alias("mart_lines"),
            F.sum("total_sales_amount").cast(TOTAL_TYPE).alias("mart_amount"),
        )
        parts.append(
            fact_month.join(sums, "transaction_ym", "left").select(
                F.lit(name).alias("mart_name"),
                "transaction_ym",
                F.coalesce("mart_lines", F.lit(0)).cast("long").alias("mart_lines"),
                F.coalesce("mart_amount", F.lit(0)).cast(TOTAL_TYPE).alias("mart_amount"),
                "fact_lines",
                "fact_amount",
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn(
        "matches", (F.col("mart_lines") == F.col("fact_lines")) & (F.col("mart_amount") == F.col("fact_amount"))
    )


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for the given tables, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def declared_violations(name: str, df: DataFrame) -> DataFrame:
    """Violations of the keys, NOT NULL columns and lengths declared for table ``name``."""
    return table_violations(
        name,
        df,
        not_null=NOT_NULL_COLUMNS.get(name, ()),
        unique_key=PRIMARY_KEYS.get(name),
        max_lengths=DECLARED_LENGTHS.get(name),
    )


def constraint_violations(dim_articles: DataFrame, dim_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Key, NOT NULL and declared-length violations of the publishable tables."""
    tables = {"dim_articles": dim_articles, "dim_customers": dim_customers, "fact_transactions": fact}
    return reduce(DataFrame.unionByName, (declared_violations(name, df) for name, df in tables.items()))


def delta_month_changes(fact_before: DataFrame, fact_after: DataFrame) -> DataFrame:
    """Per month of either fact: lines and amount before and after a refresh.

    ``published_before`` marks months already present in the earlier fact, so
    a new delivery that changes published figures (late lines, re-sent lines)
    shows up as a changed published month. Both sides are aggregated to one
    row per month before they are joined.
    """
    def per_month(fact: DataFrame, suffix: str) -> DataFrame:
        return fact.groupBy("transaction_ym").agg(
            F.count(F.lit(1)).cast("long").alias(f"lines_{suffix}"),
            F.sum("price_amount").cast(TOTAL_TYPE).alias(f"amount_{suffix}"),
        )

    j = per_month(fact_before, "before").join(per_month(fact_after, "after"), "transaction_ym", "full")
    return j.select(
        "transaction_ym",
        F.col("lines_before").isNotNull().alias("published_before"),
        F.coalesce("lines_before", F.lit(0)).cast("long").alias("lines_before"),
        F.coalesce("lines_after", F.lit(0)).cast("long").alias("lines_after"),
        F.coalesce("amount_before", F.lit(0)).cast(TOTAL_TYPE).alias("amount_before"),
        F.coalesce("amount_after", F.lit(0)).cast(TOTAL_TYPE).alias("amount_after"),
    )


def reject_reasons_by_batch(lines: DataFrame) -> DataFrame:
    """Per batch: removed lines and how many carried each reject reason.

    One partial-aggregated pass over the parsed lines; every batch with a raw
    line appears, with zeros when nothing was removed. A line can carry
    several reasons, so the reason counts may sum to more than removed_count.
    """
    rejected = ~F.col("kept")
    return lines.groupBy("batch_id").agg(
        F.count_if(rejected).cast("long").alias("removed_count"),
        *[
            F.count_if(rejected & F.col(flag)).cast("long").alias(flag)
            for flag in ("bad_date", "no_customer", "no_article", "bad_price")
        ],
    )
