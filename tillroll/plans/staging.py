"""Staging: raw delivery files to typed, cleaned staging tables.

* Articles and customers keep every row (repeats and NULL ids included), with
  their source position and the load time; only text is normalized (and the
  customer age parsed).
* Purchase lines are numbered into fixed-size batches by raw position,
  parsed, and rejected when the date, customer, article or price is
  missing. Survivors get a padded article id and a gap-free number within
  their batch. The ledger counts raw, kept and removed lines per batch.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_from_stripped
from tillroll.functions.numbers import (
    PRICE_TYPE,
    number_from_stripped,
    parse_age,
    whole_part,
)
from tillroll.functions.text import (
    is_missing_raw,
    normalize_text,
    null_if_first_pass_token,
    restored,
    second_pass,
    shortened,
    strip_whitespace,
    zero_pad_id,
)
from tillroll.operators.conform import select_by_name
from tillroll.operators.positions import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_ROWS_PER_BUCKET,
    LEAST_ROWS_PER_BUCKET,
    apply_corrections,
    drop_internal,
    number_within_batches,
    running_numbers,
    straddle_corrections,
    with_batches,
)
from tillroll.schemas import (
    ARTICLE_COLUMNS,
    CUSTOMER_COLUMNS,
    LINE_NO,
    LOAD_TIME,
    SOURCE_POSITION,
    STG_TRANSACTION_PROFILE_COLUMNS,
    TRANSACTION_COLUMNS,
)
from tillroll.sources.warehouse import COMPRESSION

LoadTime = _dt.datetime | str | None

#: Lines that one task sorts and numbers, on average; more lines make more tasks.
LINES_PER_TASK = 100_000
#: Columns without which a line is rejected. Kept lines have a value in each.
REQUIRED_COLUMNS = ("t_dat", "customer_id", "article_id", "price")


def load_time_literal(load_time: LoadTime = None) -> Column:
    """One load time for every row of a load, as ``timestamp_ntz``.

    Defaults to the local wall-clock time when the load starts, taken once on
    the driver, so it does not depend on the session time zone, partitioning
    or when each task runs.
    """
    if load_time is None:
        load_time = _dt.datetime.now()
    if isinstance(load_time, _dt.datetime):
        load_time = load_time.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    return F.lit(str(load_time)).cast("timestamp_ntz")


def stage_articles(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """stg_articles: every article row, all 25 columns normalized text."""
    raw = select_by_name(raw, (LINE_NO, *ARTICLE_COLUMNS))
    return raw.select(
        F.col(LINE_NO).cast("long").alias(SOURCE_POSITION),
        *[normalize_text(c).alias(c) for c in ARTICLE_COLUMNS],
        load_time_literal(load_time).alias(LOAD_TIME),
    )


def stage_customers(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """stg_customers: every customer row, text normalized, age parsed to int."""
    raw = select_by_name(raw, (LINE_NO, *CUSTOMER_COLUMNS))
    return raw.select(
        F.col(LINE_NO).cast("long").alias(SOURCE_POSITION),
        *[(parse_age(c) if c == "age" else normalize_text(c)).alias(c) for c in CUSTOMER_COLUMNS],
        load_time_literal(load_time).alias(LOAD_TIME),
    )


def parse_transaction_lines(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every raw purchase line with its raw text, parsed values and reject flags.

    Columns: line_no, raw_<col> for the five raw texts, t_dat (date),
    customer_id and article_id (normalized, not yet padded), price
    (decimal(18,10)), sales_channel_id (smallint), bad_date, no_customer,
    no_article, bad_price and kept. Columns named in ``carry`` stay as they are.

    Cleaning runs in steps (strip once, then parse the stripped text) so each
    value is trimmed and pattern-matched once per row, not once per use.
    """
    raw = select_by_name(raw, (LINE_NO, *TRANSACTION_COLUMNS, *carry))
    stripped = raw.select(
        F.col(LINE_NO).cast("long").alias(LINE_NO),
        *carry,
        *[F.col(c).alias(f"raw_{c}") for c in TRANSACTION_COLUMNS],
        *[strip_whitespace(null_if_first_pass_token(c)).alias(f"_s_{c}") for c in TRANSACTION_COLUMNS],
    )
    parsed = stripped.select(
        LINE_NO,
        *carry,
        *[f"raw_{c}" for c in TRANSACTION_COLUMNS],
        date_from_stripped(F.col("_s_t_dat")).alias("t_dat"),
        second_pass(F.col("_s_customer_id")).alias("customer_id"),
        second_pass(F.col("_s_article_id")).alias("article_id"),
        number_from_stripped(F.col("_s_price")).try_cast(PRICE_TYPE).alias("price"),
        number_from_stripped(F.col("_s_sales_channel_id")).alias("_channel"),
    )
    return parsed.select(
        LINE_NO,
        *carry,
        *[f"raw_{c}" for c in TRANSACTION_COLUMNS],
        "t_dat",
        "customer_id",
        "article_id",
        "price",
        whole_part(F.col("_channel")).try_cast("smallint").alias("sales_channel_id"),
        F.col("t_dat").isNull().alias("bad_date"),
        F.col("customer_id").isNull().alias("no_customer"),
        F.col("article_id").isNull().alias("no_article"),
        F.col("price").isNull().alias("bad_price"),
        (
            F.col("t_dat").isNotNull()
            & F.col("customer_id").isNotNull()
            & F.col("article_id").isNotNull()
            & F.col("price").isNotNull()
        ).alias("kept"),
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The kept purchase lines with their staged values, without batch, number and load time.

    For the fact and all that follows from it; needs no shuffle.
    """
    return parse_transaction_lines(raw).filter(F.col("kept")).select(
        "t_dat", "customer_id", zero_pad_id("article_id").alias("article_id"), "price", "sales_channel_id"
    )


@dataclass
class TransactionStaging:
    """Outputs of one purchase-line load.

    ``lines``: every raw line with parsed values, reject flags, position,
    batch_id, row_num_in_batch (NULL when rejected) and load_time. Stored lines
    have the raw texts of required columns only when rejected.
    ``staged``: stg_transactions rows. ``counts``: one row per batch, from
    which the ledger and all null profiles follow.
    """

    lines: DataFrame
    staged: DataFrame
    counts: DataFrame

    @property
    def ledger(self) -> DataFrame:
        """Raw, kept and removed lines per batch."""
        return batch_ledger(self.counts)


STAGED_TRANSACTION_COLUMNS = (
    "t_dat",
    "customer_id",
    "article_id",
    "price",
    "sales_channel_id",
    "batch_id",
    "row_num_in_batch",
    LOAD_TIME,
)


def transaction_lines(
    raw: DataFrame,
    load_time: LoadTime = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Every raw purchase line parsed, batched and (when kept) numbered.

    One exchange moves the rows (clustered by line-number bucket); ranking,
    batch assignment and survivor numbering all run inside that clustering.
    """
    batched = with_batches(parse_transaction_lines(raw), LINE_NO, batch_size, rows_per_bucket)
    numbered = number_within_batches(batched, F.col("kept"), LINE_NO, keep_rejected=True)
    return drop_internal(numbered).withColumn(LOAD_TIME, load_time_literal(load_time))


def staged_rows(lines: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """stg_transactions rows of the kept lines, article ids zero-padded."""
    return lines.filter(F.col("kept")).select(
        *([LINE_NO] if keep_line_no else []),
        "t_dat",
        "customer_id",
        zero_pad_id("article_id").alias("article_id"),
        "price",
        "sales_channel_id",
        "batch_id",
        "row_num_in_batch",
        LOAD_TIME,
    )


def stage_transactions(
    raw: DataFrame,
    load_time: LoadTime = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    keep_line_no: bool = False,
) -> TransactionStaging:
    """Stage raw purchase lines (see module docstring); lazy.

    Each output re-runs the plan when evaluated; to produce several outputs
    from one pass, use :func:`write_transaction_staging`.
    """
    lines = transaction_lines(raw, load_time, batch_size, rows_per_bucket)
    return TransactionStaging(lines=lines, staged=staged_rows(lines, keep_line_no), counts=batch_counts(lines))


def write_transaction_staging(
    raw: DataFrame,
    path: str,
    load_time: LoadTime = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> TransactionStaging:
    """Stage purchase lines in one pass and store every line at ``path``.

    The raw texts are shuffled once: lines are batched, parsed and given their
    running number inside their bucket, then written. The number of tasks grows
    with the lines, so that each sorts a bounded part. Raw texts of required
    columns are stored for rejected lines only, as nothing reads the others. The small
    table of corrections for batches that straddle a bucket boundary is then
    computed from the stored lines (three narrow columns) and stored next to
    them. Staging rows, ledger, quarantine and profiles are all scans of the
    stored lines (the kept flag prunes row groups), and the lineage is cut at
    a durable table in the shared folder.
    """
    texts = select_by_name(raw, (LINE_NO, *TRANSACTION_COLUMNS)).withColumn(LINE_NO, F.col(LINE_NO).cast("long"))
    lines, cores = texts.count(), raw.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, lines // LEAST_ROWS_PER_BUCKET), lines // LINES_PER_TASK)
    batched = with_batches(texts.withColumn("customer_id", shortened("customer_id")), LINE_NO, batch_size, rows_per_bucket, tasks)
    batched = batched.withColumn("customer_id", restored("customer_id"))
    parsed = parse_transaction_lines(batched, carry=[c for c in batched.columns if c not in texts.columns])
    parsed = parsed.withColumns({f"raw_{c}": F.when(~F.col("kept"), F.col(f"raw_{c}")) for c in REQUIRED_COLUMNS})
    counted = running_numbers(parsed, F.col("kept"), LINE_NO).withColumn(LOAD_TIME, load_time_literal(load_time))
    counted.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{path}/counted")
    spark = raw.sparkSession
    stored = spark.read.parquet(f"{path}/counted")
    straddle_corrections(stored).write.mode("overwrite").parquet(f"{path}/corrections")
    corrections = spark.read.parquet(f"{path}/corrections")
    lines = drop_internal(apply_corrections(stored, corrections, keep_rejected=True))
    return TransactionStaging(lines=lines, staged=staged_rows(lines), counts=batch_counts(lines))


def batch_counts(lines: DataFrame) -> DataFrame:
    """Per batch with a raw line: lines read and kept, and missing values per column, in one pass over the lines.

    ``raw_<column>`` counts raw values that are NULL or exactly a first-pass
    null marker, ``clean_<column>`` NULLs among the staged rows. Only rejected
    lines can miss a required value.
    """
    missing = lambda c: is_missing_raw(F.col(f"raw_{c}")) & (~F.col("kept") if c in REQUIRED_COLUMNS else F.lit(True))
    return lines.groupBy("batch_id").agg(
        F.count("*").alias("raw_count"),
        F.count_if("kept").alias("clean_count"),
        *[F.count_if(missing(c)).alias(f"raw_{c}") for c in TRANSACTION_COLUMNS],
        *[F.count_if(F.col("kept") & F.col(c).isNull()).alias(f"clean_{c}") for c in STG_TRANSACTION_PROFILE_COLUMNS],
    )


def batch_ledger(counts: DataFrame) -> DataFrame:
    """Raw, kept and removed line counts per batch (every batch with a raw line)."""
    removed = (F.col("raw_count") - F.col("clean_count")).alias("removed_count")
    return counts.select(F.col("batch_id").cast("int"), "raw_count", "clean_count", removed)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: raw lines removed by staging, with the reason flags."""
    return lines.filter(~F.col("kept")).select(
        LINE_NO,
        "batch_id",
        *[F.col(f"raw_{c}").alias(c) for c in TRANSACTION_COLUMNS],
        "bad_date",
        "no_customer",
        "no_article",
        "bad_price",
    )


def union_deliveries(*raws: DataFrame) -> DataFrame:
    """Several deliveries of purchase lines read as one input in line_no order."""
    cols = (LINE_NO, *TRANSACTION_COLUMNS)
    out = select_by_name(raws[0], cols)
    for r in raws[1:]:
        out = out.unionByName(select_by_name(r, cols))
    return out
