"""Source positions, fixed-size batches and gap-free numbering within batches.

A delivery's records carry a unique ``line_no`` with gaps. Many rules depend
on a record's *position*: the number of records with a smaller ``line_no``.
A global ``row_number()`` over the whole table would put every row on one
task, so positions are computed as a distributed prefix sum instead:

1. ``line_no`` is cut into buckets of about equal row counts: equal-width
   ranges, with crowded ranges split further (a pure function of the values,
   so every recomputation assigns the same bucket, whatever the file splits);
2. rows are ranked inside their bucket (one shuffle, clustered by bucket);
3. bucket sizes are summed into bucket offsets over a table with one row per
   bucket, which is broadcast back (its size is the bucket count, not the
   data size).

Numbering the surviving rows of each batch reuses the bucket clustering: rows
are numbered inside (bucket, batch) without another exchange, and the few
batches that straddle a bucket boundary get a correction from a second table
with at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 200_000
# Rows per bucket: large enough to keep the bucket tables small (one row per
# bucket is broadcast), small enough for one task to sort several buckets.
DEFAULT_ROWS_PER_BUCKET = 20_000
# Smaller inputs get a bucket per core, as long as buckets have this many rows.
LEAST_ROWS_PER_BUCKET = 10_000

_BUCKET = "_bucket"
_RANK = "_rank_in_bucket"


_SUB_SPAN = 1 << 32


def _with_bucket(df: DataFrame, order_col: str, rows_per_bucket: int) -> DataFrame:
    """Add ``_bucket``: a monotone bucket id of ``order_col`` holding about
    ``rows_per_bucket`` rows.

    Coarse buckets cut the [min, max] range into equal widths, one per
    ``rows_per_bucket`` rows, or more so that all cores have work. Values need not be dense, so each coarse bucket
    is counted (one row per coarse bucket) and split into as many equal-width
    sub-buckets as its count needs; a delivery numbered far above another, or
    any other cluster of values, therefore still spreads over many tasks.
    Everything is a pure function of the values, so every recomputation
    assigns the same bucket.
    """
    stats = df.agg(
        F.min(order_col).alias("lo"),
        F.max(order_col).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    busy = F.least(F.lit(cores), F.ceil(F.col("n") / F.lit(LEAST_ROWS_PER_BUCKET)))
    n_buckets = F.greatest(F.lit(1), busy, F.ceil(F.col("n") / F.lit(rows_per_bucket)))
    width = F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + F.lit(1)) / n_buckets)).cast("long")
    lo = stats.select(F.col("lo").cast("long")).scalar()
    w = stats.select(width).scalar()
    coarse = F.floor((F.col(order_col).cast("long") - lo) / w).cast("long")
    with_coarse = df.withColumn("_coarse", coarse)
    # One row per non-empty coarse bucket (at most about rows / rows_per_bucket
    # of them): small by construction, so it is broadcast.
    splits = with_coarse.groupBy("_coarse").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_bucket))).cast("long").alias("_k"),
        F.min(order_col).cast("long").alias("_cmin"),
        F.max(order_col).cast("long").alias("_cmax"),
    )
    # Sub-buckets split the values' actual range inside the coarse bucket.
    # Only monotonicity matters for positions, so double arithmetic is fine.
    span = (F.col("_cmax") - F.col("_cmin") + F.lit(1)).cast("double")
    rel = (F.col(order_col).cast("long") - F.col("_cmin")).cast("double")
    sub = F.floor(rel * F.col("_k") / span).cast("long")
    return (
        with_coarse.join(F.broadcast(splits), "_coarse", "left")
        .withColumn(_BUCKET, F.col("_coarse") * F.lit(_SUB_SPAN) + sub)
        .drop("_coarse", "_k", "_cmin", "_cmax")
    )


def with_positions(
    df: DataFrame,
    order_col: str = "line_no",
    position_col: str = "position",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position``: the 0-based count of rows with a smaller ``order_col``.

    ``order_col`` must be non-NULL and unique. The output keeps the internal
    ``_bucket`` column (rows are clustered by it) so later steps can reuse
    the clustering; drop it when done. Buckets are dealt to ``partitions``
    tasks, by default as many as the session sets for shuffles.
    """
    tagged = _with_bucket(df, order_col, rows_per_bucket)
    dealt = tagged.repartition(partitions, _BUCKET) if partitions else tagged
    ranked = dealt.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(order_col))
    )
    sizes = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _BUCKET,
        (
            F.sum("_n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per bucket: bounded by the bucket count, safe to broadcast.
    return (
        ranked.join(F.broadcast(offsets), _BUCKET, "left")
        .withColumn(position_col, (F.col("_offset") + F.col(_RANK) - F.lit(1)).cast("long"))
        .drop("_offset", _RANK)
    )


def batch_of(position: Column, batch_size: int = DEFAULT_BATCH_SIZE) -> Column:
    """1-based batch of a 0-based position: batches of ``batch_size`` rows."""
    whole = position - position % F.lit(batch_size)
    return ((whole / F.lit(batch_size)).cast("long") + F.lit(1)).cast("int")


def with_batches(
    df: DataFrame,
    order_col: str = "line_no",
    batch_size: int = DEFAULT_BATCH_SIZE,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` and ``batch_id`` (position div batch_size + 1)."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    return with_positions(df, order_col, "position", rows_per_bucket, partitions).withColumn(
        "batch_id", batch_of(F.col("position"), batch_size)
    )


def running_numbers(batched: DataFrame, keep: Column, order_col: str = "line_no") -> DataFrame:
    """Add ``_keep`` and ``_local``: the running count of kept rows inside
    (bucket, batch) in ``order_col`` order.

    ``batched`` is clustered by bucket (output of :func:`with_batches`), so
    the window adds a sort, not a shuffle.
    """
    flagged = batched.withColumn("_keep", F.coalesce(keep, F.lit(False)))
    w = Window.partitionBy(_BUCKET, "batch_id").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("_local", F.sum(F.when(F.col("_keep"), F.lit(1)).otherwise(F.lit(0))).over(w))


def straddle_corrections(counted: DataFrame) -> DataFrame:
    """Kept rows of each batch that lie in earlier buckets.

    Only a batch that began in an earlier bucket has any, and each bucket has
    at most one such batch, so the result has at most one row per bucket.
    ``counted`` needs ``_bucket``, ``batch_id`` and ``_keep``.
    """
    per_piece = counted.filter(F.col("_keep")).groupBy(_BUCKET, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("batch_id").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return per_piece.select(_BUCKET, "batch_id", F.sum("_n").over(w).alias("_before")).filter(F.col("_before") > 0)


def apply_corrections(
    counted: DataFrame, corrections: DataFrame, row_num_col: str = "row_num_in_batch", keep_rejected: bool = False
) -> DataFrame:
    """Final gap-free numbers: running count plus the earlier-bucket correction.

    The corrections table is bounded by the bucket count and broadcast.
    """
    numbered = counted.join(F.broadcast(corrections), [_BUCKET, "batch_id"], "left").withColumn(
        row_num_col,
        F.when(F.col("_keep"), F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("int"),
    )
    if not keep_rejected:
        numbered = numbered.filter(F.col("_keep"))
    return numbered.drop("_local", "_before", "_keep")


def number_within_batches(
    batched: DataFrame,
    keep: Column,
    order_col: str = "line_no",
    row_num_col: str = "row_num_in_batch",
    keep_rejected: bool = False,
) -> DataFrame:
    """Number the rows where ``keep`` holds 1, 2, ... per batch.

    ``batched`` is the output of :func:`with_batches` (still carrying
    ``_bucket``). Numbering follows ``order_col`` and has no gaps: rejected
    rows do not use up numbers. Rejected rows are dropped, or kept with a
    NULL number when ``keep_rejected`` is set.
    """
    counted = running_numbers(batched, keep, order_col)
    return apply_corrections(counted, straddle_corrections(counted), row_num_col, keep_rejected)


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(_BUCKET)
