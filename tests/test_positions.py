"""Positions, batches and survivor numbers against a brute-force ranking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators.joins import salted_join
from tillroll.operators.positions import drop_internal, number_within_batches, with_batches


def brute_force(line_nos, kept, batch_size):
    order = sorted(line_nos)
    position = {v: i for i, v in enumerate(order)}
    batch = {v: position[v] // batch_size + 1 for v in order}
    numbers, seen = {}, {}
    for v in order:
        if kept[v]:
            seen[batch[v]] = seen.get(batch[v], 0) + 1
            numbers[v] = seen[batch[v]]
    return position, batch, numbers


@pytest.mark.parametrize(
    "n,batch_size,rows_per_bucket,partitions,seed",
    [
        (1, 5, 3, 1, 0),
        (97, 5, 7, 3, 1),
        (500, 37, 50, 8, 2),
        (500, 1000, 11, 5, 3),
        (300, 1, 13, 4, 4),
    ],
)
def test_positions_match_brute_force(spark, n, batch_size, rows_per_bucket, partitions, seed):
    rng = random.Random(seed)
    # Unique line numbers with uneven gaps, including a dense run and a large jump.
    values = sorted(rng.sample(range(0, 50 * n), n))
    values = [v if i < n // 2 else v + 10_000_000 for i, v in enumerate(values)]
    kept = {v: rng.random() > 0.3 for v in values}
    rng.shuffle(values)
    df = spark.createDataFrame([(v, kept[v]) for v in values], "line_no long, kept boolean").repartition(partitions)
    batched = with_batches(df, "line_no", batch_size, rows_per_bucket)
    numbered = number_within_batches(batched, F.col("kept"), "line_no")
    position, batch, numbers = brute_force(values, kept, batch_size)
    got_pos = {r.line_no: (r.position, r.batch_id) for r in drop_internal(batched).collect()}
    assert got_pos == {v: (position[v], batch[v]) for v in values}
    got_num = {r.line_no: r.row_num_in_batch for r in numbered.collect()}
    assert got_num == numbers


def test_batches_with_every_line_rejected_still_counted(spark):
    df = spark.createDataFrame([(i, i >= 5) for i in range(12)], "line_no long, kept boolean")
    batched = with_batches(df, "line_no", 5, 4)
    ledger = {
        r.batch_id: (r.raw, r.clean)
        for r in batched.groupBy("batch_id").agg(F.count("*").alias("raw"), F.count_if("kept").alias("clean")).collect()
    }
    assert ledger == {1: (5, 0), 2: (5, 5), 3: (2, 2)}


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(v * 3 + (v % 7), True) for v in range(200)]
    a = with_batches(spark.createDataFrame(rows, "line_no long, kept boolean").repartition(1), "line_no", 9, 17)
    b = with_batches(spark.createDataFrame(rows, "line_no long, kept boolean").repartition(7), "line_no", 9, 17)

    def key(df):
        return sorted((r.line_no, r.position, r.batch_id) for r in df.collect())

    assert key(drop_internal(a)) == key(drop_internal(b))


def test_salted_join_equals_plain_join(spark):
    # Made-up lines: one key carries most rows, some keys are unknown.
    facts = spark.createDataFrame(
        [("hot" if i % 3 else f"k{i % 17}", i) for i in range(600)] + [("missing", 1), ("missing", 1)],
        "key string, v int",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(0, 17, 2)], "key string, attr string")
    got = salted_join(facts, dim, "key", "left", hot_share=0.05, salt_buckets=8)
    want = facts.join(dim, "key", "left")
    assert got.count() == want.count() == 602
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clustered_line_numbers_spread_over_buckets(spark):
    from tillroll.operators.positions import with_positions

    # Two made-up deliveries: a small one near zero, a large one numbered far above it.
    values = list(range(10)) + [10**12 + 3 * i for i in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "line_no long")
    out = with_positions(df, "line_no", "position", rows_per_bucket=50)
    sizes = [r["count"] for r in out.groupBy("_bucket").count().collect()]
    assert max(sizes) <= 60
    got = {r.line_no: r.position for r in out.collect()}
    assert got == {v: i for i, v in enumerate(sorted(values))}
