"""Joins of fact lines to dimensions, with hot keys spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it carries more than this share of the fact rows.
DEFAULT_HOT_SHARE = 0.01
# Pieces a hot key's rows are split into.
DEFAULT_SALT_BUCKETS = 32

_SALT = "_salt"


def hot_keys(facts: DataFrame, key: str, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows of ``facts``.

    Counted with partial aggregation; at most ``1 / hot_share`` keys can
    qualify, so the result is small by construction.
    """
    total = facts.select(F.count(F.lit(1)).alias("n")).select("n").scalar()
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") > total * F.lit(hot_share)).select(key)


def salted_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    hot_share: float = DEFAULT_HOT_SHARE,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Shuffle join that splits hot keys over ``salt_buckets`` tasks.

    Fact rows of a hot key get a salt from a hash of the whole row (so
    identical rows may share a piece, which is harmless); other rows get salt
    0. Dimension rows of hot keys are repeated once per salt, other dimension
    rows keep salt 0, so every fact row meets exactly the dimension rows it
    would meet unsalted. The hot-key list is bounded (see :func:`hot_keys`)
    and broadcast.
    """
    hot = F.broadcast(hot_keys(facts, key, hot_share).withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns])
    salted_facts = (
        facts.join(hot, key, "left")
        .withColumn(_SALT, F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hot")
    )
    return salted_facts.join(salted_dim, [key, _SALT], how).drop(_SALT)
