"""Mix sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import free_name, split_words, stored, uniform_hash


def text_size(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.size(split_words(F.coalesce(text, F.lit("")))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """How many words to take of each source.

    ``sizes`` has one row per source: source, source_size. Sources in order of
    code points, null last, take the weights in turn, and all targets together
    make ``share`` times all sizes. A target stops at ``most`` times its
    source's size; what it can't take goes to the others by weight. That ends
    at a common level: every target is level x weight or its limit. With the
    sources sorted by limit / weight, the level is the largest one that the
    sources from a row on can share without reaching that row's limit.

    The windows read one row per source, not per document.
    """
    in_turn = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") - 1) % len(weights))
    whole, tightness = Window.partitionBy(), Window.orderBy("tightness", "place")
    ranked = (
        sizes.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumns({"weight": in_turn, "limit": most * F.col("source_size")})
        .withColumn("tightness", F.col("limit") / F.col("weight"))
        .withColumn("total", share * F.sum("source_size").over(whole))
    )
    before = F.coalesce(F.sum("limit").over(tightness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(tightness.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = ranked.withColumn("level", (F.col("total") - before) / weights_left)
    level = F.max(F.when(F.col("level") <= F.col("tightness"), F.col("level"))).over(whole)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return shared.select("source", "source_size", target.cast("double").alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies.

    A source's rate is its target divided by its size. Each document is taken
    floor(rate) times, and once more if a hash of seed, key and text falls
    below the remaining fraction, so reruns agree. Null sources form a source
    of their own; null or empty texts have size 0. Repeated rows share their
    fate. If ``docs`` has a column ``mix``, the struct gets underscores.
    """
    size = text_size(docs[text])
    sizes = docs.select(docs[source].alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    targets = targets.select(F.struct("*").alias(name := free_name(docs, "mix")))
    joined = docs.join(targets, docs[source].eqNullSafe(targets[name]["source"]), "left")
    rate = F.coalesce(F.try_divide(targets[name]["target"], targets[name]["source_size"]), F.lit(0.0))
    draw = uniform_hash(F.lit(seed), docs[key], docs[text])
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.withColumn(
        name,
        F.struct(
            size.alias("size"),
            targets[name]["source_size"].alias("source_size"),
            targets[name]["target"].alias("target"),
            copies.alias("copies"),
        ),
    )


def emit_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with ``docs``' own columns."""
    name = free_name(docs, "mix")
    planned = plan_mix(docs, **options)
    copy = free_name(planned, "copy")
    repeated = planned.withColumn(copy, F.explode(F.array_repeat(F.lit(1), planned[name]["copies"].cast("int"))))
    return repeated.drop(name, copy)
