"""Catalogue articles whose texts say nearly the same, to spot articles entered twice.

Similarity is the share of common words among all words of two articles. Two
similar sets of words differ in few of them. With all words in one order, the
rarest first, the first few words of each set therefore hold two common ones:
only articles that share such a pair are compared, and none is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

LEAST_PERCENT = 80
#: Sets of so many words and more are looked up by single words: theirs are rare enough, and pairs would be many.
LONG_SET = 200


def distinct_words(*texts: str) -> Column:
    """Sorted distinct runs of letters and digits in the lower-cased texts; NULL texts have none."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def shared_signatures(least_percent: int) -> Column:
    """Signatures of a set, from its ``n`` words ``ordered`` from the rarest on, each with the most words it lets two sets share.

    A similar set lacks at most ``spare`` words, so two common words are among
    the first spare + 2. An empty word at the end stands for the second common
    word of sets with only one. Sets near the border of long ones have both kinds.
    """
    spare = f"n * {100 - least_percent} div 100"
    words = f"slice(array_append(ordered, ''), 1, int({spare} + 2))"
    pair = "named_struct('signature', xxhash64(x, y), 'most', n - i - k)"
    pairs = f"flatten(transform({words}, (x, i) -> transform(slice({words}, i + 2, n + 1), (y, k) -> {pair})))"
    singles = f"transform(slice(ordered, 1, int({spare} + 1)), (x, i) -> named_struct('signature', xxhash64(x), 'most', n - i))"
    none = F.expr(f"slice({singles}, 1, 0)")
    kinds = F.when(F.col("n") < LONG_SET, F.expr(pairs)).otherwise(none), F.when(100 * F.col("n") >= LONG_SET * least_percent, F.expr(singles)).otherwise(none)
    return F.concat(*kinds)


def similar_sets(sets: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Pairs of different sets (key_a, key_b, similarity) with at least ``least_percent`` of their words in common.

    ``sets`` has a ``key`` for each distinct array ``words``.
    """
    words = sets.select("key", F.size("words").alias("n"), F.explode("words").alias("word"))
    holders = words.groupBy("word").agg(F.count("*").alias("holders"))
    ordered = words.join(holders, "word").groupBy("key", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "word"))).alias("ordered"))
    signed = ordered.select("key", "n", F.col("ordered.word").alias("ordered")).select("key", "n", F.inline(shared_signatures(least_percent)))
    signed = stored(signed, "word-signatures")
    a, b = (signed.select("signature", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "most"))) for side in "ab")
    enough = lambda common: common * (100 + least_percent) >= least_percent * (F.col("n_a") + F.col("n_b"))
    pairs = a.join(b, "signature").filter((F.col("key_a") < F.col("key_b")) & enough(F.least("most_a", "most_b")))
    pairs = pairs.select("key_a", "key_b", "n_a", "n_b").distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("key").alias(f"key_{side}"), F.col("words").alias(f"words_{side}")), f"key_{side}")
    common = pairs.withColumn("common", F.size(F.array_intersect("words_a", "words_b"))).filter(enough(F.col("common")))
    return common.select("key_a", "key_b", (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("similarity"))


def similar_articles(dim_articles: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Pairs of articles (article_a < article_b) with similar words in name and description, and their exact similarity.

    Articles with the same words are compared with others once for all of
    them. Articles without words are in no pair.
    """
    words = dim_articles.select("article_id", distinct_words("prod_name", "detail_desc").alias("words")).filter(F.size("words") > 0)
    articles = stored(words.withColumn("key", F.unhex(F.sha2(F.concat_ws(" ", "words"), 256))), "article-words")
    sets = articles.groupBy("key").agg(F.any_value("words").alias("words"))
    near = stored(similar_sets(sets, least_percent), "similar-sets")
    a = articles.select(F.col("key").alias("key_a"), F.col("article_id").alias("one"))
    b = articles.select(F.col("key").alias("key_b"), F.col("article_id").alias("other"))
    same = a.join(b, F.col("key_a") == F.col("key_b")).filter("one < other").select("one", "other", F.lit(1.0).alias("similarity"))
    pairs = near.join(a, "key_a").join(b, "key_b").select("one", "other", "similarity").union(same)
    return pairs.select(F.least("one", "other").alias("article_a"), F.greatest("one", "other").alias("article_b"), "similarity")
