"""Runnable corpus jobs; each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    token_counts,
    url_filters,
)
from tillroll.session import raw_table

URL_RULES = [
    url_filters.host_rule("allow", "org"),
    url_filters.host_rule("block", "example.org", "/es/"),
    url_filters.host_rule("block", "example.org", "/en/1"),
    url_filters.host_rule("allow", "com", "/fr/"),
    url_filters.host_rule("block", "com", "/de/"),
    *(url_filters.host_word_rule("block", word) for word in url_filters.BLOCKED_HOST_WORDS),
]
TOKEN_LIMIT = 2048
#: Documents below this quality score are rejected.
LEAST_QUALITY = 0.3


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id; held-out folds are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_model(docs: DataFrame, labels: DataFrame) -> quality_classifier.QualityModel:
    """Learned from all folds of five but the first; documents labelled good are trusted."""
    trusted = labels.filter((fold(5) != 0) & (F.col("quality") == 1))
    return quality_classifier.train_quality(docs.filter(fold(5) != 0), trusted)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it suffices."""
    docs = raw_table(spark, sf_dir, "documents")
    model = quality_model(docs, raw_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality_classifier.quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    docs = raw_table(spark, sf_dir, "documents")
    model = language_id.train_languages(docs.filter(fold(4) != 2))
    found = docs.select("doc_id", (fold(4) == 2).alias("held_out"), language_id.identify_language(docs["text"], model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(raw_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    docs = raw_table(spark, sf_dir, "documents")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(docs["text"], path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    docs = raw_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, raw_table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("hits.ranges", F.lit(0).cast("long"), lambda total, r: total + r[1] - r[0])
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        sha256(F.array_join("hits.items", ",")).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(raw_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of every document earlier documents hold, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(raw_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "kept.n_lines", "kept.n_dropped", sha256(F.coalesce("kept.text", F.lit(""))).alias("kept_sha256")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known formats, and the spans of all."""
    docs = raw_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(docs["text"]).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        sha256(joined(F.filter("found", lambda s: s["kind"] != "entropy"))).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL may enter the corpus, and the rule that decided."""
    return url_filters.judge_urls(raw_table(spark, sf_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    planned = mixing.plan_mix(raw_table(spark, sf_dir, "documents").select("doc_id", "text", "source"))
    return planned.select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "mix.copies",
    )
