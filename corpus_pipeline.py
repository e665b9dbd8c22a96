"""From raw documents to a training mix: the corpus operators in a row.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run``
writes each result as Parquet to shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_dedup, mixing, simhash
from tillroll.llm.quality_classifier import quality_score
from tillroll.llm.queries import LEAST_QUALITY, quality_model
from tillroll.llm.texts import free_name, stored
from tillroll.session import raw_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model(docs, raw_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(docs["text"], model) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that earlier ones hold."""
    kept = free_name(docs, "kept")
    text = F.col(kept)["text"]
    shortened = line_dedup.drop_repeated_lines(docs).withColumns({"text": text, "n_chars": F.length(text).cast("long")})
    return shortened.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, raw_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.emit_mix(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``."""
    docs = raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
