"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_run_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """The words of a text as an array: its longest runs without white space."""
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def as_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, which Python tasks split and lower-case faster than strings."""
    return text.cast("binary")


def lower_ascii(text: Column) -> Column:
    """A text with only A-Z lower-cased."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def uniform_hash(*columns: Column) -> Column:
    """A number from 0 to 1 (excluded) that depends only on the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage at files that every executor can read again, and
    gives later joins the table's true size.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_run_dir(spark, label)}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
