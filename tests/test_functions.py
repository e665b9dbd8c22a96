"""Scalar cleaning, parsing, rounding and formatting rules on small made-up values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    lenient_int_text,
    normalize_text,
    parse_age,
    parse_channel,
    parse_price,
    parse_purchase_date,
    price_amount,
    round_price6,
    strict_int,
    truncated_average,
    zero_pad_id,
)
from tillroll.functions.text import restored, shortened


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_text(spark):
    values = [None, "", "NA", " NA ", "None", "NONE", "\t x 　", " y\u001c", "nan", " nan ", "<NA>", "active", "N/A"]
    assert one_column(spark, values, normalize_text) == [
        None, None, None, "NA", None, "NONE", "x", "y", None, None, None, "active", None,
    ]


def test_zero_pad(spark):
    values = ["108775015", "0108775015", "0", "-12", "12345678901", "abc", "١٢"]
    assert one_column(spark, values, zero_pad_id) == [
        "0108775015", "0108775015", "0000000000", "-000000012", "12345678901", "0000000abc", "00000000١٢",
    ]
    # Padding twice equals padding once.
    twice = one_column(spark, values, lambda c: zero_pad_id(zero_pad_id(c)))
    assert twice == one_column(spark, values, zero_pad_id)


def test_price_parsing(spark):
    values = ["0.05", " 0.0123445 ", "NaN", "inf", "1d", "1,000", "abc", "-0.0169", "1e2", "１２", ".5", "5.", "123456789", None]
    assert one_column(spark, values, parse_price) == [
        Decimal("0.0500000000"), Decimal("0.0123445000"), None, None, None, None, None,
        Decimal("-0.0169000000"), Decimal("100.0000000000"), None, Decimal("0.5000000000"),
        Decimal("5.0000000000"), None, None,
    ]


def test_channel_and_age(spark):
    assert one_column(spark, ["1", "2.0", "0", "x", "3", "2.7", "-0.5", "99999"], parse_channel) == [1, 2, 0, None, 3, 2, 0, None]
    assert one_column(spark, ["25.7", "1e2", "0", "abc", "-3", "NaN", "٣٠", " 41 "], parse_age) == [25, 100, 0, None, -3, None, None, 41]


def test_dates(spark):
    values = ["2019-2-3", "2019-02-03", "2019-02", "2023-02-31", "20230205", "05/02/2023", "2023-02-05 10:00", " 2024-02-29 ", "NA"]
    assert one_column(spark, values, parse_purchase_date) == [
        dt.date(2019, 2, 3), dt.date(2019, 2, 3), None, None, None, None, None, dt.date(2024, 2, 29), None,
    ]


def test_strict_and_lenient_integers(spark):
    values = ["09", "-1", "1.0", "2.5e3", "n7", "１", "1 2", "+5", "3000000000", " 7 "]
    assert one_column(spark, values, strict_int) == [9, -1, None, None, None, None, None, 5, None, 7]
    flags = ["1", "1.0", " 1", "01", "0", "1.5", "", None]
    assert one_column(spark, flags, lenient_int_text) == ["1", "1", "1", "1", "0", None, None, None]


def test_rounding_order_matters(spark):
    df = spark.createDataFrame([(Decimal("0.0123445"),), (Decimal("-0.0123445"),)], "p decimal(18,10)")
    got = df.select(round_price6("p"), price_amount("p")).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("0.012345"), Decimal("12.35")),
        (Decimal("-0.012345"), Decimal("-12.35")),
    ]


def test_truncated_average(spark):
    df = spark.createDataFrame(
        [(Decimal("2.00"), 3), (Decimal("-2.00"), 3), (Decimal("0.00"), 0), (Decimal("99999999.99"), 7)],
        "t decimal(38,2), n long",
    )
    got = [r[0] for r in df.select(truncated_average(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.666666"), Decimal("-0.666666"), None, Decimal("14285714.284285")]


@pytest.mark.parametrize("value", ["2019-2-3", "1e2", " NA "])
def test_functions_never_lengthen_text(spark, value):
    assert len(one_column(spark, [value], normalize_text)[0] or "") <= len(value)


def test_shortened_ids_are_restored(spark):
    texts = ["00ff", "a" * 64, "abc", "ABCD", "", "zz", "\x00\x01", "é", " 00", "0", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", shortened("t").alias("s"), restored(shortened("t")).alias("r")).collect()
    assert [r.r for r in rows] == texts
    assert len({bytes(r.s) for r in rows if r.s is not None}) == len(texts) - 1
    assert [len(r.s) for r in rows[:2]] == [3, 33]
