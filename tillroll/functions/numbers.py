"""Number parsing and exact decimal arithmetic.

Money never passes through binary floating point: text is parsed straight to
``DECIMAL`` and every rounding step is an explicit decimal cast (Spark rounds
decimal casts half up, away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_text, null_if_first_pass_token, strip_whitespace

# A plain number: optional sign, ASCII digits with an optional fraction
# (digits on at least one side of the point), optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain integer: optional sign and ASCII digits only.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+$"

PRICE_TYPE = "decimal(18,10)"
PRICE6_TYPE = "decimal(18,6)"
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
AVERAGE_TYPE = "decimal(38,6)"
# Wide enough to hold any smallint/int value with a long fraction before truncation.
WIDE_NUMBER_TYPE = "decimal(38,18)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: str | Column) -> Column:
    """The raw value as plain-number text, or NULL.

    First-pass null markers give NULL, surrounding whitespace is removed, and
    anything that is not a plain ASCII number (thousands separators, 'inf',
    'NaN', '1d', non-ASCII digits) gives NULL.
    """
    return number_from_stripped(strip_whitespace(null_if_first_pass_token(c)))


def number_from_stripped(t: Column) -> Column:
    """Already stripped text when it is a plain ASCII number, else NULL."""
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t)


def parse_decimal(c: str | Column, decimal_type: str = PRICE_TYPE) -> Column:
    """Parse raw text to a decimal, rounding half up; NULL on failure or overflow."""
    return number_text(c).try_cast(decimal_type)


def whole_part(number: Column) -> Column:
    """Plain-number text truncated toward zero, as text or NULL.

    The digits before the point are taken as they stand, so no fraction is
    long enough to round them. An exponent moves the point first; beyond 20
    added zeros every number but 0 exceeds all integer types anyway.
    """
    before, after = (F.regexp_extract(number, r"^[+-]?([0-9]*)\.?([0-9]*)", group) for group in (1, 2))
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1)
    far = F.when(exponent.startswith("-"), F.lit(-(10**9))).otherwise(F.lit(10**9))
    moved = F.when(exponent == "", F.lit(0)).otherwise(F.coalesce(exponent.try_cast("int"), far))
    digits = F.concat(before, after)
    places = F.greatest(F.lit(0), F.length(before) + F.least(moved, F.length(after) + 20))
    whole = F.when(exponent == "", before).otherwise(F.rpad(digits, places.cast("int"), F.lit("0")))
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(number.isNotNull(), F.concat(sign, F.when(whole == "", "0").otherwise(whole)))


def parse_integer_truncated(c: str | Column, int_type: str) -> Column:
    """Parse raw text as a number and truncate it toward zero to ``int_type``.

    NULL when the text is not a plain number or the value is outside the
    target range ('25.7' -> 25, '1e2' -> 100, '-0.5' -> 0).
    """
    return whole_part(number_text(c)).try_cast(int_type)


def parse_price(c: str | Column) -> Column:
    """Raw price text to ``decimal(18,10)``, NULL beyond 8 integer digits."""
    return parse_decimal(c, PRICE_TYPE)


def parse_channel(c: str | Column) -> Column:
    """Raw sales channel text to smallint, truncated toward zero."""
    return parse_integer_truncated(c, "smallint")


def parse_age(c: str | Column) -> Column:
    """Raw age text to int, truncated toward zero."""
    return parse_integer_truncated(c, "int")


def strict_int(c: str | Column) -> Column:
    """Normalized text to int only when it is a plain integer ('09' -> 9).

    '1.0', '2.5e3', 'n7', full-width digits, inner spaces and values outside
    the int range give NULL.
    """
    t = normalize_text(c)
    return F.when(t.rlike(PLAIN_INTEGER_PATTERN), t).try_cast("int")


def strict_int_text(c: str | Column) -> Column:
    """A flag cast strictly to integer and written back as its decimal text."""
    return strict_int(c).cast("string")


def lenient_int_text(c: str | Column) -> Column:
    """A flag read as any plain number and kept when it has no fraction.

    '1', '1.0', ' 1' and '01' give '1'; '0' gives '0'; '1.5' gives NULL.
    """
    wide = number_text(normalize_text(c)).try_cast(WIDE_NUMBER_TYPE)
    whole = F.when(wide == F.floor(wide), wide)
    return F.floor(whole).try_cast("int").cast("string")


def round_price6(price: str | Column) -> Column:
    """Price rounded half up to six places."""
    return _col(price).cast(PRICE6_TYPE)


def price_amount(price: str | Column) -> Column:
    """Amount: the six-place price times 1,000, rounded half up to cents."""
    return (round_price6(price) * F.lit(1000)).cast(AMOUNT_TYPE)


def exact_total(amount: str | Column) -> Column:
    """Aggregate: exact decimal total as ``decimal(38,2)``."""
    return F.sum(_col(amount)).cast(TOTAL_TYPE)


def truncated_average(total: Column, count: Column) -> Column:
    """Average of cents-valued totals truncated toward zero to six places.

    ``total`` is a ``decimal(38,2)``; scaling by 10^6 makes it an integer
    number of micro-units, and integer division truncates toward zero.
    2/3 gives 0.666666, never 0.666667.
    """
    micro = (total * F.lit(1000000)).cast("decimal(38,0)")
    n = F.when(count > 0, count).cast("decimal(20,0)")
    # Subtracting the remainder (which has the dividend's sign) makes the
    # division exact, so no intermediate rounding can creep in.
    whole_micro = ((micro - micro % n) / n).cast("decimal(38,0)")
    return (whole_micro / F.lit(1000000)).cast(AVERAGE_TYPE)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
