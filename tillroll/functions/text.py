"""Text cleaning expressions.

Raw files arrive as text. Cleaning happens in two passes that mirror how the
files are first loaded and then tidied:

1. the untouched value is compared with the usual spreadsheet/CSV null
   markers (``FIRST_PASS_NULL_TOKENS``); an exact match is NULL;
2. surrounding whitespace is stripped and a second, shorter list of markers
   (``SECOND_PASS_NULL_TOKENS``) becomes NULL.

Everything is a built-in Column expression, so it runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers recognised on the raw, untrimmed value (case-sensitive): the
# empty string and the markers CSV loaders commonly treat as missing.
FIRST_PASS_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Null markers recognised after stripping (case-sensitive).
SECOND_PASS_NULL_TOKENS = ("", "nan", "None", "<NA>")

# Characters stripped from both ends of a value: every code point with the
# Unicode White_Space property, plus the four information separators
# U+001C..U+001F.
STRIP_CHARACTERS = "".join(
    chr(c)
    for c in (
        [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
        + list(range(0x2000, 0x200B))
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
        + [0x1C, 0x1D, 0x1E, 0x1F]
    )
)

ID_WIDTH = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_first_pass_token(c: str | Column) -> Column:
    """NULL when the raw value is NULL or exactly a first-pass null marker."""
    c = _col(c)
    return F.when(~c.isin(*FIRST_PASS_NULL_TOKENS), c)


def is_missing_raw(c: str | Column) -> Column:
    """True when a raw value counts as missing before any trimming."""
    c = _col(c)
    return c.isNull() | c.isin(*FIRST_PASS_NULL_TOKENS)


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (and U+001C..U+001F)."""
    return F.btrim(_col(c), F.lit(STRIP_CHARACTERS))


def second_pass(stripped: Column) -> Column:
    """Second-pass markers on already stripped text."""
    return F.when(~stripped.isin(*SECOND_PASS_NULL_TOKENS), stripped)


def normalize_text(c: str | Column) -> Column:
    """Two-pass text cleaning: first-pass markers, strip, second-pass markers.

    ``' NA '`` becomes ``'NA'`` (the first pass looks at the untrimmed value),
    ``'None'`` becomes NULL, ``'NONE'`` stays. Never lengthens a value.
    """
    return second_pass(strip_whitespace(null_if_first_pass_token(c)))


def nullif_empty(c: str | Column) -> Column:
    """Empty text becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def zero_pad_id(c: str | Column, width: int = ID_WIDTH) -> Column:
    """Left-pad an id with zeros to ``width`` characters, never shortening it.

    A leading '-' stays in front of the zeros ('-12' -> '-000000012'); ids
    that already have ``width`` or more characters are unchanged.
    """
    c = _col(c)
    return (
        F.when(F.length(c) >= width, c)
        .when(c.startswith("-"), F.concat(F.lit("-"), F.lpad(F.substring(c, 2, width), width - 1, "0")))
        .otherwise(F.lpad(c, width, "0"))
    )


def shortened(c: str | Column) -> Column:
    """A text as bytes, half as long if it is lower-case hex, as customer ids are. Different texts stay different.

    For ids that are shuffled, whose random digits no codec of a shuffle shortens; :func:`restored` gives the text again.
    """
    c = _col(c)
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == c, F.concat(F.lit(b"\x00"), digits)).otherwise(F.concat(F.lit(b"\x01"), c.cast("binary")))


def restored(c: str | Column) -> Column:
    """The text of :func:`shortened` bytes."""
    c = _col(c)
    rest = F.substr(c, F.lit(2))
    return F.when(F.substr(c, F.lit(1), F.lit(1)) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
