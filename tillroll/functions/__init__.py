"""Column expressions used by the pipeline (all built-in Spark functions)."""

from tillroll.functions.dates import (
    first_day_of_next_month,
    last_day_of_previous_month,
    parse_purchase_date,
    year_month_key,
)
from tillroll.functions.numbers import (
    exact_total,
    lenient_int_text,
    parse_age,
    parse_channel,
    parse_price,
    price_amount,
    ratio_or_zero,
    round_price6,
    strict_int,
    strict_int_text,
    truncated_average,
)
from tillroll.functions.text import (
    FIRST_PASS_NULL_TOKENS,
    is_missing_raw,
    normalize_text,
    null_if_first_pass_token,
    nullif_empty,
    strip_whitespace,
    zero_pad_id,
)

__all__ = [
    "FIRST_PASS_NULL_TOKENS",
    "exact_total",
    "first_day_of_next_month",
    "is_missing_raw",
    "last_day_of_previous_month",
    "lenient_int_text",
    "normalize_text",
    "null_if_first_pass_token",
    "nullif_empty",
    "parse_age",
    "parse_channel",
    "parse_price",
    "parse_purchase_date",
    "price_amount",
    "ratio_or_zero",
    "round_price6",
    "strict_int",
    "strict_int_text",
    "strip_whitespace",
    "truncated_average",
    "year_month_key",
    "zero_pad_id",
]
