"""Generic DataFrame -> DataFrame operators used by the retail pipeline."""

from tillroll.operators.conform import MissingColumnsError, conform_to, drop_columns, select_by_name
from tillroll.operators.dedup import first_per_key
from tillroll.operators.joins import salted_join
from tillroll.operators.positions import (
    DEFAULT_BATCH_SIZE,
    batch_of,
    drop_internal,
    number_within_batches,
    with_batches,
    with_positions,
)
from tillroll.operators.ranges import number_runs, running_total, split_by_order

__all__ = [
    "DEFAULT_BATCH_SIZE",
    "MissingColumnsError",
    "batch_of",
    "conform_to",
    "drop_columns",
    "drop_internal",
    "first_per_key",
    "salted_join",
    "number_runs",
    "number_within_batches",
    "running_total",
    "select_by_name",
    "split_by_order",
    "with_batches",
    "with_positions",
]
