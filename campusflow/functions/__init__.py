"""Column expressions used across the pipeline. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from campusflow.functions.text import clean_text, normalize_text, NULL_TOKENS
from campusflow.functions.parse import (
    lenient_date,
    lenient_decimal,
    lenient_double,
    lenient_int,
    lenient_whole,
    lenient_timestamp,
)
from campusflow.functions.keys import date_key, hash_diff, surrogate_key, timestamp_text
from campusflow.functions.measures import (
    cents,
    exact_median_2dp,
    mean_2dp,
    rate_pct,
    round_cents_to_decimal,
)
from campusflow.functions.calendar import calendar_parts

__all__ = [
    "NULL_TOKENS",
    "calendar_parts",
    "cents",
    "clean_text",
    "date_key",
    "exact_median_2dp",
    "hash_diff",
    "lenient_date",
    "lenient_decimal",
    "lenient_double",
    "lenient_int",
    "lenient_timestamp",
    "lenient_whole",
    "mean_2dp",
    "normalize_text",
    "rate_pct",
    "round_cents_to_decimal",
    "surrogate_key",
    "timestamp_text",
]
