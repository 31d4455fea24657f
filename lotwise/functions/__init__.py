"""Column expressions shared by the operators."""

from lotwise.functions.calendar import days_between, long_date_label, month_start, previous_month_label, week_start
from lotwise.functions.numeric import exact_mean, key_hash, nan_to_null, round_half_even
from lotwise.functions.text import (
    blank_to_null,
    full_price_from_text,
    minus_seconds,
    normalise_city,
    number_from_text,
    relative_age_seconds,
    remove_literals,
    seed_count_from_text,
    seed_price_from_text,
    strip_ws,
    title_case_words,
)

__all__ = [
    "blank_to_null",
    "days_between",
    "exact_mean",
    "key_hash",
    "long_date_label",
    "full_price_from_text",
    "minus_seconds",
    "month_start",
    "nan_to_null",
    "normalise_city",
    "number_from_text",
    "previous_month_label",
    "relative_age_seconds",
    "remove_literals",
    "round_half_even",
    "seed_count_from_text",
    "seed_price_from_text",
    "strip_ws",
    "title_case_words",
    "week_start",
]
