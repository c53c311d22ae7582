"""Column expressions shared by the operators."""

from tarmac.functions.expressions import (
    MONTH_ABBREVIATIONS,
    clock_text,
    duration_label,
    flight_date,
    hhmm_valid,
    iso_weekday,
    month_label,
    scheduled_departure,
    scheduled_hour,
    trim_key,
    trim_keys,
    utc_date,
    with_duration_label,
    with_month_label,
)

__all__ = [
    "MONTH_ABBREVIATIONS",
    "clock_text",
    "duration_label",
    "flight_date",
    "hhmm_valid",
    "iso_weekday",
    "month_label",
    "scheduled_departure",
    "scheduled_hour",
    "trim_key",
    "trim_keys",
    "utc_date",
    "with_duration_label",
    "with_month_label",
]
