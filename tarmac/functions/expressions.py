"""Native column expressions for keys, month labels, dates and clock times.

Everything here is a Catalyst expression, so it runs inside whole-stage code generation. Values
that cannot be read become null instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020 at either end of a key: spaces, tabs and other controls.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Three-letter month labels for months 1 to 12, as the monthly reports print them.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c) -> Column:
    """Remove characters up to U+0020 from both ends; ``trim`` alone would keep tabs."""
    return F.regexp_replace(_col(c), _EDGE_CONTROLS, "")


def month_label(month="month") -> Column:
    """``JAN`` to ``DEC`` for months 1 to 12; ``invalid`` for anything else, null included."""
    pairs = []
    for number, label in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(number), F.lit(label)]
    m = _col(month)
    return F.when(m.isNull(), F.lit("invalid")).otherwise(
        F.coalesce(F.try_element_at(F.create_map(*pairs), m.cast("int")), F.lit("invalid"))
    )


def hhmm_valid(c) -> Column:
    """True for an HHMM clock from 0 to 2400 whose minutes are under 60; null stays null."""
    x = _col(c).cast("double")
    return (x >= 0) & (x <= 2400) & ((x - F.floor(x / 100) * 100) < 60)


def _hours_minutes(c):
    x = _col(c).cast("double")
    hours = F.floor(x / 100)
    minutes = F.floor(x - hours * 100)
    return hours, minutes


def clock_text(c) -> Column:
    """An HHMM clock as ``HH:MM:00``; 2400 is ``00:00:00``; null or invalid gives null."""
    hours, minutes = _hours_minutes(c)
    return F.when(
        hhmm_valid(c),
        F.format_string("%02d:%02d:00", F.pmod(hours, F.lit(24)).cast("int"), minutes.cast("int")),
    )


def flight_date(year="year", month="month", day="day") -> Column:
    """The calendar date from its three parts; null when they name no date."""
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def scheduled_departure(date, hhmm) -> Column:
    """Date plus an HHMM clock as ``timestamp_ntz``; 2400 is midnight of the next day."""
    hours, minutes = _hours_minutes(hhmm)
    d = _col(date)
    return F.when(
        d.isNotNull() & hhmm_valid(hhmm),
        F.timestamp_add("MINUTE", (hours * 60 + minutes).cast("int"), d.cast("timestamp_ntz")),
    )


def scheduled_hour(hhmm) -> Column:
    """Hour of an HHMM clock, 2400 giving 0; null when the clock is invalid."""
    hours, _ = _hours_minutes(hhmm)
    return F.when(hhmm_valid(hhmm), F.pmod(hours, F.lit(24)).cast("int"))


def iso_weekday(date) -> Column:
    """ISO day of the week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(date)) + 1).cast("int")


def duration_label(minutes) -> Column:
    """Minutes as ``%2dh%2dm`` by floor division, so -60 reads ``-1h 0m``; null stays null."""
    x = _col(minutes)
    return F.when(
        x.isNotNull(),
        F.format_string("%2dh%2dm", F.floor(x / 60).cast("int"), F.pmod(x, F.lit(60)).cast("int")),
    )


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def trim_keys(df, columns: list[str]):
    """``trim_key`` applied in place to each grouping-key column."""
    return df.withColumns({c: trim_key(c) for c in columns})


def with_month_label(df, month: str = "month", name: str = "month_label"):
    return df.withColumn(name, month_label(month))


def with_duration_label(df, minutes: str, name: str = "label"):
    return df.withColumn(name, duration_label(minutes))
