"""Parsing of the meters' day-first wall-clock time texts.

Functions take SQL expression text (a column name is the simplest case);
``*_sql`` variants return SQL text for composition, the others a Column.
"""

from __future__ import annotations

from pyspark.sql import Column

from kerbside.functions.sqltext import col

# day/month/year hour:minute; one- or two-digit day, month, hour and minute,
# four-digit year, a single space, nothing before or after.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\\z"


def parse_day_first_sql(text: str) -> str:
    """SQL for parsing ``dd/MM/yyyy HH:mm`` text (padding optional) to ``timestamp_ntz``.

    Text of any other shape, an impossible calendar date (31/02) or an
    out-of-range hour or minute gives NULL; dates are never rolled over.
    The result carries no time zone, so the session zone does not matter.
    One precompiled shape check guards plain substring cuts, so no regex is
    evaluated per field.
    """
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"substring_index(substring_index({text}, ' ', 1), '/', -1)"
    hour = f"substring_index(substring_index({text}, ' ', -1), ':', 1)"
    minute = f"substring_index({text}, ':', -1)"
    return (
        f"CASE WHEN {text} RLIKE '{DAY_FIRST_PATTERN}' THEN try_make_timestamp_ntz("
        f"CAST({year} AS INT), CAST({month} AS INT), CAST({day} AS INT), "
        f"CAST({hour} AS INT), CAST({minute} AS INT), 0) END"
    )


def parse_day_first(text: str) -> Column:
    """Column parsing day-first time text; see ``parse_day_first_sql``."""
    return col(parse_day_first_sql(text))


def day_of_sql(text: str) -> str:
    """SQL for the calendar date of day-first time text (NULL when invalid)."""
    return f"CAST({parse_day_first_sql(text)} AS DATE)"


def to_day(ts: str) -> Column:
    """Calendar date of a timestamp expression."""
    return col(f"CAST({ts} AS DATE)")
