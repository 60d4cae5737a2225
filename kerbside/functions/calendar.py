"""Calendar expressions: ISO weeks, weekday numbers and report week labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column

from kerbside.functions.sqltext import col


def week_start_sql(day: str) -> str:
    """SQL: Monday of the Monday-to-Sunday week holding a date or timestamp."""
    return f"CAST(date_trunc('week', {day}) AS DATE)"


def iso_weekday_sql(day: str) -> str:
    """SQL: ISO day of week, Monday 1 to Sunday 7."""
    return f"CAST(weekday({day}) + 1 AS INT)"


def day_type_sql(day: str) -> str:
    """SQL: ``Weekend`` for ISO days 6 and 7, else ``Weekday``."""
    return f"CASE WHEN weekday({day}) >= 5 THEN 'Weekend' ELSE 'Weekday' END"


def previous_week_start_sql(as_of: str) -> str:
    """SQL: Monday of the week before the week holding ``as_of``."""
    return f"date_sub({week_start_sql(as_of)}, 7)"


def week_label_sql(monday: str) -> str:
    """SQL: report folder name ``week_DDMMYYYY_DDMMYYYY/`` for a week's Monday."""
    return (f"concat('week_', date_format({monday}, 'ddMMyyyy'), '_', "
            f"date_format(date_add({monday}, 6), 'ddMMyyyy'), '/')")


def day_sequence_sql(start: str, end: str) -> str:
    """SQL: every date from ``start`` to ``end`` inclusive, as an array."""
    return f"sequence({start}, {end}, INTERVAL 1 DAY)"


def calendar_parts(day: str) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date, as int columns."""
    return {
        "year": col(f"CAST(year({day}) AS INT)"),
        "month": col(f"CAST(month({day}) AS INT)"),
        "day": col(f"CAST(dayofmonth({day}) AS INT)"),
        "quarter": col(f"CAST(quarter({day}) AS INT)"),
    }


def week_start(day: str) -> Column:
    """Column of week Mondays; see ``week_start_sql``."""
    return col(week_start_sql(day))


def iso_weekday(day: str) -> Column:
    """Column of ISO weekdays; see ``iso_weekday_sql``."""
    return col(iso_weekday_sql(day))


def day_type(day: str) -> Column:
    """Column of Weekday/Weekend; see ``day_type_sql``."""
    return col(day_type_sql(day))


def previous_week_start(as_of: str) -> Column:
    """Column of reported-week Mondays; see ``previous_week_start_sql``."""
    return col(previous_week_start_sql(as_of))


def week_label(monday: str) -> Column:
    """Column of folder names; see ``week_label_sql``."""
    return col(week_label_sql(monday))


def report_week(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """(Monday, next Monday) of the week reported by a run on ``as_of``."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    monday = day - dt.timedelta(days=day.weekday()) - dt.timedelta(days=7)
    return monday, monday + dt.timedelta(days=7)


def folder_name_for(monday: dt.date) -> str:
    """``week_DDMMYYYY_DDMMYYYY/`` for a Monday given as a Python date."""
    sunday = monday + dt.timedelta(days=6)
    return f"week_{monday:%d%m%Y}_{sunday:%d%m%Y}/"
