"""Stay-length expressions over durations given in seconds (SQL text in)."""

from __future__ import annotations

from pyspark.sql import Column

from kerbside.functions.sqltext import col


def whole_minutes_sql(seconds: str) -> str:
    """SQL: seconds floored to whole minutes, as bigint; NULL stays NULL."""
    return f"CAST(floor({seconds} / 60) AS BIGINT)"


def duration_label_sql(seconds: str) -> str:
    """SQL for ``'<h> h <m> m'`` of a stay in seconds.

    h is floor(s / 3600) and m is floor(r / 60), r being the remainder of s
    by 3600 with the sign of s. NULL counts as 0; no padding, hours unbounded.
    """
    s = f"coalesce({seconds}, 0)"
    return (f"concat(CAST(floor({s} / 3600) AS STRING), ' h ', "
            f"CAST(floor(({s} % 3600) / 60) AS STRING), ' m')")


def whole_minutes(seconds: str) -> Column:
    """Column of whole minutes; see ``whole_minutes_sql``."""
    return col(whole_minutes_sql(seconds))


def duration_label(seconds: str) -> Column:
    """Column of duration labels; see ``duration_label_sql``."""
    return col(duration_label_sql(seconds))
