"""Scalar column expressions: times, durations, codes, calendar and money.

Each function takes SQL expression text (a column name is the simplest case).
The ``*_sql`` form returns SQL text for composing larger expressions; the
plain form returns a Column.
"""

from kerbside.functions.calendar import (
    calendar_parts,
    day_sequence_sql,
    day_type,
    day_type_sql,
    folder_name_for,
    iso_weekday,
    iso_weekday_sql,
    previous_week_start,
    previous_week_start_sql,
    report_week,
    week_label,
    week_label_sql,
    week_start,
    week_start_sql,
)
from kerbside.functions.codes import stable_code, stable_code_sql, town_of, town_of_sql
from kerbside.functions.durations import (
    duration_label,
    duration_label_sql,
    whole_minutes,
    whole_minutes_sql,
)
from kerbside.functions.money import (
    cents_sql,
    exact_amount,
    exact_amount_sql,
    ratio_half_up,
    ratio_half_up_sql,
    to_cents_decimal,
)
from kerbside.functions.payments import normalize_category, normalize_category_sql
from kerbside.functions.sqltext import aliased, literal, quote
from kerbside.functions.times import day_of_sql, parse_day_first, parse_day_first_sql, to_day

__all__ = [
    "aliased", "calendar_parts", "cents_sql", "day_of_sql", "day_sequence_sql", "day_type", "day_type_sql",
    "duration_label", "duration_label_sql", "exact_amount", "exact_amount_sql",
    "folder_name_for", "iso_weekday", "iso_weekday_sql", "literal", "normalize_category",
    "normalize_category_sql", "parse_day_first", "parse_day_first_sql", "previous_week_start",
    "previous_week_start_sql", "quote", "ratio_half_up", "ratio_half_up_sql", "report_week",
    "stable_code", "stable_code_sql", "to_cents_decimal", "to_day", "town_of", "town_of_sql",
    "week_label", "week_label_sql", "week_start", "week_start_sql", "whole_minutes",
    "whole_minutes_sql",
]
