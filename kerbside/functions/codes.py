"""Stable numeric park codes derived from town names (SQL text in)."""

from __future__ import annotations

from pyspark.sql import Column

from kerbside.functions.sqltext import col, literal

# Park names are written as this prefix followed by the town.
PARK_NAME_PREFIX = "IRL_"


def town_of_sql(park_name: str) -> str:
    """SQL: the town part of a park name, a leading ``IRL_`` removed, else as is."""
    n = len(PARK_NAME_PREFIX)
    return (f"CASE WHEN startswith({park_name}, {literal(PARK_NAME_PREFIX)}) "
            f"THEN substring({park_name}, {n + 1}) ELSE {park_name} END")


def stable_code_sql(town: str) -> str:
    """SQL: first two MD5 bytes of the UTF-8 text, big-endian, mod 9000, plus 1000.

    Codes are 1000-9999 and different towns may share one.
    """
    return f"CAST(CAST(conv(substring(md5({town}), 1, 4), 16, 10) AS INT) % 9000 + 1000 AS INT)"


def town_of(park_name: str) -> Column:
    """Column of towns; see ``town_of_sql``."""
    return col(town_of_sql(park_name))


def stable_code(town: str) -> Column:
    """Column of stable codes; see ``stable_code_sql``."""
    return col(stable_code_sql(town))
