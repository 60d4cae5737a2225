"""Exact money arithmetic (SQL text in).

Amounts arrive as doubles. They are summed as decimals of their shortest
decimal text, so totals do not depend on row order, and means are rounded
half up (ties away from zero) by exact integral division rather than through
a rounded intermediate quotient.
"""

from __future__ import annotations

from pyspark.sql import Column

from kerbside.functions.sqltext import col

# Scale that holds every amount exactly: amounts carry at most a few decimals.
AMOUNT_SCALE = 6
AMOUNT_TYPE = f"DECIMAL(18,{AMOUNT_SCALE})"
WIDE = f"DECIMAL(38,{AMOUNT_SCALE})"


def exact_amount_sql(amount: str) -> str:
    """SQL: a double amount as a decimal of its shortest decimal text."""
    return f"try_cast({amount} AS {AMOUNT_TYPE})"


def cents_sql(amount: str, precision: int = 10) -> str:
    """SQL: a double amount rounded half up to cents, as ``decimal(precision, 2)``; NULL where it does not fit."""
    return f"try_cast({amount} AS DECIMAL({precision},2))"


def ratio_half_up_sql(total: str, divisor: str, places: int) -> str:
    """SQL: total / divisor rounded half up to ``places`` decimals, exactly.

    ``total`` is an exact decimal or integer sum; ``divisor`` a count or an
    exact decimal; both with at most six decimals (the amount scale). Gives
    ``decimal(38, places)``; NULL when either is NULL or the divisor is 0. |x| / |d| rounded half up is floor((2|x| + |d|) / 2|d|),
    and ``div`` is exact on decimals.
    """
    t = f"CAST({total} AS {WIDE})"
    d = f"CAST({divisor} AS {WIDE})"
    q = f"((abs({t}) * {10 ** places} * 2 + abs({d})) div (abs({d}) * 2))"
    signed = f"CAST(CASE WHEN ({t} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END AS DECIMAL(38,0))"
    return (f"CASE WHEN {d} <> 0 AND {t} IS NOT NULL "
            f"THEN CAST({signed} / {10 ** places} AS DECIMAL(38,{places})) END")


def exact_amount(amount: str) -> Column:
    """Column of exact amounts; see ``exact_amount_sql``."""
    return col(exact_amount_sql(amount))


def to_cents_decimal(amount: str, precision: int = 10) -> Column:
    """Column of amounts in cents; see ``cents_sql``."""
    return col(cents_sql(amount, precision))


def ratio_half_up(total: str, divisor: str, places: int) -> Column:
    """Column of exact rounded ratios; see ``ratio_half_up_sql``."""
    return col(ratio_half_up_sql(total, divisor, places))
