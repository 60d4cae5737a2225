"""Helpers for writing column expressions as Spark SQL text.

Expressions are composed as SQL text and handed to Spark in one call
(``selectExpr`` or ``F.expr``), which keeps plan construction cheap even for
wide projections; Catalyst sees the same expressions either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def col(sql: str) -> Column:
    """A Column from SQL expression text."""
    return F.expr(sql)


def aliased(sql: str, name: str) -> str:
    """``<sql> AS <name>`` for selectExpr."""
    return f"{sql} AS {quote(name)}"
