"""Normalisation of categorical texts (SQL text in)."""

from __future__ import annotations

from pyspark.sql import Column

from kerbside.functions.sqltext import col, literal


def normalize_category_sql(value: str, mapping: dict[str, str]) -> str:
    """SQL mapping a text by its upper-cased form; other text and NULL pass.

    Matching is exact after upper-casing: no trimming, so ``' CARD'`` is kept.
    """
    if not mapping:
        return value
    whens = " ".join(f"WHEN upper({value}) = {literal(raw)} THEN {literal(clean)}"
                     for raw, clean in mapping.items())
    return f"CASE {whens} ELSE {value} END"


def normalize_category(value: str, mapping: dict[str, str]) -> Column:
    """Column of normalised texts; see ``normalize_category_sql``."""
    return col(normalize_category_sql(value, mapping))
