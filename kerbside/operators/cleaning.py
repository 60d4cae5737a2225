"""Bronze to Silver to staging: renames, casts, derived columns, fixed layouts.

Every operator here is a single projection (plus a filter for staging), so
Catalyst collapses it into the scan and no row is ever shuffled. Projections
are handed to Spark as one ``selectExpr`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kerbside.functions import (
    aliased,
    cents_sql,
    duration_label_sql,
    normalize_category_sql,
    parse_day_first_sql,
    quote,
    whole_minutes_sql,
)
from kerbside.schemas import (
    BRONZE_COLUMNS,
    BRONZE_TYPES,
    DISPLAY_LABELS,
    PAYMENT_MAPPING,
    SILVER_COLUMNS,
    SILVER_PLACEHOLDERS,
    SILVER_RENAMES,
    STAGING_COLUMNS,
)


def _cast_text(name: str, target: T.DataType, source: T.DataType) -> str:
    """SQL turning a column into ``target``; unreadable text becomes NULL."""
    c = quote(name)
    if source == target:
        return c
    if isinstance(source, T.StringType) and isinstance(target, (T.LongType, T.IntegerType)):
        # Fractional text is truncated, as the exports sometimes carry "12.0"; long ids keep every digit.
        return f"try_cast(try_cast({c} AS DECIMAL(38,6)) AS {target.simpleString()})"
    return f"try_cast({c} AS {target.simpleString()})"


def conform_bronze(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Select the 21 Bronze columns by name with their declared types.

    Text columns (as read from CSV) are cast leniently: unreadable values
    become NULL. Columns already typed pass unchanged. A missing column is
    added as NULL; extra columns are dropped unless named in ``keep``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name in BRONZE_COLUMNS:
        target = BRONZE_TYPES[name]
        if name not in fields:
            exprs.append(aliased(f"CAST(NULL AS {target.simpleString()})", name))
        else:
            exprs.append(aliased(_cast_text(name, target, fields[name]), name))
    extra = [quote(k) for k in (keep or []) if k in fields and k not in BRONZE_COLUMNS]
    return df.selectExpr(*exprs, *extra)


def silver_sql() -> dict[str, str]:
    """Silver columns as SQL over typed Bronze columns, in Silver order."""
    renamed = {silver: bronze for bronze, silver in SILVER_RENAMES.items()}
    exprs: dict[str, str] = {}
    for name in SILVER_COLUMNS:
        if name == "payment_mean":
            exprs[name] = normalize_category_sql("payment_mean", PAYMENT_MAPPING)
        elif name in ("total_duration", "paid_duration"):
            exprs[name] = duration_label_sql(name)
        elif name == "total_duration_in_mins":
            exprs[name] = whole_minutes_sql("total_duration")
        elif name == "paid_duration_in_mins":
            exprs[name] = whole_minutes_sql("paid_duration")
        elif name in SILVER_PLACEHOLDERS:
            exprs[name] = "''"
        else:
            exprs[name] = quote(renamed[name])
    return exprs


def to_silver(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean Bronze into the 26-column Silver layout, one row per input row.

    Renames to snake_case, derives whole minutes and ``'<h> h <m> m'`` labels
    from the seconds, maps COINS/CARD in any casing to Coins/Card, adds the
    three empty placeholders and fixes the column order. Nothing is dropped
    or deduplicated. Columns named in ``keep`` ride along after the 26.
    """
    typed = conform_bronze(bronze, keep=keep)
    extra = [quote(k) for k in (keep or []) if k in typed.columns]
    return typed.selectExpr(*[aliased(sql, n) for n, sql in silver_sql().items()], *extra)


def to_display_export(silver: DataFrame) -> DataFrame:
    """Silver with NULL placeholders instead of empty text, Silver names kept."""
    return silver.selectExpr(*[
        aliased("CAST(NULL AS STRING)", c) if c in SILVER_PLACEHOLDERS else quote(c)
        for c in SILVER_COLUMNS
    ])


def with_display_labels(df: DataFrame) -> DataFrame:
    """Rename the 26 Silver columns to their display labels, for export files."""
    return df.selectExpr(*[aliased(quote(c), label) for c, label in zip(SILVER_COLUMNS, DISPLAY_LABELS)])


def require_ids(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every one of ``cols`` is present."""
    return df.filter(" AND ".join(f"{quote(c)} IS NOT NULL" for c in cols))


def filter_period(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows whose date ``col`` lies in the half-open period start <= d < end."""
    return df.filter(f"{quote(col)} >= DATE'{start.isoformat()}' AND {quote(col)} < DATE'{end.isoformat()}'")


def empty_to_null_sql(name: str) -> str:
    """SQL: empty text becomes NULL; any other text, blank included, is kept."""
    return f"nullif({quote(name)}, '')"


def staging_sql(text_columns: set[str]) -> dict[str, str]:
    """Staging columns as SQL over Silver columns, in staging order."""

    def t(name: str) -> str:
        return empty_to_null_sql(name) if name in text_columns else quote(name)

    return {
        "payment_method": t("payment_mean"),
        "transaction_origin": t("origin"),
        "server_timestamp": parse_day_first_sql(t("server_time")),
        "terminal_timestamp": parse_day_first_sql(t("terminal_date")),
        "terminal_id": "terminal_code",
        "amount": cents_sql("amount", 10),
        "total_duration_minutes": "CAST(total_duration_in_mins AS INT)",
        "paid_duration_minutes": "CAST(paid_duration_in_mins AS INT)",
        "system_id": "system_id",
        "printed_id": "printed_id",
        "zone_name": t("zone_desc"),
        "circuit_type": t("circuit_desc"),
        "park_id": "park_code",
        "park_name": t("park"),
        "terminal_description": t("terminal_description"),
        "transaction_type": t("type"),
        "address": t("address"),
        "user_type": "user_type",
        "end_timestamp": parse_day_first_sql(t("end_date")),
        "free_duration_mins": "free_duration",
        "currency": t("currency"),
        "banking_id": t("banking_id"),
        "product_name": t("product_name"),
        "user_name": t("user_name"),
    }


def stage_transactions(silver: DataFrame) -> DataFrame:
    """Typed staging of Silver for the star schema (24 columns).

    Keeps rows with system_id, park_code and terminal_code present; empty text
    becomes NULL; time texts are parsed (NULL when invalid); the amount becomes
    decimal(10,2) rounded half up; minutes become int.
    """
    s = require_ids(silver, ["system_id", "park_code", "terminal_code"])
    text = {f.name for f in silver.schema.fields if isinstance(f.dataType, T.StringType)}
    exprs = staging_sql(text)
    return s.selectExpr(*[aliased(exprs[c], c) for c in STAGING_COLUMNS])


def parsed_times(bronze: DataFrame) -> DataFrame:
    """Meter, server and end times parsed from their texts, one row per input row."""
    meter_ts = parse_day_first_sql("meter_date")
    return bronze.selectExpr(
        "system_id",
        "source_file",
        aliased(meter_ts, "meter_ts"),
        aliased(parse_day_first_sql("server_date"), "server_ts"),
        aliased(parse_day_first_sql("end_date"), "end_ts"),
        aliased(f"CAST({meter_ts} AS DATE)", "meter_day"),
    )
