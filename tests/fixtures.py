"""Small made-up Bronze inputs for edge-case tests.

The six rows below are invented for the tests: two parks (A = 1001,
B = 1002), rows at the edges of the week 8-14 January 2024, a casing
variant, a half-cent tie, a missing id, an unknown method and NULL durations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import BRONZE_COLUMNS, BRONZE_HEADER

TXN_SCHEMA = (
    "park_code bigint, park_name string, meter_desc string, address string, user_number bigint, "
    "end_date string, free_duration int, currency string, server_date string, meter_date string, "
    "meter_code bigint, amount double, payment_mean string, total_duration int, paid_duration int, "
    "system_id bigint, printed_id bigint, zone_desc string, circuit_desc string, origin string, "
    "card_trans_id string, source_file string"
)

FILE_A = "incoming/a/2024-01-15/meters.csv"
FILE_B = "incoming/b/2024-01-15/meters.csv"


def row(system_id, park, meter, meter_date, method, amount, total, paid, **over):
    code = {"A": 1001, "B": 1002}[park]
    values = {
        "park_code": code, "park_name": f"IRL_{park}", "meter_desc": f"{meter}-{park}",
        "address": f"{meter} Main Street, {park}", "user_number": 1, "end_date": meter_date,
        "free_duration": 0, "currency": "EUR", "server_date": meter_date, "meter_date": meter_date,
        "meter_code": meter, "amount": amount, "payment_mean": method, "total_duration": total,
        "paid_duration": paid, "system_id": system_id, "printed_id": 1000 + (system_id or 0),
        "zone_desc": "Red", "circuit_desc": "On-street", "origin": "PND", "card_trans_id": "",
        "source_file": FILE_A if park == "A" else FILE_B,
    }
    values.update(over)
    return tuple(values[c] for c in BRONZE_COLUMNS + ["source_file"])


def six_rows() -> list[tuple]:
    return [
        row(1, "A", 1, "08/01/2024 00:00", "CARD", 1.00, 3600, 3599),
        row(2, "A", 1, "08/01/2024 09:30", "card", 1.01, 7200, 7200),
        row(3, "B", 1, "14/01/2024 23:59", "COINS", 5.00, 1800, 1740),
        row(4, "A", 2, "15/01/2024 00:00", "COINS", 9.00, 59, 0),
        row(None, "B", 1, "10/01/2024 12:00", "App", 2.00, None, None),
        row(6, "B", None, "10/01/2024 13:00", None, 3.00, 600, 600),
    ]


def bronze(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(six_rows() if rows is None else rows, TXN_SCHEMA)


def manifest(spark: SparkSession, headers: dict[str, list[str]] | None = None) -> DataFrame:
    headers = headers or {FILE_A: list(BRONZE_HEADER), FILE_B: list(BRONZE_HEADER)}
    rows = [(name, name.split("/")[1], dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 6, i), h)
            for i, (name, h) in enumerate(sorted(headers.items()))]
    return spark.createDataFrame(
        rows, "file_name string, city string, delivery_week date, delivered_at timestamp_ntz, header array<string>")


def replace(rows: list[tuple], index: int, **changes) -> list[tuple]:
    """A copy of ``rows`` with fields of row ``index`` changed."""
    cols = BRONZE_COLUMNS + ["source_file"]
    out = list(rows)
    values = dict(zip(cols, out[index]))
    values.update(changes)
    out[index] = tuple(values[c] for c in cols)
    return out
