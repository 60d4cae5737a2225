"""Reading delivered CSV files by header, and the Silver CSV round trip."""

from __future__ import annotations

import datetime as dt
import os

from kerbside.operators import cleaning
from kerbside.schemas import BRONZE_HEADER

# Made-up delivered files: standard order, reordered with an extra column,
# one missing CURRENCY (must be skipped) and one holding only its header.
STANDARD = list(BRONZE_HEADER)
REORDERED = ["EXTRA"] + list(reversed(BRONZE_HEADER))
NO_CURRENCY = [h for h in BRONZE_HEADER if h != "CURRENCY"]


def _values(n: int) -> dict[str, str]:
    v = {h: f"{h.lower()}-{n}" for h in BRONZE_HEADER}
    v["ADDRESS"] = f'{n} "Quay" Road, Cill Áirne'
    v["PAYMENT_MEAN"] = " CARD"
    v["CARD_TRANS_ID"] = ""
    return v


def _field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\n') else text


def write_file(root, name, header, rows):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(_field(r.get(h, "")) for h in header) + "\n")


def delivered(spark, root):
    files = {
        "in/a/2024-01-15/one.csv": (STANDARD, [_values(1), _values(2)]),
        "in/b c/2024-01-15/two.csv": (REORDERED, [_values(3)]),
        "in/c/2024-01-15/bad.csv": (NO_CURRENCY, [_values(4)]),
        "in/d/2024-01-15/empty.csv": (STANDARD, []),
    }
    for name, (header, rows) in files.items():
        write_file(root, name, header, rows)
    manifest = spark.createDataFrame(
        [(n, "x", dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 6), h) for n, (h, _) in files.items()],
        "file_name string, city string, delivery_week date, delivered_at timestamp_ntz, header array<string>")
    return manifest


def test_filter_period_is_half_open(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (7, 8, 14, 15)], "d date")
    got = [r[0].day for r in cleaning.filter_period(df, "d", dt.date(2024, 1, 8), dt.date(2024, 1, 15)).collect()]
    assert got == [8, 14]
