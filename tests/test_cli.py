"""The command line runs named queries and jobs in the current session."""

from __future__ import annotations

import os

from kerbside.__main__ import _query_names, main
from tests import fixtures


def test_query_command_writes_rows(spark, small_dir, scratch):
    out = os.path.join(scratch, "weekly")
    assert main(["query", "weekly_summary", "--data", small_dir, "--out", out, "--as-of", "2024-06-19"]) == 0
    assert spark.read.parquet(out).count() > 0
    spark.conf.unset("kerbside.as_of")
    assert "late_arrivals" in _query_names() and "star_models" not in _query_names()


def test_silver_command_gates_and_writes(spark, scratch):
    data = os.path.join(scratch, "data")
    fixtures.bronze(spark).write.parquet(os.path.join(data, "meter_txns.parquet"))
    fixtures.manifest(spark).write.parquet(os.path.join(data, "meter_files.parquet"))
    out = os.path.join(scratch, "silver")
    assert main(["silver", "--data", data, "--out", out, "--by-week"]) == 0
    assert spark.read.parquet(out).count() == 6


def test_silver_command_from_delivered_csv(spark, scratch):
    from kerbside.schemas import BRONZE_COLUMNS, BRONZE_HEADER
    from tests.test_sources import write_file

    rows = fixtures.six_rows()
    root = os.path.join(scratch, "files")
    for name in (fixtures.FILE_A, fixtures.FILE_B):
        chunk = [r for r in rows if r[-1] == name]
        write_file(root, name, list(reversed(BRONZE_HEADER)),
                   [{h: ("" if v is None else str(v)) for h, v in zip(BRONZE_HEADER, r[:21])} for r in chunk])
    data = os.path.join(scratch, "data")
    fixtures.manifest(spark, {fixtures.FILE_A: list(reversed(BRONZE_HEADER)),
                              fixtures.FILE_B: list(reversed(BRONZE_HEADER))}).write.parquet(
        os.path.join(data, "meter_files.parquet"))
    out = os.path.join(scratch, "silver")
    assert main(["silver", "--data", data, "--delivered", root, "--out", out]) == 0
    from kerbside.operators import cleaning
    from tests.compare import sort_rows

    want = cleaning.to_silver(fixtures.bronze(spark))
    got = spark.read.parquet(out)
    text = [c for c, t in want.dtypes if t == "string"]
    assert sort_rows(got.collect()) == sort_rows(
        want.selectExpr(*[f"nullif({c}, '') AS {c}" if c == "banking_id" else c for c in want.columns]).collect())
    assert set(BRONZE_COLUMNS) and text
