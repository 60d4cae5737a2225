"""Plan properties: no Python in plans, pushed-down scans, partition independence."""

from __future__ import annotations

import os

import pytest

from kerbside.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_summary_prunes_columns(spark, small_dir):
    text = plan_text(q.weekly_summary(spark, small_dir))
    read = text[text.index("ReadSchema"):].split("\n")[0]
    for unused in ("address", "card_trans_id", "server_date", "end_date", "meter_desc"):
        assert unused not in read
    assert "meter_date" in read and "amount" in read


def test_staging_pushes_id_filters_to_the_scan(spark, small_dir):
    text = plan_text(q.staged_transactions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(system_id), IsNotNull(park_code), IsNotNull(meter_code)]" in text


@pytest.mark.parametrize("name", ["daily_terminal_facts", "weekly_summary", "duplicate_keys"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(q, name)(spark, odd_dir)
            cols = [c for c in df.columns if c != "loaded_at"]
            results.append(sorted(map(repr, df.select(*cols).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
