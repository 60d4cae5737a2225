"""Every query with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from kerbside.plans import queries as q
from kerbside.plans.reference_sql import REFERENCE_SQL, STAMP_COLUMNS
from tests.compare import assert_same

ORDERED = {"weekly_summary", "shifted_week_summary", "latest_report", "silver_to_weekly_report"}

QUERIES = {
    "weekly_backfill": q.weekly_backfill,
}


def query_for(name):
    return QUERIES.get(name) or getattr(q, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_query_matches_reference(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = query_for(name)(spark, data_dir)
    assert_same(df, data_dir, REFERENCE_SQL[name], ordered=name in ORDERED, drop=STAMP_COLUMNS)
