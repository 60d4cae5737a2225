"""Property tests: Spark expressions against plain-Python restatements.

Inputs are generated, including odd texts and boundary numbers; each test
evaluates a whole generated batch in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.functions import duration_label, parse_day_first, ratio_half_up, stable_code, whole_minutes

SHAPE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}")


def python_parse(text):
    if text is None or not SHAPE.fullmatch(text):
        return None
    date, time = text.split(" ")
    d, m, y = (int(x) for x in date.split("/"))
    h, mi = (int(x) for x in time.split(":"))
    try:
        return dt.datetime(y, m, d, h, mi)
    except ValueError:
        return None


numbers = st.integers(min_value=0, max_value=99)
times = st.one_of(
    st.builds(lambda d, m, y, h, mi, pad: (f"{d:02d}/{m:02d}/{y} {h:02d}:{mi:02d}" if pad
                                          else f"{d}/{m}/{y} {h}:{mi}"),
              numbers, numbers, st.integers(min_value=1, max_value=9999), numbers, numbers, st.booleans()),
    st.text(alphabet="0123456789/: -T", max_size=20),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(times, min_size=1, max_size=300))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [python_parse(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-10**7, max_value=10**7)), min_size=1, max_size=300))
def test_labels_and_minutes_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s int")
    got = [(r[0], r[1]) for r in df.select(whole_minutes("s"), duration_label("s")).collect()]
    for v, (minutes, label) in zip(values, got):
        assert minutes == (None if v is None else v // 60)
        s = 0 if v is None else v
        h = s // 3600
        r = int(Decimal(s) % 3600)          # remainder with the sign of s
        m = r // 60                          # floored, as floor(r / 60)
        assert label == f"{h} h {m} m", (v, label)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="abcdeóáIRL_ ", min_size=1, max_size=12), min_size=1, max_size=100))
def test_stable_codes_match_python(spark, towns):
    df = spark.createDataFrame([(t,) for t in towns], "t string")
    got = [r[0] for r in df.select(stable_code("t")).collect()]
    assert got == [int(hashlib.md5(t.encode("utf-8")).hexdigest()[:4], 16) % 9000 + 1000 for t in towns]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=-10**12, max_value=10**12), st.integers(min_value=0, max_value=10**6),
                          st.sampled_from([0, 1, 2])), min_size=1, max_size=200))
def test_ratio_half_up_matches_decimal(spark, cases):
    rows = [(Decimal(t).scaleb(-6), n, p) for t, n, p in cases]
    df = spark.createDataFrame([(t, n) for t, n, _ in rows], "t decimal(20,6), n bigint")
    for places in (0, 1, 2):
        got = [r[0] for r in df.select(ratio_half_up("t", "n", places)).collect()]
        for (t, n, _), g in zip(rows, got):
            want = None if n == 0 else (t / Decimal(n)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
            assert g == want, (t, n, places, g, want)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2090, 12, 31)), min_size=1, max_size=200))
def test_week_labels_round_trip_through_the_pointer_rules(spark, days):
    from kerbside.functions import folder_name_for
    from kerbside.operators.deliveries import parse_pointer_sql

    mondays = [d - dt.timedelta(days=d.weekday()) for d in days]
    bodies = [f'{{"folder_name": "{folder_name_for(m)}"}}' for m in mondays]
    shifted = [f'{{"folder_name": "{folder_name_for(m + dt.timedelta(days=1))}"}}' for m in mondays]
    p = parse_pointer_sql("body")
    df = spark.createDataFrame([(b, s) for b, s in zip(bodies, shifted)], "body string, other string")
    got = df.selectExpr(f"{p['week_start']} AS w", f"{p['valid']} AS ok",
                        f"{parse_pointer_sql('other')['valid']} AS other_ok").collect()
    assert [r["w"] for r in got] == mondays
    assert all(r["ok"] for r in got) and not any(r["other_ok"] for r in got)
