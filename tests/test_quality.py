"""Each check passes on the clean fixture and fails on its made-up defect."""

from __future__ import annotations

import datetime as dt

import pytest

from kerbside.operators import cleaning, marts, quality
from kerbside.schemas import BRONZE_HEADER
from tests import fixtures

LOAD = dt.datetime(2024, 1, 16, 6, 0)


def failures(rows):
    return {r[0]: r[2] for r in rows}


def gate(spark, rows=None, headers=None):
    found, _ = quality.gate_rules(fixtures.bronze(spark, rows), fixtures.manifest(spark, headers))
    return {(rule, table): n for rule, table, n in found}


def test_clean_fixture_passes_the_gate(spark):
    rows, count = quality.quality_gate(fixtures.bronze(spark), fixtures.manifest(spark))
    assert count == 6
    assert all(n == 0 for _, _, n in rows)
    assert len(rows) == 9


def test_header_only_fails_both_not_empty_rules(spark):
    got = gate(spark, rows=[])
    assert got[("not_empty", "meter_txns")] == 1 and got[("not_empty", "silver")] == 1


def test_missing_currency_header_fails_has_columns(spark):
    header = [h for h in BRONZE_HEADER if h != "CURRENCY"]
    got = gate(spark, headers={fixtures.FILE_A: header, fixtures.FILE_B: list(BRONZE_HEADER)})
    assert got[("has_columns", "meter_files")] == 1


def test_no_ids_anywhere(spark):
    rows = [fixtures.replace(fixtures.six_rows(), i, system_id=None, park_code=None, meter_code=None)[i]
            for i in range(6)]
    got = gate(spark, rows=rows)
    assert got[("any_ids", "meter_txns")] == 1 and got[("all_ids", "silver")] == 1


def test_null_system_ids_fail_all_ids_only(spark):
    rows = [fixtures.replace(fixtures.six_rows(), i, system_id=None)[i] for i in range(6)]
    got = gate(spark, rows=rows)
    assert got[("any_ids", "meter_txns")] == 0 and got[("all_ids", "silver")] == 1


@pytest.mark.parametrize("field", ["amount", "total_duration", "paid_duration", "free_duration"])
def test_negative_value(spark, field):
    value = -1.0 if field == "amount" else -1
    got = gate(spark, rows=fixtures.replace(fixtures.six_rows(), 0, **{field: value}))
    assert got[("non_negative", "meter_txns")] == 1


def test_paid_over_total(spark):
    got = gate(spark, rows=fixtures.replace(fixtures.six_rows(), 0, total_duration=3600, paid_duration=3601))
    assert got[("paid_not_over_total", "meter_txns")] == 1


def test_gate_names_every_failed_rule(spark):
    rows = fixtures.replace(fixtures.six_rows(), 0, amount=-1.0, total_duration=3600, paid_duration=3601)
    with pytest.raises(quality.QualityGateError) as err:
        quality.quality_gate(fixtures.bronze(spark, rows), fixtures.manifest(spark))
    assert "non_negative" in str(err.value) and "paid_not_over_total" in str(err.value)


def test_raw_methods_caught_before_normalising(spark):
    silver_like = fixtures.bronze(spark)
    got = quality.rule_table(silver_like, "raw", [("no_raw_methods", quality.forbidden_values("payment_mean", ["COINS", "CARD"]))])
    assert got.first()["failures"] == 3


def test_swapped_silver_columns(spark):
    silver = cleaning.to_silver(fixtures.bronze(spark))
    cols = list(silver.columns)
    cols[0], cols[1] = cols[1], cols[0]
    got = failures(quality.silver_output_checks(silver.select(*cols)).collect())
    assert got["columns_equal"] == 1
    assert failures(quality.silver_output_checks(silver).collect()) == {"columns_equal": 0, "not_empty": 0, "all_ids": 0}


def model_failures(spark, rows):
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark, rows)))
    partials = marts.daily_partials(staged)
    models = marts.star_schema(staged, partials, LOAD)
    direct = {(r["model"], r["column_name"], r["test"]): r["failures"]
              for r in quality.model_checks(models).collect()}
    rolled = {(r["model"], r["column_name"], r["test"]): r["failures"]
              for r in quality.model_checks(models, partials=partials).collect()}
    assert direct == rolled
    assert len(direct) == 22
    return direct


def test_model_checks_pass_on_clean_fixture(spark):
    got = model_failures(spark, fixtures.six_rows())
    assert all(n == 0 for n in got.values())


def test_invalid_date_fails_not_null(spark):
    got = model_failures(spark, fixtures.replace(fixtures.six_rows(), 0, meter_date="31/02/2024 10:00"))
    assert got[("staged_transactions", "terminal_timestamp", "not_null")] == 1
    assert got[("daily_payment_facts", "transaction_date", "not_null")] == 1


def test_repeated_row_fails_unique(spark):
    rows = fixtures.six_rows()
    got = model_failures(spark, rows + [rows[0]])
    assert got[("staged_transactions", "system_id", "unique")] == 1


def test_changed_address_splits_terminal(spark):
    got = model_failures(spark, fixtures.replace(fixtures.six_rows(), 1, address="1 Main St (relocated), A"))
    assert got[("dim_terminals", "terminal_pk", "unique")] == 1


def test_unknown_method_fails_accepted_values(spark):
    got = model_failures(spark, fixtures.replace(fixtures.six_rows(), 4, system_id=5))
    assert got[("daily_payment_facts", "payment_method", "accepted_values")] == 1


def test_orphan_terminals(spark):
    staged = cleaning.stage_transactions(cleaning.to_silver(fixtures.bronze(spark)))
    parks = marts.dim_parks(staged, LOAD).filter("park_id <> 1002")
    orphans = quality.orphans(marts.dim_terminals(staged, LOAD), "park_id", parks, "park_id")
    assert [r["terminal_pk"] for r in orphans.collect()] == ["1-1002"]


def test_row_rule_violations_list_each_rule(spark):
    rows = fixtures.replace(fixtures.six_rows(), 0, amount=-1.0, meter_date="31/02/2024 10:00")
    rows = fixtures.replace(rows, 4, park_code=None, meter_code=None)
    got = sorted((r["rule"], r["system_id"]) for r in quality.row_rule_violations(fixtures.bronze(spark, rows)).collect())
    assert got == [("bad_meter_date", 1), ("negative_value", 1), ("no_ids", None)]


def test_duplicate_keys_count_versions(spark):
    rows = fixtures.six_rows()
    resent = fixtures.replace(rows, 0, source_file="incoming/a/2024-01-22/meters.csv")[0]
    corrected = fixtures.replace(rows, 0, amount=1.5, source_file="incoming/a/2024-01-22/fix.csv")[0]
    got = quality.duplicate_keys(fixtures.bronze(spark, rows + [resent, corrected])).collect()
    assert [tuple(r) for r in got] == [(1, 3, 2)]


def test_null_counts_cover_every_column(spark):
    got = {r["column_name"]: (r["null_rows"], r["total_rows"]) for r in quality.null_counts(fixtures.bronze(spark)).collect()}
    assert len(got) == 22
    assert got["system_id"] == (1, 6) and got["meter_code"] == (1, 6) and got["card_trans_id"] == (0, 6)


def test_exists_probe(spark):
    b = fixtures.bronze(spark)
    assert quality.exists(b, "payment_mean = 'App'")
    assert not quality.exists(b, "amount < 0")


def test_spine_has_no_gaps_and_covers_every_transaction_day(spark, odd_dir):
    from kerbside.plans import queries as q

    days = [r["date_day"] for r in q.date_spine(spark, odd_dir).orderBy("date_day").collect()]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    staged = q.staged_transactions(spark, odd_dir)
    tx_days = {r[0] for r in staged.selectExpr("CAST(terminal_timestamp AS DATE)").distinct().collect() if r[0]}
    assert min(tx_days) == days[0] and max(tx_days) == days[-1] and tx_days <= set(days)


def test_versions_differ_where_a_null_moves_between_columns(spark):
    rows = fixtures.six_rows()
    a = fixtures.replace(rows, 0, total_duration=None, paid_duration=3600)[0]
    b = fixtures.replace(rows, 0, total_duration=3600, paid_duration=None)[0]
    found = quality.duplicate_keys(fixtures.bronze(spark, [a, b, b])).collect()
    assert [(r["occurrences"], r["versions"]) for r in found] == [(3, 2)]


def test_frequent_values_within_their_error(spark):
    # Made-up rows: half share a description, the others have one each.
    rows = [fixtures.row(k, "A", 1, "08/01/2024 00:00", "CARD", 5.0 if k % 3 else 12.345, 60, None, meter_desc="test" if k % 2 else f"d{k}")
            for k in range(30_000)]
    found = {(r.column_name, r.value): r.approx_rows for r in quality.frequent_values(fixtures.bronze(spark, rows), tracked=5000).collect()}
    assert abs(found.pop(("meter_desc", "test")) - 15_000) <= 30
    assert found[("amount", "12.345")] == 10_000 and found[("amount", "5.0")] == 20_000 and found[("card_trans_id", "")] == 30_000
    assert not any(c in ("system_id", "meter_desc", "paid_duration") for c, _ in found)
