"""Tests for healthcare and ledger reports, using small inputs and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from lakewright.plans.healthcare import clinical_reports, finance_reports
from lakewright.plans.ledger.balances import balances_as_of, reconcile_balances
from lakewright.plans.ledger.entries import ACCOUNTS, LEDGER_ENTRIES
from lakewright.plans.ledger.valuation import find_restatements
from tests.support.frames import create_df, create_input_df, to_sorted_tuples, parse_utc


def floats_to_decimals(*row):
    """Return the row with each float converted to a Decimal via its string representation."""
    return tuple(
        Decimal(str(value)) if isinstance(value, float) else value for value in row
    )


@pytest.fixture(scope="module")
def claims(spark):
    amount_columns = (
        "billed_amount",
        "approved_amount",
        "denied_amount",
        "patient_responsibility",
    )
    schema = "patient_id string, insurance_payer string, claim_status string, service_date date, claim_lag_days int, "
    rows = [
        floats_to_decimals(
            "P1", "A", "Paid", date(2024, 1, 31), 0, 100.01, 80.0, 0.0, 10.0
        ),
        floats_to_decimals(
            "P1", "A", "Paid", date(2024, 1, 1), 1, 100.0, None, None, None
        ),
        floats_to_decimals(
            "P2", "A", "Denied", date(2025, 1, 1), -3, 50.0, 0.0, 50.0, 0.0
        ),
        floats_to_decimals("P9", None, None, None, None, 7.0, None, None, None),
    ]
    df = create_df(
        spark,
        schema + ", ".join(f"{name} decimal(18,2)" for name in amount_columns),
        rows,
    )
    return df.selectExpr("*", "claim_status <=> 'Denied' AS is_denied")


def test_revenue_groups_by_patient_payer_and_excludes_unmatched_claims(spark, claims):
    patients = create_df(
        spark,
        "patient_id string, insurance_payer string",
        [("P1", "B"), ("P2", "B"), ("P3", "C")],
    )
    assert to_sorted_tuples(finance_reports.revenue_by_payer(claims, patients)) == [
        floats_to_decimals("B", 3, 250.01, 80.0, 70.0, 50.0, 20.0)
    ]


def test_averages_skip_nulls_and_round_half_up(claims):
    expected_summary = [
        (None, 1, 7, 7, None),
        ("Denied", 1, 50, 50, 0),
        floats_to_decimals("Paid", 2, 200.01, 100.01, 80),
    ]
    assert to_sorted_tuples(finance_reports.status_summary(claims)) == expected_summary
    assert to_sorted_tuples(finance_reports.lag_stats(claims)) == [
        floats_to_decimals(2, 0.5, 0, 1)
    ]


def test_denial_rate_uses_claim_counts_and_trend_skips_null_dates(claims):
    assert to_sorted_tuples(finance_reports.denial_rate_by_payer(claims)) == [
        floats_to_decimals(None, 1, 0, 0.0),
        floats_to_decimals("A", 3, 1, 33.3),
    ]
    expected_trend = [
        floats_to_decimals(2024, 1, "January", 2, 200.01, 0.0),
        floats_to_decimals(2025, 1, "January", 1, 50.0, 50.0),
    ]
    assert to_sorted_tuples(finance_reports.monthly_trend(claims)) == expected_trend


def test_wait_time_uses_completed_visits_and_no_show_rate_uses_all_appointments(spark):
    schema = """appointment_type string, appointment_status string, is_no_show boolean, wait_time_mins int,
        copay_amount decimal(18,2), efficiency_ratio decimal(18,2)"""
    rows = [
        floats_to_decimals("Check", "Completed", False, 10, 0.01, 0.5),
        floats_to_decimals("Check", "Completed", False, 15, 0.02, 1.25),
        floats_to_decimals("Check", "No-show", True, 99, 99.0, None),
    ]
    appointments = create_df(spark, schema, rows)
    assert to_sorted_tuples(clinical_reports.wait_and_copay_by_type(appointments)) == [
        floats_to_decimals("Check", 2, 12.5, 0.02)
    ]
    assert to_sorted_tuples(clinical_reports.appointment_kpis(appointments)) == [
        floats_to_decimals(3, 1, 33.3, 2, 0.88, 0.5, 1.25)
    ]


def make_ledger(spark, *entries):
    columns = ("entry_id", "account_id", "amount", "booked_at", "recorded_at")
    return create_input_df(
        spark,
        LEDGER_ENTRIES,
        [dict(zip(columns, floats_to_decimals(*entry))) for entry in entries],
        currency=" abc",
    )


def make_accounts(spark, *accounts):
    columns = ("account_id", "opening_balance", "closing_balance")
    return create_input_df(
        spark,
        ACCOUNTS,
        [dict(zip(columns, floats_to_decimals(*account))) for account in accounts],
    )


def test_reconciliation_reports_each_status(spark):
    ledger = make_ledger(
        spark, (1, 1, 5.0), (1, 1, 5.0), (2, 1, None), (3, 2, 1.0), (4, None, 2.0)
    )
    accounts = make_accounts(
        spark, (1, 10.0, 15.0), (2, 0.0, 1.01), (3, 4.0, 4.0), (4, 0.0, None)
    )
    assert to_sorted_tuples(reconcile_balances(ledger, accounts)) == [
        floats_to_decimals(None, 1, 2.0, None, None, "unknown_account"),
        floats_to_decimals(1, 2, 5.0, 5.0, 0.0, "matched"),
        floats_to_decimals(2, 1, 1.0, 1.01, -0.01, "mismatch"),
        floats_to_decimals(3, 0, 0.0, 0.0, 0.0, "no_entries"),
        floats_to_decimals(4, 0, 0.0, None, None, "no_balance"),
    ]


def test_balance_cutoff_is_exclusive_for_recorded_and_booked_times(spark):
    before_cutoff = parse_utc("2025-01-31 23:59:59")
    cutoff = parse_utc("2025-02-01")
    ledger = make_ledger(
        spark,
        (1, 1, 1.0, before_cutoff, before_cutoff),
        (2, 1, 20.0, before_cutoff, cutoff),
        (3, 1, 300.0, cutoff, cutoff),
    )
    balances = balances_as_of(ledger, make_accounts(spark, (1, 0.5)), [cutoff.date()])
    assert to_sorted_tuples(balances) == [
        floats_to_decimals(1, cutoff.date(), 1.5, 21.5, 1)
    ]


def test_restates_only_entries_booked_before_rate_correction_was_fetched(spark):
    nine_am, ten_am, noon = (
        parse_utc(f"2025-01-01 {hour:02}:00") for hour in (9, 10, 12)
    )
    schema = "currency string, as_of timestamp, fetched_at timestamp, response_id bigint, rate decimal(18,6)"
    quotes = create_df(
        spark,
        schema,
        [
            floats_to_decimals("ABC", nine_am, nine_am, 1, 8.0),
            floats_to_decimals("ABC", nine_am, noon, 2, 4.0),
        ],
    )
    ledger = make_ledger(spark, (1, 1, 1.0, ten_am), (2, 1, 1.0, noon))
    assert to_sorted_tuples(find_restatements(ledger, quotes)) == [
        floats_to_decimals(1, "ABC", ten_am, 8.0, 4.0, 0.13, 0.25)
    ]
