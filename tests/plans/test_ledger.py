"""Tests for ledger migration, payment quality gates and quarantine across runs. All IBANs and malformed responses are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from lakewright.plans.ledger.entries import LEDGER_ENTRIES
from lakewright.plans.ledger.migration import LedgerMigration
from lakewright.plans.ledger.rates import FX_RESPONSES, publish_rates
from lakewright.plans.payments.gates import PaymentQualityGates
from lakewright.plans.payments.quarantine import PaymentQuarantine
from tests.support.frames import (
    create_df,
    create_input_df,
    to_sorted_tuples,
    parse_utc,
    values,
)

IBAN = "ZZ00TEST000000000001"
MARCH = date(2025, 3, 1)


def entry(entry_id, booked=1, recorded=1, **overrides):
    timestamps = {
        "booked_at": parse_utc(f"2025-0{booked}-01"),
        "recorded_at": parse_utc(f"2025-0{recorded}-01"),
    }
    return {"entry_id": entry_id, **timestamps, **overrides}


@pytest.fixture
def ledger(spark):
    return lambda *rows: create_input_df(
        spark,
        LEDGER_ENTRIES,
        rows,
        amount=Decimal(1),
        currency="USD",
        beneficiary_iban=IBAN,
    )


def test_cutover_requires_fully_synced_source(warehouse, ledger):
    rows = [
        entry(1),
        entry(1),
        entry(2, booked=2, recorded=2),
        entry(3, booked=1, recorded=3),
    ]
    migration = LedgerMigration(ledger(*rows), warehouse, MARCH)
    migration.copy_history(max_batches=1)
    with pytest.raises(RuntimeError):
        migration.sync()
    migration.copy_history()
    migration.sync()

    resumed_migration = LedgerMigration(
        ledger(*rows, entry(4, booked=2, recorded=4)), warehouse, MARCH
    )
    assert (
        values(resumed_migration.cut_over(), "is_match") == [False, True]
        and not resumed_migration.is_cut_over()
    )
    for step in (
        resumed_migration.copy_history,
        resumed_migration.sync,
        resumed_migration.sync,
    ):
        step()
    assert (
        values(resumed_migration.cut_over(), "is_match") == [True, True]
        and resumed_migration.is_cut_over()
    )
    assert values(resumed_migration.target.read(), "entry_id") == [1, 1, 2, 3, 4]


def test_invalid_fx_responses_are_quarantined_with_reason(spark, warehouse):
    valid_body = '{"base": "USD", "as_of": "2025-01-01T00:00:00Z", "rates": {"ABC": 1.2345675, "NIL": 0}}'
    bodies = [
        valid_body,
        valid_body[:-1],
        valid_body.replace("USD", "EUR"),
        valid_body.replace("2025", "soon"),
    ]
    responses = create_df(
        spark,
        FX_RESPONSES.schema,
        [(i, parse_utc("2025-01-01"), body) for i, body in enumerate(bodies)],
    )
    assert to_sorted_tuples(
        publish_rates(responses, warehouse), "currency", "rate"
    ) == [("ABC", Decimal("1.234568"))]
    reasons = to_sorted_tuples(
        warehouse.table("quarantine/fx_responses").read(), "response_id", "reason"
    )
    assert reasons == [(1, "not_json"), (2, "wrong_base"), (3, "no_time")]


def test_fx_parsing_keeps_last_duplicate_key_and_rejects_trailing_text(
    spark, warehouse
):
    body = '{"base":"EUR","base":"USD","as_of":"2025-01-01T00:00:00Z","rates":{"ABC":1,"XYZ":3,"ABC":2}}'
    responses = create_df(
        spark,
        FX_RESPONSES.schema,
        [
            (1, parse_utc("2025-01-01"), body),
            (2, parse_utc("2025-01-02"), body + "}]x"),
        ],
    )
    assert to_sorted_tuples(
        publish_rates(responses, warehouse), "currency", "rate"
    ) == [("ABC", 2), ("XYZ", 3)]
    assert to_sorted_tuples(
        warehouse.table("quarantine/fx_responses").read(), "response_id", "reason"
    ) == [(2, "not_json")]


def test_quality_gates_warn_drop_and_fail(warehouse, ledger):
    multi_failure_entry = entry(5, beneficiary_iban=None, amount=None)
    passing_batch = [
        entry(1, currency="usd"),
        entry(2),
        entry(3),
        entry(4),
        entry(4),
        multi_failure_entry,
    ]
    failing_batch = [entry(6, recorded=2), entry(7, recorded=2, amount=Decimal(0))]
    gates = PaymentQualityGates(warehouse)
    for _ in range(2):
        assert to_sorted_tuples(
            gates.run(ledger(*passing_batch, *failing_batch)),
            "batch_failed",
            "gold_entries",
        ) == [(False, 4), (True, 0)]
    assert values(gates.gold.read(), "entry_id") == [1, 2, 3, 4]
    quarantined = to_sorted_tuples(gates.quarantine.read(), "entry_id", "failed")
    assert quarantined == [
        (5, ["failed_iban", "failed_amount"]),
        (7, ["failed_amount"]),
    ]
    assert gates.metrics.count() == 4


def test_repaired_payment_is_released_once(warehouse, ledger):
    raw_iban = "zz00 test 0000 0000 0001"
    entries = ledger(
        entry(1), entry(2, beneficiary_iban=raw_iban), entry(3, beneficiary_iban="  ")
    )
    quarantine = PaymentQuarantine(warehouse)
    quarantine.load(entries)
    assert quarantine.retry() == 1
    quarantine.load(entries)
    assert quarantine.retry() == 0
    assert to_sorted_tuples(quarantine.gold.read(), "entry_id", "beneficiary_iban") == [
        (1, IBAN),
        (2, IBAN),
    ]
    quarantined = to_sorted_tuples(
        quarantine.held.read(),
        "entry_id",
        "beneficiary_iban",
        "remaining_fault",
        "resolved",
    )
    assert quarantined == [(2, raw_iban, None, True), (3, "  ", "missing_iban", False)]
