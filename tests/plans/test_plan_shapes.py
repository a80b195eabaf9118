"""Check physical plans for shuffle counts, predicate pushdown and column pruning, which drive cost on large tables."""

import re

import pytest

from lakewright.catalog import get_all_queries
from lakewright.operators.slicing import changed_since
from lakewright.plans.ledger.balances import reconcile_balances
from lakewright.plans.ledger.entries import ACCOUNTS, LEDGER_ENTRIES
from lakewright.plans.shipments.records import MODIFIED_COLUMN, SHIPMENT_LOGS
from tests.support.frames import get_physical_plan, parse_utc

MAX_SHUFFLES = {
    "athlete_rolling_fatigue": 2,
    "claim_status_summary": 2,
    "ledger_point_in_time": 3,
    "ledger_skewed_join": 2,
    "meter_billable_usage": 2,
    "patient_role_masking": 1,
    "shipments_recently_modified": 1,
    "visits_with_claims": 3,
    "vwap_windows": 3,
}


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_shuffle_count_is_within_limit_without_broadcasts(
    spark, data_dir, name, as_if_large
):
    plan = get_physical_plan(get_all_queries()[name](spark, data_dir))
    assert 0 < len(re.findall(r"\bExchange\b", plan)) <= MAX_SHUFFLES[name]
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_watermark_filter_is_pushed_down(spark, data_dir):
    changes = changed_since(
        SHIPMENT_LOGS.read(spark, data_dir), MODIFIED_COLUMN, parse_utc("2025-03-27")
    )
    assert (
        f"GreaterThan({MODIFIED_COLUMN},"
        in get_physical_plan(changes).partition("PushedFilters")[2]
    )


def test_reconciliation_prunes_unused_ledger_columns(spark, data_dir):
    reconciled = reconcile_balances(
        LEDGER_ENTRIES.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )
    assert (
        "ReadSchema: struct<entry_id:bigint,account_id:bigint,amount:decimal(18,2)>"
        in get_physical_plan(reconciled)
    )
