"""DuckDB reference queries for the expected output of the payment jobs."""

from lakewright.functions.sql import count_where, utc_month

_IBAN_PATTERN = "'[A-Z][A-Z][0-9][0-9][A-Z0-9]{11,30}'"


def _first_failed_rule_sql(iban: str) -> str:
    return f"""CASE WHEN coalesce({iban}, '') = '' THEN 'missing_iban'
                    WHEN NOT regexp_full_match({iban}, {_IBAN_PATTERN}) THEN 'malformed_iban'
                    WHEN coalesce(amount, 0) = 0 THEN 'invalid_amount' END"""


PAYMENTS_QUALITY_GATES = f"""
WITH checked AS (
    SELECT DISTINCT entry_id, {utc_month("recorded_at")} AS batch_month,
           regexp_full_match(beneficiary_iban, {_IBAN_PATTERN}) IS NOT TRUE AS bad_iban, coalesce(amount, 0) = 0 AS bad_amount,
           regexp_full_match(currency, '[A-Z][A-Z][A-Z]') IS NOT TRUE AS bad_currency
    FROM ledger_entries
)
SELECT batch_month, count(*) AS entry_count, {count_where("bad_iban")} AS failed_iban,
       {count_where("bad_amount")} AS failed_amount, {count_where("bad_currency")} AS warned_currency,
       {count_where("bad_iban OR bad_amount")} AS quarantined, quarantined * 5 > entry_count AS batch_failed,
       if(batch_failed, 0, entry_count - quarantined) AS gold_entries
FROM checked GROUP BY batch_month
"""

PAYMENTS_COMPLIANCE_REPORT = f"""
SELECT {utc_month("recorded_at")} AS batch_month, beneficiary_country, expectation, count(*) AS entries,
       count(DISTINCT account_id) AS accounts, min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM (
    SELECT *, 'failed_iban' AS expectation FROM ledger_entries
    WHERE regexp_full_match(beneficiary_iban, {_IBAN_PATTERN}) IS NOT TRUE
    UNION SELECT *, 'failed_amount' FROM ledger_entries WHERE coalesce(amount, 0) = 0
)
GROUP BY ALL
"""

PAYMENTS_QUARANTINE_RETRY = f"""
SELECT DISTINCT entry_id, {_first_failed_rule_sql("beneficiary_iban")} AS first_fault,
       translate(replace(beneficiary_iban, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS repaired_iban,
       {_first_failed_rule_sql("repaired_iban")} AS remaining_fault, remaining_fault IS NULL AS resolved
FROM ledger_entries WHERE first_fault IS NOT NULL
"""
