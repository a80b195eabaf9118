"""DuckDB reference queries for the privacy jobs. Ciphertexts and pseudonyms are non-deterministic and omitted."""

from lakewright.functions.sql import count_where, mean
from lakewright.plans.healthcare.sql import WITH_SILVER


def _mask_except_last_four_sql(value: str) -> str:
    return f"if(length({value}) > 4, repeat('*', length({value}) - 4) || {value}[-4:], repeat('*', length({value})))"


PATIENT_COLUMN_ENCRYPTION = f"{WITH_SILVER} SELECT patient_id, state, ssn, insurance_member_id FROM silver_patients"

PATIENT_ROLE_MASKING = f"""
{WITH_SILVER}
SELECT 'clinician' AS reader_role, patient_id, last_name, date_of_birth, ssn, phone_number, email, state,
       primary_diagnosis
FROM silver_patients
UNION ALL
SELECT 'billing', patient_id, last_name, date_of_birth, {_mask_except_last_four_sql("ssn")}, {_mask_except_last_four_sql("phone_number")},
       CASE WHEN email LIKE '%@%' THEN '***@' || string_split(email, '@')[-1] WHEN email IS NOT NULL THEN '***' END,
       state, NULL
FROM silver_patients
UNION ALL
SELECT 'analyst', patient_id, NULL, make_date(year(date_of_birth), 1, 1), NULL, NULL, NULL, state, primary_diagnosis
FROM silver_patients
"""

CLAIMS_PSEUDONYMISE = f"""
{WITH_SILVER}
SELECT claim_id, count(*) OVER (PARTITION BY patient_id) AS patient_claims, service_date, diagnosis_code, billed_amount
FROM silver_claims
"""

_TEXT_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * "
    f"FROM (UNPIVOT (SELECT {columns} FROM {table}) ON * INTO NAME column_name VALUE v)"
    for table, columns in (
        ("patients", "*"),
        ("claims", "*"),
        ("appointments", "*"),
        ("ledger_entries", "currency, beneficiary_iban, beneficiary_country, memo"),
    )
)
_HAS_EMAIL = r"regexp_matches(v, '[[:alnum:]]@[[:alnum:].-]+\.[[:alpha:]]{2}')"
_HAS_SSN = r"regexp_matches(v, '(^|\D)\d{3}-\d{2}-\d{4}($|\D)')"
_HAS_PHONE = r"regexp_matches(v, '(^|\D)\d{3}\)?[ .-]\d{3}[ .-]\d{4}($|\D)')"

PII_COLUMN_SCAN = f"""
WITH text_columns AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('patients', 'claims', 'appointments', 'ledger_entries') AND data_type = 'VARCHAR'
)
SELECT table_name, column_name, {count_where("v <> ''")} AS filled_values, {count_where(_HAS_EMAIL)} AS email_values,
       {count_where(_HAS_SSN)} AS ssn_values, {count_where(_HAS_PHONE)} AS phone_values,
       email_values + ssn_values + phone_values > 0 AS has_pii
FROM text_columns LEFT JOIN ({_TEXT_CELLS}) USING (table_name, column_name) GROUP BY table_name, column_name
"""

RESEARCH_ANONYMOUS_AGGREGATE = f"""
{WITH_SILVER}
SELECT state, gender, age // 20 * 20 AS age_band, count(DISTINCT patient_id) AS patients, count(*) AS claims,
       {mean("billed_amount", 2)} AS avg_billed
FROM silver_claims JOIN silver_patients USING (patient_id)
GROUP BY state, gender, age_band HAVING count(DISTINCT patient_id) >= 5
"""
