"""DuckDB reference queries for the healthcare jobs. Non-deterministic columns are excluded."""

from collections.abc import Callable

from lakewright.functions.sql import (
    count_where,
    date,
    flag,
    order_desc_nulls_last,
    mean,
    number,
    percentage,
    ratio,
    timestamp,
    title,
    utc_date,
    whole_number,
)
from lakewright.plans.healthcare.appointments import APPOINTMENTS
from lakewright.plans.healthcare.claims import CLAIMS
from lakewright.plans.healthcare.patients import PATIENTS
from lakewright.sources.datasets import Dataset

_CLAIM_CASTS = {
    date: "service_date submission_date processed_date",
    number: "billed_amount approved_amount denied_amount patient_responsibility",
    whole_number: "length_of_stay",
    timestamp: "last_modified_date",
}


def _cast_columns(table: str, casts: dict[Callable[[str], str], str]) -> str:
    replacements = ", ".join(
        f"{cast(name)} AS {name}"
        for cast, names in casts.items()
        for name in names.split()
    )
    return f"SELECT * REPLACE ({replacements}) FROM (SELECT nullif(COLUMNS(*), '') FROM {table})"


def _qualify_latest(dataset: Dataset) -> str:
    order_by = order_desc_nulls_last("last_modified_date", *dataset.columns)
    return f"QUALIFY row_number() OVER (PARTITION BY {dataset.columns[0]} ORDER BY {order_by}) = 1"


def _aggregate_by_each(table: str, columns: str, aggregates: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS split_by, {name}::VARCHAR AS split_value, {aggregates} FROM {table} GROUP BY {name}"
        for name in columns.split()
    )


_TYPED_PATIENTS = _cast_columns(
    "patients",
    {
        date: "date_of_birth",
        whole_number: "age",
        timestamp: "registration_date last_modified_date",
        "coalesce({}, 'Y')".format: "is_active",
    },
)
_TYPED_CLAIMS = f"""
SELECT * REPLACE (
    CASE WHEN claim_status = 'Denied' THEN coalesce(denial_reason, 'Reason not specified') ELSE 'N/A' END
    AS denial_reason
) FROM ({_cast_columns("claims", {**_CLAIM_CASTS, title: "claim_status"})})
"""
_APPOINTMENT_CASTS = {
    timestamp: "scheduled_date_time scheduled_end_date_time actual_end_date_time last_modified_date",
    whole_number: "patient_age duration_scheduled_mins duration_actual_mins wait_time_mins follow_up_days",
    flag: "is_telemedicine follow_up_required",
    number: "copay_amount",
    title: "appointment_type appointment_status",
}
_TYPED_APPOINTMENTS = f"""
SELECT * REPLACE (if(appointment_status = 'No Show', 'No-show', appointment_status) AS appointment_status)
FROM ({_cast_columns("appointments", _APPOINTMENT_CASTS)})
"""
_AFTER_INITIAL_WATERMARK = "last_modified_date > TIMESTAMPTZ '1900-01-01 00:00:00+00'"

PATIENTS_STAGING_PROFILE = f"""
SELECT count(*) AS total_rows, count(DISTINCT patient_id) AS unique_patients,
       {count_where("patient_id IS NULL")} AS null_patient_ids,
       {count_where(f"({whole_number('age')} BETWEEN 0 AND 120) IS NOT TRUE")} AS invalid_ages,
       {count_where("last_modified_date IS NULL")} AS null_watermarks,
       {count_where("upper(is_active) NOT IN ('Y', 'N')")} AS invalid_is_active
FROM (SELECT nullif(COLUMNS(*), '') FROM patients)
"""

PATIENTS_PROMOTE = f"SELECT * FROM ({_TYPED_PATIENTS}) WHERE patient_id IS NOT NULL AND last_modified_date IS NOT NULL"

_CURRENT_PATIENTS = f"SELECT * FROM ({PATIENTS_PROMOTE}) WHERE {_AFTER_INITIAL_WATERMARK} {_qualify_latest(PATIENTS)}"

BRONZE_PATIENTS_INCREMENTAL = f"""
SELECT *, least(greatest(year({utc_date("last_modified_date")}) - 2022, 1), 3)::INTEGER AS load_run,
       'Incremental' AS load_pattern
FROM ({_CURRENT_PATIENTS})
"""

SILVER_PATIENTS = f"""
SELECT * REPLACE (
           CASE lower(trim(gender, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE 'Unknown' END
               AS gender,
           upper(trim(state, ' ')) AS state, {title("insurance_type")} AS insurance_type,
           {flag("is_active")} AS is_active
       ),
       regexp_matches(primary_diagnosis, '^[A-Z][0-9]') AS icd10_valid
FROM ({_CURRENT_PATIENTS}) WHERE age BETWEEN 0 AND 120
"""

SILVER_CLAIMS = f"""
SELECT *, regexp_matches(diagnosis_code, '^[A-Z][0-9]') AS icd10_valid,
       coalesce(claim_status = 'Denied', false) AS is_denied,
       (submission_date - service_date)::INTEGER AS claim_lag_days
FROM ({_TYPED_CLAIMS})
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND billed_amount > 0
  AND (approved_amount IS NULL OR approved_amount <= billed_amount)
{_qualify_latest(CLAIMS)}
"""

SILVER_APPOINTMENTS = f"""
SELECT *, coalesce(appointment_status = 'No-show', false) AS is_no_show,
       CASE WHEN appointment_status = 'Completed' AND duration_scheduled_mins > 0
            THEN {ratio("duration_actual_mins", "duration_scheduled_mins", 2)} END AS efficiency_ratio
FROM ({_TYPED_APPOINTMENTS})
WHERE appointment_id IS NOT NULL AND patient_id IS NOT NULL AND scheduled_date_time IS NOT NULL
  AND coalesce(duration_scheduled_mins, 0) >= 0
{_qualify_latest(APPOINTMENTS)}
"""

WITH_SILVER = f"""
WITH silver_patients AS ({SILVER_PATIENTS}), silver_claims AS ({SILVER_CLAIMS}),
     silver_appointments AS ({SILVER_APPOINTMENTS})"""

SILVER_RULE_REPORT = f"""
{WITH_SILVER},
funnels AS (
    SELECT 'patients' AS table_name, ['null_id', 'null_modified', 'duplicate', 'invalid_age'] AS names,
           [count(*), count(patient_id), count(patient_id) FILTER (WHERE {_AFTER_INITIAL_WATERMARK}),
            count(DISTINCT patient_id) FILTER (WHERE {_AFTER_INITIAL_WATERMARK}),
            (SELECT count(*) FROM silver_patients)] AS sizes
    FROM ({_TYPED_PATIENTS})
    UNION ALL
    SELECT 'claims', ['null_id', 'null_patient', 'invalid_billed', 'approved_over_billed', 'duplicate'],
           [count(*), count(claim_id), count(both_ids), count(both_ids) FILTER (WHERE billed_amount > 0),
            count(both_ids) FILTER (WHERE billed_amount > 0 AND coalesce(approved_amount, 0) <= billed_amount),
            (SELECT count(*) FROM silver_claims)]
    FROM (SELECT *, claim_id || patient_id AS both_ids FROM ({_TYPED_CLAIMS}))
    UNION ALL
    SELECT 'appointments', ['null_id', 'null_patient', 'null_scheduled', 'negative_duration', 'duplicate'],
           [count(*), count(appointment_id), count(both_ids), count(both_ids || scheduled_date_time),
            count(both_ids || scheduled_date_time) FILTER (WHERE coalesce(duration_scheduled_mins, 0) >= 0),
            (SELECT count(*) FROM silver_appointments)]
    FROM (SELECT *, appointment_id || patient_id AS both_ids FROM ({_TYPED_APPOINTMENTS}))
)
SELECT table_name, rule_no::INTEGER AS rule_no, names[rule_no] AS rule_name, sizes[rule_no] AS rows_in,
       sizes[rule_no] - sizes[rule_no + 1] AS rows_dropped, sizes[rule_no + 1] AS rows_out
FROM (SELECT *, generate_subscripts(names, 1) AS rule_no FROM funnels)
"""

CLAIMS_CAST_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(nullif({name}, '')) AS missing_values,
           count({cast(name)}) AS readable_values, count(*) - missing_values - readable_values AS unreadable_values,
           (SELECT {name} FROM claims WHERE {name} <> '' AND {cast(name)} IS NULL
            GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS top_unreadable
    FROM claims
    """ for cast, names in _CLAIM_CASTS.items() for name in names.split())

_WITH_GOLD = f"""
{WITH_SILVER},
active_days AS (
    SELECT service_date AS d FROM silver_claims
    UNION SELECT {utc_date("scheduled_date_time")} FROM silver_appointments
),
dim_date AS (
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, year(d)::INTEGER AS calendar_year,
           month(d)::INTEGER AS month_no, monthname(d) AS month_name, monthname(d)[:3] AS month_short,
           quarter(d)::INTEGER AS quarter_no, 'Q' || quarter(d) || ' ' || year(d) AS quarter_name,
           (dayofweek(d) + 1)::INTEGER AS day_of_week, dayname(d) AS day_name, dayname(d)[:3] AS day_short,
           weekofyear(d)::INTEGER AS week_of_year, isodow(d) > 5 AS is_weekend, day(d + 1) = 1 AS is_month_end,
           quarter(d + 1) <> quarter(d) AS is_quarter_end, (year(d) + month(d) // 10)::INTEGER AS fiscal_year,
           (quarter(d) % 4 + 1)::INTEGER AS fiscal_quarter
    FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM active_days)
),
dim_patient AS (
    SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, patient_id, mrn, first_name, last_name,
           date_of_birth, age, gender, blood_type, ethnicity, state, zip_code, insurance_payer, insurance_payer_code,
           insurance_type, primary_diagnosis, primary_diagnosis_desc, specialty, is_active
    FROM silver_patients
),
dim_provider AS (
    SELECT dense_rank() OVER (ORDER BY provider_id) AS provider_key, provider_id, provider_name, provider_specialty
    FROM silver_claims WHERE provider_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY {order_desc_nulls_last("service_date", "claim_id")}) = 1
),
facility_states AS (
    SELECT facility_id, facility_state FROM silver_appointments WHERE facility_state IS NOT NULL
    GROUP BY facility_id, facility_state
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY count(*) DESC, facility_state) = 1
),
dim_facility AS (
    SELECT dense_rank() OVER (ORDER BY facility_id) AS facility_key, facility_id, facility_name, facility_type,
           facility_state
    FROM silver_claims LEFT JOIN facility_states USING (facility_id) WHERE facility_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY {order_desc_nulls_last("service_date", "claim_id")}) = 1
),
fact_claims AS (
    SELECT claim_id, patient_key, provider_key, facility_key, date_key, patient_id, provider_id, facility_id,
           service_date, billed_amount, approved_amount, denied_amount, patient_responsibility,
           approved_amount::DECIMAL(19,2) - patient_responsibility AS net_revenue_amount,
           denied_amount AS denial_impact_amount, length_of_stay, claim_lag_days, claim_status, is_denied,
           denial_reason, cpt_code, cpt_description, procedure_category, diagnosis_code, diagnosis_description,
           icd10_valid, is_inpatient, submission_date, processed_date
    FROM silver_claims LEFT JOIN dim_patient USING (patient_id) LEFT JOIN dim_provider USING (provider_id)
         LEFT JOIN dim_facility USING (facility_id) LEFT JOIN dim_date ON full_date = service_date
)"""

DIM_DATE = f"{_WITH_GOLD} SELECT * FROM dim_date"
DIM_PATIENT = f"{_WITH_GOLD} SELECT * FROM dim_patient"
DIM_PROVIDER = f"{_WITH_GOLD} SELECT * FROM dim_provider"
DIM_FACILITY = f"{_WITH_GOLD} SELECT * FROM dim_facility"
FACT_CLAIMS = f"{_WITH_GOLD} SELECT * FROM fact_claims"

FACT_ORPHAN_REPORT = _WITH_GOLD + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS foreign_key, count(*) AS fact_rows, count(*) - count({key}) AS orphan_rows,
           count(*) - count({natural_key}) AS null_source_rows, count({natural_key}) - count({key}) AS unmatched_rows,
           count(patient_key + provider_key + facility_key + date_key) AS complete_rows,
           coalesce((list(claim_id ORDER BY claim_id) FILTER (WHERE {key} IS NULL))[:5], []) AS example_claim_ids
    FROM fact_claims
    """
    for key, natural_key in (
        ("patient_key", "patient_id"),
        ("provider_key", "provider_id"),
        ("facility_key", "facility_id"),
        ("date_key", "service_date"),
    )
)

_TRACKED_ATTRIBUTES = "struct_pack(age, state, zip_code, insurance_payer, is_active)"
_EARLY_STAGING = f"FROM patients WHERE {timestamp('last_modified_date')} < TIMESTAMPTZ '2024-07-01 00:00:00+00'"

DIM_PATIENT_REFRESH = f"""
WITH first_build AS (
    SELECT patient_id, {_TRACKED_ATTRIBUTES} AS old FROM ({SILVER_PATIENTS.replace("FROM patients", _EARLY_STAGING)})
),
refresh AS (SELECT patient_id, {_TRACKED_ATTRIBUTES} AS new FROM ({SILVER_PATIENTS}))
SELECT row_number() OVER (ORDER BY old IS NULL, patient_id) AS patient_key, patient_id, unnest(coalesce(new, old)),
       CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'
            WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM first_build FULL JOIN refresh USING (patient_id)
"""

CALENDAR_COVERAGE = f"""
{_WITH_GOLD}
SELECT fiscal_year, fiscal_quarter, min(full_date) AS first_date, max(full_date) AS last_date,
       count(DISTINCT full_date) AS day_count, count(DISTINCT full_date) FILTER (WHERE is_weekend) AS weekend_days,
       count(claim_id) AS claims, {count_where("claim_id IS NULL")} AS days_without_claims
FROM dim_date FULL JOIN silver_claims ON full_date = service_date GROUP BY ALL
"""

REVENUE_BY_PAYER = f"""
{_WITH_GOLD}
SELECT insurance_payer, count(*) AS total_claims, sum(billed_amount) AS total_billed,
       sum(approved_amount) AS total_approved, sum(net_revenue_amount) AS net_revenue,
       sum(denied_amount) AS total_denied, {percentage("sum(denied_amount)", "sum(billed_amount)")} AS denial_rate_pct
FROM fact_claims JOIN dim_patient USING (patient_key) GROUP BY insurance_payer
"""

CLAIMS_BY_FACILITY_STATE = f"""
{_WITH_GOLD}
SELECT facility_state, facility_type, count(*) AS claims, sum(billed_amount) AS total_billed
FROM fact_claims JOIN dim_facility USING (facility_key) GROUP BY ALL
"""

MONTHLY_CLAIM_TREND = f"""
{_WITH_GOLD}
SELECT calendar_year, month_no, month_name, count(*) AS claims, sum(billed_amount) AS total_billed,
       sum(denied_amount) AS total_denied
FROM fact_claims JOIN dim_date USING (date_key) GROUP BY ALL
"""

TOP_DIAGNOSES = f"""
{WITH_SILVER}
SELECT (row_number() OVER (ORDER BY count(*) DESC, diagnosis_code NULLS LAST, diagnosis_description NULLS LAST))
           ::INTEGER AS rank_no,
       diagnosis_code, diagnosis_description, count(*) AS claims, sum(billed_amount) AS total_billed
FROM silver_claims GROUP BY diagnosis_code, diagnosis_description QUALIFY rank_no <= 5
"""

CLAIM_STATUS_SUMMARY = f"""
{WITH_SILVER}
SELECT claim_status, count(*) AS claims, sum(billed_amount) AS total_billed, {mean("billed_amount", 2)} AS avg_billed,
       {mean("approved_amount", 2)} AS avg_approved
FROM silver_claims GROUP BY claim_status
"""

DENIAL_RATE_BY_PAYER = f"""
{WITH_SILVER}
SELECT insurance_payer, count(*) AS total_claims, {count_where("is_denied")} AS denied_claims,
       {percentage("denied_claims", "total_claims")} AS denial_rate_pct
FROM silver_claims GROUP BY insurance_payer
"""

CLAIM_LAG_STATS = f"""
{WITH_SILVER}
SELECT count(*) AS claims, {mean("claim_lag_days", 1)} AS avg_lag_days, min(claim_lag_days) AS min_lag_days,
       max(claim_lag_days) AS max_lag_days
FROM silver_claims WHERE claim_lag_days >= 0
"""

EXACT_PATIENTS_PER_PROVIDER = """
SELECT provider_id, count(*) AS claim_rows, count(DISTINCT patient_id) AS patients
FROM claims WHERE provider_id <> '' AND patient_id <> '' GROUP BY ROLLUP (provider_id)
"""

APPOINTMENT_SHARES = f"""
{WITH_SILVER}
SELECT *, {percentage("appointments", "SELECT count(*) FROM silver_appointments")} AS share_pct
FROM ({_aggregate_by_each("silver_appointments", "appointment_status is_telemedicine", "count(*) AS appointments")})
"""

APPOINTMENT_HEADLINE_KPIS = f"""
{WITH_SILVER}
SELECT count(*) AS total_appointments, {count_where("is_no_show")} AS no_shows,
       {percentage("no_shows", "total_appointments")} AS no_show_rate_pct,
       count(efficiency_ratio) AS rated_appointments, {mean("efficiency_ratio", 2)} AS avg_efficiency,
       min(efficiency_ratio) AS min_efficiency, max(efficiency_ratio) AS max_efficiency
FROM silver_appointments
"""

WAIT_AND_COPAY_BY_TYPE = f"""
{WITH_SILVER}
SELECT appointment_type, count(*) AS appointments, {mean("wait_time_mins", 1)} AS avg_wait_mins,
       {mean("copay_amount", 2)} AS avg_copay
FROM silver_appointments WHERE appointment_status = 'Completed' GROUP BY appointment_type
"""

PATIENT_BASE_SPLITS = f"""
{WITH_SILVER}
{_aggregate_by_each("silver_patients", "is_active insurance_payer gender insurance_type icd10_valid", "count(*) AS patients")}
"""

VISITS_WITH_CLAIMS = f"""
{WITH_SILVER},
booked AS (
    SELECT patient_id, provider_id, {utc_date("scheduled_date_time")} AS encounter_date, count(*) AS bookings,
           {count_where("appointment_status = 'Completed'")} AS visits
    FROM silver_appointments WHERE provider_id IS NOT NULL GROUP BY ALL
),
billed AS (
    SELECT patient_id, provider_id, service_date AS encounter_date, count(*) AS bills, sum(billed_amount) AS amount
    FROM silver_claims WHERE provider_id IS NOT NULL AND service_date IS NOT NULL GROUP BY ALL
)
SELECT patient_id, provider_id, encounter_date, coalesce(bookings, 0) AS appointments, coalesce(visits, 0) AS completed,
       coalesce(bills, 0) AS claims, coalesce(amount, 0) AS total_billed,
       CASE WHEN visits > 0 THEN if(bills > 0, 'billed_visit', 'unbilled_visit')
            ELSE if(bills > 0, 'claim_without_visit', 'no_visit') END AS finding
FROM booked FULL JOIN billed USING (patient_id, provider_id, encounter_date)
"""

CALENDAR_YEAR_SUMMARY = f"""
{_WITH_GOLD}
SELECT calendar_year, min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS day_count,
       {count_where("NOT is_weekend")} AS weekdays, day_count - weekdays AS weekend_days
FROM dim_date GROUP BY calendar_year
"""

REVENUE_BY_FISCAL_QUARTER = f"""
{_WITH_GOLD}
SELECT fiscal_year, fiscal_quarter, provider_specialty, count(*) AS total_claims, sum(billed_amount) AS total_billed,
       sum(approved_amount) AS total_approved, sum(net_revenue_amount) AS net_revenue,
       sum(denied_amount) AS total_denied, {percentage("total_denied", "total_billed")} AS denial_rate_pct
FROM fact_claims LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_provider USING (provider_key)
GROUP BY fiscal_year, fiscal_quarter, provider_specialty
"""

DENIAL_REASONS_BY_PAYER = f"""
{WITH_SILVER}
SELECT insurance_payer, denial_reason, count(*) AS denied_claims, sum(billed_amount) AS total_billed,
       sum(denied_amount) AS total_denied, {mean("denied_amount", 2)} AS avg_denied
FROM silver_claims WHERE claim_status = 'Denied' GROUP BY insurance_payer, denial_reason
"""

FACILITY_OPERATIONS = f"""
{WITH_SILVER}
SELECT facility_id, count(*) AS appointments, {count_where("appointment_status = 'Completed'")} AS completed,
       {percentage(count_where("is_no_show"), "count(*)")} AS no_show_rate_pct,
       {percentage(count_where("is_telemedicine"), "count(*)")} AS telemedicine_pct,
       {mean("if(appointment_status = 'Completed', wait_time_mins, NULL)", 1)} AS avg_wait_mins,
       {mean("efficiency_ratio", 2)} AS avg_efficiency
FROM silver_appointments GROUP BY facility_id
"""

PATIENTS_TOP_DIAGNOSES = f"""
{WITH_SILVER}
SELECT (row_number() OVER (ORDER BY count(*) DESC, primary_diagnosis, primary_diagnosis_desc))::INTEGER AS rank_no,
       primary_diagnosis, primary_diagnosis_desc, count(*) AS patients
FROM silver_patients GROUP BY primary_diagnosis, primary_diagnosis_desc QUALIFY rank_no <= 5
"""
