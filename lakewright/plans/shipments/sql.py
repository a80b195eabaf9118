"""DuckDB reference queries that define the expected output of the shipment jobs, excluding nondeterministic columns."""

from lakewright.functions.sql import count_where, order_desc_nulls_last, title, utc_date
from lakewright.plans.shipments.records import SHIPMENT_LOGS

_NEWEST_FIRST = order_desc_nulls_last("last_modified_date", *SHIPMENT_LOGS.columns)

_RECORDS_CTE = f"""
records AS (
    SELECT * REPLACE ({title("status")} AS status, coalesce(delay_reason, 'N/A') AS delay_reason),
           CASE WHEN shipment_id IS NULL THEN 'null_id'
                WHEN (weight_kg > 0) IS NOT TRUE THEN 'weight'
                WHEN (departure_date < estimated_arrival) IS NOT TRUE THEN 'dates'
                ELSE 'clean' END AS verdict
    FROM shipment_logs
)"""

# The watermark after a run is the running maximum modification time of valid records. Late-arriving rows need no
# filtering here because they never exceed the watermark.
_NIGHTLY_LOAD_CTES = f"""{_RECORDS_CTE},
nights AS (
    SELECT extract_date, max(last_modified_date) FILTER (WHERE verdict = 'clean') AS latest FROM records GROUP BY ALL
),
marks AS (
    SELECT extract_date,
           greatest(
               TIMESTAMPTZ '1900-01-01 00:00:00+00',
               max(latest) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ) AS watermark_start,
           greatest(watermark_start, latest) AS watermark_after
    FROM nights
),
runs AS (SELECT *, last_modified_date > watermark_start AS staged FROM records JOIN marks USING (extract_date)),
loaded AS (
    SELECT * EXCLUDE (verdict, watermark_after, staged) FROM runs WHERE staged AND verdict = 'clean'
    QUALIFY row_number() OVER (PARTITION BY shipment_id, extract_date ORDER BY {_NEWEST_FIRST}) = 1
),
final AS (SELECT * FROM loaded QUALIFY extract_date = max(extract_date) OVER (PARTITION BY shipment_id))"""

SHIPMENTS_INCREMENTAL_LOAD = f"WITH {_NIGHTLY_LOAD_CTES} SELECT * FROM final"

SHIPMENTS_RUN_LOG = f"""
WITH {_NIGHTLY_LOAD_CTES},
writes AS (
    SELECT extract_date, {count_where("is_new")} AS inserted, {count_where("NOT is_new")} AS updated
    FROM (SELECT *, extract_date = min(extract_date) OVER (PARTITION BY shipment_id) AS is_new FROM loaded)
    GROUP BY ALL
),
counts AS (
    SELECT extract_date,
           CASE WHEN bool_or(staged) THEN 'Success' ELSE 'No new records' END AS run_status,
           {count_where("NOT staged")} AS rows_late,
           {count_where("staged")} AS rows_staged,
           {count_where("staged AND verdict = 'null_id'")} AS dropped_null_id,
           {count_where("staged AND verdict = 'weight'")} AS dropped_weight,
           {count_where("staged AND verdict = 'dates'")} AS dropped_dates,
           {count_where("staged AND verdict = 'clean'")} AS rows_clean
    FROM runs GROUP BY extract_date
)
SELECT counts.*, coalesce(inserted, 0) AS rows_inserted, coalesce(updated, 0) AS rows_updated,
       (sum(coalesce(inserted, 0)) OVER (ORDER BY extract_date))::BIGINT AS table_rows,
       watermark_start AS watermark_before, watermark_after
FROM counts JOIN marks USING (extract_date) LEFT JOIN writes USING (extract_date)
"""

SHIPMENTS_RESTART_AFTER_STOP = f"""
WITH {_NIGHTLY_LOAD_CTES}
SELECT status, count(*) AS shipments, count(DISTINCT shipment_id) AS distinct_shipments,
       sum(weight_kg) AS total_weight_kg, max(last_modified_date) AS latest_modified,
       (SELECT max(watermark_after) FROM marks) AS watermark
FROM final GROUP BY status
"""

SHIPMENTS_TABLE_AS_OF = f"""
WITH {_NIGHTLY_LOAD_CTES},
earlier AS (
    SELECT * FROM loaded WHERE extract_date <= DATE '2025-03-28'
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY shipment_id)
)
SELECT shipment_id, earlier.status AS status_then, earlier.weight_kg AS weight_kg_then,
       earlier.last_modified_date AS modified_then, final.status AS status_now,
       final.last_modified_date AS modified_now, modified_now <> modified_then AS changed_since
FROM earlier JOIN final USING (shipment_id)
"""

SHIPMENTS_STREAM_UPSERT = f"""
WITH {_RECORDS_CTE}
SELECT * EXCLUDE (verdict) FROM records WHERE verdict = 'clean'
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {_NEWEST_FIRST}) = 1
"""

SHIPMENTS_STATUS_HISTORY = f"""
WITH {_RECORDS_CTE},
reports AS (
    SELECT shipment_id, last_modified_date AS valid_from, max(status) AS status
    FROM records WHERE verdict = 'clean' GROUP BY ALL
),
changes AS (
    SELECT * FROM reports
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY shipment_id ORDER BY valid_from)
)
SELECT shipment_id, (row_number() OVER in_order)::INTEGER AS version_no, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY shipment_id ORDER BY valid_from)
"""

SHIPMENTS_DAILY_STATUS = f"""
WITH history AS (SELECT *, {utc_date("valid_from")} AS first_day FROM ({SHIPMENTS_STATUS_HISTORY})),
days AS (SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY)) AS midnight FROM history),
ends AS (SELECT midnight::DATE AS as_of_date, timezone('UTC', midnight + INTERVAL 1 DAY) AS day_end FROM days)
SELECT as_of_date, status, count(*) AS shipments, {count_where("first_day = as_of_date")} AS entered_that_day
FROM ends JOIN history ON valid_from < day_end AND (valid_to IS NULL OR valid_to >= day_end)
GROUP BY as_of_date, status
"""

SHIPMENTS_NEXT_DELTA = """
WITH control AS (SELECT TIMESTAMPTZ '2025-03-26 23:59:59+00' AS mark),
pending AS (SELECT shipment_id FROM shipment_logs WHERE last_modified_date > (FROM control)),
known AS (SELECT shipment_id FROM shipment_logs WHERE last_modified_date <= (FROM control))
SELECT (FROM control) AS watermark, min(last_modified_date) AS earliest_modified,
       max(last_modified_date) AS watermark_ceiling, (SELECT count(*) FROM pending) AS rows_in_next_delta,
       (SELECT count(DISTINCT shipment_id) FROM pending ANTI JOIN known USING (shipment_id)) AS new_shipments,
       (SELECT count(DISTINCT shipment_id) FROM pending SEMI JOIN known USING (shipment_id)) AS updated_shipments
FROM shipment_logs
"""

SHIPMENTS_RECENTLY_MODIFIED = """
WITH latest AS (
    SELECT shipment_id, status, last_modified_date FROM shipment_logs WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY last_modified_date DESC, status DESC) = 1
)
SELECT (row_number() OVER (ORDER BY last_modified_date DESC, shipment_id))::INTEGER AS rank_no, *
FROM latest QUALIFY rank_no <= 10
"""
