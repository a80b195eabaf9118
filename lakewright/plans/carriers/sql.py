"""DuckDB reference queries that define the expected output of the carrier jobs."""

from lakewright.functions.sql import count_where, percentage, text, timestamp, utc_date

_LEGS = f"""
parsed AS (
    SELECT response_id, carrier_name, try_cast(body AS JSON) -> 'shipment' AS shipment FROM carrier_responses
),
snapshots AS (
    SELECT {text("shipment ->> 'id'")} AS shipment_id, {timestamp("shipment ->> 'updated_at'")} AS updated_at, *
    FROM parsed WHERE shipment_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, response_id DESC) = 1
),
raw_legs AS (
    SELECT shipment_id, unnest(items) AS leg, generate_subscripts(items, 1)::INTEGER AS leg_no
    FROM (SELECT shipment_id, json_extract(shipment, '$.legs[*]') AS items FROM snapshots)
),
legs AS (
    SELECT *, {timestamp("leg ->> 'planned_arrival'")} AS planned_arrival,
           {timestamp("leg ->> 'actual_arrival'")} AS actual_arrival
    FROM raw_legs
)"""

CARRIER_JSON_FLATTEN = f"""
WITH {_LEGS},
leg_events AS (
    SELECT shipment_id, leg_no, unnest(items) AS event, generate_subscripts(items, 1)::INTEGER AS event_no
    FROM (SELECT shipment_id, leg_no, json_extract(leg, '$.events[*]') AS items FROM legs)
)
SELECT shipment_id, leg_no, event_no, carrier_name, updated_at, {text("shipment ->> 'status'")} AS shipment_status,
       {text("leg ->> 'from'")} AS from_port, {text("leg ->> 'to'")} AS to_port,
       {text("leg ->> 'mode'")} AS transport_mode, planned_arrival, actual_arrival,
       {text("event ->> 'code'")} AS event_code, {timestamp("event ->> 'at'")} AS event_at,
       {text("event ->> 'note'")} AS event_note
FROM snapshots LEFT JOIN legs USING (shipment_id) LEFT JOIN leg_events USING (shipment_id, leg_no)
"""

CARRIER_DELAY_ALERTS = f"""
WITH {_LEGS},
counts AS (
    SELECT carrier_name, {utc_date("planned_arrival")} AS planned_date, count(*) AS due_legs,
           {count_where("actual_arrival IS NULL OR actual_arrival > planned_arrival")} AS delayed_legs
    FROM snapshots JOIN legs USING (shipment_id)
    WHERE planned_arrival IS NOT NULL AND (actual_arrival IS NOT NULL OR planned_arrival < updated_at)
    GROUP BY ALL
)
SELECT *, {percentage("delayed_legs", "due_legs")} AS delay_rate_pct, delayed_legs * 5 > due_legs AS breached
FROM counts
"""
