"""DuckDB reference queries that define the expected output of the meter jobs."""

from lakewright.functions.sql import count_where, order_desc_nulls_last, utc_date

METER_SPIKE_DETECTION = f"""
WITH settled AS (
    SELECT meter_id, read_at, kwh FROM meter_readings
    QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY {order_desc_nulls_last("received_at", "kwh")}) = 1
),
compared AS (
    SELECT *, (count(*) OVER baseline)::INTEGER AS baseline_count, avg(kwh) OVER baseline AS baseline_mean,
           sum(kwh) OVER baseline AS total, stddev_samp(kwh) OVER baseline AS deviation,
           max(kwh) OVER baseline AS highest, min(kwh) OVER baseline = highest AS flat
    FROM settled WHERE kwh >= 0
    WINDOW baseline AS (PARTITION BY meter_id ORDER BY read_at ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
)
SELECT meter_id, read_at, kwh, baseline_count, baseline_mean,
       CASE WHEN baseline_count >= 8 AND NOT flat THEN (kwh - baseline_mean) / deviation END AS z_score,
       CASE WHEN z_score > 3 OR (baseline_count >= 8 AND flat AND kwh > highest)
            THEN if(kwh * baseline_count >= 10 * total, 'spike', 'high') ELSE 'normal' END AS verdict
FROM compared
"""

METER_BILLABLE_USAGE = f"""
SELECT meter_id, {utc_date("read_at")} AS usage_date, count(*) AS readings,
       {count_where("verdict = 'spike'")} AS spikes,
       coalesce(sum(kwh) FILTER (WHERE verdict <> 'spike'), 0) AS billable_kwh, sum(kwh) - billable_kwh AS excluded_kwh,
       max(kwh) FILTER (WHERE verdict <> 'spike') AS peak_kwh, spikes > 0 AS investigate
FROM ({METER_SPIKE_DETECTION}) GROUP BY meter_id, usage_date
"""
