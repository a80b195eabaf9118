"""DuckDB reference queries for the tracker jobs. The fatigue score is omitted because it is a policy choice."""


def _numeric_field_sql(key: str) -> str:
    is_number = f"json_type(document, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN (document ->> '{key}')::DOUBLE END"


def _renamed_field_sql(key: str, legacy_key: str) -> str:
    return f"if(list_contains(field_names, '{key}'), {_numeric_field_sql(key)}, {_numeric_field_sql(legacy_key)})"


_READINGS_CTES = f"""
chosen AS (
    SELECT *, try_cast(payload AS JSON) AS document, list_sort(json_keys(document)) AS field_names
    FROM tracker_messages WHERE message_kind = 'reading' AND json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY tracker_id, sent_at ORDER BY payload DESC, match_id DESC, firmware DESC) = 1
),
readings AS (
    SELECT tracker_id, sent_at, match_id, firmware, {_numeric_field_sql("x")} AS x, {_numeric_field_sql("y")} AS y,
           {_renamed_field_sql("speed", "spd")} AS speed, {_renamed_field_sql("heart_rate", "hr")} AS heart_rate,
           {_numeric_field_sql("accel")} AS accel, {_numeric_field_sql("batt")} AS batt, {_numeric_field_sql("skin_temp")} AS skin_temp
    FROM chosen
)"""
_MEAN_HEART_RATE = "avg(heart_rate) FILTER (WHERE heart_rate > 0)"
_ON_PITCH = "x BETWEEN 0 AND 105 AND y BETWEEN 0 AND 68"

TRACKER_DRIFT_INGEST = f"WITH {_READINGS_CTES} SELECT * FROM readings"

TRACKER_SCHEMA_HISTORY = f"""
WITH {_READINGS_CTES},
marked AS (
    SELECT *, field_names IS DISTINCT FROM lag(field_names) OVER (PARTITION BY tracker_id ORDER BY sent_at) AS opens
    FROM chosen
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY tracker_id ORDER BY sent_at) AS version_no FROM marked),
versions AS (
    SELECT tracker_id, version_no, min(sent_at) AS valid_from, count(*) AS n, field_names FROM numbered GROUP BY ALL
),
linked AS (
    SELECT *, lead(valid_from) OVER in_order AS valid_to, coalesce(lag(field_names) OVER in_order, []) AS earlier
    FROM versions WINDOW in_order AS (PARTITION BY tracker_id ORDER BY version_no)
),
changed AS (
    SELECT *, [f FOR f IN field_names IF NOT list_contains(earlier, f)] AS appeared,
           [f FOR f IN earlier IF NOT list_contains(field_names, f)] AS vanished
    FROM linked
),
paired AS (
    SELECT *, [p FOR p IN [['heart_rate', 'hr'], ['hr', 'heart_rate'], ['spd', 'speed'], ['speed', 'spd']]
               IF list_contains(vanished, p[1]) AND list_contains(appeared, p[2])] AS pairs
    FROM changed
)
SELECT tracker_id, version_no::INTEGER AS version_no, valid_from, valid_to, n AS readings, field_names,
       [f FOR f IN appeared IF NOT list_contains(flatten(pairs), f)] AS added_fields,
       [p[1] || '>' || p[2] FOR p IN pairs] AS renamed_fields,
       [f FOR f IN vanished IF NOT list_contains(flatten(pairs), f)] AS dropped_fields
FROM paired
"""

TRACKER_FIRMWARE_HISTORY = f"""
WITH {_READINGS_CTES},
marked AS (
    SELECT *, firmware IS DISTINCT FROM lag(firmware) OVER (PARTITION BY tracker_id ORDER BY sent_at) AS opens
    FROM chosen
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY tracker_id ORDER BY sent_at) AS version_no FROM marked),
versions AS (
    SELECT tracker_id, version_no, firmware, try_cast(string_split(firmware, '.') AS INTEGER[]) AS release,
           min(sent_at) AS valid_from, count(*) AS n
    FROM numbered GROUP BY ALL
)
SELECT tracker_id, version_no::INTEGER AS version_no, firmware, valid_from, lead(valid_from) OVER in_order AS valid_to,
       n AS readings, coalesce(release < lag(release, 1, []) OVER in_order, false) AS is_rollback
FROM versions WINDOW in_order AS (PARTITION BY tracker_id ORDER BY version_no)
"""

ATHLETE_ROLLING_FATIGUE = f"""
WITH {_READINGS_CTES}
SELECT tracker_id, sent_at, match_id, count(*) OVER recent AS window_readings, avg(speed) OVER recent AS avg_speed,
       {_MEAN_HEART_RATE} OVER recent AS avg_heart_rate, avg(abs(accel)) OVER recent AS avg_abs_accel
FROM readings
WINDOW recent AS (PARTITION BY tracker_id, match_id ORDER BY epoch_us(sent_at) RANGE 30000000 PRECEDING)
"""

ATHLETE_POSITION_HEATMAP = f"""
WITH {_READINGS_CTES}
SELECT match_id, tracker_id, if(x = 105, 20, floor(x / 5))::INTEGER AS cell_x, floor(y / 5)::INTEGER AS cell_y,
       count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY match_id, tracker_id) AS time_share,
       avg(speed) AS avg_speed
FROM readings WHERE {_ON_PITCH} GROUP BY match_id, tracker_id, cell_x, cell_y
"""

ATHLETE_LIVE_FEED = f"""
WITH {_READINGS_CTES}
SELECT tracker_id, match_id, to_timestamp(epoch_us(sent_at) // 10000000 * 10 - seconds_back) AS window_start,
       count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS max_speed, {_MEAN_HEART_RATE} AS avg_heart_rate
FROM (SELECT *, unnest([0, 10, 20]) AS seconds_back FROM readings) GROUP BY ALL
"""

MATCH_REPORT_WORKFLOW = f"""
WITH {_READINGS_CTES},
ends AS (SELECT match_id, min(sent_at) AS ended_at FROM tracker_messages WHERE message_kind = 'match_end' GROUP BY ALL),
rolling AS (SELECT tracker_id, sent_at, avg_heart_rate AS rolling_rate FROM ({ATHLETE_ROLLING_FATIGUE})),
played AS (
    SELECT * FROM readings JOIN ends USING (match_id) JOIN rolling USING (tracker_id, sent_at) WHERE sent_at <= ended_at
),
strides AS (
    SELECT match_id, tracker_id, sqrt((x - lag(x) OVER path) ^ 2 + (y - lag(y) OVER path) ^ 2) AS metres
    FROM played WHERE {_ON_PITCH} WINDOW path AS (PARTITION BY match_id, tracker_id ORDER BY sent_at)
    QUALIFY epoch_us(sent_at) - epoch_us(lag(sent_at) OVER path) <= 1000000
),
distances AS (SELECT match_id, tracker_id, sum(metres) AS metres FROM strides GROUP BY ALL)
SELECT match_id, tracker_id, ended_at, count(*) AS readings, max(speed) AS max_speed,
       {_MEAN_HEART_RATE} AS avg_heart_rate, max(rolling_rate) AS peak_rolling_heart_rate,
       coalesce(any_value(metres), 0) AS distance_m
FROM played LEFT JOIN distances USING (match_id, tracker_id) GROUP BY ALL
"""

ATHLETE_LIVE_FATIGUE = f"""
SELECT *, sent_at = max(sent_at) OVER (PARTITION BY tracker_id, match_id) AS is_current FROM ({ATHLETE_ROLLING_FATIGUE})
"""
