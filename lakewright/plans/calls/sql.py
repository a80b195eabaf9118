"""DuckDB reference queries that define the expected results of the call jobs."""

from lakewright.functions.sql import (
    count_where,
    text,
    utc_date,
    utc_month,
    whole_number,
)


def _field(name: str) -> str:
    return text(f"fields[list_position(header, '{name}')]")


def _phone(name: str) -> str:
    cleaned = f"regexp_replace({_field(name)}, '[ ()-]', '', 'g')"
    digits = f"""CASE WHEN {cleaned} LIKE '+%' THEN {cleaned}[2:] WHEN {cleaned} LIKE '00%' THEN {cleaned}[3:]
                      WHEN {cleaned} LIKE '0%' THEN '999' || {cleaned}[2:] ELSE {cleaned} END"""
    return f"CASE WHEN regexp_full_match({digits}, '[1-9][0-9]{{7,14}}') THEN '+' || {digits} END"


_STARTED_AT = r"""CASE
    WHEN regexp_full_match(started, '\d{10}') THEN to_timestamp(try_cast(started AS BIGINT))
    WHEN regexp_full_match(started, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d')
        THEN try_strptime(started, '%Y-%m-%dT%H:%M:%S%z')
    WHEN regexp_full_match(started, '\d{14}|(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d')
        THEN timezone('UTC', try_strptime(started, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y%m%d%H%M%S']))
END"""

_RECORDS = rf"""
files AS (
    SELECT file_path, arrived_at, split_part(file_path[7:], '_', 1) AS switch_id,
           regexp_split_to_array(coalesce(try(decode(file_bytes)), ''), '\r?\n') AS lines,
           coalesce(nullif(regexp_extract(lines[1], '[,;|]'), ''), ',') AS separator,
           string_split(lines[1], separator) AS header
    FROM landing_files WHERE file_path LIKE 'calls/%'
),
split_lines AS (
    SELECT file_path, switch_id, header, string_split(line, separator) AS fields, {_field("started")} AS started
    FROM (SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line FROM files) WHERE trim(line, ' ') <> ''
),
typed AS (
    SELECT file_path, {_field("call_id")} AS call_id, switch_id, {_phone("caller")} AS caller,
           {_phone("callee")} AS callee, {_STARTED_AT} AS started_at,
           {whole_number(_field("seconds"))} AS duration_seconds
    FROM split_lines
),
records AS (
    SELECT *, call_id || caller || callee IS NOT NULL AND started_at IS NOT NULL
              AND coalesce(duration_seconds >= 0, false) AS valid
    FROM typed
)"""

CALL_RECORDS_NORMALISE = f"""
WITH {_RECORDS}
SELECT * EXCLUDE (file_path, valid) FROM records WHERE valid
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY started_at, caller, callee, duration_seconds, switch_id) = 1
"""

CALL_FORMAT_GATE = f"""
WITH {_RECORDS},
counts AS (SELECT file_path, count(*) AS n, {count_where("NOT valid")} AS bad FROM records GROUP BY ALL),
judged AS (
    SELECT switch_id, {utc_date("arrived_at")} AS arrival_date, coalesce(n, 0) AS total, coalesce(bad, 0) AS invalid,
           ['call_id', 'caller', 'callee', 'started', 'seconds'] AS expected,
           NOT list_has_all(header, expected) AS lacks, NOT list_has_all(expected || [''], header) AS adds,
           lacks OR invalid * 10 > total AS blocked
    FROM files LEFT JOIN counts USING (file_path)
)
SELECT switch_id, arrival_date, count(*) AS file_count, {count_where("blocked")} AS blocked_files,
       {count_where("lacks")} AS files_missing_columns, {count_where("adds")} AS files_extra_columns,
       sum(total)::BIGINT AS record_count, sum(invalid)::BIGINT AS invalid_records,
       sum(CASE WHEN blocked THEN 0 ELSE total - invalid END)::BIGINT AS released_records, bool_or(blocked) AS alert
FROM judged GROUP BY ALL
"""

CALL_BILLING_FEED = f"""
WITH {_RECORDS},
passed AS (SELECT file_path FROM records GROUP BY ALL HAVING {count_where("NOT valid")} * 10 <= count(*)),
chosen AS (
    SELECT *, callee NOT LIKE '+999%' AS abroad FROM records SEMI JOIN passed USING (file_path) WHERE valid
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY started_at, caller, callee, duration_seconds) = 1
)
SELECT caller, {utc_month("started_at")} AS billing_month, count(*) AS calls,
       sum(duration_seconds)::BIGINT AS total_seconds, {count_where("abroad")} AS international_calls,
       sum(if(abroad, duration_seconds, 0))::BIGINT AS international_seconds
FROM chosen GROUP BY ALL
"""
