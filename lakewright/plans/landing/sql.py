"""DuckDB reference query for the landing zone inventory."""

from lakewright.functions.sql import count_where, utc_month

LANDING_FILE_INVENTORY = f"""
SELECT split_part(file_path, '/', 1) AS department,
       if(contains(name, '.'), lower(split_part(name, '.', -1)), 'unknown') AS file_extension,
       {utc_month("arrived_at")} AS arrival_month, count(*) AS file_count, {count_where("size = 0")} AS empty_files,
       sum(size)::BIGINT AS total_bytes, max(size) AS largest_file_bytes, max(arrived_at) AS last_arrival
FROM (SELECT *, file_path[strpos(file_path, '/') + 1:] AS name, octet_length(file_bytes) AS size FROM landing_files)
GROUP BY ALL
"""
