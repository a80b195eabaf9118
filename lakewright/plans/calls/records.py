"""Call file parsing. The format is inferred from each file's header and values, so new switches need no config."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.parsing import (
    to_epoch_timestamp,
    empty_to_null,
    to_timestamp_in,
    to_whole_number,
)
from lakewright.functions.text import international_phone
from lakewright.operators import rules
from lakewright.operators.shaping import with_column_computed_once
from lakewright.sources.file_formats import get_data_lines, decode_lines
from lakewright.sources.landing import (
    PART_BYTES,
    explode_records,
    select_folder_files,
    split_files,
)
from lakewright.sources.splitting import LINES

CALLS_FOLDER = "calls"
HOME_COUNTRY_CODE = "999"

# Header columns required from every switch.
FIELDS = ("call_id", "caller", "callee", "started", "seconds")

# Timestamp formats used by the switches, in addition to epoch seconds. Timestamps without an offset are UTC.
TIME_PATTERNS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyyMMddHHmmss",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
)

CALL_COLUMNS = (
    "call_id",
    "switch_id",
    "caller",
    "callee",
    "started_at",
    "duration_seconds",
)

CALL_RULES = rules.RuleSet(
    rules.required("missing_call_id", "call_id"),
    rules.required("invalid_caller", "caller"),
    rules.required("invalid_callee", "callee"),
    rules.required("invalid_start", "started_at"),
    rules.Rule("invalid_duration", "duration_seconds >= 0"),
)


def read_call_files(landing: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return one row per call file ``part``, with its ``switch_id``, ``delimiter``, ``header`` and raw ``records``.

    A file that is not valid UTF-8 yields no column names or records.
    """
    parts = split_files(
        select_folder_files(landing, CALLS_FOLDER),
        F.lit(LINES),
        F.is_valid_utf8("file_bytes"),
        part_bytes,
    )
    files = with_column_computed_once(parts, "all_lines", decode_lines("file_bytes"))
    header_line = F.coalesce(F.get("all_lines", 0), F.lit(""))
    delimiter = F.concat(
        F.lit("\\"),
        F.coalesce(
            empty_to_null(F.regexp_extract(header_line, "[,;|]", 0)), F.lit(",")
        ),
    )
    return files.select(
        "file_path",
        "arrived_at",
        "part",
        F.substring_index("file_name", "_", 1).alias("switch_id"),
        delimiter.alias("delimiter"),
        F.split(header_line, delimiter).alias("header"),
        get_data_lines(F.col("all_lines")).alias("records"),
    )


def parse_call_records(
    files: DataFrame, home_country_code: str = HOME_COUNTRY_CODE
) -> DataFrame:
    """Parse each record into its file path, raw ``line``, normalised values and failure ``reason`` (null if valid).

    ``record_no`` increases monotonically within a file, with gaps between parts.
    """
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in FIELDS)
    )
    with_positions = files.withColumn("positions", positions)
    lines = explode_records(
        with_positions, "switch_id", "delimiter", "positions"
    ).withColumnRenamed("record", "line")
    split_lines = lines.withColumn("values", F.split("line", F.col("delimiter")))
    raw_fields = split_lines.withColumns(
        {name: F.get("values", F.get("positions", i)) for i, name in enumerate(FIELDS)}
    )
    call = F.struct(
        empty_to_null("call_id").alias("call_id"),
        international_phone("caller", home_country_code).alias("caller"),
        international_phone("callee", home_country_code).alias("callee"),
        _parse_start_time(F.col("started")).alias("started_at"),
        to_whole_number("seconds").alias("duration_seconds"),
    )
    parsed = with_column_computed_once(raw_fields, "call", call).select(
        "file_path", "record_no", "line", "switch_id", "call.*"
    )
    return parsed.withColumn("reason", CALL_RULES.first_failure())


def _parse_start_time(text: Column) -> Column:
    return F.coalesce(
        to_epoch_timestamp(text),
        *(to_timestamp_in(text, pattern) for pattern in TIME_PATTERNS)
    )
