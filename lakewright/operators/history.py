"""Building and querying slowly changing dimension (SCD) Type 2 histories."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.times import (
    bucket_start,
    floor_to_multiple,
    timestamp_literal,
    utc_date,
)
from lakewright.operators.numbering import add_row_numbers


def build_versions(
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_col: str,
    span: timedelta | int | None = None,
) -> DataFrame:
    """Build one SCD Type 2 version per change in ``tracked_col``. Observations must be unique by key and time.

    Each version is its first observation, with ``time_col`` renamed to ``valid_from``, plus ``version_no`` (from 1),
    ``valid_to`` (exclusive; null for the current version), ``observations`` (how many it covers) and ``previous``
    (the tracked value of the previous version).

    Set ``span`` if keys may be skewed. Each history is then split into buckets of that duration or row count, which
    are processed in separate tasks and merged using one summary row per bucket. The result is the same. Bucketing
    by row count needs an extra sort, but also splits up bursts of observations.
    """
    df = observations.withColumnRenamed(time_col, "valid_from")
    if span:
        return _build_versions_bucketed(df, keys, tracked_col, span)
    run_end = F.coalesce("_next.position", F.col("_stretch_rows") + 1)
    return _find_runs_in_buckets(df, keys, tracked_col).select(
        *df.columns,
        F.col("_run_no").alias("version_no"),
        F.col("_next.valid_from").alias("valid_to"),
        (run_end - F.col("_start.position")).alias("observations"),
        F.col("_previous").alias("previous"),
    )


def _build_versions_bucketed(
    df: DataFrame, keys: Sequence[str], tracked_col: str, span: timedelta | int
) -> DataFrame:
    bucket_keys = [*keys, "_stretch"]
    if isinstance(span, timedelta):
        bucketed = df.withColumn("_stretch", bucket_start("valid_from", span))
    else:
        bucketed = add_row_numbers(df, "_stretch", *keys, "valid_from").withColumn(
            "_stretch", floor_to_multiple("_stretch", span)
        )
    runs = _find_runs_in_buckets(bucketed, bucket_keys, tracked_col)
    version_starts = runs.join(
        _resolve_bucket_boundaries(runs, keys, tracked_col), bucket_keys
    ).filter("_run_no > _carried_over")
    run_end = F.coalesce(
        F.col("_rows_before") + F.col("_next.position"),
        "_following.position",
        "_key_end",
    )
    return version_starts.select(
        *df.columns,
        F.expr("CAST(_versions_before + _run_no - _carried_over AS INT)").alias(
            "version_no"
        ),
        F.coalesce("_next.valid_from", "_following.valid_from").alias("valid_to"),
        (run_end - F.col("_rows_before") - F.col("_start.position")).alias(
            "observations"
        ),
        F.expr("IF(_run_no = 1, _value_before, _previous)").alias("previous"),
    )


def _find_runs_in_buckets(
    df: DataFrame, bucket_keys: Sequence[str], tracked_col: str
) -> DataFrame:
    """Return the first row of each run of equal values in a bucket, with the start of that run and of the next."""
    window = Window.partitionBy(*bucket_keys).orderBy("valid_from")
    full_bucket_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(window).cast("bigint")
    annotated = df.withColumns(
        {
            "_start": F.struct(position.alias("position"), "valid_from"),
            "_stretch_rows": F.count("*").over(full_bucket_window),
            "_previous": F.lag(tracked_col).over(window),
        }
    )
    changes = annotated.filter(
        (F.col("_start.position") == 1) | ~F.equal_null(tracked_col, "_previous")
    )
    return changes.withColumns(
        {"_run_no": F.row_number().over(window), "_next": F.lead("_start").over(window)}
    )


def _resolve_bucket_boundaries(
    runs: DataFrame, keys: Sequence[str], tracked_col: str
) -> DataFrame:
    """Return, per bucket, whether it continues a version, the preceding value and counts, and the next version start."""
    full_bucket_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    summaries = runs.withColumns(
        {
            "_runs": F.count("*").over(full_bucket_window),
            "_closing_value": F.last(tracked_col).over(full_bucket_window),
        }
    ).filter("_run_no = 1")

    window = Window.partitionBy(*keys).orderBy("_stretch")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_key_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = F.lag("_closing_value").over(window)
    is_continuation = (F.row_number().over(window) > 1) & F.equal_null(
        tracked_col, previous_value
    )
    boundaries = summaries.withColumns(
        {
            "_value_before": previous_value,
            "_carried_over": is_continuation.cast("int"),
            "_rows_before": F.sum("_stretch_rows").over(running_window)
            - F.col("_stretch_rows"),
            "_key_end": F.sum("_stretch_rows").over(full_key_window) + 1,
        }
    )

    new_version_count = F.col("_runs") - F.col("_carried_over")
    first_start = F.when(F.col("_carried_over") == 0, F.col("_start")).otherwise(
        F.col("_next")
    )
    absolute_first_start = first_start.withField(
        "position", F.col("_rows_before") + first_start["position"]
    )
    return boundaries.select(
        *keys,
        "_stretch",
        "_value_before",
        "_carried_over",
        "_rows_before",
        "_key_end",
        (F.sum(new_version_count).over(running_window) - new_version_count).alias(
            "_versions_before"
        ),
        F.last(absolute_first_start, ignorenulls=True)
        .over(following_window)
        .alias("_following"),
    )


def get_versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``. On a boundary between two versions, the newer one is returned."""
    as_of_ts = timestamp_literal(as_of)
    return versions.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (F.col("valid_to") > as_of_ts))
    )


def count_daily_states(versions: DataFrame, state_col: str) -> DataFrame:
    """Count, per UTC day and state, the versions valid at end of day (``in_force``) and those new that day (``entered``).

    Dates range from the first version start to the last. Versions are aggregated into daily deltas before the date
    gaps are filled, so the cost does not grow with how long a version is valid.
    """
    date_ranges = versions.select(
        state_col,
        utc_date("valid_from").alias("_from"),
        utc_date("valid_to").alias("_to"),
    )
    deltas = date_ranges.filter("_to IS NULL OR _to > _from").selectExpr(
        state_col, "stack(2, _from, 1, _to, -1) AS (_day, _change)"
    )
    daily_deltas = (
        deltas.filter("_day IS NOT NULL")
        .groupBy(state_col, "_day")
        .agg(
            F.sum("_change").alias("_change"),
            F.count_if(F.col("_change") > 0).alias("_entered"),
        )
    )
    window = Window.partitionBy(state_col).orderBy("_day")
    last_day = daily_deltas.agg(F.max("_day")).scalar()
    running_counts = daily_deltas.withColumns(
        {
            "in_force": F.sum("_change").over(window),
            "_until": F.date_sub(F.lead("_day").over(window), 1),
        }
    )
    intervals = running_counts.filter("in_force > 0").withColumn(
        "_until", F.coalesce("_until", last_day)
    )
    return intervals.withColumn(
        "as_of_date", F.explode(F.sequence("_day", "_until"))
    ).selectExpr(
        "as_of_date",
        state_col,
        "in_force",
        "IF(as_of_date = _day, _entered, 0) AS entered",
    )
