"""Athlete metrics derived from tracker readings: load, fatigue, position and distance."""

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import duration_to_micros
from lakewright.operators.joins import lookup_join
from lakewright.operators.rolling import with_trailing_sums, with_previous_row
from lakewright.operators.shaping import union_by_name

PITCH_LENGTH_M, PITCH_WIDTH_M, CELL_M = 105, 68, 5
LOAD_WINDOW = timedelta(seconds=30)
FEED_STEP = timedelta(seconds=10)

# Longer gaps between positions are treated as signal loss and excluded from the distance.
MAX_READING_GAP = timedelta(seconds=1)

# Fatigue score parameters per rolling average: (resting value, maximum-effort value, weight out of 100).
FATIGUE_SCALES = {
    "avg_heart_rate": (60, 200, 50),
    "avg_speed": (0, 9, 30),
    "avg_abs_accel": (0, 3, 20),
}

_ATHLETE_KEY = ["match_id", "tracker_id"]


def rolling_fatigue(readings: DataFrame) -> DataFrame:
    """Compute the athlete's trailing 30-second load averages and a 0-100 fatigue score for each reading."""
    metrics = {
        "speed": F.col("speed"),
        "heart_rate": _measured_heart_rate(),
        "abs_accel": F.abs("accel"),
    }
    sum_exprs = {
        "window_readings": F.lit(1),
        **{f"sum_{name}": value for name, value in metrics.items()},
        **{
            f"count_{name}": F.isnotnull(value).cast("int")
            for name, value in metrics.items()
        },
    }
    sums_df = with_trailing_sums(
        readings,
        _ATHLETE_KEY,
        F.unix_micros("sent_at"),
        duration_to_micros(LOAD_WINDOW),
        sum_exprs,
    )
    avg_cols = (
        F.try_divide(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
        for name in metrics
    )
    averages_df = sums_df.select(
        "tracker_id", "sent_at", "match_id", "window_readings", *avg_cols
    )
    return averages_df.withColumn("fatigue_score", _compute_fatigue_score())


def position_heatmap(readings: DataFrame) -> DataFrame:
    """Aggregate reading count, share of on-pitch time and average speed per athlete, match and grid cell."""
    max_cell_x = PITCH_LENGTH_M // CELL_M - 1
    cell_x = (
        F.least(F.floor(F.col("x") / CELL_M), F.lit(max_cell_x))
        .cast("int")
        .alias("cell_x")
    )
    cell_y = F.floor(F.col("y") / CELL_M).cast("int").alias("cell_y")
    grouped_by_cell = _filter_on_pitch(readings).groupBy(*_ATHLETE_KEY, cell_x, cell_y)
    cells_df = grouped_by_cell.agg(
        F.count("*").alias("readings"), F.avg("speed").alias("avg_speed")
    )
    time_share = F.col("readings") / F.sum("readings").over(
        Window.partitionBy(*_ATHLETE_KEY)
    )
    return cells_df.select(
        *_ATHLETE_KEY,
        "cell_x",
        "cell_y",
        "readings",
        time_share.alias("time_share"),
        "avg_speed",
    )


def coaching_feed(readings: DataFrame) -> DataFrame:
    """Aggregate each athlete's speed and heart rate over 30-second windows that slide every 10 seconds."""
    window = F.window(
        "sent_at", f"{LOAD_WINDOW.seconds} seconds", f"{FEED_STEP.seconds} seconds"
    )
    windowed_df = readings.withColumn("window_start", window["start"])
    return windowed_df.groupBy("tracker_id", "match_id", "window_start").agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.avg(_measured_heart_rate()).alias("avg_heart_rate"),
    )


def get_match_end_times(messages: DataFrame) -> DataFrame:
    """Return the earliest end time reported by any tracker for each completed match."""
    return (
        messages.filter("message_kind = 'match_end'")
        .groupBy("match_id")
        .agg(F.min("sent_at").alias("ended_at"))
    )


def match_report(readings: DataFrame, fatigue: DataFrame, ends: DataFrame) -> DataFrame:
    """Report each athlete's max speed, average and peak rolling heart rate, and distance up to each match's end."""
    in_match_df = _filter_until_match_end(readings, ends)
    positions_df = with_previous_row(
        _filter_on_pitch(in_match_df),
        _ATHLETE_KEY,
        "sent_at",
        ["x", "y"],
        MAX_READING_GAP,
    )
    segment_distance = F.hypot(
        F.col("x") - F.col("previous.x"), F.col("y") - F.col("previous.y")
    )
    group_keys = [*_ATHLETE_KEY, "ended_at"]
    metric_dfs = [
        in_match_df.select(*group_keys, "sent_at", "speed", "heart_rate"),
        _filter_until_match_end(fatigue, ends).select(
            *group_keys, F.col("avg_heart_rate").alias("rolling_heart_rate")
        ),
        positions_df.select(*group_keys, segment_distance.alias("stride_m")),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy(*group_keys)
        .agg(
            F.count("sent_at").alias("readings"),
            F.max("speed").alias("max_speed"),
            F.avg(_measured_heart_rate()).alias("avg_heart_rate"),
            F.max("rolling_heart_rate").alias("peak_rolling_heart_rate"),
            zero_if_null(F.sum("stride_m")).alias("distance_m"),
        )
    )


def _measured_heart_rate() -> Column:
    """Return the heart rate, or null if the strap lost contact and reported 0."""
    return F.expr("IF(heart_rate > 0, heart_rate, NULL)")


def _compute_fatigue_score() -> Column:
    """Compute the weighted average effort over non-null metrics, since older firmware does not send them all."""
    weighted_efforts, weights = [], []
    for name, (resting_value, max_value, weight) in FATIGUE_SCALES.items():
        effort = F.least(
            F.greatest(
                (F.col(name) - resting_value) / (max_value - resting_value), F.lit(0)
            ),
            F.lit(1),
        )
        weighted_efforts.append(effort * weight)
        weights.append(F.when(F.isnotnull(name), weight).otherwise(0))
    return F.try_divide(reduce(add, weighted_efforts) * 100, reduce(add, weights))


def _filter_on_pitch(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.col("x").between(0, PITCH_LENGTH_M) & F.col("y").between(0, PITCH_WIDTH_M)
    )


def _filter_until_match_end(df: DataFrame, ends: DataFrame) -> DataFrame:
    return lookup_join(df, ends, ["match_id"], "inner").filter("sent_at <= ended_at")
