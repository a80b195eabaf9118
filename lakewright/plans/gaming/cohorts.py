"""Cohort retention: how many players first seen on a given day return on each later day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.summaries import value_counts
from lakewright.plans.gaming.events import clean_player_events


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active players, cohort size and retention rate by cohort date and age in days.

    Events are first deduplicated by player and date, so each partition of both windows has at most one row per
    calendar day.
    """
    active_days = clean_player_events(events).select("user_id", "event_date").distinct()
    with_cohort = active_days.withColumn(
        "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
    )
    with_age = with_cohort.withColumn(
        "age_days", F.date_diff("event_date", "cohort_date")
    )
    # Every player is active on day 0, so the maximum daily count equals the cohort size.
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_date"))
    counts = value_counts(
        with_age, ["cohort_date", "age_days"], "active_players"
    ).withColumn("cohort_size", cohort_size)
    return counts.withColumn(
        "retention", F.col("active_players") / F.col("cohort_size")
    )
