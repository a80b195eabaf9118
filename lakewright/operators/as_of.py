"""As-of (point-in-time) join of facts to quotes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.times import bucket_start
from lakewright.operators.layout import fits_broadcast
from lakewright.operators.skew import SALT, salt_hot_keys

# Slots span this quantile range of a key's quote times, so that outliers cannot push all other quotes into one slot.
_SLOT_RANGE_QUANTILES = [0.01, 0.99]
_QUOTES_PER_SLOT = 4


def as_of_join(
    facts: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    quote_time_col: str,
    value_cols: Sequence[str],
    span: timedelta = timedelta(days=1),
) -> DataFrame:
    """Add to each fact the maximum of each of ``value_cols`` over its key's quotes at or before the fact's time.

    For the usual "latest quote", pass a struct whose first field is the quote time. Putting another timestamp first
    gives a bi-temporal lookup: the quote with the latest effective time among those known by then. Facts without an
    earlier quote get null. Timestamps must not be null.

    Quotes are broadcast if they are small enough, which avoids shuffling the facts. Otherwise both sides are
    unioned and sorted in time buckets of length ``span``.
    """
    keyed_quotes = quotes.dropna(subset=list(keys)).select(
        *keys, F.col(quote_time_col).alias("_time"), *value_cols
    )
    if fits_broadcast(keyed_quotes):
        joined = _join_intervals(
            facts, keyed_quotes, list(keys), fact_time_col, value_cols
        )
    else:
        joined = _merge_timelines(
            facts, keyed_quotes, keys, fact_time_col, value_cols, span
        )
    return joined.select(*facts.columns, *value_cols)


def _join_intervals(
    facts: DataFrame,
    quotes: DataFrame,
    keys: list[str],
    fact_time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Range-join facts to quote validity intervals, using key and time slot to limit the candidates per fact.

    A key has fewer slots than quotes and its intervals do not overlap, so replicating each interval to the slots it
    covers keeps the broadcast within a small multiple of the size of the quotes.
    """
    slot_specs = quotes.groupBy(*keys).agg(
        F.percentile(F.unix_millis("_time"), _SLOT_RANGE_QUANTILES).alias("_range"),
        F.ceil(F.count("*") / _QUOTES_PER_SLOT).alias("_slots"),
    )
    window = Window.partitionBy(*keys).orderBy("_time")
    running_max_exprs = {name: F.max(name).over(window) for name in value_cols}
    intervals = quotes.withColumns(
        {**running_max_exprs, "_until": F.lead("_time").over(window)}
    )
    non_empty_intervals = intervals.filter("_until IS NULL OR _until > _time")
    covered_slots = F.sequence(
        _slot("_time"), F.coalesce(_slot("_until"), F.col("_slots") + 1)
    )
    slot_intervals = non_empty_intervals.join(F.broadcast(slot_specs), keys).select(
        *(F.col(key).alias(f"_{key}") for key in keys),
        F.explode(covered_slots).alias("_slot"),
        "_time",
        "_until",
        *value_cols,
    )
    fact_time = F.col(fact_time_col)
    slot_conditions = [
        *(F.col(key) == F.col(f"_{key}") for key in keys),
        _slot(fact_time_col) == F.col("_slot"),
    ]
    range_conditions = [
        F.col("_time") <= fact_time,
        F.isnull("_until") | (fact_time < F.col("_until")),
    ]
    return facts.join(F.broadcast(slot_specs), keys, "left").join(
        F.broadcast(slot_intervals), slot_conditions + range_conditions, "left"
    )


def _slot(time_col: str) -> Column:
    return F.width_bucket(
        F.unix_millis(time_col), F.col("_range")[0], F.col("_range")[1] + 1, "_slots"
    )


def _merge_timelines(
    facts: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    value_cols: Sequence[str],
    span: timedelta,
) -> DataFrame:
    """Union facts and quotes into one sorted timeline and forward-fill the running maximum of each value.

    Bucketing by time spreads a hot key over many tasks. Each bucket is seeded with the maximum of all earlier
    buckets, computed from one summary row per bucket. Buckets that are still skewed are salted.
    """
    bucket_keys = [*keys, "_stretch"]
    bucketed_facts = facts.withColumns(
        {"_time": F.col(fact_time_col), "_stretch": bucket_start(fact_time_col, span)}
    )
    bucketed_quotes = quotes.withColumn("_stretch", bucket_start("_time", span))
    summaries = (
        bucketed_quotes.unionByName(
            bucketed_facts.select(*bucket_keys), allowMissingColumns=True
        )
        .groupBy(*bucket_keys)
        .agg(*(F.max(name).alias(name) for name in value_cols))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_quotes = summaries.withColumns(
        {name: F.max(name).over(preceding_window) for name in value_cols}
    )
    all_quotes = bucketed_quotes.unionByName(seed_quotes, allowMissingColumns=True)

    salted_facts, replicated_quotes = salt_hot_keys(
        bucketed_facts, all_quotes, bucket_keys
    )
    timeline = salted_facts.withColumn("_is_fact", F.lit(True)).unionByName(
        replicated_quotes, allowMissingColumns=True
    )
    # Nulls sort first: seed quotes have no timestamp, and quotes precede facts with the same timestamp.
    running_window = (
        Window.partitionBy(*bucket_keys, SALT)
        .orderBy("_time", "_is_fact")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline.withColumns(
        {name: F.max(name).over(running_window) for name in value_cols}
    ).filter("_is_fact")
