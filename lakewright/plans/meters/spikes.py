"""Spike detection: separates meter malfunctions from genuine high consumption, so that only the latter is billed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.numbers import sum_or_zero
from lakewright.functions.times import utc_date
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import rebalance_for_write
from lakewright.operators.rolling import with_preceding_sums
from lakewright.operators.skew import apply_with_hot_key_isolation
from lakewright.plans.meters.readings import get_latest_valid_readings
from lakewright.session import cached, run_concurrently
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

CLEAN_TABLE = "silver/meter_readings"
SPIKES_TABLE = "quarantine/meter_spikes"
SUSPECT_METERS_TABLE = "alerts/meters_to_investigate"
WH_PER_KWH = 1000

# To mitigate skew, a hot key's readings are split into blocks of this many baseline windows.
BASELINES_PER_BLOCK = 10


@dataclass(frozen=True)
class SpikePolicy:
    """Outlier thresholds against a rolling baseline of the preceding ``baseline_readings`` readings (96 is one day).

    A reading is an outlier if its z-score exceeds ``max_z_score`` and its baseline has at least ``least_baseline``
    readings. An outlier of at least ``spike_factor`` times the mean is a ``spike``; otherwise it is ``high``.
    """

    baseline_readings: int = 96
    least_baseline: int = 8
    max_z_score: int = 3
    spike_factor: int = 10


def classify_readings(
    raw_readings: DataFrame, policy: SpikePolicy = SpikePolicy()
) -> DataFrame:
    """Return the deduplicated, valid readings with their baseline count and mean, z-score and ``verdict``.

    For a reading x and a baseline of n readings with sum S and sum of squares Q, ``excess`` is the scaled deviation
    n*x - S and ``scatter`` is the scaled variance n*Q - S*S. Both are integers when computed in watt-hours, so a
    zero-variance baseline and a z-score exactly at the threshold are detected without rounding error.
    """
    n, baseline_sum, scaled_deviation, scaled_variance = map(
        F.col, ("baseline_count", "baseline_sum", "excess", "scatter")
    )
    with_stats = _with_baseline(raw_readings, policy.baseline_readings).withColumns(
        {
            "excess": n * F.col("wh") - baseline_sum,
            "scatter": n * F.col("baseline_squares") - _square(baseline_sum),
        }
    )
    has_min_baseline = n >= policy.least_baseline
    is_outlier = (
        has_min_baseline
        & (scaled_deviation > 0)
        & (
            _square(scaled_deviation) * (n - 1)
            > scaled_variance * n * policy.max_z_score**2
        )
    )
    meets_spike_factor = n * F.col("wh") >= baseline_sum * policy.spike_factor
    return with_stats.select(
        "meter_id",
        "read_at",
        "kwh",
        n.cast("int"),
        F.try_divide(baseline_sum, n * WH_PER_KWH).alias("baseline_mean"),
        F.when(
            has_min_baseline & (scaled_variance > 0),
            scaled_deviation / F.sqrt(scaled_variance.cast("double") * n / (n - 1)),
        ).alias("z_score"),
        F.when(is_outlier, F.when(meets_spike_factor, "spike").otherwise("high"))
        .otherwise("normal")
        .alias("verdict"),
    )


def get_exemptions_table(warehouse: Warehouse) -> Table:
    """Return the table of meters whose spikes are genuine consumption, creating it empty if it does not exist."""
    exemptions = warehouse.table(
        "governance/spike_exemptions", keys=["meter_id"], buckets=1
    )
    exemptions.create(StructType.fromDDL("meter_id bigint"))
    return exemptions


def summarise_suspect_meters(spikes: DataFrame) -> DataFrame:
    """Return the spike count, maximum value and latest spike time for each meter to investigate."""
    return spikes.groupBy("meter_id").agg(
        F.count("*").alias("spikes"),
        F.max("kwh").alias("greatest_kwh"),
        F.max("read_at").alias("last_spike_at"),
    )


def quarantine_spikes(
    raw_readings: DataFrame, warehouse: Warehouse, policy: SpikePolicy = SpikePolicy()
) -> DataFrame:
    """Quarantine spikes, write the rest to the clean table, record the suspect meters, and return all readings.

    Spikes from exempt meters keep their ``verdict`` but are written to the clean table.
    """
    exemptions = get_exemptions_table(warehouse)
    with cached(classify_readings(raw_readings, policy)) as classified:
        spikes, billable = classified.filter("verdict = 'spike'"), classified.filter(
            "verdict != 'spike'"
        )
        if exemptions.count():
            billable = billable.unionByName(
                lookup_join(spikes, exemptions.read(), ["meter_id"], "left_semi")
            )
            spikes = lookup_join(spikes, exemptions.read(), ["meter_id"], "left_anti")
        clean, quarantined, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.store(CLEAN_TABLE, billable),
            lambda: warehouse.store(SPIKES_TABLE, rebalance_for_write(spikes)),
            lambda: warehouse.store(
                SUSPECT_METERS_TABLE, summarise_suspect_meters(spikes)
            ),
        )
    return clean.unionByName(quarantined)


def compute_billable_usage(classified: DataFrame) -> DataFrame:
    """Aggregate consumption per meter and UTC day, excluding spikes without imputing replacement values."""
    is_spike = F.col("verdict") == "spike"
    billable_kwh = F.when(~is_spike, F.col("kwh"))
    return classified.groupBy("meter_id", utc_date("read_at").alias("usage_date")).agg(
        F.count("*").alias("readings"),
        F.count_if(is_spike).alias("spikes"),
        sum_or_zero(billable_kwh, scale=3).alias("billable_kwh"),
        sum_or_zero(F.when(is_spike, F.col("kwh")), scale=3).alias("excluded_kwh"),
        F.max(billable_kwh).alias("peak_kwh"),
        F.bool_or(is_spike).alias("investigate"),
    )


def _with_baseline(raw_readings: DataFrame, window_size: int) -> DataFrame:
    sum_terms = {
        "baseline_count": F.lit(1),
        "baseline_sum": F.col("wh"),
        "baseline_squares": _square(F.col("wh")),
    }

    def add_rolling_sums(df: DataFrame, has_hot_keys: bool) -> DataFrame:
        readings = get_latest_valid_readings(df).withColumn(
            "wh", (F.col("kwh") * WH_PER_KWH).cast("bigint")
        )
        block_rows = BASELINES_PER_BLOCK * window_size if has_hot_keys else None
        return with_preceding_sums(
            readings, ["meter_id"], "read_at", window_size, sum_terms, block_rows
        )

    return apply_with_hot_key_isolation(raw_readings, ["meter_id"], add_rolling_sums)


def _square(integer_col: Column) -> Column:
    decimal_col = integer_col.cast("decimal(18,0)")
    return decimal_col * decimal_col
