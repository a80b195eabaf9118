"""Daily delay rates per carrier, with alerts for rates that exceed a threshold."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import percentage
from lakewright.functions.times import utc_date
from lakewright.operators.shaping import with_audit_columns
from lakewright.sources.warehouse import Warehouse

DEFAULT_THRESHOLD_PCT = Decimal(20)


def compute_delay_rates(
    legs: DataFrame, threshold_pct: Decimal = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Compute the percentage of due legs that are delayed per carrier and planned date, flagging threshold breaches.

    A leg is due once it has arrived or its snapshot (``updated_at``) is past the planned arrival. A due leg is
    delayed unless it arrived on time.
    """
    planned = F.col("planned_arrival")
    actual = F.col("actual_arrival")
    due_legs = legs.filter(
        planned.isNotNull() & (actual.isNotNull() | (planned < F.col("updated_at")))
    )
    counts = due_legs.groupBy(
        "carrier_name", utc_date(planned).alias("planned_date")
    ).agg(
        F.count("*").alias("due_legs"),
        F.count_if(actual.isNull() | (actual > planned)).alias("delayed_legs"),
    )
    return counts.withColumns(
        {
            "delay_rate_pct": percentage("delayed_legs", "due_legs"),
            "breached": F.col("delayed_legs") * 100
            > F.col("due_legs") * F.lit(threshold_pct),
        }
    )


def publish_delay_alerts(
    legs: DataFrame,
    warehouse: Warehouse,
    threshold_pct: Decimal = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Store the delay rates, write threshold breaches to the alerts table, and return the rates."""
    rates = warehouse.store(
        "gold/carrier_delay_rates", compute_delay_rates(legs, threshold_pct)
    )
    warehouse.table("alerts/carrier_delays").replace(
        with_audit_columns(rates.filter("breached"), threshold_pct=threshold_pct)
    )
    return rates
