"""Market tick schema, validation rules and late-arrival handling."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import duration_to_micros
from lakewright.operators import rules
from lakewright.operators.slicing import changed_since
from lakewright.sources.datasets import Dataset
from lakewright.sources.table import Table

MARKET_TICKS = Dataset(
    "market_ticks",
    {
        "tick_id": "bigint",
        "symbol": "string",
        "traded_at": "timestamp",
        "received_at": "timestamp",
        "price": "decimal(12,2)",
        "volume": "bigint",
    },
)

TICK_RULES = rules.RuleSet(
    rules.required("no_symbol", "symbol"),
    rules.positive("invalid_price", "price"),
    rules.positive("invalid_volume", "volume"),
)

# Allowed lateness: live prices exclude ticks received more than this long after the trade.
MAX_DELAY = timedelta(minutes=10)


def is_too_late() -> Column:
    """Return a predicate for ticks that exceed the allowed lateness for live prices."""
    return F.unix_micros("received_at") - F.unix_micros(
        "traded_at"
    ) > duration_to_micros(MAX_DELAY)


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Drop invalid ticks and deduplicate the rest. Redelivered ticks are exact duplicates."""
    return TICK_RULES.keep(ticks).distinct()


def filter_traded_after(ticks: Table, since: datetime | None) -> DataFrame:
    """Read the ticks traded after ``since`` (UTC), pruning earlier ``trade_date`` partitions before listing files."""
    trade_dates = since and [
        trade_date
        for trade_date in ticks.partitions()
        if trade_date >= since.date().isoformat()
    ]
    return changed_since(ticks.read(partitions=trade_dates), "traded_at", since)
