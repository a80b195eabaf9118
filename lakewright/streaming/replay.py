"""Backfill a streaming job from a table of historical data."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakewright.operators.slicing import split_by_time
from lakewright.sources.datasets import create_rate_limited_reader
from lakewright.sources.warehouse import Warehouse

QueryStarter = Callable[[DataFrame], StreamingQuery]


def replay(
    history_df: DataFrame,
    arrival_col: str,
    start_query: QueryStarter,
    warehouse: Warehouse,
    deliveries: int = 3,
) -> None:
    """Replay ``history_df`` through a streaming job in arrival order, split into deliveries of similar size."""
    replay_deliveries(
        split_by_time(history_df, arrival_col, deliveries), start_query, warehouse
    )


def replay_deliveries(
    deliveries: Iterable[DataFrame],
    start_query: QueryStarter,
    warehouse: Warehouse,
    batch_bytes: int | None = None,
) -> None:
    """Append each delivery to the warehouse's landing folder and process it in micro-batches of ``batch_bytes``.

    The query stops after each delivery and resumes from its checkpoint, as it does when run on a schedule.
    """
    landing_path = warehouse.path("inbox")
    for df in deliveries:
        df.write.mode("append").parquet(landing_path)
        start_query(
            create_rate_limited_reader(warehouse.spark, batch_bytes)
            .schema(df.schema)
            .parquet(landing_path)
        ).awaitTermination()
