"""End-to-end athlete workflow: ingest, then fatigue, heatmaps and coaching feed, then post-match reports."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from lakewright.plans.trackers import athletes
from lakewright.plans.trackers.ingest import TrackerIngest
from lakewright.session import run_concurrently
from lakewright.sources.warehouse import Warehouse


def run_match_workflow(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run the five tasks and return the post-match report.

    Each task is logged and reads the stored output of its upstream tasks; a failure blocks downstream tasks.
    The three tasks that depend only on the readings run concurrently and also cover matches in progress.
    """
    run_log = warehouse.run_log("match_workflow", {"task": "string"})

    def run_task(
        name: str, transform: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        with run_log.run(task=name):
            return warehouse.store(f"gold/{name}", transform(*inputs))

    ingest = TrackerIngest(warehouse)
    with run_log.run(task="ingest"):
        ingest.load(messages)
    readings = ingest.read_known()
    fatigue, _, _ = run_concurrently(
        warehouse.spark,
        partial(run_task, "rolling_fatigue", athletes.rolling_fatigue, readings),
        partial(run_task, "position_heatmap", athletes.position_heatmap, readings),
        partial(run_task, "coaching_feed", athletes.coaching_feed, readings),
    )
    return run_task(
        "match_report",
        athletes.match_report,
        readings,
        fatigue,
        athletes.get_match_end_times(messages),
    )
