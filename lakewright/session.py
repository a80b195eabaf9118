"""Spark session setup, the shared working folder, and helpers for staging, caching and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 16

_STAGING_FOLDERS: ContextVar[tuple[str, ...]] = ContextVar(
    "staging_folders", default=()
)

# Performance and safety settings; none of them affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default, INT96, has no min/max statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Redact 256-bit key literals from query plans and event logs.
    "spark.sql.redaction.string.regex": "0x[0-9A-F]{64}",
    # Recording the Python call site of every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run or batch overflows the default cache of 100 classes, forcing the next to recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "lakewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakewright-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and read them back.

    This truncates lineage and lets the data survive executor loss. Unlike a checkpoint, it also gives downstream
    steps column pruning and accurate size statistics for join planning.
    """
    active_folders = _STAGING_FOLDERS.get()
    folder = (
        f"{active_folders[-1]}/{uuid.uuid4().hex}"
        if active_folders
        else new_scratch_folder(rows.sparkSession, "staged")
    )
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging_in(folder: str) -> Iterator[None]:
    """Make ``staged`` write under ``folder`` within this context."""
    token = _STAGING_FOLDERS.set((*_STAGING_FOLDERS.get(), folder))
    try:
        yield
    finally:
        _STAGING_FOLDERS.reset(token)


def get_active_staging_folders() -> tuple[str, ...]:
    """Return the folders of all enclosing ``staging_in`` contexts."""
    return _STAGING_FOLDERS.get()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within this context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    Waits for all steps before returning or raising, so a failure leaves no write running in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
