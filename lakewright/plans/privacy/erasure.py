"""Right to erasure: delete patients from tables and their version history, and issue an erasure certificate."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null
from lakewright.operators.joins import lookup_join
from lakewright.operators.shaping import create_literal_df
from lakewright.operators.summaries import measure, value_counts
from lakewright.session import cached, run_concurrently
from lakewright.sources.journal import Journal, Record
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

CERTIFICATE_TYPES = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_erased": "bigint",
    "patients_erased": "bigint",
    "rows_after": "bigint",
    "requested_rows_left": "bigint",
}
_LOG_TYPES = {
    "erased_at": "timestamp",
    **CERTIFICATE_TYPES,
    "folders_left": "array<string>",
}


class ErasureIncomplete(RuntimeError):
    """Raised when erased rows are no longer visible to readers but may remain in ``folders`` written by other runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Delete these folders, then run the erasure again: {', '.join(folders)}"
        )
        self.folders = folders


def get_erasure_log(warehouse: Warehouse) -> Journal:
    """Return the audit log of counts per erasure and table. It contains no patient identifiers."""
    return warehouse.journal("erasures", _LOG_TYPES)


def erase_patients(
    tables: Sequence[Table], requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Delete every row whose ``patient_id`` is in ``requests``, log the erasure, and return a certificate per table.

    Each table is rewritten without those rows, and its earlier versions are dropped. The job only deletes files
    written in the same run, so it raises ``ErasureIncomplete`` instead of issuing a certificate if others
    remain: superseded table folders, or a working folder that a job on this warehouse has not cleaned up.
    """
    with cached(requests.select("patient_id").distinct()) as requested:
        # Materialise the cache so the lookups can choose a join strategy from the actual size of the requests.
        requested.count()
        results = run_concurrently(
            warehouse.spark,
            *(partial(_erase_from_table, table, requested) for table in tables),
        )
    # Vacuum only after all rewrites finish, since the requests may be derived from these same tables.
    for table, result in zip(tables, results):
        result["folders_left"] = table.vacuum()
    get_erasure_log(warehouse).append(*results)
    superseded_folders = [
        folder for result in results for folder in result["folders_left"]
    ]
    if remaining_folders := superseded_folders + warehouse.abandoned_work():
        raise ErasureIncomplete(remaining_folders)
    certificate_rows = [
        [result[name] for name in CERTIFICATE_TYPES] for result in results
    ]
    return create_literal_df(warehouse.spark, certificate_rows, CERTIFICATE_TYPES)


def _erase_from_table(table: Table, requested: DataFrame) -> Record:
    counts_before = _count_erasure_rows(table, requested)
    if counts_before["requested_rows"]:
        df = table.read()
        table.replace(
            lookup_join(df, requested, ["patient_id"], "left_anti").select(*df.columns)
        )
    table.forget_history()
    counts_after = _count_erasure_rows(table, requested)
    return {
        "erased_at": datetime.now(UTC),
        "table_name": table.name,
        "rows_before": counts_before["rows"],
        "rows_erased": counts_before["requested_rows"],
        "patients_erased": counts_before["requested_patients"],
        "rows_after": counts_after["rows"],
        "requested_rows_left": counts_after["requested_rows"],
    }


def _count_erasure_rows(table: Table, requested: DataFrame) -> dict[str, int]:
    """Count total rows and the rows and patients to erase, aggregating per patient first to avoid join skew."""
    per_patient = value_counts(table.read(), ["patient_id"], "row_count")
    flagged = per_patient.join(
        requested.withColumn("is_requested", F.lit(True)), "patient_id", "left"
    )
    metrics = {
        "rows": zero_if_null(F.sum("row_count")),
        "requested_rows": zero_if_null(
            F.sum(F.when(F.col("is_requested"), F.col("row_count")))
        ),
        "requested_patients": F.count("is_requested"),
    }
    return measure(flagged, metrics)
