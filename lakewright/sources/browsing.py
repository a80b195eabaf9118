"""Warehouse inspection: table listings, version history and ad hoc SQL."""

import re
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from lakewright.operators.shaping import create_literal_df
from lakewright.session import run_concurrently
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

_QUOTED_TEXT_OR_TABLE = re.compile(
    r"""(['"])(?:\\.|[^\\])*?\1|\{(?P<name>[^{}@]+)(?:@(?P<as_of>[^{}]+))?\}"""
)

_TABLE_TYPES = {
    "table_name": "string",
    "version_no": "bigint",
    "file_count": "bigint",
    "size_bytes": "bigint",
    "row_count": "bigint",
    "columns": "array<string>",
}
_VERSION_TYPES = {
    "version_no": "bigint",
    "operation": "string",
    "business_date": "date",
    "rows_written": "bigint",
    "table_rows": "bigint",
    "committed_at": "timestamp",
}


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List each table with its current version, file count, size in bytes, row count and schema."""

    def describe_table(name: str) -> tuple:
        table = warehouse.table(name)
        version = table.current()
        return (
            name,
            version.number,
            *table.stats(),
            [field.simpleString() for field in version.schema],
        )

    summaries = run_concurrently(
        warehouse.spark,
        *(partial(describe_table, name) for name in warehouse.table_names()),
    )
    return create_literal_df(warehouse.spark, summaries, _TABLE_TYPES)


def list_versions(table: Table) -> DataFrame:
    """List each readable version with its business date, rows written and total row count."""
    versions = table.versions()
    if not versions:
        raise FileNotFoundError(f"No table has been written at {table.path}")
    row_counts = run_concurrently(
        table.spark, *(partial(table.count, version) for version in versions)
    )
    summaries = [
        (
            version.number,
            version.operation,
            version.business_date,
            version.rows_written,
            row_count,
            version.committed_at,
        )
        for version, row_count in zip(versions, row_counts)
    ]
    return create_literal_df(table.spark, summaries, _VERSION_TYPES)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL that references warehouse tables in braces, as in ``SELECT * FROM {gold/fact_claims}``.

    For time travel, ``{silver/shipments@2025-03-28}`` reads the table as of a business date and
    ``{silver/shipments@2025-03-28T06:00}`` as of a UTC commit time. Braces inside quotes are not substituted.
    """
    tables: dict[str, DataFrame] = {}

    def replace_table_ref(match: re.Match) -> str:
        if not match["name"]:
            return match[0].replace("{", "{{").replace("}", "}}")
        placeholder = f"table_{len(tables)}"
        tables[placeholder] = _read_table_as_of(
            warehouse, match["name"], match["as_of"]
        )
        return f"{{{placeholder}}}"

    template = _QUOTED_TEXT_OR_TABLE.sub(replace_table_ref, statement)
    return warehouse.spark.sql(template if tables else statement, **tables)


def _read_table_as_of(warehouse: Warehouse, name: str, as_of: str | None) -> DataFrame:
    table = warehouse.table(name)
    if as_of is None:
        return table.read()
    parsed_as_of = (
        datetime.fromisoformat(as_of).replace(tzinfo=UTC)
        if "T" in as_of
        else date.fromisoformat(as_of)
    )
    version = table.version_as_of(parsed_as_of)
    if version is None:
        raise LookupError(f"{name} has no readable version as of {parsed_as_of}")
    return table.read(version)
