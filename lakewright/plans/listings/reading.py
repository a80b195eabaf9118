"""Parse landing files into listing records with a unified schema, using a single scan for all formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.operators.layout import repartition_small_input
from lakewright.operators.shaping import with_column_computed_once
from lakewright.plans.listings.layouts import (
    COMMON_SCHEMA,
    LAYOUTS,
    UNIFIED_SCHEMA,
    Layout,
)
from lakewright.sources.landing import (
    DELIVERY_KEY,
    PART_BYTES,
    explode_records,
    file_name,
    select_folder_files,
    split_files,
)

LISTINGS_FOLDER = "listings"


def read_listing_files(
    landing: DataFrame,
    folder: str = LISTINGS_FOLDER,
    layouts: Sequence[Layout] = LAYOUTS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read each file in ``folder`` with the layout matching its extension, returning one row per ``part``.

    Each part has ``columns`` and ``records``. A bad file yields a single row with a ``quarantine_reason`` instead.
    If ``landing`` has a ``read_as`` column, its non-null values override the file extension.
    """
    files = select_folder_files(landing, folder)
    if "read_as" in files.columns:
        files = files.withColumn(
            "file_extension", F.coalesce("read_as", "file_extension")
        )
    # Pass each reader only its own files' bytes to avoid sending other formats to the Python Excel reader.
    parse_exprs = [
        layout.open(_when_layout(layout, F.col("file_bytes"))).alias(layout.extension)
        for layout in layouts
    ]
    splitter = F.coalesce(
        *(
            _when_layout(layout, F.lit(layout.file_format.splitter))
            for layout in layouts
        )
    )
    is_readable = F.array_max(F.array(*map(F.isnotnull, parse_exprs)))
    parts = split_files(files, splitter, is_readable, part_bytes)
    parsed = with_column_computed_once(
        repartition_small_input(parts, "file_path"), "opened", F.struct(*parse_exprs)
    )

    extensions = [layout.extension for layout in layouts]
    columns = F.coalesce(*(f"opened.{extension}.columns" for extension in extensions))
    records = {
        extension: F.col(f"opened.{extension}.records") for extension in extensions
    }
    is_supported = F.col("file_extension").isin(extensions)
    unsupported_reason = F.concat(F.lit("Unsupported file format: ."), "file_extension")
    return parsed.withColumns(
        {
            "file_route": F.when(is_supported, F.col("file_extension")).otherwise(
                "unsupported"
            ),
            "quarantine_reason": F.when(~is_supported, unsupported_reason).when(
                columns.isNull(), "Unreadable file"
            ),
            "file_bytes": F.when(columns.isNull(), F.col("file_bytes")),
            "columns": columns,
            "records": F.arrays_zip(
                *(
                    F.coalesce(col, F.array()).alias(name)
                    for name, col in records.items()
                )
            ),
            "record_count": F.coalesce(
                *map(F.array_size, records.values()), F.lit(0)
            ).cast("bigint"),
        }
    ).drop("opened")


def aggregate_file_parts(files: DataFrame) -> DataFrame:
    """Return one row per file, without its content, aggregating ``columns`` and ``record_count`` across its parts."""

    def exclude_first_part(name: str) -> Column:
        return F.when(F.col("part") > 0, F.col(name))

    window = Window.partitionBy(*DELIVERY_KEY)
    aggregates = {
        "columns": F.array_union(
            "columns",
            F.flatten(F.collect_set(exclude_first_part("columns")).over(window)),
        ),
        "record_count": F.col("record_count")
        + F.coalesce(F.sum(exclude_first_part("record_count")).over(window), F.lit(0)),
    }
    return (
        files.drop("records", "file_bytes")
        .withColumns(aggregates)
        .filter("part = 0")
        .drop("part")
    )


def parse_listing_records(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS, located: bool = False
) -> DataFrame:
    """Explode ``files`` into one typed row per record, with the common columns and any extras from ``layouts``.

    Set ``located`` to include ``file_path`` and ``record_no``, which increases from 0 within each file.
    """
    raw_fields = F.coalesce(
        *(
            _when_layout(layout, layout.split(F.col("record")[layout.extension]))
            for layout in layouts
        )
    )
    records = with_column_computed_once(
        explode_records(files, "file_extension", "arrived_at"), "texts", raw_fields
    )
    layout_exprs = [(layout, layout.values(F.col("texts"))) for layout in layouts]
    columns = {"source_file": file_name(), "ingested_at": F.col("arrived_at")}
    column_names = dict.fromkeys(
        [*UNIFIED_SCHEMA, *(name for _, exprs in layout_exprs for name in exprs)]
    )
    for name in column_names:
        candidates = [
            _when_layout(layout, exprs[name])
            for layout, exprs in layout_exprs
            if name in exprs
        ]
        if candidates:
            columns[name] = F.coalesce(*candidates)
        elif name in COMMON_SCHEMA:
            columns.setdefault(name, F.lit(None).cast(COMMON_SCHEMA[name]))
    output_columns = [
        columns[name].alias(name) for name in column_names if name in columns
    ]
    return (
        records.select(*output_columns, "file_path", "record_no")
        if located
        else records.select(*output_columns)
    )


def check_schema_conformity(
    files: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Compare each file that has records against its layout and report missing and extra columns."""
    expected_columns = F.coalesce(
        *(_when_layout(layout, F.lit(list(layout.fields))) for layout in layouts)
    )
    non_empty_files = aggregate_file_parts(files).filter("record_count > 0")
    schema_diffs = non_empty_files.select(
        F.col("file_name").alias("source_file"),
        F.col("file_extension").alias("file_format"),
        F.sort_array(F.array_except(expected_columns, "columns")).alias(
            "missing_columns"
        ),
        F.sort_array(F.array_except("columns", expected_columns)).alias(
            "extra_columns"
        ),
    )
    return schema_diffs.withColumn(
        "conforms", F.size("missing_columns") + F.size("extra_columns") == 0
    )


def _when_layout(layout: Layout, value: Column) -> Column:
    """Return ``value`` where the file extension matches ``layout``, otherwise null."""
    return F.when(F.col("file_extension") == layout.extension, value)
