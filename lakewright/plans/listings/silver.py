"""Silver listings: one validated, deduplicated row per listing across all regions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import standardise, title
from lakewright.loads.refinement import DROPPED_BY, CleansingPipeline
from lakewright.operators import rules
from lakewright.operators.shaping import conform_to_schema
from lakewright.operators.summaries import value_counts
from lakewright.plans.listings.bronze import get_bronze_table
from lakewright.plans.listings.layouts import UNIFIED_SCHEMA
from lakewright.plans.listings.mappings import PROPERTY_TYPES, ListingMappings
from lakewright.session import staged
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

LISTING_RULES = rules.RuleSet(
    rules.required("null_id", "listing_id"),
    rules.positive("invalid_price", "listing_price"),
    rules.required("null_city", "city"),
    rules.required("null_date", "list_date"),
    rules.non_negative("invalid_bedrooms", "bedrooms"),
    rules.non_negative("invalid_bathrooms", "bathrooms"),
    rules.in_range("invalid_area", "area_sqft", 50, 50_000, allow_null=True),
)


def build_listing_refinement(
    property_types: Mapping[str, str], extra_columns: Sequence[str] = ()
) -> CleansingPipeline:
    """Build the bronze-to-silver cleansing pipeline.

    ``extra_columns`` are string columns outside the unified schema, used as the final deduplication tie-breakers.
    """
    schema = UNIFIED_SCHEMA | dict.fromkeys(extra_columns, "string")

    def standardise_listings(df: DataFrame) -> DataFrame:
        property_type = standardise(
            "property_type", property_types, default="Other", ignore_case=True
        )
        standardised_columns = {
            "property_type": property_type,
            "country": title("country"),
            "city": title("city"),
        }
        return conform_to_schema(df, schema).withColumns(standardised_columns)

    precedence = ("ingested_at", *sorted(UNIFIED_SCHEMA), *sorted(extra_columns))
    return CleansingPipeline(
        key="listing_id",
        rules=LISTING_RULES,
        precedence=precedence,
        prepare=standardise_listings,
    )


SILVER_LISTINGS = build_listing_refinement(PROPERTY_TYPES)


def get_silver_table(warehouse: Warehouse) -> Table:
    """Return the silver table, clustered by the columns that reports filter on."""
    return warehouse.table(
        "silver/listings", cluster_by=["country", "status", "property_type"]
    )


def rebuild_silver(warehouse: Warehouse) -> Table:
    """Overwrite the silver table from bronze, and report dropped rows per rule and table statistics."""
    silver = get_silver_table(warehouse)
    bronze_df = get_bronze_table(warehouse).read()
    extra_columns = [name for name in bronze_df.columns if name not in UNIFIED_SCHEMA]
    drop_counts = build_listing_refinement(
        ListingMappings(warehouse).property_types(), extra_columns
    ).rebuild(bronze_df, silver)
    warehouse.report(silver, **drop_counts, **silver.stats()._asdict())
    return silver


def audit_rejected_listings(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the records dropped before silver with their ``outcome``, and return outcome counts per region."""
    annotated = SILVER_LISTINGS.explain(records)
    outcomes = staged(
        annotated.withColumn("outcome", F.coalesce(DROPPED_BY, F.lit("kept"))).drop(
            DROPPED_BY
        )
    )
    warehouse.table("rejects/listings").replace(outcomes.filter("outcome != 'kept'"))
    return value_counts(outcomes, ["source_region", "outcome"], "row_count")
