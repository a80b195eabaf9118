"""Reports on silver listings and sanity checks for bronze loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import mean
from lakewright.operators.summaries import aggregate_by_each, top_n, value_counts

# Columns that only some regional offices provide.
REGIONAL_COLUMNS = (
    "view_type",
    "furnished_status",
    "price_per_sqft",
    "state",
    "listing_url",
)


def price_stats(listings: DataFrame) -> DataFrame:
    """Return listing counts and min, max and mean prices, rounded to integers, by region, by type and by status."""
    aggregates = {
        "listings": F.count("*"),
        "min_price": F.round(F.min("listing_price")).cast("bigint"),
        "max_price": F.round(F.max("listing_price")).cast("bigint"),
        "avg_price": mean("listing_price", 0).cast("bigint"),
    }
    return aggregate_by_each(
        listings, ["source_region", "property_type", "status"], aggregates
    )


def top_cities(listings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` cities by listing count."""
    city_counts = value_counts(listings, ["city", "country"], "listings")
    return top_n(
        city_counts,
        limit,
        F.desc("listings"),
        F.asc_nulls_last("city"),
        F.asc_nulls_last("country"),
    )


def column_coverage(listings: DataFrame) -> DataFrame:
    """Count non-null values in each regional column per region, to verify the mappings to the unified schema."""
    return listings.groupBy("source_region").agg(
        F.count("*").alias("listings"),
        *(F.count(name).alias(f"has_{name}") for name in REGIONAL_COLUMNS),
        F.min("list_date").alias("earliest_listing"),
        F.max("list_date").alias("latest_listing"),
    )


def bronze_profile(records: DataFrame) -> DataFrame:
    """Profile price, area and date ranges per region, to detect areas left in square metres or misparsed dates."""
    return records.groupBy("source_region").agg(
        F.count("*").alias("records"),
        F.min("listing_price").alias("min_price"),
        F.max("listing_price").alias("max_price"),
        mean("listing_price", 2).alias("avg_price"),
        F.min("area_sqft").alias("min_area_sqft"),
        F.max("area_sqft").alias("max_area_sqft"),
        F.avg("area_sqft").alias("avg_area_sqft"),
        F.min("list_date").alias("earliest_listing"),
        F.max("list_date").alias("latest_listing"),
        F.count_if(F.isnull("list_date")).alias("null_dates"),
    )


def bronze_breakdowns(records: DataFrame) -> DataFrame:
    """Count each region's records by status, property type and country, to detect unmapped values or country codes."""
    dimensions = ["status", "property_type", "country"]
    return aggregate_by_each(
        records, dimensions, {"records": F.count("*")}, within=["source_region"]
    )
