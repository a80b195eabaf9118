"""Flatten the product category hierarchy into a dimension and roll up sales and returns by category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null
from lakewright.operators.hierarchy import flatten_hierarchy, roll_up
from lakewright.operators.shaping import union_by_name
from lakewright.operators.summaries import alias_columns
from lakewright.plans.retail.star import RetailStarSchema, build_usd_aggregates
from lakewright.session import run_concurrently
from lakewright.sources.datasets import Dataset

PRODUCT_CATEGORIES = Dataset(
    "product_categories",
    {
        "category_id": "bigint",
        "parent_category_id": "bigint",
        "category_name": "string",
        "part_ids": "array<bigint>",
    },
)


class CategoryTree:
    """Manages the category dimension, the part-to-category mapping, and rejected categories with no path to a root."""

    def __init__(self, star: RetailStarSchema):
        self.star = star
        self.categories = star.warehouse.table("gold/dim_category")
        self.parts = star.warehouse.table("gold/part_categories")
        self.rootless = star.warehouse.table("rejects/product_categories")

    def rebuild(self, categories: DataFrame) -> None:
        """Overwrite all three tables. A part listed in multiple categories is assigned to the lowest category ID."""
        exploded_parts = categories.select(
            "category_id", F.explode("part_ids").alias("part_id")
        ).dropna()
        part_categories = exploded_parts.groupBy("part_id").agg(
            F.min("category_id").alias("category_id")
        )
        with self.star.warehouse.working():
            flattened = categories.join(
                flatten_hierarchy(categories, "category_id", "parent_category_id"),
                "category_id",
            )
            columns = ("category_id", "category_name", "depth", "path AS category_path")
            run_concurrently(
                categories.sparkSession,
                lambda: self.categories.replace(
                    flattened.filter("NOT is_cyclic").selectExpr(*columns)
                ),
                lambda: self.rootless.replace(
                    flattened.filter("is_cyclic").select(*categories.columns)
                ),
                lambda: self.parts.replace(part_categories),
            )

    def sales_rollup(self) -> DataFrame:
        """Return each category's direct line count, plus line counts and USD amounts including its descendants.

        Lines for parts with a missing or rejected category are reported as the direct lines of an extra row with a
        null category. Lines are aggregated per part before any join, so best-selling parts and large categories do
        not become hot keys.
        """
        measures = build_usd_aggregates()
        categories = self.categories.read()
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        per_part = (
            self.star.both_facts().groupBy("part_id").agg(*alias_columns(measures))
        )
        direct_totals = (
            per_part.join(self.parts.read(), "part_id", "left")
            .groupBy("category_id")
            .agg(*sum_exprs)
        )

        nodes = categories.withColumn("path", F.col("category_path")).join(
            direct_totals, "category_id", "left"
        )
        rolled_up = categories.join(
            roll_up(nodes, "category_id", list(measures)).drop("depth"), "category_id"
        )
        unmatched = (
            direct_totals.join(categories, "category_id", "left_anti")
            .agg(*sum_exprs)
            .filter("sold_lines > 0")
        )
        uncategorised = unmatched.selectExpr(
            "sold_lines AS own_sold_lines",
            *(f"{name} AS group_{name}" for name in measures),
        )
        return union_by_name([rolled_up, uncategorised]).select(
            *categories.columns,
            zero_if_null("own_sold_lines").alias("own_lines"),
            zero_if_null("group_sold_lines").alias("total_lines"),
            *(
                zero_if_null(f"group_{name}").alias(name)
                for name in ("unvalued_lines", "sold_usd", "returned_usd")
            ),
        )
