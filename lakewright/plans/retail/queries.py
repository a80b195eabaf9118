"""Entry points that run the retail jobs from scratch on the order tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.ledger.rates import FX_RESPONSES, publish_rates
from lakewright.plans.retail.categories import PRODUCT_CATEGORIES, CategoryTree
from lakewright.plans.retail.currencies import ORDER_CURRENCIES, get_order_pricing
from lakewright.plans.retail.inventory import STOCK_COUNTS, InventoryFact
from lakewright.plans.retail.order_database import OrderDatabase
from lakewright.plans.retail.star import RetailStarSchema
from lakewright.session import run_concurrently
from lakewright.sources.warehouse import Warehouse


def retail_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and report sales and returns by year, regions and part type."""
    star = RetailStarSchema(Warehouse.scratch(spark, "retail"))
    star.rebuild(OrderDatabase.read(spark, data_dir))
    return star.sales_and_returns()


def retail_inventory_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three fact tables and report month-end stock, sales and returns by supplier region and part type."""
    star = RetailStarSchema(Warehouse.scratch(spark, "retail"))
    stock_counts = STOCK_COUNTS.read(spark, data_dir)
    star.rebuild(
        OrderDatabase.read(spark, data_dir),
        further_days=stock_counts.select("stock_date"),
    )
    inventory = InventoryFact(star)
    inventory.rebuild(stock_counts)
    return inventory.month_end_report()


def retail_sales_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and returns by month and currency, converted to USD when the star schema is loaded."""
    star = RetailStarSchema(Warehouse.scratch(spark, "retail"))
    _rebuild_in_usd(star, data_dir)
    return star.sales_in_usd()


def retail_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and returns in USD to every category in the product hierarchy."""
    tree = CategoryTree(RetailStarSchema(Warehouse.scratch(spark, "retail")))
    categories = PRODUCT_CATEGORIES.read(spark, data_dir)
    run_concurrently(
        spark,
        lambda: _rebuild_in_usd(tree.star, data_dir),
        lambda: tree.rebuild(categories),
    )
    return tree.sales_rollup()


def _rebuild_in_usd(star: RetailStarSchema, data_dir: str) -> None:
    spark = star.warehouse.spark
    rates = publish_rates(FX_RESPONSES.read(spark, data_dir), star.warehouse)
    star.rebuild(
        OrderDatabase.read(spark, data_dir),
        get_order_pricing(ORDER_CURRENCIES.read(spark, data_dir), rates),
    )
