"""Retail star schema: sales and returns fact tables that share four conformed dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import finite_or_null, sum_or_zero
from lakewright.loads.dimensions import (
    Dimension,
    check_orphan_counts,
    orphan_count_exprs,
    resolve_surrogate_keys,
    join_dimension_attributes,
)
from lakewright.operators.calendar import build_calendar
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import repartition_small_input
from lakewright.operators.shaping import union_by_name
from lakewright.operators.summaries import alias_columns
from lakewright.plans.retail.currencies import build_usd_valuation_columns
from lakewright.plans.retail.order_database import OrderDatabase
from lakewright.session import run_concurrently
from lakewright.sources.table import Table
from lakewright.sources.versions import Version
from lakewright.sources.warehouse import Warehouse

JANUARY = 1


class RetailStarSchema:
    """Builds and queries the six gold tables of the star schema.

    Order lines with no matching order, customer, supplier or part are kept with a null foreign key.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.calendar = Dimension.at(
            warehouse, "gold/dim_order_date", "full_date", "date_key"
        )
        self.customers = Dimension.at(
            warehouse, "gold/dim_customer", "customer_id", "customer_key"
        )
        self.suppliers = Dimension.at(
            warehouse, "gold/dim_supplier", "supplier_id", "supplier_key"
        )
        self.parts = Dimension.at(warehouse, "gold/dim_part", "part_id", "part_key")
        self.sales = warehouse.table("gold/fact_sales")
        self.returns = warehouse.table("gold/fact_returns")

    def rebuild(
        self,
        source: OrderDatabase,
        pricing: DataFrame | None = None,
        further_days: DataFrame | None = None,
    ) -> None:
        """Overwrite the dimensions, then both fact tables, and report orphan counts for each fact table.

        If ``pricing`` is given (see ``get_order_pricing``), add the currency, exchange rate and USD amount to each
        order line. Lines that cannot be converted are kept. ``further_days`` is a single-column DataFrame of extra
        dates that the date dimension must cover for other fact tables.
        """
        self._rebuild_dimensions(source, further_days)
        self._rebuild_facts(source, pricing)

    def both_facts(self) -> DataFrame:
        """Union both fact tables, adding a ``sold`` flag that is true for sales and false for returns."""
        return union_by_name(
            fact.read().withColumn("sold", F.lit(fact is self.sales))
            for fact in (self.sales, self.returns)
        )

    def report_orphans(self, fact: Table, version: Version) -> None:
        """Record the orphan counts collected during a fact table write, and warn if there are any orphans."""
        self.warehouse.report(fact, rows=version.rows_written, **version.measures)
        check_orphan_counts(fact.name, version.measures, strict=False)

    def sales_in_usd(self) -> DataFrame:
        """Aggregate line counts, sales amounts, and USD sales and returns by order month and currency."""
        enriched_df = join_dimension_attributes(
            self.both_facts(),
            {self.calendar: ["trunc(full_date, 'month') AS order_month"]},
        )
        sold_lines, unvalued_lines, *usd_totals = alias_columns(build_usd_aggregates())
        sold_amount = sum_or_zero(
            F.when(F.col("sold"), F.col("amount")), scale=4
        ).alias("sold_amount")
        return enriched_df.groupBy("order_month", "currency").agg(
            sold_lines, unvalued_lines, sold_amount, *usd_totals
        )

    def sales_and_returns(self) -> DataFrame:
        """Aggregate sales and returns by order year, customer region, supplier region and part type."""
        attributes = {
            self.calendar: ["calendar_year AS order_year"],
            self.customers: ["region AS customer_region"],
            self.suppliers: ["region AS supplier_region"],
            self.parts: ["part_type"],
        }
        enriched_df = join_dimension_attributes(self.both_facts(), attributes)
        is_sale = F.col("sold")
        return enriched_df.groupBy(
            "order_year", "customer_region", "supplier_region", "part_type"
        ).agg(
            F.count_if(is_sale).alias("sold_lines"),
            sum_or_zero(F.when(is_sale, F.col("amount")), scale=4).alias("sold_amount"),
            F.count_if(~is_sale).alias("returned_lines"),
            sum_or_zero(F.when(~is_sale, F.col("amount")), scale=4).alias(
                "returned_amount"
            ),
        )

    def _rebuild_dimensions(
        self, source: OrderDatabase, further_days: DataFrame | None
    ) -> None:
        geography_df = source.nation.join(
            source.region, F.expr("n_regionkey = r_regionkey"), "left"
        ).selectExpr("n_nationkey AS nation_id", "n_name AS nation", "r_name AS region")
        customers_df = source.customer.selectExpr(
            "c_custkey AS customer_id",
            "c_name AS name",
            "c_mktsegment AS segment",
            "c_nationkey AS nation_id",
        )
        suppliers_df = source.supplier.selectExpr(
            "s_suppkey AS supplier_id", "s_name AS name", "s_nationkey AS nation_id"
        )
        parts_df = source.part.selectExpr(
            "p_partkey AS part_id",
            "p_name AS name",
            "p_brand AS brand",
            "p_type AS part_type",
        )
        order_dates_df = source.orders.selectExpr("CAST(o_orderdate AS DATE) AS day")
        dates_df = (
            order_dates_df
            if further_days is None
            else order_dates_df.union(further_days)
        )
        run_concurrently(
            self.warehouse.spark,
            partial(
                self.calendar.store,
                build_calendar(dates_df, "day", fiscal_start_month=JANUARY),
            ),
            partial(
                self.customers.rebuild,
                lookup_join(customers_df, geography_df, ["nation_id"]).drop(
                    "nation_id"
                ),
            ),
            partial(
                self.suppliers.rebuild,
                lookup_join(suppliers_df, geography_df, ["nation_id"]).drop(
                    "nation_id"
                ),
            ),
            partial(self.parts.rebuild, parts_df),
        )

    def _rebuild_facts(self, source: OrderDatabase, pricing: DataFrame | None) -> None:
        order_dims = [self.calendar, self.customers]
        line_dims = [self.suppliers, self.parts]
        foreign_keys = [dimension.surrogate_key for dimension in order_dims + line_dims]
        orders_df = source.orders.selectExpr(
            "o_orderkey AS order_id",
            "o_custkey AS customer_id",
            "CAST(o_orderdate AS DATE) AS full_date",
        )
        # Resolve the date and customer surrogate keys once per order rather than once per line.
        order_keys_df = resolve_surrogate_keys(orders_df, order_dims).drop(
            "customer_id", "full_date"
        )
        valuation_columns = {}
        if pricing is not None:
            order_keys_df = order_keys_df.join(pricing, "order_id", "full")
            valuation_columns = build_usd_valuation_columns()
        order_keys_df = self.warehouse.store(
            "staging/order_keys", order_keys_df, retained_versions=1
        )
        lines_df = _prepare_order_lines(source.lineitem)
        keyed_df = lookup_join(
            resolve_surrogate_keys(lines_df, line_dims),
            order_keys_df,
            ["order_id"],
            key_source=lines_df,
        )
        measures = (
            "quantity",
            "amount",
            *alias_columns(valuation_columns),
            "is_returned",
        )
        sales_df = keyed_df.select(
            *foreign_keys, "order_id", "line_no", "part_id", *measures
        )

        sales_version = self.sales.replace(
            sales_df, measures=orphan_count_exprs(foreign_keys)
        )
        returns_df = (
            self.sales.read(sales_version).filter("is_returned").drop("is_returned")
        )
        returns_version = self.returns.replace(
            returns_df, measures=orphan_count_exprs(foreign_keys)
        )
        self.report_orphans(self.sales, sales_version)
        self.report_orphans(self.returns, returns_version)


def build_usd_aggregates() -> dict[str, Column]:
    """Build aggregates for ``both_facts``: lines sold, lines sold with no USD amount, and USD sales and returns."""
    is_sale = F.col("sold")
    amount_usd = F.col("amount_usd")
    return {
        "sold_lines": F.count_if(is_sale),
        "unvalued_lines": F.count_if(is_sale & amount_usd.isNull()),
        "sold_usd": sum_or_zero(F.when(is_sale, amount_usd)),
        "returned_usd": sum_or_zero(F.when(~is_sale, amount_usd)),
    }


def _prepare_order_lines(lineitem: DataFrame) -> DataFrame:
    """Select the order line columns, casting price and discount to two-place decimals so the amount is exact."""
    price = finite_or_null("l_extendedprice").try_cast("decimal(24,2)")
    discount = finite_or_null("l_discount").try_cast("decimal(12,2)")
    return repartition_small_input(lineitem).select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_no"),
        F.col("l_suppkey").alias("supplier_id"),
        F.col("l_partkey").alias("part_id"),
        F.col("l_quantity").alias("quantity"),
        (price * (1 - discount)).alias("amount"),
        F.expr("l_returnflag <=> 'R'").alias("is_returned"),
    )
