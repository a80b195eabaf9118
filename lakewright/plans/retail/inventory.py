"""Inventory fact table at part, supplier and day grain, sharing conformed dimensions with sales and returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null
from lakewright.loads.dimensions import (
    orphan_count_exprs,
    resolve_surrogate_keys,
    join_dimension_attributes,
)
from lakewright.operators import rules
from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.layout import rebalance_for_write
from lakewright.operators.shaping import union_by_name
from lakewright.plans.retail.star import RetailStarSchema
from lakewright.session import cached, run_concurrently
from lakewright.sources.datasets import Dataset

STOCK_COUNTS = Dataset(
    "stock_counts",
    {
        "count_id": "bigint",
        "part_id": "bigint",
        "supplier_id": "bigint",
        "stock_date": "date",
        "on_hand": "int",
        "unit_cost": "decimal(12,2)",
        "recorded_at": "timestamp",
    },
)

STOCK_COUNT_RULES = rules.RuleSet(
    rules.required("no_part", "part_id"),
    rules.required("no_supplier", "supplier_id"),
    rules.Rule("invalid_stock", "on_hand >= 0"),
)

_POSITION_KEY = ["part_id", "supplier_id"]
_GROUP_COLUMNS = ["supplier_region", "part_type"]
_STOCK_MEASURES = ("stock_positions", "out_of_stock", "closing_units", "closing_value")


class InventoryFact:
    """Adds an inventory fact table to the star schema. The date dimension must cover the stock count dates."""

    def __init__(self, star: RetailStarSchema):
        self.star = star
        self.fact = star.warehouse.table("gold/fact_inventory")
        self.rejects = star.warehouse.table("rejects/stock_counts")

    def rebuild(self, stock_counts: DataFrame) -> None:
        """Overwrite the fact table with the latest count per part, supplier and day, rejecting it if it is invalid.

        Counts for unknown parts or suppliers are kept with a null surrogate key and reported as orphans.
        """
        dimensions = [self.star.calendar, self.star.suppliers, self.star.parts]
        surrogate_keys = [dimension.surrogate_key for dimension in dimensions]
        with cached(
            get_latest_per_key(
                stock_counts,
                [*_POSITION_KEY, "stock_date"],
                ["recorded_at", "count_id"],
            )
        ) as latest:
            with_keys = resolve_surrogate_keys(
                STOCK_COUNT_RULES.keep(latest).withColumn(
                    "full_date", F.col("stock_date")
                ),
                dimensions,
            )
            fact_rows = with_keys.select(
                *surrogate_keys, *_POSITION_KEY, "stock_date", "on_hand", "unit_cost"
            )
            rejected = latest.withColumn(
                "reason", STOCK_COUNT_RULES.first_failure()
            ).filter(F.isnotnull("reason"))
            version, _ = run_concurrently(
                stock_counts.sparkSession,
                lambda: self.fact.replace(
                    fact_rows, measures=orphan_count_exprs(surrogate_keys)
                ),
                lambda: self.rejects.replace(rebalance_for_write(rejected)),
            )
        self.star.report_orphans(self.fact, version)

    def month_end_report(self) -> DataFrame:
        """Report closing stock and sold and returned lines per month, supplier region and part type with stock data."""
        group_attrs = {
            self.star.suppliers: ["region AS supplier_region"],
            self.star.parts: ["part_type"],
        }
        month_attrs = {self.star.calendar: ["trunc(full_date, 'month') AS stock_month"]}
        lines = join_dimension_attributes(
            self.star.both_facts(), month_attrs | group_attrs
        ).select("stock_month", *_GROUP_COLUMNS, "sold")
        stock = _compute_closing_stock(
            join_dimension_attributes(self.fact.read(), group_attrs)
        )
        grouped = union_by_name([stock, lines]).groupBy("stock_month", *_GROUP_COLUMNS)
        report = grouped.agg(
            *(F.max(name).alias(name) for name in _STOCK_MEASURES),
            F.count_if("sold").alias("sold_lines"),
            F.count_if(~F.col("sold")).alias("returned_lines"),
        )
        return report.filter(F.isnotnull("stock_positions"))


def _compute_closing_stock(stock_counts: DataFrame) -> DataFrame:
    """Compute month-end stock measures per group, through the month of the latest stock count.

    A count is valid until the next one. Forward-filling every position (part and supplier) would multiply the row
    count, so each position emits only the delta from its previous counted month, and each group takes a running total.
    """
    last_month = stock_counts.agg(F.trunc(F.max("stock_date"), "month")).scalar()
    with_month = stock_counts.withColumn("stock_month", F.trunc("stock_date", "month"))
    closing = get_latest_per_key(
        with_month, [*_POSITION_KEY, "stock_month"], ["stock_date"]
    )
    units = F.col("on_hand")
    stock_value = zero_if_null(units * F.col("unit_cost"))
    measures = dict(
        zip(_STOCK_MEASURES, (F.lit(1), (units == 0).cast("int"), units, stock_value))
    )
    position_window, group_window = (
        Window.partitionBy(*key).orderBy("stock_month")
        for key in (_POSITION_KEY, _GROUP_COLUMNS)
    )

    deltas = closing.withColumns(
        {
            name: expr - F.lag(expr, 1, 0).over(position_window)
            for name, expr in measures.items()
        }
    )
    group_deltas = deltas.groupBy(*_GROUP_COLUMNS, "stock_month").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    end_month = F.add_months(F.lead("stock_month").over(group_window), -1)
    running_totals = group_deltas.withColumns(
        {
            **{name: F.sum(name).over(group_window) for name in measures},
            "until": end_month,
        }
    )
    months_to_fill = F.months_between(
        F.coalesce("until", last_month), "stock_month"
    ).cast("int")
    filled = running_totals.withColumn("further", months_to_fill).withColumn(
        "further", F.explode(F.sequence(F.lit(0), "further"))
    )
    month = F.add_months("stock_month", F.col("further")).alias("stock_month")
    return filled.select(month, *_GROUP_COLUMNS, *measures)
