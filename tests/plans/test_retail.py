"""Tests for currency conversion, inventory and categories in the retail star schema, using hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lakewright import Warehouse
from lakewright.plans.retail.categories import PRODUCT_CATEGORIES, CategoryTree
from lakewright.plans.retail.currencies import ORDER_CURRENCIES, get_order_pricing
from lakewright.plans.retail.inventory import STOCK_COUNTS, InventoryFact
from lakewright.plans.retail.order_database import DATASETS, OrderDatabase
from lakewright.plans.retail.star import RetailStarSchema
from tests.support.frames import create_df, to_sorted_tuples, parse_utc, values

JANUARY, FEBRUARY, MARCH = (date(2001, month, 1) for month in (1, 2, 3))

# (order key, part key, price, discount, return flag). Order 9 and part 3 are orphan foreign keys.
ORDER_LINES = [
    (1, 1, 10.0, 0.1, "N"),
    (2, 1, 0.1, 0.0, "R"),
    (3, 2, 5.0, 0.0, "R"),
    (9, 3, 7.0, 0.0, "N"),
]


@pytest.fixture(scope="module")
def counts(spark):
    earlier_ts = parse_utc("2001-04-01")
    later_ts = parse_utc("2001-04-02")
    cost = Decimal("1.50")
    rows = [
        (1, 1, 1, date(2001, 1, 5), 9, cost, earlier_ts),
        (2, 1, 1, date(2001, 1, 31), 99, cost, later_ts),
        (3, 1, 1, date(2001, 1, 31), 4, cost, later_ts),
        (4, 1, 1, date(2001, 3, 1), 0, cost, earlier_ts),
        (5, 2, 1, date(2001, 3, 2), 6, None, earlier_ts),
        (6, 2, 1, date(2001, 3, 3), 8, cost, earlier_ts),
        (7, 2, 1, date(2001, 3, 3), -1, cost, later_ts),
        (8, 3, 1, date(2001, 3, 3), 2, cost, earlier_ts),
    ]
    return create_df(spark, STOCK_COUNTS.schema, rows + rows[:3])


@pytest.fixture(scope="module")
def star(spark, counts, tmp_path_factory):
    tables = {
        "lineitem": [
            (order, part, 1, 1, 1.0, *rest) for order, part, *rest in ORDER_LINES
        ],
        "orders": [(order, 1, datetime(2001, 2, 9)) for order in (1, 2, 3)],
        "customer": [(1, "Buyer", 1, None)],
        "supplier": [(1, "Seller", 1)],
        "part": [(1, "Bolt", None, "Steel"), (2, "Nut", None, "Steel")],
        "nation": [(1, "Land", 1)],
        "region": [(1, "North")],
    }
    source = OrderDatabase(
        **{
            dataset.name: create_df(spark, dataset.schema, tables[dataset.name])
            for dataset in DATASETS
        }
    )
    rate_rows = [
        ("ABC", parse_utc("2025-01-02"), Decimal(2)),
        ("ABC", parse_utc("2025-01-03"), Decimal(4)),
    ]
    rates = create_df(
        spark, "currency string, valid_from timestamp, rate decimal(18,6)", rate_rows
    )
    currency_rows = [
        (2, " abc", parse_utc("2025-01-03")),
        (3, "ABC", parse_utc("2025-01-01")),
        (9, "usd", None),
    ]
    star_schema = RetailStarSchema(
        Warehouse(spark, str(tmp_path_factory.mktemp("retail")))
    )
    pricing = get_order_pricing(
        create_df(spark, ORDER_CURRENCIES.schema, currency_rows), rates
    )
    star_schema.rebuild(source, pricing, counts.select("stock_date"))
    return star_schema


def test_sales_use_order_fx_rate_and_keep_lines_with_missing_rate(star):
    assert to_sorted_tuples(star.sales_in_usd()) == [
        (None, "USD", 1, 0, 7, 7, 0),
        (FEBRUARY, "ABC", 2, 1, Decimal("5.1"), Decimal("0.03"), Decimal("0.03")),
        (FEBRUARY, "USD", 1, 0, 9, 9, 0),
    ]


def test_stock_count_is_forward_filled_unless_superseded_by_invalid_recount(
    star, counts
):
    inventory = InventoryFact(star)
    inventory.rebuild(counts)
    assert to_sorted_tuples(inventory.month_end_report()) == [
        (JANUARY, "North", "Steel", 1, 0, 4, 6, 0, 0),
        (FEBRUARY, "North", "Steel", 1, 0, 4, 6, 3, 2),
        (MARCH, "North", None, 1, 0, 2, 3, 0, 0),
        (MARCH, "North", "Steel", 2, 1, 6, 0, 0, 0),
    ]
    assert to_sorted_tuples(inventory.rejects.read(), "count_id", "reason") == [
        (7, "invalid_stock")
    ]
    expected_orphan_counts = {
        "orphans_date_key": 0,
        "orphans_supplier_key": 0,
        "orphans_part_key": 1,
    }
    assert inventory.fact.current().measures == expected_orphan_counts


def test_sales_roll_up_to_root_with_separate_row_for_cyclic_categories(spark, star):
    categories = [
        (5, 99, "Top", None),
        (2, 5, "Bolts", [1, 1, 3]),
        (3, 5, "Idle", [1]),
        (1, 1, "Loop", [2, None]),
    ]
    tree = CategoryTree(star)
    tree.rebuild(create_df(spark, PRODUCT_CATEGORIES.schema, categories))
    assert to_sorted_tuples(tree.sales_rollup()) == [
        (None, None, None, None, 1, 1, 1, 0, 0),
        (2, "Bolts", 1, [5, 2], 3, 3, 0, Decimal("16.03"), Decimal("0.03")),
        (3, "Idle", 1, [5, 3], 0, 0, 0, 0, 0),
        (5, "Top", 0, [5], 0, 3, 0, Decimal("16.03"), Decimal("0.03")),
    ]
    assert values(tree.rootless.read(), "category_id") == [1]
