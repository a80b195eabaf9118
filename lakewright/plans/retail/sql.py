"""DuckDB reference queries that define the expected output of the retail jobs."""

from lakewright.functions.sql import count_where, ratio
from lakewright.plans.ledger.sql import FX_RATE_VERSIONS

_ORDER_LINES_CTES = """
places AS (SELECT n_nationkey, r_name FROM nation LEFT JOIN region ON n_regionkey = r_regionkey),
lines AS (
    SELECT *, try_cast(l_extendedprice::VARCHAR AS DECIMAL(24,2))
              * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(12,2))) AS amount
    FROM lineitem
)"""

_VALUED_LINES_CTES = f"""{_ORDER_LINES_CTES},
priced AS (
    SELECT lines.*, if(order_id IS NULL, 'USD', upper(trim(currency, ' '))) AS currency, ingested_at
    FROM lines LEFT JOIN order_currencies ON l_orderkey = order_id
),
rated AS (
    SELECT priced.*, if(priced.currency = 'USD', 1, rate) AS rate
    FROM priced ASOF LEFT JOIN ({FX_RATE_VERSIONS}) AS fx ON priced.currency = fx.currency AND ingested_at >= valid_from
),
valued AS (SELECT *, {ratio("amount", "rate", 2, 38)} AS amount_usd FROM rated)"""

_USD_TOTALS = """coalesce(sum(amount_usd), 0) AS sold_usd,
       coalesce(sum(amount_usd) FILTER (WHERE l_returnflag = 'R'), 0) AS returned_usd"""

RETAIL_STAR_SCHEMA = f"""
WITH {_ORDER_LINES_CTES}
SELECT year(o_orderdate)::INTEGER AS order_year, buyer.r_name AS customer_region, seller.r_name AS supplier_region,
       p_type AS part_type, count(*) AS sold_lines, coalesce(sum(amount), 0) AS sold_amount,
       {count_where("l_returnflag = 'R'")} AS returned_lines,
       coalesce(sum(amount) FILTER (WHERE l_returnflag = 'R'), 0) AS returned_amount
FROM lines
LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN part ON l_partkey = p_partkey
LEFT JOIN places AS buyer ON c_nationkey = buyer.n_nationkey
LEFT JOIN places AS seller ON s_nationkey = seller.n_nationkey
GROUP BY ALL
"""

RETAIL_SALES_USD = f"""
WITH {_VALUED_LINES_CTES}
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, currency, count(*) AS sold_lines,
       count(*) - count(amount_usd) AS unvalued_lines, coalesce(sum(amount), 0) AS sold_amount, {_USD_TOTALS}
FROM valued LEFT JOIN orders ON l_orderkey = o_orderkey GROUP BY ALL
"""

RETAIL_CATEGORY_ROLLUP = f"""
WITH RECURSIVE {_VALUED_LINES_CTES},
tree AS (
    SELECT category_id, category_name, [category_id] AS category_path FROM product_categories
    WHERE parent_category_id IS NULL OR parent_category_id NOT IN (SELECT category_id FROM product_categories)
    UNION ALL
    SELECT child.category_id, child.category_name, list_append(category_path, child.category_id)
    FROM tree JOIN product_categories AS child ON child.parent_category_id = tree.category_id
),
homes AS (
    SELECT l_partkey, min(category_id) AS home
    FROM (SELECT category_id, unnest(part_ids) AS l_partkey FROM product_categories) GROUP BY ALL
),
credited AS (
    SELECT valued.*, category_id AS home, unnest(coalesce(category_path, [NULL])) AS owner
    FROM valued LEFT JOIN homes USING (l_partkey) LEFT JOIN tree ON homes.home = category_id
)
SELECT category_id, category_name, (len(category_path) - 1)::INTEGER AS depth, category_path,
       count(l_orderkey) FILTER (WHERE home IS NOT DISTINCT FROM owner) AS own_lines, count(l_orderkey) AS total_lines,
       count(l_orderkey) - count(amount_usd) AS unvalued_lines, {_USD_TOTALS}
FROM tree FULL JOIN credited ON category_id = owner GROUP BY ALL
"""

RETAIL_INVENTORY_FACT = f"""
WITH {_ORDER_LINES_CTES},
sellers AS (
    SELECT s_suppkey AS supplier_id, r_name AS supplier_region
    FROM supplier LEFT JOIN places ON s_nationkey = n_nationkey
),
settled AS (
    SELECT * FROM stock_counts QUALIFY row_number() OVER (
        PARTITION BY part_id, supplier_id, stock_date ORDER BY recorded_at DESC, count_id DESC
    ) = 1
),
counted AS (SELECT * FROM settled WHERE part_id IS NOT NULL AND supplier_id IS NOT NULL AND on_hand >= 0),
carried AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', stock_date), (SELECT max(stock_date) FROM counted), INTERVAL 1 MONTH
    ))::DATE AS stock_month FROM counted
),
closing AS (
    SELECT * FROM carried QUALIFY stock_date = max(stock_date) OVER (PARTITION BY part_id, supplier_id, stock_month)
),
stock AS (
    SELECT stock_month, supplier_region, p_type AS part_type, count(*) AS stock_positions,
           {count_where("on_hand = 0")} AS out_of_stock, sum(on_hand)::BIGINT AS closing_units,
           coalesce(sum(on_hand * unit_cost::DECIMAL(24,2)), 0) AS closing_value
    FROM closing LEFT JOIN sellers USING (supplier_id) LEFT JOIN part ON part_id = p_partkey GROUP BY ALL
),
sales AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, supplier_region AS seller_region, p_type,
           count(*) AS sold, {count_where("l_returnflag = 'R'")} AS returned
    FROM lines JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN sellers ON l_suppkey = supplier_id LEFT JOIN part ON l_partkey = p_partkey GROUP BY ALL
)
SELECT stock.*, coalesce(sold, 0) AS sold_lines, coalesce(returned, 0) AS returned_lines
FROM stock LEFT JOIN sales ON stock_month = order_month
     AND supplier_region IS NOT DISTINCT FROM seller_region AND part_type IS NOT DISTINCT FROM p_type
"""
