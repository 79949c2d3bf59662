"""DuckDB statements of what the landing, enrichment and refresh jobs return."""

from ladle.operators.reference_sql import AVG_DISCOUNT_BY_CATEGORY
from ladle.reference_sql_parts import ENRICHED_RESTAURANTS_CTE, LANDED_ORDERS_CTE, cents, exact_mean
from ladle.sources.reference_sql import ORDER_DROP_INCREMENTAL_LOAD, RESTAURANT_UPSERT

LAND_ORDERS = f"WITH {LANDED_ORDERS_CTE.strip()} SELECT * FROM landed_orders"

LAND_RESTAURANTS = """
SELECT id, restaurant_name, category, estimated_cooking_time,
       round(latitude, 8) AS latitude, round(longitude, 8) AS longitude, 'latest' AS dt
FROM restaurant_detail
"""

LANDING_REFRESH = f"""
WITH {LANDED_ORDERS_CTE.strip()}
SELECT 'order_detail' AS table_name, dt, count(*) AS row_count FROM landed_orders GROUP BY dt
UNION ALL
SELECT 'restaurant_detail', 'latest', count(*) FROM restaurant_detail
"""

LANDED_PREVIEW = LAND_RESTAURANTS + " ORDER BY id LIMIT 20"

LANDED_ORDERS_FOR_DAYS = LAND_ORDERS + " WHERE dt BETWEEN '20250301' AND '20250307'"

ENRICH_RESTAURANTS = f"""
WITH {ENRICHED_RESTAURANTS_CTE.strip()}
SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude, dt, cooking_bin
FROM enriched_restaurants
"""

ENRICH_ORDERS = LAND_ORDERS.replace(
    "SELECT * FROM landed_orders",
    "SELECT *, coalesce(discount, 0) AS discount_no_null FROM landed_orders",
)

# Of several identical runs the latest stays.
ENRICHED_HISTORY_RETENTION = ENRICH_ORDERS

TRANSFORM_REFRESH = AVG_DISCOUNT_BY_CATEGORY

REPORT_CSV_EXPORT = AVG_DISCOUNT_BY_CATEGORY

# Two refreshes: landed tables hold one copy of the input, enriched tables two.
FULL_REFRESH = """
SELECT 'order_detail' AS table_name, count(*) AS row_count FROM order_detail
UNION ALL SELECT 'restaurant_detail', count(*) FROM restaurant_detail
UNION ALL SELECT 'order_detail_enriched', 2 * count(*) FROM order_detail
UNION ALL SELECT 'restaurant_detail_enriched', 2 * count(*) FROM restaurant_detail
"""

WAREHOUSE_TABLE_LIST = """
SELECT table_name FROM (VALUES ('order_detail'), ('order_detail_enriched'),
  ('restaurant_detail'), ('restaurant_detail_enriched')) t(table_name)
WHERE (SELECT count(*) FROM order_detail) >= 0
"""

ORDER_CORRECTION_MERGE = f"""
WITH {LANDED_ORDERS_CTE.strip()},
records AS (
  SELECT r.*, f.file_time FROM ({ORDER_DROP_INCREMENTAL_LOAD}) r
  JOIN (SELECT DISTINCT file_name, file_time FROM order_detail_csv) f ON f.file_name = r.file_name),
latest AS (
  SELECT * FROM records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_time DESC, file_name DESC, record_no DESC) = 1)
SELECT * FROM landed_orders o WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = o.id)
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, record_no, file_time) FROM latest
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, record_no, file_time) FROM records WHERE id IS NULL
"""

INCREMENTAL_REFRESH = f"""
WITH orders AS ({ORDER_CORRECTION_MERGE}), restaurants AS ({RESTAURANT_UPSERT})
SELECT category, {exact_mean("sum(" + cents("o.discount") + ")", "count(o.discount)")} AS avg_discount
FROM restaurants r LEFT JOIN orders o ON o.restaurant_id = r.id GROUP BY category
"""
