"""DuckDB statements of what the report and duplicate queries return."""

from ladle.reference_sql_parts import ENRICHED_RESTAURANTS_CTE, LANDED_ORDERS_CTE, cents, exact_mean

_JOIN = f"""
WITH {LANDED_ORDERS_CTE.strip()}, {ENRICHED_RESTAURANTS_CTE.strip()},
joined AS (
  SELECT r.id AS rid, r.category, r.cooking_bin, r.estimated_cooking_time, o.restaurant_id,
         o.discount, o.user_id, o.dt AS order_dt
  FROM enriched_restaurants r LEFT JOIN landed_orders o ON o.restaurant_id = r.id)
"""

AVG_DISCOUNT_BY_CATEGORY = _JOIN + f"""
SELECT category, {exact_mean("sum(" + cents("discount") + ")", "count(discount)")} AS avg_discount
FROM joined GROUP BY category
"""

ROW_COUNT_BY_COOKING_BIN = _JOIN + """
SELECT cooking_bin, count(*) AS row_count FROM joined GROUP BY cooking_bin
"""

RESTAURANT_ORDER_JOIN = f"""
WITH {LANDED_ORDERS_CTE.strip()}, {ENRICHED_RESTAURANTS_CTE.strip()}
SELECT r.restaurant_name, r.category, r.estimated_cooking_time, r.latitude, r.longitude,
       r.dt AS restaurant_dt, r.cooking_bin, o.order_created_timestamp, o.status, o.price,
       o.discount, o.driver_id, o.user_id, o.restaurant_id, o.dt AS order_dt,
       CASE WHEN o.restaurant_id IS NULL THEN NULL ELSE coalesce(o.discount, 0) END AS discount_no_null
FROM enriched_restaurants r LEFT JOIN landed_orders o ON o.restaurant_id = r.id
"""

RESTAURANT_ORDER_SUMMARY = _JOIN + """
SELECT rid AS id, category, cooking_bin, count(restaurant_id) AS order_rows,
       count(discount) AS discount_rows,
       CASE WHEN count(discount) > 0 THEN CAST(sum(discount) AS DECIMAL(33,2)) END AS discount_sum,
       count(*) AS joined_rows
FROM joined GROUP BY rid, category, cooking_bin
"""

AVG_DISCOUNT_BY_CATEGORY_DAY = _JOIN + f"""
SELECT category, order_dt, count(restaurant_id) AS order_rows,
       {exact_mean("sum(" + cents("discount") + ")", "count(discount)")} AS avg_discount
FROM joined GROUP BY category, order_dt
"""

DISCOUNT_NULL_RATE_BY_CATEGORY = _JOIN + """
SELECT category, count(restaurant_id) AS order_rows,
       count(restaurant_id) - count(discount) AS null_discount_rows,
       CASE WHEN count(restaurant_id) > 0
            THEN (count(restaurant_id) - count(discount)) / count(restaurant_id) END AS null_rate
FROM joined GROUP BY category
"""

COOKING_BIN_RESTAURANT_COUNTS = f"""
WITH {ENRICHED_RESTAURANTS_CTE.strip()}
SELECT cooking_bin, count(*) AS restaurants,
       count(*) FILTER (WHERE estimated_cooking_time IS NULL) AS null_time_restaurants
FROM enriched_restaurants GROUP BY cooking_bin
"""

TOP_RESTAURANTS_BY_ORDERS = """
WITH counts AS (
  SELECT r.id, r.restaurant_name, count(o.restaurant_id) AS order_rows
  FROM restaurant_detail r LEFT JOIN order_detail o ON o.restaurant_id = r.id
  GROUP BY r.id, r.restaurant_name)
SELECT CAST(row_number() OVER (ORDER BY order_rows DESC, id ASC) AS INTEGER) AS rank,
       id, restaurant_name, order_rows
FROM counts ORDER BY order_rows DESC, id ASC LIMIT 10
"""

ORPHAN_ORDERS = f"""
WITH {LANDED_ORDERS_CTE.strip()},
folded AS (SELECT DISTINCT upper(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS k FROM restaurant_detail),
missing AS (
  SELECT o.* FROM landed_orders o
  WHERE NOT EXISTS (SELECT 1 FROM restaurant_detail r WHERE r.id = o.restaurant_id))
SELECT dt,
       CASE WHEN restaurant_id IS NULL THEN 'null_restaurant_id'
            WHEN upper(regexp_replace(restaurant_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT k FROM folded)
            THEN 'variant_of_known_id'
            ELSE 'unknown_restaurant_id' END AS reason,
       count(*) AS order_rows
FROM missing GROUP BY 1, 2
"""

RESTAURANTS_WITHOUT_ORDERS = f"""
WITH {ENRICHED_RESTAURANTS_CTE.strip()}
SELECT id, category, cooking_bin FROM enriched_restaurants r
WHERE NOT EXISTS (SELECT 1 FROM order_detail o WHERE o.restaurant_id = r.id)
"""

DAILY_ORDERS_BY_STATUS = f"""
WITH {LANDED_ORDERS_CTE.strip()}
SELECT dt, status, count(*) AS order_rows, sum(price) AS price_sum,
       CAST(sum(discount) AS DECIMAL(33,2)) AS discount_sum
FROM landed_orders GROUP BY dt, status
"""

NORMALIZED_CATEGORY_REPORT = _JOIN + f""",
keyed AS (
  SELECT *, nullif(lower(nfc_normalize(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))), '') AS category_key
  FROM joined)
SELECT category_key, {exact_mean("sum(" + cents("discount") + ")", "count(discount)")} AS avg_discount,
       count(DISTINCT rid) AS restaurants, count(DISTINCT category) AS labels
FROM keyed GROUP BY category_key
"""

ROW_COUNT_AUDIT = """
SELECT 'order_detail' AS table_name, count(*) AS row_count FROM order_detail
UNION ALL SELECT 'restaurant_detail', count(*) FROM restaurant_detail
UNION ALL SELECT 'order_detail_csv', count(*) FROM order_detail_csv
UNION ALL SELECT 'restaurant_detail_csv', count(*) FROM restaurant_detail_csv
"""

_DEDUP = """
WITH dedup AS (
  SELECT order_created_timestamp, status, price, discount, id, driver_id, user_id, restaurant_id,
         count(*) AS copies
  FROM order_detail GROUP BY ALL)
"""

ORDERS_EXACT_DEDUP = _DEDUP + "SELECT * FROM dedup"

ORDER_DUPLICATE_REPORT = _DEDUP + """,
per_id AS (SELECT id, count(*) AS versions FROM dedup WHERE id IS NOT NULL GROUP BY id)
SELECT (SELECT count(*) FROM order_detail) AS total_rows,
       (SELECT count(*) FROM dedup) AS distinct_rows,
       (SELECT count(*) FROM order_detail) - (SELECT count(*) FROM dedup) AS repeated_rows,
       (SELECT count(*) FROM per_id WHERE versions >= 2) AS conflicting_ids,
       (SELECT count(*) FROM order_detail WHERE id IS NULL) AS null_id_rows
"""

ORDER_CONFLICTING_IDS = _DEDUP + """
SELECT id, count(*) AS versions, sum(copies) AS order_rows,
       list_sort(coalesce(list(DISTINCT status) FILTER (WHERE status IS NOT NULL), [])) AS statuses
FROM dedup WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

DRIVER_DAILY_WORKLOAD = f"""
WITH {LANDED_ORDERS_CTE.strip()},
folded AS (SELECT *, upper(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS s FROM landed_orders)
SELECT driver_id, dt, count(*) AS order_rows,
       count(*) FILTER (WHERE s = 'COMPLETED') AS completed_rows,
       count(*) FILTER (WHERE s = 'CANCELLED') AS cancelled_rows,
       count(DISTINCT restaurant_id) AS restaurants
FROM folded WHERE driver_id IS NOT NULL GROUP BY driver_id, dt
"""

REPEAT_CUSTOMER_REPORT = """
WITH per_user AS (
  SELECT r.category, o.user_id, count(*) AS n
  FROM restaurant_detail r JOIN order_detail o ON o.restaurant_id = r.id
  WHERE o.user_id IS NOT NULL GROUP BY r.category, o.user_id),
stats AS (
  SELECT category, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
         sum(n) AS orders, coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS repeat_orders
  FROM per_user GROUP BY category),
cats AS (SELECT DISTINCT category FROM restaurant_detail)
SELECT c.category, coalesce(customers, 0) AS customers, coalesce(repeat_customers, 0) AS repeat_customers,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(repeat_orders, 0) AS BIGINT) AS repeat_orders,
       CASE WHEN orders > 0 THEN repeat_orders / orders END AS repeat_order_share
FROM cats c LEFT JOIN stats s ON c.category IS NOT DISTINCT FROM s.category
"""

CATEGORY_DAY_OF_WEEK_REPORT = f"""
WITH {LANDED_ORDERS_CTE.strip()}
SELECT r.category, CAST(isodow(o.order_created_timestamp) AS INTEGER) AS day_of_week, count(*) AS order_rows,
       {exact_mean("sum(" + cents("o.discount") + ")", "count(o.discount)")} AS avg_discount
FROM restaurant_detail r JOIN landed_orders o ON o.restaurant_id = r.id
GROUP BY 1, 2
"""

CUSTOMERS_ALSO_ORDERED = """
WITH visits AS (
  SELECT DISTINCT user_id, restaurant_id AS id FROM order_detail
  WHERE user_id IS NOT NULL AND restaurant_id IN (SELECT id FROM restaurant_detail)),
shared AS (
  SELECT a.id, b.id AS other_id, count(*) AS shared_customers
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.id <> b.id GROUP BY 1, 2)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY shared_customers DESC, other_id) AS INTEGER) AS rank,
       other_id, shared_customers
FROM shared QUALIFY rank <= 5
"""

NEARBY_ALTERNATIVES = """
WITH places AS (
  SELECT id, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
         nullif(lower(nfc_normalize(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))), '') AS kind
  FROM restaurant_detail WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.id, b.id AS alternative_id,
         CAST(round(2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM places a JOIN places b ON a.kind = b.kind AND a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, alternative_id) AS INTEGER) AS rank,
       alternative_id, distance_m
FROM pairs QUALIFY rank <= 3
"""

RESTAURANT_OUTAGES = """
WITH daily AS (
  SELECT restaurant_id AS id, CAST(order_created_timestamp AS DATE) AS day, count(*) AS n FROM order_detail
  WHERE restaurant_id IN (SELECT id FROM restaurant_detail) AND day BETWEEN '2025-01-01' AND '2025-03-31' GROUP BY 1, 2),
spells AS (
  SELECT a.id, a.day, min(b.day) FILTER (b.day > a.day) AS next_day,
         CAST(sum(b.n) FILTER (b.day BETWEEN a.day - 27 AND a.day) AS BIGINT) AS orders_before
  FROM daily a JOIN daily b ON a.id = b.id GROUP BY 1, 2)
SELECT id, day + 1 AS first_day, CAST(coalesce(next_day, DATE '2025-04-01') - day - 1 AS INTEGER) AS days,
       orders_before, orders_before * days / 28 AS missed_orders, next_day IS NULL AS ongoing
FROM spells WHERE days > 0 AND missed_orders >= 7
"""

ORDER_DEMAND_FORECAST = """
WITH known AS (
  SELECT restaurant_id AS id, CAST(order_created_timestamp AS DATE) AS day FROM order_detail
  WHERE restaurant_id IN (SELECT id FROM restaurant_detail)),
past AS (SELECT * FROM known WHERE day BETWEEN DATE '2025-03-25' - 28 AND DATE '2025-03-24'),
week AS (SELECT DATE '2025-03-25' + CAST(i AS INTEGER) AS order_day FROM range(7) r(i)),
share AS (
  SELECT order_day, count(id) / greatest((SELECT count(*) FROM past), 1) AS part
  FROM week LEFT JOIN past ON isodow(day) = isodow(order_day) GROUP BY 1),
weekly AS (SELECT id, count(*) / 4 AS n FROM past GROUP BY 1),
came AS (SELECT id, day, count(*) AS n FROM known GROUP BY 1, 2)
SELECT r.id, s.order_day, coalesce(w.n, 0) * s.part AS expected_orders, coalesce(c.n, 0) AS order_rows
FROM (SELECT DISTINCT id FROM restaurant_detail) r CROSS JOIN share s
LEFT JOIN weekly w ON w.id = r.id LEFT JOIN came c ON c.id = r.id AND c.day = s.order_day
"""

POOLABLE_ORDERS = """
WITH placed AS (
  SELECT o.id, order_created_timestamp AS at, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
  FROM order_detail o JOIN restaurant_detail r ON o.restaurant_id = r.id
  WHERE o.id IS NOT NULL AND order_created_timestamp IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pooled AS (
  SELECT DISTINCT a.id, CAST(a.at AS DATE) AS order_day
  FROM placed a JOIN placed b ON b.at >= a.at - INTERVAL 5 MINUTE AND b.at <= a.at + INTERVAL 5 MINUTE
  WHERE a.id <> b.id AND 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 500)
SELECT CAST(p.at AS DATE) AS order_day, count(DISTINCT p.id) AS orders, count(DISTINCT q.id) AS poolable_orders,
       count(DISTINCT q.id) / count(DISTINCT p.id) AS share
FROM placed p LEFT JOIN pooled q ON q.id = p.id AND q.order_day = CAST(p.at AS DATE) GROUP BY 1
"""
