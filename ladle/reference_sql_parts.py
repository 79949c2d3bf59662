"""Building blocks of the DuckDB statements that state what queries return.

The statements run over views named after the source tables
(``order_detail``, ``restaurant_detail``, ``order_detail_csv``,
``restaurant_detail_csv``).  They are an independent statement of each
query's semantics, written for DuckDB, and serve as test oracles.
"""

# Landed orders: discount to cents (DuckDB rounds decimals half away from
# zero), dt as yyyyMMdd of the wall-clock time.
LANDED_ORDERS_CTE = """
landed_orders AS (
  SELECT order_created_timestamp, status, price, round(discount, 2) AS discount,
         id, driver_id, user_id, restaurant_id,
         strftime(order_created_timestamp, '%Y%m%d') AS dt
  FROM order_detail)"""

# Landed and enriched restaurants: coordinates to 8 places, dt 'latest',
# cooking_bin from the three inclusive ranges, 4 otherwise.
ENRICHED_RESTAURANTS_CTE = """
enriched_restaurants AS (
  SELECT id, restaurant_name, category, estimated_cooking_time,
         round(latitude, 8) AS latitude, round(longitude, 8) AS longitude, 'latest' AS dt,
         CASE WHEN estimated_cooking_time BETWEEN 10 AND 40 THEN 1
              WHEN estimated_cooking_time BETWEEN 41 AND 80 THEN 2
              WHEN estimated_cooking_time BETWEEN 81 AND 120 THEN 3
              ELSE 4 END AS cooking_bin
  FROM restaurant_detail)"""


def exact_mean(cents: str, n: str) -> str:
    """Mean of n values from their sum in cents: half away from zero to 6, then 2 places."""
    q6 = f"(sign({cents}) * ((2 * abs({cents}) * 10000 + {n}) // (2 * {n})))"
    c2 = f"(sign({q6}) * ((2 * abs({q6}) + 10000) // 20000))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({c2} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) END"


def cents(col: str) -> str:
    """A 2-decimal value as whole cents."""
    return f"CAST({col} * 100 AS HUGEINT)"
