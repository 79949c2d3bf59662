"""DuckDB statements of what the delivered-record queries return."""

from ladle.reference_sql_parts import LANDED_ORDERS_CTE
from ladle.functions.records import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    TIMESTAMP_TEXT,
    UUID_TEXT,
)

_FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
_WELL = "^" + _FIELD + "(?:," + _FIELD + ")*$"


def _split(table: str) -> str:
    return f"""
split AS (
  SELECT file_name, file_time, record_no, record,
         CASE WHEN regexp_matches(record, '{_WELL}') THEN
           list_transform(regexp_extract_all(',' || record, ',({_FIELD})', 1),
             lambda t: CASE WHEN t = '' THEN NULL
                       WHEN starts_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"')
                       ELSE t END)
         END AS f
  FROM {table} WHERE record_no > 1)"""


def _uuid(x: str) -> str:
    h = f"lower(regexp_replace({x}, '[{{}}-]', '', 'g'))"
    return (
        f"CASE WHEN {x} IS NOT NULL THEN substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || "
        f"substr({h}, 13, 4) || '-' || substr({h}, 17, 4) || '-' || substr({h}, 21, 12) END"
    )


ORDER_FLAGS = f"""
WITH {_split("order_detail_csv").strip()},
flags AS (
  SELECT *, coalesce(len(f), 0) <> 8 AS bad_field_count,
    coalesce(len(f), 0) = 8 AND f[1] IS NOT NULL AND NOT (regexp_matches(f[1], '{TIMESTAMP_TEXT}')
        AND try_cast(f[1] AS TIMESTAMP) IS NOT NULL) AS bad_order_created_timestamp,
    coalesce(len(f), 0) = 8 AND f[2] IS NOT NULL AND length(f[2]) > 30 AS bad_status,
    coalesce(len(f), 0) = 8 AND f[3] IS NOT NULL AND NOT (regexp_matches(f[3], '{INTEGER_TEXT}')
        AND try_cast(f[3] AS INTEGER) IS NOT NULL) AS bad_price,
    coalesce(len(f), 0) = 8 AND f[4] IS NOT NULL AND NOT (regexp_matches(f[4], '{DECIMAL_TEXT}')
        AND try_cast(f[4] AS DECIMAL(38,18)) IS NOT NULL) AS bad_discount,
    coalesce(len(f), 0) = 8 AND f[5] IS NOT NULL AND NOT regexp_matches(f[5], '{UUID_TEXT}') AS bad_id,
    coalesce(len(f), 0) = 8 AND f[6] IS NOT NULL AND NOT regexp_matches(f[6], '{UUID_TEXT}') AS bad_driver_id,
    coalesce(len(f), 0) = 8 AND f[7] IS NOT NULL AND NOT regexp_matches(f[7], '{UUID_TEXT}') AS bad_user_id,
    coalesce(len(f), 0) = 8 AND f[8] IS NOT NULL AND length(f[8]) > 20 AS bad_restaurant_id
  FROM split),
checked AS (
  SELECT *, CASE WHEN bad_field_count THEN 'field_count'
                 WHEN bad_order_created_timestamp THEN 'order_created_timestamp'
                 WHEN bad_status THEN 'status' WHEN bad_price THEN 'price'
                 WHEN bad_discount THEN 'discount' WHEN bad_id THEN 'id'
                 WHEN bad_driver_id THEN 'driver_id' WHEN bad_user_id THEN 'user_id'
                 WHEN bad_restaurant_id THEN 'restaurant_id' END AS reason
  FROM flags),
valid AS (
  SELECT file_name, file_time, record_no,
         CAST(f[1] AS TIMESTAMP) AS order_created_timestamp, f[2] AS status,
         CAST(f[3] AS INTEGER) AS price, CAST(f[4] AS DECIMAL(38,18)) AS discount,
         {_uuid("f[5]")} AS id, {_uuid("f[6]")} AS driver_id, {_uuid("f[7]")} AS user_id,
         f[8] AS restaurant_id
  FROM checked WHERE reason IS NULL)
"""

ORDER_CSV_LOAD = ORDER_FLAGS + """
SELECT file_name, record_no, order_created_timestamp, status, price, discount, id, driver_id,
       user_id, restaurant_id FROM valid
"""

ORDER_CSV_QUARANTINE = ORDER_FLAGS + """
SELECT file_name, record_no, record, reason FROM checked WHERE reason IS NOT NULL
"""

_ORDER_RULES = [
    "field_count", "order_created_timestamp", "status", "price", "discount",
    "id", "driver_id", "user_id", "restaurant_id",
]

ORDER_CONSTRAINT_REPORT = ORDER_FLAGS + " UNION ALL ".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE bad_{r}) AS violations FROM flags"
    for r in _ORDER_RULES
)

ORDER_CSV_COPY = ORDER_FLAGS + """
SELECT d.file_name, min(c.record_no) IS NULL AS loaded,
       count(s.record_no) AS data_records, min(c.record_no) AS first_bad_record_no
FROM (SELECT DISTINCT file_name FROM order_detail_csv) d
LEFT JOIN split s ON s.file_name = d.file_name
LEFT JOIN (SELECT file_name, record_no FROM checked WHERE reason IS NOT NULL) c
  ON c.file_name = s.file_name AND c.record_no = s.record_no
GROUP BY d.file_name
"""

ORDER_DROP_INCREMENTAL_LOAD = ORDER_FLAGS + """
SELECT file_name, record_no, order_created_timestamp, status, price, round(discount, 2) AS discount,
       id, driver_id, user_id, restaurant_id, strftime(order_created_timestamp, '%Y%m%d') AS dt
FROM valid
"""

RESTAURANT_FLAGS = f"""
WITH {_split("restaurant_detail_csv").strip()},
typed AS (
  SELECT *, coalesce(len(f), 0) = 6 AS six,
    CASE WHEN regexp_matches(f[4], '{DECIMAL_TEXT}') THEN round(try_cast(f[4] AS DECIMAL(38,30)), 1) END AS ct,
    CASE WHEN regexp_matches(f[5], '{DECIMAL_TEXT}') THEN try_cast(f[5] AS DECIMAL(38,18)) END AS lat,
    CASE WHEN regexp_matches(f[6], '{DECIMAL_TEXT}') THEN try_cast(f[6] AS DECIMAL(38,18)) END AS lon
  FROM split),
flags AS (
  SELECT *, NOT six AS bad_field_count,
    six AND (f[1] IS NULL OR length(f[1]) > 20) AS bad_id,
    six AND f[4] IS NOT NULL AND (ct IS NULL OR abs(ct) >= 10000) AS bad_estimated_cooking_time,
    six AND f[5] IS NOT NULL AND lat IS NULL AS bad_latitude,
    six AND f[6] IS NOT NULL AND lon IS NULL AS bad_longitude
  FROM typed),
flags2 AS (
  SELECT *,
    six AND f[1] IS NOT NULL AND count(*) FILTER (WHERE six) OVER (PARTITION BY file_name, f[1]) > 1 AS bad_duplicate_id,
    bad_id OR bad_estimated_cooking_time OR bad_latitude OR bad_longitude AS column_fault
  FROM flags),
flags3 AS (
  SELECT *,
    six AND NOT column_fault AND
      count(*) FILTER (WHERE six AND NOT column_fault) OVER (PARTITION BY file_name, f[1]) > 1 AS shared_valid,
    six AND f[1] IS NOT NULL AND
      row_number() OVER (PARTITION BY file_name, f[1], six ORDER BY record_no) > 1 AS repeats_id
  FROM flags2),
checked AS (
  SELECT *, CASE WHEN bad_field_count THEN 'field_count' WHEN bad_id THEN 'id'
                 WHEN bad_estimated_cooking_time THEN 'estimated_cooking_time'
                 WHEN bad_latitude THEN 'latitude' WHEN bad_longitude THEN 'longitude'
                 WHEN shared_valid THEN 'duplicate_id' END AS reason
  FROM flags3),
valid AS (
  SELECT file_name, file_time, record_no, f[1] AS id, f[2] AS restaurant_name, f[3] AS category,
         CAST(ct AS DECIMAL(5,1)) AS estimated_cooking_time, lat AS latitude, lon AS longitude
  FROM checked WHERE reason IS NULL)
"""

RESTAURANT_CSV_LOAD = RESTAURANT_FLAGS + " SELECT * FROM valid"

RESTAURANT_CSV_QUARANTINE = RESTAURANT_FLAGS + """
SELECT file_name, record_no, record, reason FROM checked WHERE reason IS NOT NULL
"""

_RESTAURANT_RULES = ["field_count", "id", "estimated_cooking_time", "latitude", "longitude", "duplicate_id"]

RESTAURANT_CONSTRAINT_REPORT = RESTAURANT_FLAGS + " UNION ALL ".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE bad_{r}) AS violations FROM flags3"
    for r in _RESTAURANT_RULES
)

RESTAURANT_CSV_COPY = RESTAURANT_FLAGS + """
SELECT d.file_name,
       min(c.record_no) FILTER (WHERE c.bad_field_count OR c.column_fault OR c.repeats_id) IS NULL AS loaded,
       count(c.record_no) AS data_records,
       min(c.record_no) FILTER (WHERE c.bad_field_count OR c.column_fault OR c.repeats_id) AS first_bad_record_no
FROM (SELECT DISTINCT file_name FROM restaurant_detail_csv) d
LEFT JOIN checked c ON c.file_name = d.file_name
GROUP BY d.file_name
"""

RESTAURANT_UPSERT = RESTAURANT_FLAGS + """,
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_time DESC, file_name DESC, record_no DESC) = 1)
SELECT coalesce(l.id, d.id) AS id,
       CASE WHEN l.id IS NOT NULL THEN l.restaurant_name ELSE d.restaurant_name END AS restaurant_name,
       CASE WHEN l.id IS NOT NULL THEN l.category ELSE d.category END AS category,
       CASE WHEN l.id IS NOT NULL THEN l.estimated_cooking_time ELSE d.estimated_cooking_time END AS estimated_cooking_time,
       CASE WHEN l.id IS NOT NULL THEN l.latitude ELSE d.latitude END AS latitude,
       CASE WHEN l.id IS NOT NULL THEN l.longitude ELSE d.longitude END AS longitude
FROM restaurant_detail d FULL OUTER JOIN latest l ON l.id = d.id
"""

RESTAURANT_HISTORY_SCD2 = RESTAURANT_FLAGS + """,
events AS (
  SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude,
         CAST(NULL AS TIMESTAMPTZ) AS file_time, CAST(NULL AS VARCHAR) AS file_name,
         CAST(NULL AS BIGINT) AS record_no, 0 AS src
  FROM restaurant_detail
  UNION ALL
  SELECT id, restaurant_name, category, estimated_cooking_time, latitude, longitude,
         file_time, file_name, record_no, 1 FROM valid),
marked AS (
  SELECT *, lag(src) OVER w IS NULL
         OR restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER w
         OR category IS DISTINCT FROM lag(category) OVER w
         OR estimated_cooking_time IS DISTINCT FROM lag(estimated_cooking_time) OVER w
         OR latitude IS DISTINCT FROM lag(latitude) OVER w
         OR longitude IS DISTINCT FROM lag(longitude) OVER w AS opens
  FROM events
  WINDOW w AS (PARTITION BY id ORDER BY src, file_time, file_name, record_no)),
versions AS (
  SELECT *, CAST(row_number() OVER v AS INTEGER) AS version, lead(file_time) OVER v AS valid_to
  FROM marked WHERE opens
  WINDOW v AS (PARTITION BY id ORDER BY src, file_time, file_name, record_no))
SELECT id, version, restaurant_name, category, estimated_cooking_time, latitude, longitude,
       file_time AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
"""

FILE_RESEND_DETECTION = """
WITH content AS (
  SELECT file_name, file_time, count(*) AS records,
         string_agg(CAST(record_no AS VARCHAR) || chr(1) || record, chr(2) ORDER BY record_no) AS body
  FROM order_detail_csv GROUP BY file_name, file_time),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY body ORDER BY file_time, file_name) AS original_file_name
  FROM content)
SELECT file_name, original_file_name, records FROM ranked WHERE file_name <> original_file_name
"""

LATE_ORDER_REPORT = ORDER_FLAGS + """,
lags AS (
  SELECT file_name, file_time, order_created_timestamp,
         epoch_us(file_time) - epoch_us(CAST(order_created_timestamp AS TIMESTAMP)) AS lag
  FROM valid)
SELECT file_name, file_time, count(*) AS valid_records,
       count(*) FILTER (WHERE lag > CAST(48 AS BIGINT) * 3600 * 1000000) AS late_records,
       count(*) FILTER (WHERE lag < 0) AS ahead_records,
       count(*) FILTER (WHERE order_created_timestamp IS NULL) AS null_time_records,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY file_name, file_time
"""

STATUS_TRANSITION_REPORT = ORDER_FLAGS + """,
folded AS (
  SELECT id, file_time, file_name, record_no,
         nullif(upper(regexp_replace(status, '^\\s+|\\s+$', '', 'g')), '') AS status
  FROM valid WHERE id IS NOT NULL),
seq AS (
  SELECT *, lag(status) OVER w AS prev_status, row_number() OVER w AS n
  FROM folded WINDOW w AS (PARTITION BY id ORDER BY file_time, file_name, record_no))
SELECT prev_status AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT id) AS orders
FROM seq WHERE n > 1 AND status IS DISTINCT FROM prev_status
GROUP BY 1, 2
"""

RESTAURANT_HISTORY_ASOF_JOIN = f"""
WITH {LANDED_ORDERS_CTE.strip()},
history AS ({RESTAURANT_HISTORY_SCD2})
SELECT o.*, h.version, h.restaurant_name, h.category, h.estimated_cooking_time
FROM landed_orders o LEFT JOIN history h
  ON h.id = o.restaurant_id AND o.order_created_timestamp IS NOT NULL
 AND (h.valid_from IS NULL OR epoch_us(h.valid_from) <= epoch_us(CAST(o.order_created_timestamp AS TIMESTAMP)))
 AND (h.valid_to IS NULL OR epoch_us(CAST(o.order_created_timestamp AS TIMESTAMP)) < epoch_us(h.valid_to))
"""
