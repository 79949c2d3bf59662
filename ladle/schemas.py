"""Declared schemas of the source, landed, enriched and report tables."""

from pyspark.sql import types as T

DISCOUNT_SOURCE = T.DecimalType(38, 18)
DISCOUNT_LANDED = T.DecimalType(23, 2)
COORDINATE_SOURCE = T.DecimalType(38, 18)
COORDINATE_LANDED = T.DecimalType(29, 8)
COOKING_TIME = T.DecimalType(5, 1)
AVG_DISCOUNT = T.DecimalType(24, 2)
AVG_DISCOUNT_INNER = T.DecimalType(27, 6)
DISCOUNT_SUM = T.DecimalType(33, 2)

# Column order of the order source table, as in its DDL and CSV header.
ORDER_COLUMNS = [
    "order_created_timestamp",
    "status",
    "price",
    "discount",
    "id",
    "driver_id",
    "user_id",
    "restaurant_id",
]

# Column order of the restaurant source table, as in its DDL and CSV header.
RESTAURANT_COLUMNS = [
    "id",
    "restaurant_name",
    "category",
    "estimated_cooking_time",
    "latitude",
    "longitude",
]

ORDER_SOURCE = T.StructType(
    [
        T.StructField("order_created_timestamp", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("discount", DISCOUNT_SOURCE),
        T.StructField("id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("restaurant_id", T.StringType()),
    ]
)

RESTAURANT_SOURCE = T.StructType(
    [
        T.StructField("id", T.StringType(), nullable=False),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("estimated_cooking_time", COOKING_TIME),
        T.StructField("latitude", COORDINATE_SOURCE),
        T.StructField("longitude", COORDINATE_SOURCE),
    ]
)

# Raw delivered CSV records, one row per record of a delivered file.
CSV_RECORDS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

# Length limits declared by the source DDL: VARCHAR(20) and VARCHAR(30).
RESTAURANT_ID_MAX_LENGTH = 20
STATUS_MAX_LENGTH = 30
# NUMERIC(5,1) holds values below 10000 in absolute value.
COOKING_TIME_LIMIT = 10000

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement for a schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
