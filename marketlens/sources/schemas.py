"""Declared schemas of the marketplace source tables.

Ids and text are strings, timestamps carry no zone, money is
decimal(12,2), counters are int and product measures double.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _schema(
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_LINES = _schema(
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", T.StringType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", MONEY),
)

BUYERS = _schema(
    ("customer_id", T.StringType()),
    ("customer_unique_id", T.StringType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

PRODUCTS = _schema(
    ("product_id", T.StringType()),
    ("product_category_name", T.StringType()),
    ("product_name_lenght", T.DoubleType()),
    ("product_description_lenght", T.DoubleType()),
    ("product_photos_qty", T.DoubleType()),
    ("product_weight_g", T.DoubleType()),
    ("product_length_cm", T.DoubleType()),
    ("product_height_cm", T.DoubleType()),
    ("product_width_cm", T.DoubleType()),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
)

SELLERS = _schema(
    ("seller_id", T.StringType()),
    ("seller_zip_code_prefix", T.StringType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
)

ORDER_REVIEWS = _schema(
    ("review_id", T.StringType()),
    ("order_id", T.StringType()),
    ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", T.StringType()),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
    ("geolocation_city", T.StringType()),
    ("geolocation_state", T.StringType()),
)

LANDING_FILES = _schema(
    ("event_id", T.LongType()),
    ("event_time", TS),
    ("event_type", T.StringType()),
    ("src_path", T.StringType()),
    ("is_directory", T.BooleanType()),
    ("size_bytes", T.LongType()),
)

# The nine source tables in the order reports list them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "buyers": BUYERS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "sellers": SELLERS,
    "order_reviews": ORDER_REVIEWS,
    "geolocation": GEOLOCATION,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, "landing_files": LANDING_FILES}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
