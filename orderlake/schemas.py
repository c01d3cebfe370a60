"""One description per source table drives landing, staging and the constraint checks.

Each of the nine operational tables is described once: its fields in the wire encoding that the
change log carries, how each field is typed in staging, its key, its change cursor, how staging
loads it, and the constraints the operational database enforces.  Everything else in the package
reads these descriptions instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Wire kinds: how a field travels in the change log and in landed Parquet.
WIRE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# Staging kinds: how a wire field becomes a typed staging column.
#   text    string kept exactly as landed
#   int     integer
#   bool    boolean
#   double  double
#   iso     ISO-8601 UTC string -> timestamp_ntz holding the UTC wall time
#   micros  epoch microseconds -> timestamp_ntz of that instant in UTC
#   cents   double -> decimal(10,2), rounded half up
#   whole   double -> decimal(38,0), rounded half away from zero
STAGE_KINDS = ("text", "int", "bool", "double", "iso", "micros", "cents", "whole")

WIRE_OF_KIND = {
    "text": "string",
    "int": "int",
    "bool": "boolean",
    "double": "double",
    "iso": "string",
    "micros": "bigint",
    "cents": "double",
    "whole": "double",
}


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    required: bool = False  # NOT NULL in the operational schema
    max_len: int | None = None  # VARCHAR(n) bound, in code points
    exact_len: int | None = None  # CHAR(n) bound
    money: bool = False  # NUMERIC(8,2): below 1,000,000 after rounding to cents

    def __post_init__(self):
        if self.kind not in STAGE_KINDS:
            raise ValueError(f"{self.name}: unknown staging kind {self.kind!r}")

    @property
    def wire(self) -> str:
        return WIRE_OF_KIND[self.kind]


@dataclass(frozen=True)
class SourceTable:
    """A table of the operational database as it flows through the warehouse."""

    name: str
    columns: tuple[Column, ...]
    mode: str  # "upsert", "append" or "rebuild"
    key: tuple[str, ...] = ()
    cursor: str | None = None  # change cursor column (staged name)
    landed_name: str = ""
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)
    landing_columns: bool = True  # landed rows end with _offset and load_date

    @property
    def landed(self) -> str:
        return self.landed_name or f"land_{self.name}"

    @property
    def field_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def wire_schema(self, with_landing_columns: bool = True) -> T.StructType:
        """Schema of landed rows: wire types, then `_offset` and `load_date`."""
        fields = [T.StructField(c.name, WIRE_TYPES[c.wire], True) for c in self.columns]
        if with_landing_columns:
            fields += [
                T.StructField("_offset", T.LongType(), True),
                T.StructField("load_date", T.DateType(), True),
            ]
        return T.StructType(fields)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


def _c(name, kind, **kw):
    return Column(name, kind, **kw)


CUSTOMERS = SourceTable(
    name="customers",
    columns=(
        _c("customer_id", "text", required=True, max_len=50),
        _c("customer_unique_id", "text", required=True, max_len=50),
        _c("customer_zip_code_prefix", "text", required=True, exact_len=5),
        _c("customer_city", "text", required=True, max_len=50),
        _c("customer_state", "text", required=True, exact_len=2),
        _c("created_at", "iso"),
        _c("updated_at", "iso"),
    ),
    mode="upsert",
    key=("customer_id",),
    cursor="updated_at",
)

SELLERS = SourceTable(
    name="sellers",
    columns=(
        _c("seller_id", "text", required=True, max_len=50),
        _c("seller_zip_code_prefix", "text", required=True, exact_len=5),
        _c("seller_city", "text", required=True, max_len=50),
        _c("seller_state", "text", required=True, exact_len=2),
        _c("is_active", "bool"),
        _c("created_at", "iso"),
        _c("updated_at", "iso"),
    ),
    mode="upsert",
    key=("seller_id",),
    cursor="updated_at",
)

PRODUCTS = SourceTable(
    name="products",
    columns=(
        _c("product_id", "text", required=True, max_len=50),
        _c("product_category_name", "text", max_len=50),
        _c("product_name_length", "int"),
        _c("product_description_length", "int"),
        _c("product_photos_qty", "int"),
        _c("product_weight_g", "int"),
        _c("product_length_cm", "int"),
        _c("product_height_cm", "int"),
        _c("product_width_cm", "int"),
        _c("is_active", "bool"),
        _c("created_at", "iso"),
        _c("updated_at", "iso"),
    ),
    mode="upsert",
    key=("product_id",),
    cursor="updated_at",
)

GEOLOCATIONS = SourceTable(
    name="geolocations",
    columns=(
        _c("geolocation_zip_code_prefix", "text", required=True, exact_len=5),
        _c("geolocation_lat", "double", required=True),
        _c("geolocation_lng", "double", required=True),
        _c("geolocation_city", "text", required=True, max_len=50),
        _c("geolocation_state", "text", required=True, exact_len=2),
        _c("created_at", "iso"),
    ),
    mode="rebuild",
)

ORDERS = SourceTable(
    name="orders",
    columns=(
        _c("order_id", "text", required=True, max_len=50),
        _c("customer_id", "text", required=True, max_len=50),
        _c("order_status", "text", required=True, max_len=25),
        _c("order_purchase_timestamp", "micros", required=True),
        _c("order_approved_at", "micros"),
        _c("order_delivered_carrier_date", "micros"),
        _c("order_delivered_customer_date", "micros"),
        _c("order_estimated_delivery_date", "micros", required=True),
        _c("created_at", "iso"),
        # Not in the operational DDL; update images carry it in microseconds.
        _c("updated_at", "micros"),
    ),
    mode="upsert",
    key=("order_id",),
    cursor="updated_at",
    foreign_keys=(("customer_id", "customers", "customer_id"),),
)

ORDER_PAYMENTS = SourceTable(
    name="order_payments",
    columns=(
        _c("order_id", "text", required=True, max_len=50),
        _c("payment_sequential", "int", required=True),
        _c("payment_type", "text", required=True, max_len=50),
        _c("payment_installments", "int", required=True),
        _c("payment_value", "whole", required=True, money=True),
        _c("created_at", "iso"),
    ),
    mode="append",
    key=("order_id", "payment_sequential"),
    cursor="created_at",
    foreign_keys=(("order_id", "orders", "order_id"),),
)

ORDER_ITEMS = SourceTable(
    name="order_items",
    columns=(
        _c("order_id", "text", required=True, max_len=50),
        _c("order_item_id", "int", required=True),
        _c("product_id", "text", required=True, max_len=50),
        _c("seller_id", "text", required=True, max_len=50),
        _c("shipping_limit_date", "micros", required=True),
        _c("price", "cents", required=True, money=True),
        _c("freight_value", "cents", required=True, money=True),
        _c("created_at", "iso"),
    ),
    mode="append",
    key=("order_id", "order_item_id"),
    cursor="created_at",
    foreign_keys=(
        ("order_id", "orders", "order_id"),
        ("product_id", "products", "product_id"),
        ("seller_id", "sellers", "seller_id"),
    ),
)

ORDER_REVIEWS = SourceTable(
    name="order_reviews",
    columns=(
        _c("review_id", "text", required=True, max_len=50),
        _c("order_id", "text", required=True, max_len=50),
        _c("review_score", "int", required=True),
        _c("review_creation_date", "micros", required=True),
        _c("review_answer_timestamp", "micros", required=True),
        _c("created_at", "iso"),
    ),
    mode="append",
    key=("review_id", "order_id"),
    cursor="created_at",
    foreign_keys=(("order_id", "orders", "order_id"),),
)

CATEGORY_TRANSLATION = SourceTable(
    name="product_category_name_translation",
    columns=(
        _c("product_category_name", "text", required=True, max_len=50),
        _c("product_category_name_english", "text", required=True, max_len=50),
    ),
    mode="rebuild",
    landed_name="land_category_translation",
    landing_columns=False,
)

SOURCE_TABLES: tuple[SourceTable, ...] = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    GEOLOCATIONS,
    ORDERS,
    ORDER_PAYMENTS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    CATEGORY_TRANSLATION,
)

BY_NAME = {t.name: t for t in SOURCE_TABLES}

# Staging table name for each source table.
STAGING_NAME = {
    "customers": "stg_customers",
    "sellers": "stg_sellers",
    "products": "stg_products",
    "geolocations": "stg_geolocations",
    "orders": "stg_orders",
    "order_payments": "stg_order_payments",
    "order_items": "stg_order_items",
    "order_reviews": "stg_order_reviews",
    "product_category_name_translation": "stg_category_translation",
}

# The six declared relationships, named child.column.
RELATIONSHIPS = tuple(
    (f"{t.name}.{col}", t.name, col, parent, pcol)
    for t in SOURCE_TABLES
    for (col, parent, pcol) in t.foreign_keys
)

# The state lookup seed: code, name, region.
STATE_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType(), True),
        T.StructField("state_name", T.StringType(), True),
        T.StructField("region_name", T.StringType(), True),
    ]
)

# The change log as a Kafka-shaped table.
CHANGE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("msg_time", T.TimestampNTZType(), True),
    ]
)
