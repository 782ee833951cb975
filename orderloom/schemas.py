"""Schema definitions for the tables shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
PRICE = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)
# For sums over orders joined to user versions, where fan-out can far exceed the revenue.
AMOUNT = DecimalType(38, 2)


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    A table with a ``key`` has upsert semantics: the latest row is chosen by the ``newest_by``
    columns, falling back to commit order. A store clusters a table by its ``lookup_key`` and its
    ``dated_by`` timestamp.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    format: str = "parquet"
    lookup_key: str | None = None
    dated_by: str | None = None
    newest_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, /, **columns: DataType) -> Table:
        return cls(
            name, StructType([StructField(*column) for column in columns.items()])
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def is_clustered(self) -> bool:
        return bool(self.lookup_key or self.dated_by)

    def keyed_by(self, *key: str, newest_by: tuple[str, ...] = ()) -> Table:
        return replace(self, key=key, newest_by=newest_by)

    def clustered_by(self, key: str | None = None, time: str | None = None) -> Table:
        return replace(self, lookup_key=key, dated_by=time)

    def stored_as(self, format: str) -> Table:
        return replace(self, format=format)

    def named(self, name: str) -> Table:
        return replace(self, name=name)

    def with_columns(self, **columns: DataType) -> Table:
        new_fields = [StructField(*column) for column in columns.items()]
        return replace(self, schema=StructType([*self.schema.fields, *new_fields]))


USER_KEY = "user_hash_key"
PRODUCT_KEY = "product_hash_key"
ORDER_KEY = "order_hash_key"
HASH_KEYS = (USER_KEY, PRODUCT_KEY, ORDER_KEY)

# Sort order for a user's versions. The arrival sequence number `seq` breaks timestamp ties.
VERSION_ORDER = ("load_date", "seq")

STAGING_ORDERS = Table.of(
    "staging_orders",
    seq=LONG,
    order_id=LONG,
    user_id=LONG,
    user_name=TEXT,
    user_city=TEXT,
    product_id=LONG,
    product_name=TEXT,
    product_category=TEXT,
    price=PRICE,
    status=TEXT,
    load_date=INSTANT,
    batch_id=LONG,
)
PENDING_DELIVERIES = STAGING_ORDERS.named("waiting_deliveries")

HUB_USERS = Table.of(
    "hub_users", user_hash_key=TEXT, user_id=LONG, load_date=INSTANT, record_source=TEXT
).clustered_by(USER_KEY)
HUB_PRODUCTS = Table.of(
    "hub_products",
    product_hash_key=TEXT,
    product_id=LONG,
    load_date=INSTANT,
    record_source=TEXT,
)
LINK_ORDERS = Table.of(
    "link_orders",
    order_hash_key=TEXT,
    user_hash_key=TEXT,
    product_hash_key=TEXT,
    load_date=INSTANT,
    record_source=TEXT,
).clustered_by(ORDER_KEY, "load_date")
SAT_USERS = Table.of(
    "sat_users", seq=LONG, user_hash_key=TEXT, name=TEXT, city=TEXT, load_date=INSTANT
).clustered_by(USER_KEY)
SAT_ORDER_DETAILS = Table.of(
    "sat_order_details",
    order_hash_key=TEXT,
    quantity=INT,
    final_price=PRICE,
    status=TEXT,
    load_date=INSTANT,
    seq=LONG,
).clustered_by(ORDER_KEY, "load_date")
VAULT_TABLES = (HUB_USERS, HUB_PRODUCTS, LINK_ORDERS, SAT_USERS, SAT_ORDER_DETAILS)

MART_ORDERS = Table.of(
    "mart_orders",
    order_ref=TEXT,
    user_id=LONG,
    user_name=TEXT,
    user_city=TEXT,
    product_id=LONG,
    product_name=TEXT,
    price=PRICE,
    created_at=INSTANT,
).clustered_by(time="created_at")

# One line of an archive extract. The price is a string so JSON readers don't parse it as a float.
ARCHIVE_RECORDS = Table.of(
    "archive",
    user_id=LONG,
    user_name=TEXT,
    user_city=TEXT,
    price=TEXT,
    product_name=TEXT,
).stored_as("json")
ARCHIVE_LINES = Table.of("archive_lines", file_name=TEXT, line=TEXT)
LAKE_ORDERS = Table.of(
    "lake_orders",
    user_id=LONG,
    user_name=TEXT,
    user_city=TEXT,
    price=PRICE,
    product_name=TEXT,
)
CITY_STATS = Table.of("city_stats", user_city=TEXT, average_check=DOUBLE)
COUNTED_CITY_STATS = Table.of(
    "city_stats", user_city=TEXT, line_count=LONG, average_check=DOUBLE
)

HISTORY_REQUESTS = Table.of(
    "history_requests", request_id=LONG, user_id=LONG, requested_at=INSTANT
)
