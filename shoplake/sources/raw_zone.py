"""Reader for the raw zone, where each table is stored as ``<name>.parquet`` under a common directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.defaults import LOAD_TIME
from shoplake.layouts import EVENT_FIELDS, ORDERS, USERS, FeedLayout, string_schema
from shoplake.operators.feed import change_rows, current_snapshot, load_rows
from shoplake.session import configure

SCHEMAS = {
    "users_load": string_schema(*USERS.columns),
    "users_reload": string_schema(*USERS.columns),
    "users_cdc": f"{string_schema('op', *USERS.columns)}, file_time timestamp, row_no bigint",
    "orders_load": string_schema(*ORDERS.columns),
    "orders_cdc": f"{string_schema('op', *ORDERS.columns)}, file_time timestamp, row_no bigint",
    "order_items": "item_id string, order_id string, product_id string, quantity int, price_at_time decimal(10,2)",
    "products": "product_id string, name string, category string, price decimal(10,2), stock int",
    "click_events": f"{string_schema(*EVENT_FIELDS)}, landed_at timestamp",
    "event_files": "file_path string, content string",
    "cdc_files": "file_path string, content string",
}


class RawZone:
    """Reads the tables under ``folder`` with explicit schemas, so no file is opened until a query runs."""

    def __init__(
        self, spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
    ):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.load_time = load_time

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def load(self, layout: FeedLayout) -> DataFrame:
        """Return the full load of users or orders as change feed rows."""
        return load_rows(self.table(f"{layout.name}_load"), layout, self.load_time)

    def changes(self, layout: FeedLayout) -> DataFrame:
        """Return the CDC records of users or orders as change feed rows."""
        return change_rows(self.table(f"{layout.name}_cdc"), layout)

    def feed(self, layout: FeedLayout) -> DataFrame:
        return self.load(layout).unionByName(self.changes(layout))

    def live(self, layout: FeedLayout) -> DataFrame:
        """Return the current snapshot of users or orders after applying the entire change feed."""
        return current_snapshot(self.feed(layout), layout)

    def events(self) -> DataFrame:
        return self.table("click_events")

    def items(self) -> DataFrame:
        return self.table("order_items")

    def products(self) -> DataFrame:
        return self.table("products")
