"""Schemas and readers for input tables, each stored as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from basketline.session import configure
from basketline.sources.folders import is_file, list_names

# Times in the commerce tables are epoch seconds; email_events.created is epoch milliseconds.
SCHEMAS = {
    "app_users": """
        id bigint, postalcode_id bigint, first_name string, surname string, email string,
        phone string, locale string, email_subscribed boolean, email_verified boolean,
        date_joined bigint, date_registered bigint, last_access bigint""",
    "carts": """
        id bigint, cash_order_id bigint, user_id bigint, shop_id bigint, postalcode_id bigint,
        status string, total_price decimal(18,2), shopper_total_price decimal(18,2),
        total_price_discount decimal(18,2), num_products int, num_products_taken int,
        date_started bigint, last_update bigint, expected_delivering_time bigint,
        date_delivered bigint, currency string, device_method string,
        delivery_price decimal(18,2), delivery_price_discount decimal(18,2),
        finish_datetime bigint, shopper_id bigint, slot_start bigint, slot_finish bigint,
        reassignments array<struct<previous_start: bigint, new_start: bigint>>,
        problem_types array<string>""",
    "cart_products": """
        id bigint, cart_id bigint, product_shop_id bigint, total_price decimal(18,2),
        quantity int, date_changed bigint, incidents int""",
    "shop_products": """
        id bigint, product_id bigint, product_name string, picture_id bigint, picture string""",
    "shopper_bills": "id bigint, cart_id bigint, shopper_id bigint, rating int, bill_date bigint",
    "coupons": """
        id bigint, user_id bigint, code string, coupon_type string, pending decimal(18,2),
        currency string""",
    "cart_coupons": "cart_id bigint, coupon_id bigint",
    "postalcodes": "id bigint, postal_code string, city string, country string, area_name string",
    "shops": """
        id bigint, company_id bigint, company_name string, is_active int,
        postal_codes array<string>""",
    "email_events": """
        id string, created bigint, recipient string, event_type string, email_campaign_id bigint,
        run_at timestamp""",
    "api_pages": "page_id bigint, endpoint string, run_at timestamp, body string",
    "campaign_pages": "page_id bigint, endpoint string, run_at timestamp, body string",
    "landed_files": "account_id bigint, file_path string, run_at timestamp, file_text string",
}


class Tables:
    """Lazily loaded input tables in a directory: ``Tables(spark, data_dir)["carts"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def keyed(self, name: str, join_key: str) -> DataFrame:
        """Return a table with ``id`` renamed to ``join_key``, its foreign key name elsewhere."""
        return self[name].withColumnRenamed("id", join_key)

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        tables = Tables(self.spark, self._data_dir)
        tables._opened = self._opened | overrides
        return tables

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream over its directory."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or a glob, so match a single file with a glob.
        is_single_file = is_file(self.spark, self._path(name))
        return reader.parquet(self._path(f"{{{name}}}" if is_single_file else name))

    def present(self) -> dict[str, DataFrame]:
        """Return the tables that exist in the data directory, keyed by name."""
        entries = list_names(self.spark, str(self._data_dir))
        return {name: self[name] for name in SCHEMAS if f"{name}.parquet" in entries}

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"
