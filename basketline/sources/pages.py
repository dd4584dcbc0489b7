"""Parse landed API pages into records."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.json_text import parse_json_strict, unescape_surrogate_pairs
from basketline.functions.times import midnight_days_before
from basketline.operators.ranking import latest_per_key
from basketline.operators.runs import RUN_COLUMN, get_run_times
from basketline.sources.endpoints import JSON, Endpoint

# Sort columns that put records in the order they were fetched.
FETCH_ORDER = (RUN_COLUMN, "page_id", "record_no")


def parse_record_array(endpoint: Endpoint) -> Column:
    """Parse a page's ``body`` into records; null if the JSON is malformed or lacks the array."""
    fields_ddl = ", ".join(
        f"`{name}`: {'string' if dtype == JSON else dtype}"
        for name, dtype in endpoint.fields.items()
    )
    if endpoint.lone_record:
        singleton = F.array(parse_json_strict("body", f"struct<{fields_ddl}>"))
        return F.nullif(
            F.filter(singleton, lambda record: record["id"].isNotNull()), F.array()
        )
    array_schema = f"array<struct<{fields_ddl}>>"
    if endpoint.array_field is None:
        return parse_json_strict("body", array_schema)
    page = parse_json_strict("body", f"struct<{endpoint.array_field}: {array_schema}>")
    return page[endpoint.array_field]


def parse_pages(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse an endpoint's pages into ``records``, keeping ``body`` only where parsing fails."""
    return (
        pages.filter(F.col("endpoint") == endpoint.name)
        .withColumn("records", parse_record_array(endpoint))
        .withColumn("body", F.when(F.col("records").isNull(), F.col("body")))
    )


def explode_records(parsed_pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode parsed pages to one row per record, with its ``FETCH_ORDER`` columns and fields."""
    fields = [
        (
            unescape_surrogate_pairs(F.col(f"record.{name}")).alias(name)
            if dtype == JSON
            else f"record.{name}"
        )
        for name, dtype in endpoint.fields.items()
    ]
    # With an inner explode, Spark would infer an empty-array filter that re-parses each page.
    return (
        parsed_pages.select(
            RUN_COLUMN,
            "page_id",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .filter(F.col("index").isNotNull())
        .select(RUN_COLUMN, "page_id", (F.col("index") + 1).alias("record_no"), *fields)
    )


def get_all_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return all records from an endpoint's parseable pages, including duplicates."""
    return explode_records(parse_pages(pages, endpoint), endpoint)


def get_latest_records(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the most recently fetched record per key, dropping rows with a null key column."""
    keyed_df = get_all_records(pages, endpoint).dropna(subset=endpoint.key)
    return latest_per_key(keyed_df, endpoint.key, FETCH_ORDER)


@dataclass(frozen=True)
class Extract:
    """Parsed pages from a set of runs. The endpoint's first-ever run is its historical backfill."""

    endpoint: Endpoint
    pages: DataFrame
    history_run: datetime | None

    @classmethod
    def of(cls, pages: DataFrame, endpoint: Endpoint) -> "Extract":
        """Build an extract from all runs of an endpoint."""
        run_times = get_run_times(pages.filter(F.col("endpoint") == endpoint.name))
        return cls(endpoint, parse_pages(pages, endpoint), min(run_times, default=None))

    def records(self) -> DataFrame:
        """Return all records from the parseable pages."""
        return explode_records(self.pages, self.endpoint)

    def recent_records(self, time_field: str, days: int) -> DataFrame:
        """Return the backfill, plus records dated from midnight ``days`` days before their run."""
        is_backfill = F.col(RUN_COLUMN).eqNullSafe(F.lit(self.history_run))
        return self.records().filter(
            is_backfill | (F.col(time_field) >= midnight_days_before(RUN_COLUMN, days))
        )
