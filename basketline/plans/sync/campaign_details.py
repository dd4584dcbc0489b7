"""Sync of campaign metadata from the email service's list and lookup endpoints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.times import millis_to_timestamp
from basketline.operators.columns import flatten
from basketline.operators.ranking import latest_per_key
from basketline.operators.runs import RUN_COLUMN
from basketline.plans.sync.loading import Sync
from basketline.sources import endpoints
from basketline.sources.pages import FETCH_ORDER, Extract
from basketline.sources.store import Store, Table
from basketline.sources.tables import Tables

CAMPAIGN_LIST = Table(
    "campaign_list",
    "email_campaign_id bigint, app_name string, last_updated_time bigint, run_at timestamp",
)
CAMPAIGN_DETAILS = Table(
    "campaign_details",
    """email_campaign_id bigint, content_id bigint, name string, subject string, type string,
    num_included bigint, counters string, run_at timestamp""",
)


def _upsert_latest(table: Table, store: Store, extract: Extract) -> None:
    key = ["email_campaign_id"]
    records = flatten(extract.records()).withColumnRenamed("id", *key)
    latest = table.conform(latest_per_key(records, key, FETCH_ORDER)).dropna(subset=key)
    store.replace(
        table, latest_per_key(store.read(table).unionByName(latest), key, [RUN_COLUMN])
    )


CAMPAIGN_SYNCS = (
    Sync(
        endpoints.CAMPAIGN_LIST,
        partial(_upsert_latest, CAMPAIGN_LIST),
        (CAMPAIGN_LIST,),
    ),
    Sync(
        endpoints.CAMPAIGN_LOOKUPS,
        partial(_upsert_latest, CAMPAIGN_DETAILS),
        (CAMPAIGN_DETAILS,),
    ),
)


def load_campaign_details(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each campaign's latest list entry and details, and return their full outer join.

    There is one row per campaign that was ever listed or looked up. ``listed_at`` and
    ``details_at`` identify the run each side came from; a missing side has null columns.
    ``counters`` holds the event counts reported by the service as a JSON object.
    """
    pages = Tables(spark, data_dir)["campaign_pages"]
    store = Store(spark, target)
    for sync in CAMPAIGN_SYNCS:
        sync.apply(store, pages)
    store.commit()
    campaign_list = store.read(CAMPAIGN_LIST).select(
        "email_campaign_id",
        "app_name",
        millis_to_timestamp("last_updated_time").alias("last_updated_at"),
        F.col(RUN_COLUMN).alias("listed_at"),
    )
    details = store.read(CAMPAIGN_DETAILS).withColumnRenamed(RUN_COLUMN, "details_at")
    return campaign_list.join(details, "email_campaign_id", "full")
