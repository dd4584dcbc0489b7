"""Timeline of customer interactions across all channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.contacts import normalize_email, normalize_phone
from basketline.functions.times import millis_to_timestamp
from basketline.operators.joins import tiled_join
from basketline.operators.ranking import rank_per_group
from basketline.plans.carts import get_delivered_carts
from basketline.plans.crm.contacts import get_contact_points
from basketline.plans.crm.history import filter_to_existing_users
from basketline.plans.marketing.campaigns import get_campaign_clicks
from basketline.scratch import materialize
from basketline.sources.endpoints import CALLS, CONVERSATIONS
from basketline.sources.pages import get_latest_records
from basketline.sources.tables import Tables


def _entry_columns(kind: str, ref_col: str, happened_at: Column) -> list[Column]:
    return [
        F.lit(kind).alias("kind"),
        F.col(ref_col).alias("ref"),
        happened_at.alias("happened_at"),
    ]


def _contact_columns(channel: str, address: Column) -> list[Column]:
    return [F.lit(channel).alias("channel"), address.alias("address")]


def customer_contact_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's deliveries, calls, support conversations and email clicks, oldest first.

    Calls are joined on phone number, and conversations and clicks on email address. An interaction
    is attributed to every account that shares the number or address.
    """
    tables = Tables(spark, data_dir)
    pages = tables["api_pages"]
    calls = get_latest_records(pages, CALLS.only("started_at", "raw_digits")).select(
        *_contact_columns("phone", normalize_phone("raw_digits")),
        *_entry_columns("call", "id", F.col("started_at")),
    )
    conversations = get_latest_records(
        pages, CONVERSATIONS.only("userUpdatedAt", "primaryCustomer")
    ).select(
        *_contact_columns("email", normalize_email("primaryCustomer.email")),
        *_entry_columns("conversation", "id", F.col("userUpdatedAt")),
    )
    clicks = get_campaign_clicks(tables).select(
        *_contact_columns("email", F.col("address")),
        *_entry_columns("click", "email_campaign_id", millis_to_timestamp("created")),
    )
    deliveries = filter_to_existing_users(get_delivered_carts(tables), tables).select(
        "user_id",
        *_entry_columns("delivery", "cart_id", F.timestamp_seconds("date_delivered")),
    )
    interactions = calls.unionByName(conversations).unionByName(clicks.distinct())
    entries = materialize(
        tiled_join(interactions, get_contact_points(tables), ["channel", "address"])
        .select(*deliveries.columns)
        .unionByName(deliveries)
        .dropna()
    )
    ranked = rank_per_group(
        entries, ["user_id"], F.struct("happened_at", "kind", "ref"), "position"
    )
    return ranked.select("user_id", "position", "kind", "ref", "happened_at")
