"""Email campaign engagement, order attribution, reach and audience selection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, DEFAULT_AS_OF, cutoff
from basketline.functions.contacts import normalize_email
from basketline.functions.times import days_since, millis_to_timestamp
from basketline.operators.joins import anti_join
from basketline.operators.nearest import asof_join_backward
from basketline.plans.carts import get_delivered_carts
from basketline.plans.sync.emails import get_current_campaigns
from basketline.plans.sync.support import get_current_conversations, is_open
from basketline.scratch import materialize
from basketline.sources.tables import Tables

# Maps each engagement metric to the event type it counts.
ENGAGEMENT_EVENTS = {
    "sent": "SENT",
    "delivered": "DELIVERED",
    "opened": "OPEN",
    "clicked": "CLICK",
    "bounced": "BOUNCE",
    "unsubscribed": "UNSUBSCRIBE",
}
# Events after which an address must not be emailed again.
SUPPRESSION_EVENTS = ("BOUNCE", "UNSUBSCRIBE", "SPAMREPORT")

ATTRIBUTION_WINDOW = 3 * DAY
LAPSED_FROM_DAYS, LAPSED_UNTIL_DAYS = 30, 100
REACH_DAYS = 7
# 2^14 registers give a standard error of 0.8% in 8 kB.
REACH_SKETCH_BITS = 14


def get_events_with_address(tables: Tables) -> DataFrame:
    """Return all polled email events, with the normalized recipient as ``address``."""
    return tables["email_events"].withColumn("address", normalize_email("recipient"))


def get_campaign_clicks(tables: Tables) -> DataFrame:
    """Return click events with a non-null campaign ID."""
    clicks = get_events_with_address(tables).filter(F.col("event_type") == "CLICK")
    return clicks.dropna(subset="email_campaign_id")


def campaign_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct recipients per campaign and engagement metric, with open and click rates."""
    tables = Tables(spark, data_dir)
    event_type = F.when(F.col("address").isNotNull(), F.col("event_type"))
    recipient_counts = (
        get_events_with_address(tables)
        .dropna(subset="email_campaign_id")
        .groupBy("email_campaign_id", "address")
        .agg(
            *(
                F.bool_or(event_type == event).alias(name)
                for name, event in ENGAGEMENT_EVENTS.items()
            )
        )
        .groupBy("email_campaign_id")
        .agg(*(F.count_if(name).alias(name) for name in ENGAGEMENT_EVENTS))
    )
    campaign_names = (
        get_current_campaigns(tables["api_pages"], "name")
        .groupBy("email_campaign_id")
        .agg(F.min("name").alias("name"))
    )
    return recipient_counts.join(campaign_names, "email_campaign_id", "left").select(
        "email_campaign_id",
        "name",
        *ENGAGEMENT_EVENTS,
        F.try_divide("opened", "delivered").alias("open_rate"),
        F.try_divide("clicked", "delivered").alias("click_rate"),
    )


def email_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its customer's last campaign click within 72 hours before checkout."""
    tables = Tables(spark, data_dir)
    users = tables.keyed("app_users", "user_id").withColumn(
        "address", normalize_email("email")
    )
    orders = materialize(
        get_delivered_carts(tables, "finish_datetime")
        .join(users, "user_id")
        .select(
            "cart_id", "user_id", "address", F.col("finish_datetime").alias("second")
        )
    )
    # Checkout times have second precision, so round click times up to a whole second. The window
    # start is then checked at millisecond precision on the matched click only.
    clicks = get_campaign_clicks(tables).select(
        "address",
        F.ceil(F.col("created") / 1_000).alias("second"),
        F.struct("created", "email_campaign_id").alias("match"),
    )
    window_start_ms = (F.col("second") - ATTRIBUTION_WINDOW) * 1_000
    attributed_click = F.when(F.col("match.created") >= window_start_ms, F.col("match"))
    return asof_join_backward(orders, clicks, ["address"], ATTRIBUTION_WINDOW).select(
        "cart_id",
        "user_id",
        attributed_click["email_campaign_id"].alias("email_campaign_id"),
        millis_to_timestamp(attributed_click["created"]).alias("clicked_at"),
    )


def win_back_audience(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return contactable subscribers whose last order was 30 to 100 days ago.

    Excludes addresses that bounced, unsubscribed, reported spam or have an open support
    conversation.
    """
    tables = Tables(spark, data_dir)
    lapsed_users = (
        get_delivered_carts(tables)
        .filter(F.col("date_delivered") >= cutoff(as_of, LAPSED_UNTIL_DAYS * DAY, DAY))
        .groupBy("user_id")
        .agg(days_since(F.max("date_delivered"), as_of).alias("days_since_order"))
        .filter(F.col("days_since_order") >= LAPSED_FROM_DAYS)
    )
    subscribers = (
        tables.keyed("app_users", "user_id")
        .filter("email_subscribed")
        .select("user_id", normalize_email("email").alias("email"))
        .dropna()
    )
    suppressed = get_events_with_address(tables).filter(
        F.col("event_type").isin(*SUPPRESSION_EVENTS)
    )
    open_conversations = get_current_conversations(
        tables["api_pages"], "primaryCustomer"
    ).filter(is_open())
    support_emails = open_conversations.select(
        normalize_email("primary_customer_email")
    )
    excluded_emails = suppressed.select("address").union(support_emails).toDF("email")
    return anti_join(
        subscribers.join(lapsed_users, "user_id"), excluded_emails, ["email"]
    )


def approx_weekly_email_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recipients per event type and day over a trailing 7-day window.

    Events are scanned once to build daily HyperLogLog sketches, which are then merged per window.
    """
    daily_sketches = (
        get_events_with_address(Tables(spark, data_dir))
        .withColumn("day", F.to_date(millis_to_timestamp("created")))
        .dropna(subset=["day", "event_type", "address"])
        .groupBy("event_type", "day")
        .agg(F.hll_sketch_agg("address", REACH_SKETCH_BITS).alias("people"))
    )
    window_end_dates = F.sequence("day", F.date_add("day", REACH_DAYS - 1))
    return (
        daily_sketches.withColumn("event_date", F.explode(window_end_dates))
        .groupBy("event_type", "event_date")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("reach"),
            F.max("day").alias("last_active_day"),
        )
        .filter(F.col("last_active_day") == F.col("event_date"))
        .drop("last_active_day")
    )
