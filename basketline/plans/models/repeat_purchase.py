"""Repeat purchase propensity model."""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DAY, to_epoch_seconds
from basketline.plans.carts import get_delivered_carts
from basketline.plans.models.scoring import fit_and_score
from basketline.sources.tables import Tables

DEFAULT_CUTOFF = datetime(2023, 11, 1, tzinfo=UTC)
HORIZON = 30 * DAY
# Exponential decay time constant for order weights in the recent-activity feature.
DECAY_DAYS = 90
TRAINING_SNAPSHOTS = 3


def build_customer_snapshots(orders: DataFrame, snapshot_times: list[int]) -> DataFrame:
    """Build point-in-time ``features`` and the ``reordered`` label per user and snapshot time.

    Each snapshot includes only users with an earlier order.
    """
    order_age = F.col("instant") - F.col("date_delivered")
    days_since_order = F.when(order_age > 0, order_age / DAY)
    features = [
        F.sqrt(F.min(days_since_order) / 30),
        F.log1p(F.max(days_since_order)),
        F.log1p(F.count(days_since_order)),
        F.log1p(F.sum(F.exp(-days_since_order / DECAY_DAYS))),
    ]
    return (
        orders.withColumn("instant", F.explode(F.lit(snapshot_times)))
        .groupBy("user_id", "instant")
        .agg(
            F.bool_or(order_age > 0).alias("is_customer"),
            F.bool_or((order_age <= 0) & (order_age > -HORIZON)).alias("reordered"),
            F.array(*features).alias("features"),
        )
        .filter("is_customer")
        .withColumn("features", array_to_vector("features"))
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's probability of ordering within 30 days of ``cutoff``, and the outcome.

    Features are recency, tenure, order count and recent activity. The model is trained on earlier
    snapshots whose labels were all known by the cutoff.
    """
    orders = get_delivered_carts(Tables(spark, data_dir), "user_id", "date_delivered")
    cutoff_ts = to_epoch_seconds(cutoff)
    history = orders.filter(F.col("date_delivered") < cutoff_ts)
    train_times = [cutoff_ts - HORIZON * (i + 1) for i in range(TRAINING_SNAPSHOTS)]
    train_df = build_customer_snapshots(history, train_times)
    scoring_df = build_customer_snapshots(orders, [cutoff_ts])
    scored = fit_and_score(train_df, scoring_df, "reordered", "score")
    return scored.select("user_id", "reordered", "score")
