"""Late delivery prediction model."""

from datetime import UTC, datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import to_epoch_seconds
from basketline.plans.carts import get_delivered_carts, is_on_time, is_short_notice
from basketline.plans.models.scoring import fit_and_score
from basketline.sources.tables import Tables

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
# Feature hashing keeps model size independent of the number of shoppers and avoids a lookup join.
NUM_HASH_FEATURES = 2**16
PRIOR_STRENGTH = 5.0


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual lateness for deliveries whose slot ends at or after ``cutoff``.

    The model is trained on earlier deliveries and uses only features available at slot assignment:
    shop, shopper, basket size, hour of day and a short-notice flag.
    """
    categorical_features = {
        "shop": F.col("shop_id"),
        "shopper": F.col("shopper_id"),
        "slot_hour": F.hour(F.timestamp_seconds("slot_start")),
        "short_notice": is_short_notice(),
    }
    basket_size = F.sqrt(F.greatest("num_products", F.lit(0)))
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=[*categorical_features, "basket_size"],
        categoricalCols=list(categorical_features),
        outputCol="features",
    )
    deliveries = hasher.transform(
        get_delivered_carts(
            Tables(spark, data_dir), "date_delivered", "slot_finish"
        ).withColumns(
            {**categorical_features, "basket_size": basket_size, "late": ~is_on_time()}
        )
    )
    is_before_cutoff = F.col("slot_finish") < to_epoch_seconds(cutoff)
    train_df = deliveries.filter(is_before_cutoff)
    scoring_df = deliveries.filter(~is_before_cutoff)
    scored = fit_and_score(train_df, scoring_df, "late", "score", PRIOR_STRENGTH)
    return scored.select("cart_id", "late", "score")
