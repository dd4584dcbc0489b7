"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import DEFAULT_AS_OF
from basketline.functions.amounts import money_total
from basketline.functions.times import days_since
from basketline.plans.carts import basket_value, get_delivered_carts
from basketline.scratch import materialize
from basketline.sources.tables import Tables

RFM_COLUMNS = ("recency_days", "orders", "spend")
MAX_ITERATIONS = 100
# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized recency, orders and spend.

    The log transform prevents a few very large customers from forming their own clusters. Segments
    are numbered from 0 by ascending spend, so labels keep their meaning across runs.
    """
    rfm_df = materialize(
        get_delivered_carts(Tables(spark, data_dir), "user_id", "date_delivered")
        .groupBy("user_id")
        .agg(
            days_since(F.max("date_delivered"), as_of).alias("recency_days"),
            F.count("*").alias("orders"),
            money_total(basket_value()).alias("spend"),
        )
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", F.lit(0))

    log_features = F.array(
        *(F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS)
    )
    features_df = rfm_df.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    features_df = scaler.fit(features_df).transform(features_df)
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        k=segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE, seed=0, solver="row"
    )
    model = kmeans.fit(features_df)
    centroid_spend = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in model.clusterCenters()
    ]
    clusters_by_spend = F.lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    segment = (F.array_position(clusters_by_spend, F.col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )
