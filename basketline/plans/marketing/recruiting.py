"""Job applicant breakdown by recruiting source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline.operators.joins import enable_skew_split
from basketline.plans.sync.applicants import select_exports, clean_applicants
from basketline.scratch import materialize
from basketline.sources.tables import Tables


def applicant_sources_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recruiting source's applicant count, share and rank within each city.

    Sources are free text, so their cardinality per city is unbounded. Ranks are therefore computed
    over a city's distinct counts, which limits each window partition to roughly the square root of
    the city's total.
    """
    applicants = clean_applicants(
        select_exports(Tables(spark, data_dir)["landed_files"])
    )
    source_counts = materialize(
        applicants.distinct()
        .groupBy("city", "source")
        .agg(F.count("*").alias("applicants"))
    )
    city_window = Window.partitionBy("city")
    cumulative_sources = F.sum("count").over(city_window.orderBy(F.desc("applicants")))
    ranks = (
        source_counts.groupBy("city", "applicants")
        .count()
        .select(
            F.struct("city", "applicants").alias("standing"),
            F.sum(F.col("applicants") * F.col("count"))
            .over(city_window)
            .alias("city_total"),
            (cumulative_sources - F.col("count") + 1).cast("int").alias("source_rank"),
        )
    )
    # Struct comparison makes the join null-safe, so rows with a null city still match.
    join_condition = F.struct("city", "applicants") == F.col("standing")
    return source_counts.join(enable_skew_split(ranks), join_condition).select(
        *source_counts.columns,
        (F.col("applicants") / F.col("city_total")).alias("city_share"),
        "source_rank",
    )
