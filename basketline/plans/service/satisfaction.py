"""Customer satisfaction reports: CSAT and NPS scores by retailer and delivery outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.functions.text import map_value
from basketline.operators.joins import join_aggregate
from basketline.plans.carts import get_delivered_carts, is_on_time
from basketline.sources.endpoints import SURVEY_RESPONSES
from basketline.sources.pages import get_latest_records
from basketline.sources.tables import Tables

# Inclusive score thresholds by survey type. CSAT is scored from 1 to 5
# and NPS from 0 to 10.
SATISFIED_MIN_SCORE = {"csat": 4, "nps": 9}
DISSATISFIED_MAX_SCORE = {"csat": 2, "nps": 6}


def is_satisfied() -> Column:
    """Return whether the response is from a satisfied customer (CSAT) or promoter (NPS)."""
    return F.col("score") >= map_value("survey_type", SATISFIED_MIN_SCORE)


def is_dissatisfied() -> Column:
    """Return whether the response is from a dissatisfied customer (CSAT) or detractor (NPS)."""
    return F.col("score") <= map_value("survey_type", DISSATISFIED_MAX_SCORE)


def get_scored_responses(tables: Tables, *fields: str) -> DataFrame:
    """Return the latest version of each response with a score, timestamp and known survey type."""
    endpoint = SURVEY_RESPONSES.only("score", "created_at", *fields)
    return (
        get_latest_records(tables["api_pages"], endpoint)
        .filter(F.col("survey_type").isin(*SATISFIED_MIN_SCORE))
        .dropna(subset=["score", "created_at"])
    )


def survey_scores_by_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and net score (-100 to 100) by month, survey type and retailer."""
    return (
        get_scored_responses(Tables(spark, data_dir), "person_properties")
        .groupBy(
            F.trunc("created_at", "month").alias("survey_month"),
            "survey_type",
            F.col("person_properties")["company"].alias("company"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.avg("score").alias("avg_score"),
            F.count_if(is_satisfied()).alias("happy"),
            F.count_if(is_dissatisfied()).alias("unhappy"),
        )
        .withColumn(
            "net_score", 100 * (F.col("happy") - F.col("unhappy")) / F.col("responses")
        )
    )


def survey_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean survey score by survey type and the order's delivery outcome.

    An order is ``late`` if any of its carts was late, otherwise ``unknown`` if a timestamp is
    missing. Responses with no matching delivered order are ``unmatched``.
    """
    tables = Tables(spark, data_dir)
    outcome = (
        F.when(F.bool_or(~is_on_time()), "late")
        .when(F.bool_or(is_on_time().isNull()), "unknown")
        .otherwise("on_time")
    )
    orders = (
        get_delivered_carts(tables)
        .groupBy(F.col("cash_order_id").cast("string").alias("order_id"))
        .agg(outcome.alias("outcome"))
    )
    responses = (
        get_latest_records(
            tables["api_pages"], SURVEY_RESPONSES.only("score", "person_properties")
        )
        .dropna(subset="score")
        .withColumn("order_id", F.col("person_properties")["order_id"])
    )
    return (
        join_aggregate(responses, orders, ["order_id"])
        .fillna({"outcome": "unmatched"})
        .groupBy("survey_type", "outcome")
        .agg(F.count("*").alias("responses"), F.avg("score").alias("avg_score"))
    )
