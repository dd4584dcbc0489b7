"""Text classifier that predicts customer dissatisfaction from survey comments."""

from datetime import UTC, datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.clock import to_epoch_seconds
from basketline.plans.models.scoring import fit_and_score
from basketline.plans.service.satisfaction import is_dissatisfied, get_scored_responses
from basketline.scratch import materialize
from basketline.sources.tables import Tables

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
NUM_HASH_FEATURES = 2**16
# Most tokens carry no sentiment, so regularize strongly: a large weight requires many examples.
PRIOR_STRENGTH = 30.0
# Matches a word in any script, or any other single non-whitespace character such as an emoji.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"


def unhappy_comment_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict dissatisfaction from comment text alone for responses at or after ``cutoff``.

    The model is trained on earlier responses, using binary bag-of-words features from the full
    comment. Responses without a comment are excluded.
    """
    tokenized = (
        get_scored_responses(Tables(spark, data_dir), "comment")
        .filter(F.col("comment") != "")
        .select(
            "id",
            "survey_type",
            is_dissatisfied().alias("unhappy"),
            (F.unix_seconds("created_at") < to_epoch_seconds(cutoff)).alias(
                "is_history"
            ),
            F.regexp_extract_all(F.lower("comment"), F.lit(TOKEN_PATTERN), 0).alias(
                "tokens"
            ),
        )
    )
    hasher = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    responses = hasher.transform(materialize(tokenized))
    train_df = responses.filter("is_history")
    scoring_df = responses.filter(~F.col("is_history"))
    scored = fit_and_score(train_df, scoring_df, "unhappy", "risk", PRIOR_STRENGTH)
    return scored.select("id", "survey_type", "unhappy", "risk")
