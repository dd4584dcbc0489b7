"""Training and scoring for binary classifiers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.scratch import cached

MAX_ITERATIONS = 100
TOLERANCE = 1e-4
# Nondeterministic task order perturbs the last digits of the coefficients, so scores are rounded.
SCORE_DECIMALS = 8


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    output_col: str,
    prior_strength: float = 1.0,
) -> DataFrame:
    """Fit a logistic regression and add its probability to ``scoring_df`` as ``output_col``.

    Both DataFrames must have a ``features`` vector. Weights are L2-regularized by a prior worth
    ``prior_strength`` examples, which matters for rare features and diminishes as data grows. If
    ``train_df`` lacks either class of ``label_col``, no model is fitted and all rows get the
    smoothed base rate.
    """
    examples = train_df.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    with cached(examples):
        num_examples, num_positives = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return scoring_df.withColumn(
                output_col, F.lit((num_positives + 1) / (num_examples + 2))
            )
        model = LogisticRegression(
            regParam=prior_strength / num_examples,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(examples)

    # Send only the coefficients to the executors. The model itself references the SparkSession,
    # which cannot be serialized once any metrics have been observed in it.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    terms = F.unwrap_udt("terms")["values"]
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    probability = F.round(1 / (1 + F.exp(-log_odds)), SCORE_DECIMALS)
    return scaler.transform(scoring_df).select(
        *scoring_df.columns, probability.alias(output_col)
    )
