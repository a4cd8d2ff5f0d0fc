"""Predict ratings from review text."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.measures import HIGHEST_RATE, LOWEST_RATE, valid_rating_or_null
from viewlake.sources.tables import open_tables

WORD_PATTERN = r"([\p{L}\p{N}]+)"
NUM_HASH_FEATURES = 2**16
RIDGE_PENALTY = 0.3


def predict_review_rating(
    spark: SparkSession, data_dir: str, *, created_before: str = "2021-10-01"
) -> DataFrame:
    """Predict ratings from review text alone, to impute missing or invalid ratings.

    Trains a ridge regression on the term frequencies of reviews with a valid rating created before
    `created_before`. Returns all other non-empty reviews with their `predicted_rate`.
    """
    reviews = (
        open_tables(spark, data_dir)
        .review_texts()
        .filter(F.col("text") != "")
        .withColumns(
            {
                "label": F.when(
                    F.col("created") < created_before,
                    valid_rating_or_null(F.col("rate")),
                ),
                "words": F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN)),
            }
        )
    )
    training_df = reviews.filter(F.col("label").isNotNull())
    scoring_df = reviews.filter(F.col("label").isNull())
    prediction = F.lit(None).cast("double")
    if not training_df.isEmpty():
        stages = [
            HashingTF(
                inputCol="words", outputCol="counts", numFeatures=NUM_HASH_FEATURES
            ),
            Normalizer(inputCol="counts", outputCol="features"),
            LinearRegression(regParam=RIDGE_PENALTY, tol=1e-4),
        ]
        scoring_df = Pipeline(stages=stages).fit(training_df).transform(scoring_df)
        prediction = F.greatest(
            F.least("prediction", F.lit(HIGHEST_RATE)), F.lit(LOWEST_RATE)
        )
    return scoring_df.select(
        "created", "text", "rate", prediction.alias("predicted_rate")
    )
