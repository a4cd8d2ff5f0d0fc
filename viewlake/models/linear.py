"""Linear models over small feature sets, including target encodings of users and titles."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.operators.skew import skew_join
from viewlake.scratch import materialize

# Smoothing strength: with this many rows, a key's encoding is shrunk halfway towards zero.
PRIOR_ROWS = 5


def with_target_encoding(
    df: DataFrame, key: str, residual: Column, output_col: str
) -> DataFrame:
    """Add a leave-one-out target encoding: the mean `residual` per key, shrunk towards zero.

    `residual` must be null outside the training set. Excluding each row's own value prevents
    target leakage. Unseen and null keys are encoded as zero.
    """
    totals = (
        df.filter(F.col(key).isNotNull() & residual.isNotNull())
        .groupBy(key)
        .agg(F.sum(residual).alias("_sum"), F.count("*").alias("_rows"))
    )
    loo_sum = F.col("_sum") - F.coalesce(residual, F.lit(0.0))
    loo_count = F.col("_rows") - residual.isNotNull().cast("int")
    encoding = F.coalesce(loo_sum / (loo_count + PRIOR_ROWS), F.lit(0.0))
    return skew_join(df, totals, [key], "left").select(
        *df.columns, encoding.alias(output_col)
    )


def fit_linear(
    estimator: Estimator, df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a linear estimator on rows with a non-null `label` and return its linear predictor.

    The predictor is a plain column expression, so scoring needs neither vectors nor UDFs.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features)).alias(
        "values"
    )
    # Materialize the training data because estimators make multiple passes over it.
    train_df = materialize(
        df.filter(F.col("label").isNotNull()).select("label", feature_array)
    )
    model = estimator.fit(
        train_df.select("label", array_to_vector("values").alias("features"))
    )
    terms = (
        float(weight) * x
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
