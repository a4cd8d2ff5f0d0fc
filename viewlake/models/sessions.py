"""Session-level models: size imputation and the probability of watching half the movie."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import is_finite, movie_seconds, reaches_watch_share
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.models.linear import fit_linear, with_target_encoding
from viewlake.periods import Period
from viewlake.schemas import SESSION_FEED
from viewlake.scratch import materialize
from viewlake.sources.tables import open_tables

# Just enough regularisation to keep the fit well defined when features are collinear.
RIDGE_PENALTY = 1e-4
# A session that exceeds the movie's runtime by this factor was probably left open.
LEFT_OPEN_THRESHOLD = 1.2


def impute_session_size(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = defaults.TRAINING_END,
) -> DataFrame:
    """Estimate session sizes from the movie, the watch time and the user's video quality.

    Trains on sessions with a size that started before `training_end` and returns all others.
    `filled_mb` imputes missing sizes; rows with a known size can be used to evaluate `predicted_mb`.
    """
    tables = open_tables(spark, data_dir)
    fields = list(SESSION_FEED.columns)
    size = F.col("size_mb")
    sessions = tables.sessions(*fields, "start_ts", "duration_s").filter(
        F.col("duration_s") > 0
    )
    is_training = size.isNotNull() & (
        F.col("start_ts") < timestamp_ntz_literal(training_end)
    )
    watch_share = F.col("duration_s") / movie_seconds()
    df = materialize(
        tables.with_movie(sessions, "duration_mins", "movie_size_mb")
        .filter((F.col("duration_mins") > 0) & (F.col("movie_size_mb") > 0))
        .select(
            "user_email",
            F.when(~is_training, F.struct(*fields)).alias("session"),
            F.when(
                is_training & is_finite(size), F.log1p(F.greatest(size, F.lit(0)))
            ).alias("label"),
            watch_share.alias("share"),
            F.log1p(F.col("movie_size_mb") * F.least(watch_share, F.lit(1))).alias(
                "nominal"
            ),
        )
    )
    max_label = df.agg(F.max("label")).first()[0]
    prediction = F.lit(None).cast("double")
    if max_label is not None:
        df = with_target_encoding(
            df, "user_email", F.col("label") - F.col("nominal"), "quality"
        )
        is_left_open = (F.col("share") > LEFT_OPEN_THRESHOLD).cast("int")
        features = [F.col("nominal"), F.col("quality"), is_left_open]
        log_size = fit_linear(LinearRegression(regParam=RIDGE_PENALTY), df, features)
        prediction = F.expm1(
            F.greatest(F.least(log_size, F.lit(max_label)), F.lit(0.0))
        )
    return (
        df.filter(F.col("session").isNotNull())
        .select("session.*", prediction.alias("predicted_mb"))
        .withColumn("filled_mb", F.coalesce(size, "predicted_mb"))
    )


def predict_half_watched(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = defaults.TRAINING_END,
    days: int = 7,
) -> DataFrame:
    """Predict whether each session in the `days` after `training_end` will cover half the movie.

    Features are known at session start: the movie's runtime and the user's and title's half-watched
    rates before `training_end`. `half_watched` holds the actual outcome.
    """
    tables = open_tables(spark, data_dir)
    horizon = Period.before(training_end + timedelta(days=days))
    sessions = tables.sessions(
        "movie_title",
        "user_email",
        "start_at",
        "start_ts",
        "duration_s",
        started=horizon,
    ).dropna()
    is_training = F.col("start_ts") < timestamp_ntz_literal(training_end)
    df = materialize(
        tables.with_movie(sessions, "duration_mins")
        .filter(F.col("duration_mins") > 0)
        .select(
            "movie_title",
            "user_email",
            "duration_mins",
            F.when(~is_training, F.col("start_at")).alias("start_at"),
            reaches_watch_share(0.5).alias("half_watched"),
            F.when(is_training, reaches_watch_share(0.5).cast("double")).alias("label"),
        )
    )
    base_rate = df.agg(F.avg("label")).first()[0]
    probability = F.lit(base_rate).cast("double")
    if base_rate is not None and 0 < base_rate < 1:
        residual = F.col("label") - base_rate
        df = with_target_encoding(df, "user_email", residual, "user_habit")
        df = with_target_encoding(df, "movie_title", residual, "title_habit")
        features = [F.col("user_habit"), F.col("title_habit"), F.log("duration_mins")]
        log_odds = fit_linear(
            LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4), df, features
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return df.filter(F.col("label").isNull()).select(
        "movie_title",
        "user_email",
        "start_at",
        "half_watched",
        probability.alias("probability"),
    )
