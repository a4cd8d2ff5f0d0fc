"""Unit conversions and business rules shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MB_PER_GB = 1024
LOWEST_RATE, HIGHEST_RATE = 1, 5


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that sums and averages ignore it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def mb_to_gb(megabytes: Column) -> Column:
    """Convert megabytes to gigabytes."""
    return megabytes / MB_PER_GB


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage (0-100) of `total`, or null if `total` is zero."""
    return F.try_divide(part * 100.0, total)


def valid_rating_or_null(rating: Column) -> Column:
    """Return the review rating, or null if it is outside the vendor's rating scale."""
    return F.when(rating.between(LOWEST_RATE, HIGHEST_RATE), rating)


def movie_seconds(fraction: float = 1.0) -> Column:
    """Return the given fraction of a movie's runtime (`duration_mins`), in seconds."""
    return F.col("duration_mins") * (60.0 * fraction)


def reaches_watch_share(min_fraction: float) -> Column:
    """Return whether a session's `duration_s` is at least `min_fraction` of the movie's runtime."""
    return F.col("duration_s") >= movie_seconds(min_fraction)
