"""Score texts for toxicity with a linear classifier over their character n-grams.

Each feature is an n-gram presence indicator scaled by its naive Bayes log-count ratio, and logistic
regression learns a weight for each one (Wang and Manning, "Baselines and Bigrams", 2012).

There are too many n-grams to count exactly, and feature hashing would make any long text look
toxic because of collisions. Hashed counts are therefore only used to select candidate buckets. The
n-grams in those buckets are then counted exactly, and the most discriminative become the features.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.batches import map_rows
from viewlake.llm.corpus import (
    sample_labelled_documents,
    null_to_empty,
    checkpoint_to_scratch,
)

# Short n-grams catch inflections and misspellings; long ones distinguish words from substrings.
NGRAM_LENGTHS = (3, 4, 5, 6, 8, 10, 12)
# Long texts are hashed in overlapping chunks of this many characters.
TEXT_CHUNK_SIZE = 2**16
# 2^64 divided by the golden ratio: an odd multiplier that mixes the rolling hash into its top bits.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

BUCKET_BITS = 21
BUCKETS_PER_ROW = 2**14
EXAMPLES_PER_TASK = 5_000
# G-test threshold for feature selection. One in 50,000 unrelated n-grams reaches it by chance.
MIN_G_STATISTIC = 18.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log-odds are `intercept` plus the `weights` of its `ngrams`."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text has no n-grams."""

        @F.arrow_udf("double")
        def log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_mask = _build_bucket_mask(_hashes_to_buckets(self.ngrams))
            weights = dict(
                zip(self.ngrams.tolist(), self.weights.tolist(), strict=True)
            )
            for texts in batches:
                candidates = (
                    _filter_ngrams(text.as_py() or "", bucket_mask).tolist()
                    for text in texts
                )
                sums = (
                    sum(weights.get(ngram, 0.0) for ngram in ngrams)
                    for ngrams in candidates
                )
                yield pa.array(sums, pa.float64())

        return 1 / (1 + F.exp(-(log_odds(text) + self.intercept)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 15_000,
    max_features: int = 8_192,
    regularization: float = 1e-3,
) -> ToxicityModel:
    """Train a classifier on document `text` and `toxic` labels (0 or 1), joined on `doc_id`.

    Uses at most `examples_per_class` labels per class and gives both classes equal total weight.
    Other label values and unknown ids are ignored; rows are not deduplicated. If a class has no
    examples or no n-gram passes feature selection, every text gets the same score, which is
    below 0.5 unless most examples are toxic.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    by_class = [labelled.filter(F.col("label") == label) for label in (0, 1)]
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    examples = checkpoint_to_scratch(
        sample_labelled_documents(texts, by_class, examples_per_class).select(
            "label", "text"
        )
    )
    class_sizes = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    num_partitions = sum(class_sizes) // EXAMPLES_PER_TASK + 1
    prior_odds = (class_sizes[1] + 0.5) / (class_sizes[0] + 1)
    prior_model = ToxicityModel(
        np.empty(0, np.int64), np.empty(0), math.log(prior_odds)
    )
    if not all(class_sizes):
        return prior_model

    bucket_counts = _bucket_counts(examples.coalesce(num_partitions))
    buckets = _select_top_features(
        bucket_counts, class_sizes, 2 * max_features, MIN_G_STATISTIC / 3
    )["key"]
    example_ngrams = checkpoint_to_scratch(
        _with_ngrams(examples.coalesce(num_partitions), buckets)
    )
    ngram_counts = (
        example_ngrams.select("label", F.explode("ngrams").alias("key"))
        .groupBy("key")
        .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
    )
    features = _select_top_features(
        ngram_counts, class_sizes, max_features, MIN_G_STATISTIC
    )
    if not len(features["key"]):
        return prior_model

    class_weight = F.when(
        F.col("label") == 1, class_sizes[0] / class_sizes[1]
    ).otherwise(1.0)
    weighted_examples = example_ngrams.withColumn("weight", class_weight).coalesce(
        num_partitions
    )
    return ToxicityModel(
        features["key"],
        *_fit_logistic_regression(weighted_examples, features, regularization),
    )


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield batches of 64-bit n-gram hashes of the lowercased text, space-padded at both ends."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), TEXT_CHUNK_SIZE):
        chunk = padded[start : start + TEXT_CHUNK_SIZE + max(NGRAM_LENGTHS) - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        by_length = [(code_points + np.uint64(1)) * HASH_FACTOR]
        for length in range(1, max(NGRAM_LENGTHS)):
            by_length.append((by_length[-1][:-1] + code_points[length:]) * HASH_FACTOR)
        yield np.concatenate([by_length[length - 1] for length in NGRAM_LENGTHS]).view(
            np.int64
        )


def _bucket_counts(examples: DataFrame) -> DataFrame:
    """Count the `clean` and `toxic` examples that have an n-gram in each bucket (`key`)."""

    def count_partition_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for label, text in rows:
            buckets, *rest = map(_hashes_to_buckets, ngram_hashes(text))
            # NumPy fancy indexing increments a bucket only once, even if its index is repeated.
            counts[label][np.concatenate([buckets, *rest])] += 1
        for start in range(0, 1 << BUCKET_BITS, BUCKETS_PER_ROW):
            yield start, *counts[:, start : start + BUCKETS_PER_ROW]

    return (
        map_rows(
            examples,
            count_partition_buckets,
            "first int, clean array<int>, toxic array<int>",
        )
        .repartition("first")
        .select("first", "toxic", F.posexplode("clean").alias("no", "clean"))
        .withColumn("toxic", F.col("toxic")[F.col("no")])
        .filter("clean + toxic > 0")
        .groupBy("first", "no")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("key", F.col("first") + F.col("no"))
    )


def _with_ngrams(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Return each example's `label` and its distinct `ngrams` that hash to one of `buckets`."""

    def extract_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        bucket_mask = _build_bucket_mask(buckets)
        for label, text in rows:
            yield label, _filter_ngrams(text, bucket_mask)

    return map_rows(examples, extract_ngrams, "label int, ngrams array<bigint>")


def _select_top_features(
    counts: DataFrame, class_sizes: tuple[int, int], limit: int, min_g_statistic: float
) -> dict[str, np.ndarray]:
    """Return the `key` and log-count `ratio` of the top rows by G statistic against the label."""
    clean, toxic = F.col("clean"), F.col("toxic")
    pooled_rate = (clean + toxic) / sum(class_sizes)
    contingency_cells = (
        cell
        for doc_freq, size in zip((clean, toxic), class_sizes, strict=True)
        for cell in (
            (doc_freq, size * pooled_rate),
            (size - doc_freq, size * (1 - pooled_rate)),
        )
    )
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0)
        for n, expected in contingency_cells
    )
    # Split one pseudocount in proportion to class size, so that rare n-grams favor neither class.
    smoothing = 1 / sum(class_sizes)
    ratio = F.log(
        (toxic / class_sizes[1] + smoothing) / (clean / class_sizes[0] + smoothing)
    )
    top_features = (
        counts.select("key", ratio.alias("ratio"), g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= min_g_statistic)
        .orderBy(F.desc("evidence"), "key")
        .limit(limit)
        .toArrow()
    )
    return {name: top_features[name].to_numpy() for name in ("key", "ratio")}


def _fit_logistic_regression(
    examples: DataFrame, features: dict[str, np.ndarray], regularization: float
) -> tuple[np.ndarray, float]:
    """Fit the model and return the weight of each n-gram presence indicator and the intercept."""
    vocabulary = list(map(str, features["key"]))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "present", binary=True
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(features["ratio"]),
        inputCol="present",
        outputCol="features",
    )
    training_data = examples.withColumn("ngrams", F.col("ngrams").cast("array<string>"))
    # Standardization would undo the log-count ratio scaling.
    regression = LogisticRegression(
        weightCol="weight", regParam=regularization, standardization=False, maxIter=40
    )
    model = regression.fit(scaler.transform(vectorizer.transform(training_data)))
    return model.coefficients.toArray() * features["ratio"], model.intercept


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def _build_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    bucket_mask = np.zeros(1 << BUCKET_BITS, bool)
    bucket_mask[buckets] = True
    return bucket_mask


def _filter_ngrams(text: str, bucket_mask: np.ndarray) -> np.ndarray:
    matches = [
        hashes[bucket_mask[_hashes_to_buckets(hashes)]] for hashes in ngram_hashes(text)
    ]
    return np.unique(np.concatenate(matches))
