"""Resample a corpus to target token proportions per domain, without Python workers.

Domain membership is soft: a classifier trained on labelled examples gives each document a
posterior per domain, and its tokens count towards the domains in those proportions. Each document
then gets a sampling rate, fitted so that the expected token total per domain meets its target.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.corpus import (
    nested_literal,
    null_to_empty,
    apply_with_isolated_columns,
    checkpoint_to_scratch,
    split_words,
)
from viewlake.operators.skew import repeat_rows

# Number of feature hashing buckets, which bounds the size of the classifier.
NUM_WORD_FEATURES = 4_096
# Cap on a text's effective word count, since words are not independent as naive Bayes assumes.
EVIDENCE_WORDS = 5

# Optimization stops when no rate would change by more than `TOLERANCE`, or after `MAX_STEPS`.
TOLERANCE = 1e-4
MAX_STEPS = 60
# Checkpoint interval in steps. Between checkpoints, rates are recomputed by replaying the steps.
STEPS_PER_WRITE = 15

MIXING_COLUMNS = ("n_tokens", "posteriors", "rate", "copies")


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes model with a log prior and feature log likelihoods per domain."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: list[list[float]]


@dataclass(frozen=True)
class Mixture:
    """Target mixture: domain `weights`, a `total_tokens` budget and a maximum sampling rate.

    The budget defaults to the corpus size, capped by what the scarcest domain can supply at
    `max_rate`. A `max_rate` of 1 means that no document is repeated.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = math.inf

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=-1) < 0 or not any(self.weights.values()):
            raise ValueError("weights must not be negative, and one must be positive")
        if self.max_rate <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_rate must be positive, and total_tokens must not be negative"
            )


def fit_domain_classifier(
    examples: DataFrame, domains: Collection[str]
) -> DomainClassifier:
    """Train a classifier on `text` and `domain` rows, omitting `domains` that have no words."""
    counts = (
        examples.filter(F.col("domain").isin(list(domains)))
        .select("domain", F.explode(split_words(F.col("text"))).alias("word"))
        .groupBy("domain", _feature_index(F.col("word")))
        .count()
    )
    smoothed_counts: dict[str, list[int]] = {}
    for domain, feature, count in sorted(counts.collect()):
        if domain not in smoothed_counts:
            smoothed_counts[domain] = [1] * NUM_WORD_FEATURES
        smoothed_counts[domain][feature] += count
    totals = [sum(row) for row in smoothed_counts.values()]
    return DomainClassifier(
        list(smoothed_counts),
        [math.log(total / sum(totals)) for total in totals],
        [
            [round(math.log(count / total), 3) for count in row]
            for row, total in zip(smoothed_counts.values(), totals, strict=True)
        ],
    )


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, *, seed: int = 0
) -> DataFrame:
    """Add `MIXING_COLUMNS` to the documents, replacing same-named columns, and drop `text`.

    `n_tokens` is the word count and `posteriors` maps each domain to its probability. `copies` is
    `rate` stochastically rounded using a seeded hash of `doc_id` and `text`, so duplicate rows get
    the same result.

    Weights of domains unknown to the classifier are redistributed proportionally; if no weighted
    domain remains, all rates are 1. Infeasible targets are approximated by least squares. Null and
    empty texts have no tokens, and their posteriors equal the priors.
    """

    def add_rates(df: DataFrame) -> DataFrame:
        classified = _with_posteriors(df, classifier, seed).withColumn(
            "text", F.lit("")
        )
        return _with_rates(classified, classifier.domains, mixture)

    return apply_with_isolated_columns(
        docs, ("doc_id", "text"), add_rates, MIXING_COLUMNS
    ).drop("text")


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture, *, seed: int = 0
) -> DataFrame:
    """Emit each document `copies` times (see `compute_mixing_rates`), keeping the input schema."""

    def resample(df: DataFrame) -> DataFrame:
        rates = _with_rates(
            _with_posteriors(df, classifier, seed), classifier.domains, mixture
        )
        if mixture.max_rate <= 1:
            return rates.filter(F.col("copies") > 0)
        return repeat_rows(
            rates.select(*df.columns, "copies"), F.col("copies"), "copy_no"
        )

    return apply_with_isolated_columns(docs, ("doc_id", "text"), resample)


def _with_posteriors(
    docs: DataFrame, classifier: DomainClassifier, seed: int
) -> DataFrame:
    """Add `n_tokens`, the domain posteriors as `memberships`, and a uniform random `draw`."""
    n_tokens = F.size("features").cast("bigint")
    likelihood_weight = EVIDENCE_WORDS / F.greatest(n_tokens, F.lit(EVIDENCE_WORDS))

    def score_domain(log_prior: Column, log_probs: Column) -> Column:
        log_likelihood = F.aggregate(
            "features", F.lit(0.0), lambda acc, i: acc + log_probs[i]
        )
        return log_prior + likelihood_weight * log_likelihood

    scores = F.zip_with(
        nested_literal(classifier.log_priors, "array<double>"),
        nested_literal(classifier.log_likelihoods, "array<array<double>>"),
        score_domain,
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 32) / 2**32
    )
    return (
        docs.withColumn(
            "features", F.transform(split_words(null_to_empty("text")), _feature_index)
        )
        .withColumns({"n_tokens": n_tokens, "scores": scores})
        .withColumn(
            "odds", F.transform("scores", lambda x: F.exp(x - F.array_max("scores")))
        )
        .select(
            *docs.columns,
            "n_tokens",
            F.transform("odds", lambda odds: odds / _total(F.col("odds"))).alias(
                "memberships"
            ),
            uniform_draw.alias("draw"),
        )
    )


def _with_rates(
    classified: DataFrame, domains: Sequence[str], mixture: Mixture
) -> DataFrame:
    """Add `posteriors` keyed by domain, the fitted sampling `rate` and the number of `copies`."""
    rates = checkpoint_to_scratch(classified).withColumn("rate", F.lit(1.0))
    weights = [mixture.weights.get(domain, 0) for domain in domains]
    if any(weights) and all(available := _expected_tokens(rates, len(domains))):
        shares = [weight / sum(weights) for weight in weights]
        unit_rate_budget = min(
            tokens / share for tokens, share in zip(available, shares) if share
        )
        total = mixture.total_tokens
        total = (
            min(sum(available), mixture.max_rate * unit_rate_budget)
            if total is None
            else total
        )
        initial_rates = rates.withColumn(
            "rate", F.lit(min(total / sum(available), float(mixture.max_rate)))
        )
        rates = _optimize_rates(
            initial_rates,
            [total * share for share in shares],
            available,
            mixture.max_rate,
        )
    domain_names = nested_literal(list(domains), "array<string>")
    return rates.withColumns(
        {
            "posteriors": F.map_from_arrays(domain_names, "memberships"),
            "copies": F.floor(F.col("rate") + F.col("draw")),
        }
    )


def _optimize_rates(
    rates: DataFrame, targets: list[float], available: list[float], max_rate: float
) -> DataFrame:
    """Minimize sum((expected - target)^2 / available) over domains by projected gradient descent.

    Each step runs one aggregation over all documents and collects only one value per domain.
    With documents weighted by token count, the gradient's Lipschitz constant is 1, and so is the
    step size: each rate changes by the dot product of its memberships and the relative residuals.
    """

    def apply_step(rate: Column, step: Column) -> Column:
        delta = _total(
            F.zip_with("memberships", step, lambda prob, residual: prob * residual)
        )
        return F.least(F.greatest(rate + delta, F.lit(0.0)), F.lit(float(max_rate)))

    steps: list[list[float]] = []
    current_rates = rates
    prev_residuals = [0.0] * len(targets)
    for _ in range(MAX_STEPS):
        expected = _expected_tokens(current_rates, len(targets))
        residuals = [
            (target - sampled) / tokens
            for target, sampled, tokens in zip(targets, expected, available)
        ]
        if (
            min(math.hypot(*residuals), math.dist(residuals, prev_residuals))
            < TOLERANCE
        ):
            break
        if len(steps) == STEPS_PER_WRITE:
            rates = checkpoint_to_scratch(current_rates)
            steps = []
        steps.append(prev_residuals := residuals)
        new_rate = F.aggregate(
            nested_literal(steps, "array<array<double>>"), F.col("rate"), apply_step
        )
        current_rates = rates.withColumn("rate", new_rate)
    return current_rates


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    sampled = rates.select(
        "memberships", (F.col("rate") * F.col("n_tokens")).alias("tokens")
    )
    totals = (
        F.sum(F.col("tokens") * F.col("memberships")[i]) for i in range(n_domains)
    )
    return [total or 0.0 for total in sampled.agg(*totals).first()]


def _feature_index(word: Column) -> Column:
    return F.hash(word).bitwiseAND(NUM_WORD_FEATURES - 1)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
