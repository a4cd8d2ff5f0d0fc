"""Filter out documents that match none of the corpus's languages, without Python workers.

Each language has a reference profile: its typical distributions of character classes and common
words. A document's two histograms are compared with each reference by Jensen-Shannon distance.
It is kept if it is close enough to any of them, so the filter is robust to wrong language tags.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.corpus import (
    WHITESPACE,
    nested_literal,
    has_word,
    null_to_empty,
    apply_with_isolated_columns,
    split_words,
)
from viewlake.operators.columns import computed_once

# Order matters: each character is assigned to the first matching class.
CHARACTER_CLASSES = {
    "lower": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "space": WHITESPACE,
    "upper": r"\p{L}",
    "symbol": r"[#*$%&|<>]",
    "punctuation_or_digit": r"[\p{P}\p{N}]",
    "other": r"(?s:.)",
}

# Base rules: the minimum word count and the maximum percentage of words in repeated n-grams.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3

# Caps the number of references. A higher cardinality means `lang` does not hold language tags.
MAX_LANGUAGES = 1_000

REFERENCES_SCHEMA = """array<struct<lang string, class_shares array<double>,
    common_words array<string>, word_shares array<double>, gibberish_distance double>>"""
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_COLUMNS = (
    "base_failed",
    "kept",
    "nearest_lang",
    "class_distance",
    "word_distance",
)


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of the `CHARACTER_CLASSES` and `common_words` in a language.

    The last entry of `word_shares` covers all other words.
    """

    lang: str
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]

    @property
    def gibberish_distance(self) -> float:
        """The word distance of a text with none of the `common_words`, regardless of length."""
        oov_share = self.word_shares[-1]
        oov_term = (
            oov_share * math.log2(2 * oov_share / (1 + oov_share)) if oov_share else 0.0
        )
        return math.sqrt(
            max((1 - oov_share + math.log2(2 / (1 + oov_share)) + oov_term) / 2, 0.0)
        )


@dataclass(frozen=True)
class DivergenceLimits:
    """Distance thresholds, from 0 to 1, and the text lengths below which distances are too noisy.

    `word_distance` is only an upper bound. As a text gets longer, its threshold decreases towards
    `long_text_share` of the reference's gibberish distance. The noise allowance is a divergence of
    `word_noise` per common word, divided by the word count: at least twice the sampling noise.
    Once a text is expected to contain `telling_words` common words, its threshold is capped at
    `short_text_share` of the gibberish distance, so it cannot pass without any of them.
    """

    class_distance: float = 0.2
    word_distance: float = 0.35
    min_characters: int = 200
    min_words: int = MIN_WORDS
    long_text_share: float = 0.4
    short_text_share: float = 0.96
    word_noise: float = 0.42
    telling_words: int = 7


DEFAULT_LIMITS = DivergenceLimits()


def fit_references(
    docs: DataFrame, *, common_words: int = 16, min_documents: int = 10
) -> list[LanguageReference]:
    """Fit a reference for each `lang` that has at least `min_documents` non-blank texts.

    A null `lang` is treated as "". The input is not filtered for quality, but the fit is robust
    to junk: class shares are medians over distinct texts, and words from repetitive texts are
    down-weighted.
    """
    texts = docs.select(null_to_empty("lang").alias("lang"), "text").filter(
        has_word(F.col("text"))
    )
    # Quantize to thousandths to bound the memory used by the exact medians.
    shares = (
        F.floor(1000.0 * count / F.length("text"))
        for count in _class_counts(F.col("text"))
    )
    language_stats = (
        texts.select(
            "lang", F.xxhash64("text").alias("text"), F.array(*shares).alias("shares")
        )
        .transform(computed_once, ["shares"])
        .distinct()
        .groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            *(F.median(F.col("shares")[i]) for i in range(len(CHARACTER_CLASSES))),
        )
        .filter(F.col("documents") >= min_documents)
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} frequent values")

    eligible_texts = texts.filter(
        F.col("lang").isin([row.lang for row in language_stats])
    )
    vocabularies = _common_words(eligible_texts, common_words)
    references = []
    for lang, _, *medians in sorted(language_stats):
        vocabulary = vocabularies[lang]
        class_shares = [median / (sum(medians) or 1) for median in medians]
        word_shares = [*vocabulary.values(), max(1 - sum(vocabulary.values()), 0.0)]
        references.append(
            LanguageReference(lang, class_shares, list(vocabulary), word_shares)
        )
    return references


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: DivergenceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add `METRIC_COLUMNS` and `VERDICT_COLUMNS` to each row, replacing same-named columns.

    - `n_words` and `word_chars` count the words and their code points; `n_symbols` counts symbols.
    - `n_dup_lines` counts the non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts the words in trigrams that occur more than once.
    - `base_failed` flags too few words (including null and empty texts) or too much repetition.
    - `kept` is true if the base rules and the distance checks against `nearest_lang` all pass.

    Distance checks are skipped for documents whose declared language has no reference, and the
    distances are null if there are no references. Rows are evaluated independently, so duplicates
    get the same result.
    """
    output_columns = (*METRIC_COLUMNS, *VERDICT_COLUMNS)
    return apply_with_isolated_columns(
        docs,
        ("text", "lang"),
        lambda df: _evaluate_quality(df, references, limits),
        output_columns,
    )


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: DivergenceLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, keeping the input schema."""

    def filter_passing(df: DataFrame) -> DataFrame:
        return computed_once(
            _evaluate_quality(df, references, limits), ["kept"]
        ).filter("kept")

    return apply_with_isolated_columns(docs, ("text", "lang"), filter_passing)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    divergence = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _evaluate_quality(
    docs: DataFrame, references: Sequence[LanguageReference], limits: DivergenceLimits
) -> DataFrame:
    n_words = F.col("n_words")
    n_chars = F.col("characters")

    def compute_distances(reference: Column) -> Column:
        counts = F.transform(
            reference["common_words"],
            lambda word: F.zeroifnull(F.try_element_at("tally", word)),
        )
        oov_count = F.aggregate(counts, n_words, lambda acc, count: acc - count)
        word_shares = F.transform(
            F.array_append(counts, oov_count), lambda count: count / n_words
        )
        class_shares = F.transform("classes", lambda count: count / n_chars)
        class_dist = jensen_shannon_distance(class_shares, reference["class_shares"])
        word_dist = jensen_shannon_distance(word_shares, reference["word_shares"])
        lang = reference["lang"].alias("lang")
        word_limit = _max_word_distance(reference, n_words, limits).alias("word_limit")
        return F.struct(
            lang, class_dist.alias("by_class"), word_dist.alias("by_word"), word_limit
        )

    def build_sort_key(distances: Column) -> Column:
        limit_ratio = F.greatest(
            F.when(
                n_chars >= limits.min_characters,
                distances["by_class"] / limits.class_distance,
            ),
            F.when(
                n_words >= limits.min_words,
                distances["by_word"] / distances["word_limit"],
            ),
            F.lit(0.0),
        )
        dist_sum = distances["by_class"] + distances["by_word"]
        return F.struct(
            (limit_ratio > 1).alias("too_far"), dist_sum, distances.alias("distances")
        )

    reference_rows = [
        asdict(ref) | {"gibberish_distance": ref.gibberish_distance}
        for ref in references
    ]
    candidates = F.transform(
        nested_literal(reference_rows, REFERENCES_SCHEMA), compute_distances
    )
    has_reference = F.isnull("lang") | F.col("lang").isin(
        [ref.lang for ref in references]
    )
    is_divergent = has_reference & F.col("nearest.too_far").eqNullSafe(True)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return (
        _with_common_word_counts(_with_metrics(docs), references)
        .withColumn(
            "nearest",
            F.when(n_words > 0, F.array_min(F.transform(candidates, build_sort_key))),
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & ~is_divergent,
                "nearest_lang": F.col("nearest.distances.lang"),
                "class_distance": F.col("nearest.distances.by_class"),
                "word_distance": F.col("nearest.distances.by_word"),
            }
        )
    )


def _max_word_distance(
    reference: Column, n_words: Column, limits: DivergenceLimits
) -> Column:
    """Return the maximum allowed word distance from `reference` for a text of `n_words` words."""
    gibberish_distance = reference["gibberish_distance"]
    noise_allowance = limits.word_noise * F.size(reference["common_words"]) / n_words
    expected_common_words = n_words * (1 - F.element_at(reference["word_shares"], -1))
    return F.least(
        F.lit(limits.word_distance),
        F.sqrt((limits.long_text_share * gibberish_distance) ** 2 + noise_allowance),
        F.when(
            expected_common_words >= limits.telling_words,
            limits.short_text_share * gibberish_distance,
        ),
    )


def _with_metrics(docs: DataFrame) -> DataFrame:
    """Add `words`, the `characters` count, per-class counts as `classes`, and `METRIC_COLUMNS`."""
    text = null_to_empty("text")
    class_counts = {
        name: F.col("classes")[i] for i, name in enumerate(CHARACTER_CLASSES)
    }
    with_counts = docs.withColumns(
        {"characters": F.length(text), "classes": F.array(*_class_counts(text))}
    )
    tokenized = computed_once(with_counts, ["characters", "classes"]).withColumns(
        {"words": split_words(text), "lines": F.filter(F.split(text, "\n"), has_word)}
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.col("characters") - class_counts["space"],
        "n_symbols": class_counts["symbol"],
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size("repeated"),
    }
    return _with_repeated_words(tokenized).withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    )


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add `repeated`, the positions of the words in duplicate n-grams.

    Sorting makes duplicates adjacent. N-grams are first sorted as integers, with the hash in the
    high bits and the position in the low bits. Only those sharing a hash are re-sorted as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.col("words")[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicates(array_col: str, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(array_col, i - 1)), key(F.get(array_col, i + 1))
            )

        return F.filter(array_col, is_duplicate)

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 31).bitwiseOR(start)

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def get_positions(entry: Column) -> Column:
        return F.array(*(entry["start"] + offset for offset in range(WINDOW_WORDS)))

    ngram_count = F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))
    starts = F.slice(F.sequence(F.lit(0), ngram_count), 1, ngram_count)
    candidates = find_duplicates("hashes", lambda entry: F.shiftright(entry, 31))
    duplicates = find_duplicates("windows", lambda entry: entry["text"])
    return (
        docs.withColumn("hashes", F.sort_array(F.transform(starts, encode_ngram)))
        .withColumn("windows", F.sort_array(F.transform(candidates, decode_ngram)))
        .withColumn(
            "repeated",
            F.array_distinct(F.flatten(F.transform(duplicates, get_positions))),
        )
    )


def _with_common_word_counts(
    docs: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add `tally`, a map of counts for the `words` that are common in any reference language."""
    vocabulary = sorted({word for ref in references for word in ref.common_words})

    def count_word(word: Column) -> Column:
        return (F.size("common") - F.size(F.array_remove("common", word))).cast(
            "bigint"
        )

    return (
        docs.withColumn("common", F.filter("words", lambda word: word.isin(vocabulary)))
        .withColumn("present", F.array_distinct("common"))
        .withColumn(
            "tally", F.map_from_arrays("present", F.transform("present", count_word))
        )
        .transform(computed_once, ["tally", *METRIC_COLUMNS])
    )


def _class_counts(text: Column) -> list[Column]:
    """Count characters per class, stripping each class in turn so later passes scan less text."""
    remainders = accumulate(
        CHARACTER_CLASSES.values(),
        lambda remainder, pattern: F.regexp_replace(remainder, f"{pattern}++", ""),
        initial=text,
    )
    return [before - after for before, after in pairwise(map(F.length, remainders))]


def _common_words(texts: DataFrame, limit: int) -> dict[str, dict[str, float]]:
    """Return each language's most common words with their weighted relative frequencies."""
    type_token_ratio = F.size(F.array_distinct("words")) / F.size("words")
    counts = (
        texts.select("lang", split_words(F.col("text")).alias("words"))
        .withColumn("weight", F.ceil(100 * type_token_ratio**2))
        .select("lang", "weight", F.explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum("weight").alias("count"))
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .join(totals, "lang")
    )
    vocabularies: dict[str, dict[str, float]] = {}
    for row in sorted(top_words.collect(), key=lambda row: row.place):
        vocabularies.setdefault(row.lang, {})[row.word] = row["count"] / row.total
    return vocabularies
