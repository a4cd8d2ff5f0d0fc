"""Test quality metrics against SQL and verdicts against labels. Low-quality texts are synthetic."""

import math
import random
import re
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, query
from tests.helpers import make_df, get_physical_plan
from tests.llm import texts
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from viewlake.llm import quality
from viewlake.llm.corpus import read_table, checkpoint_to_scratch
from viewlake.llm.queries import quality_verdicts
from viewlake.llm.statements import BASE_QUALITY_METRICS_SQL

BASE_COLUMNS = ("doc_id", *quality.METRIC_COLUMNS, "base_failed")


def make_random_words(n_words):
    rng = random.Random(n_words)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 8)))
        for _ in range(n_words)
    ]


@pytest.fixture(scope="module")
def references(spark, typical_dir):
    return quality.fit_references(read_table(spark, typical_dir, "documents"))


def test_metrics_match_sql_and_verdicts_match_labels(spark, typical_dir):
    verdicts_df = quality_verdicts(spark, typical_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(verdicts_df))
    verdicts_df = checkpoint_to_scratch(verdicts_df)
    assert_matches_sql(
        verdicts_df.select(*BASE_COLUMNS), BASE_QUALITY_METRICS_SQL, typical_dir
    )
    kept_by_id = dict(
        verdicts_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = query(typical_dir, "SELECT doc_id, quality FROM labels")
    positives_kept, negatives_kept = (
        [
            kept_by_id[doc_id]
            for doc_id, label in labels
            if doc_id in kept_by_id and label == x
        ]
        for x in (1, 0)
    )
    assert sum(positives_kept) >= 0.99 * len(positives_kept)
    assert sum(negatives_kept) <= 0.05 * len(negatives_kept)


def test_metrics_for_edge_cases_and_threshold_boundaries(spark, tmp_path):
    distinct_words = [f"w{i}" for i in range(50)]
    bodies = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a a a a",
        "a b\n \n \na b\r\na b\n#*$%&|<>+",
    ]
    bodies += [
        generate_text(0, 50_000),
        *(" ".join(distinct_words[:size]) for size in (49, 50)),
    ]
    bodies += [" ".join(distinct_words[size:] + ["a"] * size) for size in (25, 26)]
    make_documents_df(spark, bodies).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts_df = checkpoint_to_scratch(quality_verdicts(spark, str(tmp_path)))
    assert_matches_sql(
        verdicts_df.select(*BASE_COLUMNS), BASE_QUALITY_METRICS_SQL, str(tmp_path)
    )
    boundary_rows = verdicts_df.orderBy("doc_id").tail(4)
    assert [row.base_failed for row in boundary_rows] == [True, False, False, True]


def test_each_histogram_rejects_outliers_regardless_of_language_tag(spark):
    other_vocab = "pa qe ri so tu va we xi yo zu"
    rows = [(i, generate_text(i, 300), "aa") for i in range(30)]
    rows += [(i, generate_text(i, 300, other_vocab), "bb") for i in range(30, 60)]
    rows += [
        (60, generate_text(60, 300), "bb"),
        (None, generate_text(61, 300), None),
        (None, generate_text(61, 300), None),
    ]
    rows += [(62, generate_text(62, 300, "α β γ δ ε ζ η θ ι κ"), "rare")]
    keywords = [word for word in generate_text(63, 600).split() if len(word) > 2]
    rows += [(63, generate_text(63, 60), "aa")]
    low_quality_texts = [
        " ".join(keywords),
        generate_text(64, 300).upper(),
        generate_text(65, 300).replace("mu", "#1$%"),
        None,
    ]
    low_quality_texts += [" ".join(keywords[:60])]
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, rows + [(99, text, "aa") for text in low_quality_texts]
    )
    docs = texts.with_clashing_columns(docs)
    filtered_rows = texts.assert_columns_preserved(
        quality.drop_low_quality(docs, quality.fit_references(docs)), docs
    )
    assert_rows_equal([row[:3] for row in filtered_rows], rows)


@pytest.mark.parametrize("size", [50, 99, 100, 300, 1_000, 20_000])
def test_word_distance_rejects_gibberish_and_keyword_lists(spark, references, size):
    # The gibberish and keyword lists are synthetic.
    keywords = [
        word for word in generate_text(size, 3 * size).split() if len(word) > 2
    ][:size]
    bodies = [
        " ".join(make_random_words(size)),
        " ".join(keywords),
        ", ".join(keywords),
    ]
    rows = quality.evaluate_quality(
        make_documents_df(spark, bodies), references
    ).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [(False, False)] * 3
    distances = {
        reference.lang: reference.gibberish_distance for reference in references
    }
    for row in rows:
        assert row.class_distance < quality.DEFAULT_LIMITS.class_distance
        assert row.word_distance == pytest.approx(distances[row.nearest_lang])


def test_word_distance_classifies_short_texts(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    verdicts_df = quality_verdicts(spark, sf_dir).join(
        read_table(spark, sf_dir, "labels"), "doc_id"
    )
    within_class_limit = (
        F.col("class_distance") <= quality.DEFAULT_LIMITS.class_distance
    )
    short_df = (
        checkpoint_to_scratch(verdicts_df)
        .filter("n_words < 100 AND NOT base_failed")
        .filter(within_class_limit)
    )
    assert_rows_equal(
        short_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )


def test_rejects_long_gibberish_with_a_few_common_words(spark, references):
    # The gibberish is synthetic.
    docs = make_documents_df(
        spark, [" ".join(make_random_words(1_000) + references[0].common_words)]
    )
    assert quality.drop_low_quality(docs, references).isEmpty()


def test_low_repetition_language_does_not_require_common_words(spark):
    # The language is synthetic.
    docs = make_documents_df(
        spark, [" ".join(make_random_words(size)) for size in range(100, 140)]
    )
    assert quality.drop_low_quality(docs, quality.fit_references(docs)).count() == 40


def test_references_are_robust_to_spam_and_duplicates(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(40)]
    clean_texts += [f"{generate_text(40, 55)} +1 (555) 010-0199 10.20.30.40"]
    spam_texts = [f"{generate_text(41, 100)} {'buy now ' * 3_000}"] + [
        "### " * 150
    ] * 60
    docs = make_documents_df(spark, clean_texts + spam_texts)
    filtered_df = quality.drop_low_quality(docs, quality.fit_references(docs))
    assert_rows_equal(filtered_df.select("text"), zip(clean_texts))


@pytest.mark.parametrize("bodies", [[], [generate_text(0, 200)]])
def test_only_base_rules_apply_without_references(spark, bodies):
    docs = make_documents_df(spark, bodies)
    verdicts_df = quality.evaluate_quality(docs, quality.fit_references(docs))
    assert_rows_equal(
        verdicts_df.select("kept", "word_distance"), [(True, None)] * len(bodies)
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distributions_df = make_df(spark, "p array<double>, q array<double>", pairs)
    distances_df = distributions_df.select(
        quality.jensen_shannon_distance(F.col("p"), F.col("q"))
    )
    assert_rows_equal(
        distances_df, [(0.0,), (1.0,), (math.sqrt(1.5 - 0.75 * math.log2(3)),)]
    )
