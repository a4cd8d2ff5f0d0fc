"""Test that fitted sampling rates meet their targets, or minimise the error when infeasible."""

import re

import numpy as np
import pytest

from tests.compare import assert_rows_equal, query
from tests.helpers import make_df, get_physical_plan
from tests.llm import texts
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from viewlake.llm import mixing
from viewlake.llm.mixing import (
    Mixture,
    fit_domain_classifier,
    mix_documents,
    compute_mixing_rates,
)
from viewlake.llm.queries import language_mix
from viewlake.llm.settings import LANGUAGE_WEIGHTS


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        ("x x x y", "a"),
        ("x y y y", "b"),
        ("z", None),
        (None, "c"),
        ("z", "unwanted"),
    ] * 50
    return fit_domain_classifier(
        make_df(spark, "text string, domain string", rows), "abc"
    )


def expected_tokens(rows):
    return [
        sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in "ab"
    ]


def test_languages_are_classified_and_mixed_to_target_weights(spark, typical_dir):
    mix_df = language_mix(spark, typical_dir)
    assert not re.search("Python|Arrow|Join", get_physical_plan(mix_df))
    rows = mix_df.collect()
    labelled_ids = set(query(typical_dir, "SELECT doc_id FROM labels"))
    holdout_correct = [
        row[f"posterior_{row.lang}"] > 0.5
        for row in rows
        if (row.doc_id,) not in labelled_ids
    ]
    assert np.mean(holdout_correct) > 0.88
    total_tokens = sum(row.n_tokens for row in rows)
    for lang, weight in LANGUAGE_WEIGHTS.items():
        token_shares = np.array(
            [row.n_tokens * row[f"posterior_{lang}"] / total_tokens for row in rows]
        )
        assert token_shares @ [row.rate for row in rows] == pytest.approx(
            weight, rel=1e-3
        )
        assert token_shares @ [row.copies for row in rows] == pytest.approx(
            weight, rel=0.2
        )


def test_soft_memberships_meet_targets_within_rate_bounds(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr(mixing, "STEPS_PER_WRITE", 4)
    docs = make_documents_df(
        spark, ["x " * (20 - y_count) + "y " * y_count for y_count in range(21)]
    )
    mixture = Mixture({"a": 6, "b": 1, "c": 5}, total_tokens=280, max_rate=2)
    rows = compute_mixing_rates(docs, classifier, mixture).orderBy("doc_id").collect()
    assert rows[10].posteriors == pytest.approx({"a": 0.5, "b": 0.5})
    assert expected_tokens(rows) == pytest.approx([240, 40], rel=0.01)
    rates = [row.rate for row in rows]
    assert rates == sorted(rates, reverse=True)
    assert 0 == rates[-1] < rates[0] <= 2


def test_infeasible_target_uses_least_squares_rate(spark, classifier):
    mixture = Mixture({"a": 1, "b": 9}, total_tokens=6)
    [row] = compute_mixing_rates(
        make_documents_df(spark, ["x y"]), classifier, mixture
    ).collect()
    assert row.rate == pytest.approx(3)


def test_edge_case_rows_are_replicated_by_copy_count(spark, classifier):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
        (None, "y"),
        (9, "x"),
        (9, "x"),
    ]
    docs = texts.with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    mixture = Mixture({"a": 1, "b": 1}, total_tokens=125_000)
    copy_counts = (
        compute_mixing_rates(docs, classifier, mixture)
        .select("doc_id", "copies")
        .collect()
    )
    mixed_rows = texts.assert_columns_preserved(
        mix_documents(docs, classifier, mixture), docs
    )
    assert len(mixed_rows) >= 2 * len(rows)
    assert_rows_equal(
        [row[:1] for row in mixed_rows],
        [(doc_id,) for doc_id, copies in copy_counts for _ in range(copies)],
    )


@pytest.mark.parametrize("bodies", [[], [None, "x"]])
def test_untrained_classifier_keeps_every_document_once(spark, bodies):
    untrained = fit_domain_classifier(
        make_df(spark, "text string, domain string", []), "ab"
    )
    docs = make_documents_df(spark, bodies)
    assert_rows_equal(mix_documents(docs, untrained, Mixture({"a": 1})), docs.collect())


def test_rejects_invalid_weights():
    with pytest.raises(ValueError, match="weights"):
        Mixture({"a": 1, "b": -1})
