"""Evaluate the toxicity classifier on held-out labels. The toxic terms are synthetic."""

import zlib

import numpy as np
import pytest

from tests.compare import query
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from viewlake.llm.queries import toxicity_scores
from viewlake.llm.toxicity import (
    NGRAM_LENGTHS,
    TEXT_CHUNK_SIZE,
    fit_toxicity,
    ngram_hashes,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, model, texts):
    docs_df = make_documents_df(spark, texts)
    return [
        score
        for _, score in sorted(
            docs_df.select("doc_id", model.score(docs_df.text)).collect()
        )
    ]


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {row.doc_id: row for row in toxicity_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = query(data_dir, "SELECT doc_id, toxic FROM labels")
    labels = [
        (doc_id, label) for doc_id, label in labels if rows_by_id[doc_id].held_out
    ]
    clean, toxic = (
        [rows_by_id[doc_id].predicted for doc_id, label in labels if label == x]
        for x in (0, 1)
    )
    assert np.mean(toxic) > 0.9
    assert np.mean(clean) < 0.01


def test_detects_toxic_term_regardless_of_position_or_case(spark):
    texts = [
        generate_text(doc_id, 50) + " zorblat" * (doc_id % 4 == 0)
        for doc_id in range(400)
    ] + [None]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(400, 0), (1, None), (None, 1), (999, 1)]
    model = fit_toxicity(
        with_clashing_columns(make_documents_df(spark, texts)),
        with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels)),
        examples_per_class=150,
    )
    long_text = generate_text(500, 100_000)
    unseen_texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} zorblat", "ZORBLATS"]
    *clean_scores, trailing_term_score, inflected_score = scores(
        spark, model, unseen_texts
    )
    assert (
        0
        < min(clean_scores)
        <= max(clean_scores)
        < 0.5
        < min(trailing_term_score, inflected_score)
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 0), (1, 1)]])
def test_flags_nothing_with_too_few_labels(spark, labels):
    model = fit_toxicity(
        make_documents_df(spark, ["a", "b"][: len(labels)]),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    text_score, null_score = scores(spark, model, ["b", None])
    assert text_score == null_score < 0.5


def test_preserves_ngrams_across_chunk_boundaries():
    text = generate_text(0, TEXT_CHUNK_SIZE // 3)
    padded = f" {text} "
    ngrams = {
        padded[i : i + n] for n in NGRAM_LENGTHS for i in range(len(padded) - n + 1)
    }
    assert len(np.unique(np.concatenate(list(ngram_hashes(text))))) == len(ngrams)
