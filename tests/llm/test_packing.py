"""Test that sequence packing is lossless and uses a near-minimal number of sequences."""

import random
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, query
from tests.helpers import make_df
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from viewlake.llm.configurations import (
    plan_sequences,
    round_solution,
    solve_fractionally,
)
from viewlake.llm.packing import assemble_sequences, split_into_pieces, pack
from viewlake.llm.queries import packed_pieces
from viewlake.llm.tokenization import WORD_BPE, resolve_tokenizer_path


def count_planned_pieces(plan):
    piece_counts = Counter()
    for configuration, copies in plan.items():
        piece_counts.update(
            {length: n * copies for length, n in Counter(configuration).items()}
        )
    return piece_counts


@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**12), max_size=8
    )
)
@settings(max_examples=60, deadline=None, database=None)
def test_plan_covers_length_histogram_exactly(histogram):
    plan = plan_sequences(histogram, 24)
    assert count_planned_pieces(plan) == histogram
    assert all(
        0 < sum(configuration) <= 24 and n > 0 for configuration, n in plan.items()
    )
    assert dict(
        count_planned_pieces(solve_fractionally(histogram, 24, 1.0))
    ) == pytest.approx(histogram)


def test_linear_program_solves_best_fit_worst_case():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert sum(round_solution({}, histogram, 100).values()) == 11_000
    assert sum(plan_sequences(histogram, 100).values()) < 1.005 * 9_000


def test_typical_lengths_leave_almost_no_padding():
    rng = random.Random(0)
    histogram = Counter(int(rng.lognormvariate(5, 1)) % 512 + 1 for _ in range(100_000))
    assert (
        sum(plan_sequences(histogram, 512).values())
        < 1.002 * sum(histogram.elements()) / 512
    )


def test_sequences_contain_every_document_piece(spark, no_broadcast):
    path = resolve_tokenizer_path(WORD_BPE)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(i, i) for i in range(80)),
                generate_text(0, 20_000),
            ]
        )
    )
    rows += [(None, "no id"), *[(3, "one")] * 300]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]

    pieces_df = split_into_pieces(
        with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)), path, 64, 0
    )
    packed_df = pack(
        with_clashing_columns(pieces_df).withColumn("offset", F.lit("stale")), 64
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = []
    for sequence in sequences:
        ids, offsets = memoryview(sequence.ids).cast("I").tolist(), sequence.offsets
        assert len(ids) <= 64
        spans = zip(sequence.doc_ids, offsets, [*offsets[1:], None])
        actual += [(doc_id, ids[start:end]) for doc_id, start, end in spans]
    assert_rows_equal(actual, expected)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert packed_df.filter("start != 64 * piece OR rank != 'rank'").isEmpty()


def test_query_packs_corpus_into_nearly_full_sequences(spark, typical_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    expected = []
    for doc_id, text in query(
        typical_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((doc_id, piece, start, len(piece_tokens), checksum))
    pieces = packed_pieces(spark, typical_dir).orderBy("offset").collect()
    sequence_lengths = Counter()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    for piece in pieces:
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert len(sequence_lengths) <= sequence_lengths.total() / 2048 + 2


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        split_into_pieces(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE), 64, 0
        ),
        64,
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 65])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 64"):
        pack(make_df(spark, "length bigint", [(length,), (3,)]), 64)
