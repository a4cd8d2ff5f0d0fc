"""Incremental token counts match the counts from re-encoding the full edited text."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.helpers import make_df
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from viewlake.llm import token_counts
from viewlake.llm.corpus import checkpoint_to_scratch
from viewlake.llm.token_counts import apply_edits, count_tokens
from viewlake.llm.tokenization import (
    BYTE_BPE,
    PLAIN_LETTERS,
    WORD_BPE,
    ChunkEncoder,
    resolve_tokenizer_path,
)

EDITS_SCHEMA = "doc_id bigint, edit_no int, start bigint, removed int, inserted string"
FRAGMENTS = [*" \n\t  \x1c\x85'.#\"7sΣ漢🎬́", "  ", "the", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return ChunkEncoder(tokenizer)


def test_encoder_matches_tokenizer_for_all_plain_letters(tokenizer, encoder):
    text = " ".join(
        f"{letter} {letter}b, b{letter}?! {letter * 2}" for letter in PLAIN_LETTERS
    )
    token_ids = memoryview(encoder.encode(pa.array([text]))[0].as_py()).cast("I")
    assert token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join)
    | st.text()
    | st.text(PLAIN_LETTERS)
)
@settings(max_examples=1_000, deadline=None, database=None)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    texts = pa.array(["skipped", text, "", text])[1:]
    for input_text, token_ids in zip(
        texts.to_pylist(), encoder.encode(texts).to_pylist(), strict=True
    ):
        expected = tokenizer.encode(input_text, add_special_tokens=False).ids
        assert memoryview(token_ids).cast("I").tolist() == expected


def test_checkpointed_counts_stay_exact_after_random_edits(
    spark, path, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_counts, "EDITS_PER_PASS", 25)
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(i, 60 * i) for i in range(20)
    ]
    counts_df = count_tokens(make_documents_df(spark, texts), path)
    for _ in range(2):
        old_counts = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        edits = []
        for doc_id in range(len(texts)):
            for edit_no in range(40):
                text = texts[doc_id]
                start = rng.randint(0, len(text))
                removed = rng.choice([0, 0, 1, 1, 5, 400])
                inserted = "".join(
                    rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 900]))
                )
                edits.append((doc_id, edit_no, start, removed, inserted))
                texts[doc_id] = text[:start] + inserted + text[start + removed :]
        counts_df = checkpoint_to_scratch(
            apply_edits(counts_df, make_df(spark, EDITS_SCHEMA, edits[::-1]), path)
        )
        new_counts = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        expected = [
            (text, new, new - old)
            for text, new, old in zip(texts, new_counts, old_counts)
        ]
        assert_rows_equal(
            counts_df.select("text", "n_tokens", "token_change"), expected
        )


def test_small_edit_of_long_text_reencodes_few_characters(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    counts_df = count_tokens(
        make_documents_df(spark, [generate_text(0, 100_000)]), path
    )
    [row] = apply_edits(
        counts_df, make_df(spark, EDITS_SCHEMA, [(0, 0, 400_000, 3, "new")]), path
    ).collect()
    assert 0 < row.encoded_chars < 1_000
    assert (row.char_sums[1], row.token_sums[1]) == (len(row.text), row.n_tokens)


def test_apply_edits_handles_edge_case_edits_and_documents(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "ab"), (1, "ab"), (2, None), (None, "c"), (3, "de")],
    )
    edits = [(1, 0, None, None, "!")] * 2 + [(2, None, 9, 9, "x"), (3, 0, -5, 1, None)]
    edits += [(None, 0, 0, 1, ""), (8, 0, 0, 0, "unknown")]
    counts_df = with_clashing_columns(
        count_tokens(with_clashing_columns(docs_df), path)
    )
    edited_df = apply_edits(
        counts_df, with_clashing_columns(make_df(spark, EDITS_SCHEMA, edits)), path
    )
    expected = [(1, "ab!!"), (1, "ab!!"), (2, "x"), (None, "c"), (3, "e")]
    assert_rows_equal(edited_df.select("doc_id", "text"), expected)
    assert apply_edits(counts_df, make_df(spark, EDITS_SCHEMA, []), path).count() == 5
    assert apply_edits(
        counts_df.limit(0), make_df(spark, EDITS_SCHEMA, edits), path
    ).isEmpty()
