"""Test the corpus pipeline end to end on synthetic low-quality and duplicate documents."""

import corpus_pipeline
from tests.helpers import make_df
from tests.llm import texts
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from viewlake.llm.corpus import checkpoint_to_scratch

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_every_stage_takes_effect(spark, tmp_path):
    rows = [(i, f"shared heading\n{generate_text(i, 200)}", "en") for i in range(80)]
    rows += [
        (i, generate_text(i, 200, "pa qe ri so tu va we xi yo zu"), "de")
        for i in range(80, 95)
    ]
    rewrapped = rows[0][1].replace(" ba ", "\nba ").replace(" heading\n", "\nheading ")
    rows += [(95, rows[1][1], "en"), (96, rewrapped, "en"), rows[2]]
    rows += [
        (None, text, None)
        for text in (*EDGE_CASE_TEXTS, generate_text(97, 200).upper())
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, [(i, 1, 0) for i in range(0, 95, 2)])
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = input_df = texts.with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_scratch(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(texts.assert_columns_preserved(docs, input_df))
    filtered_ids, line_dedup_ids, doc_dedup_ids, mixed_ids = (
        [row.doc_id for row in output] for output in stage_outputs
    )
    assert sorted(filtered_ids) == sorted([2, *range(97)])
    assert set(filtered_ids) - set(line_dedup_ids) == {95}
    assert [row.doc_id for row in stage_outputs[1] if "shared heading" in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert sorted(doc_dedup_ids) == list(range(95))
    assert len(set(mixed_ids)) == len(mixed_ids)
    assert 20 < sum(doc_id < 80 for doc_id in mixed_ids) < 50
    assert sum(doc_id >= 80 for doc_id in mixed_ids) >= 14

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sorted(piece.doc_id for piece in pieces) == sorted(mixed_ids)
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (2048 - piece.offset)
        for piece in pieces
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
