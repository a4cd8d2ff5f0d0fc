"""Test line deduplication against a brute-force all-pairs reference. Typos are synthetic."""

import random
import re
from string import ascii_lowercase

import pytest

from tests.compare import assert_rows_equal
from tests.helpers import make_df, get_physical_plan, count_shuffled_rows
from tests.llm import texts
from tests.llm.texts import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from viewlake.llm import line_dedup
from viewlake.llm.line_dedup import LineMatching, dedup_lines, drop_duplicate_lines


def reference_dedup(bodies, shingle_size=9):
    lines = list(dict.fromkeys(line for body in bodies for line in body.split("\n")))
    shingles = [
        {
            line[i : i + shingle_size]
            for i in range(max(len(line) - shingle_size, 0) + 1)
        }
        for line in lines
    ]
    components = texts.brute_force_components(
        range(len(lines)),
        lambda a, b: 5 * len(shingles[a] & shingles[b])
        >= 4 * len(shingles[a] | shingles[b]),
    )
    pending_lines = {lines[i]: True for i in components.values()}
    return [
        "\n".join(x for x in body.split("\n") if pending_lines.pop(x, False))
        for body in bodies
    ]


def add_typos(rng, line, n_typos):
    for _ in range(n_typos):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice("XYZé") + line[pos + 1 :]
    return line


def test_keeps_one_line_per_near_duplicate_cluster_or_chain(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 16)
    rng = random.Random(0)
    lines = [
        add_typos(rng, generate_text(0, 40), rng.randint(0, 6)) for _ in range(300)
    ]
    for seed in range(1, 9):
        lines.append(generate_text(seed, 30))
        lines += [add_typos(rng, lines[-1], 1)]
        for _ in range(12):
            lines.append(add_typos(rng, lines[-1], rng.choice([1, 1, 4])))
    lines += [generate_text(seed, seed % 20 + 1) for seed in range(100, 200)] + [
        "hot line"
    ] * 200
    rng.shuffle(lines)
    bodies = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    result_df = dedup_lines(make_documents_df(spark, bodies))
    assert_rows_equal(
        result_df.select("doc_id", "text"), enumerate(reference_dedup(bodies))
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_removes_lines_at_similarity_threshold_but_not_below(spark):
    # With 45 shingles per line, five differences give a Jaccard similarity of 0.8; six give less.
    originals = [generate_text(seed, 30)[:53] for seed in range(1_000)]
    variants = [
        line[: -5 - i % 2] + "VWXYZ!"[: 5 + i % 2] for i, line in enumerate(originals)
    ]
    rows = (
        dedup_lines(make_documents_df(spark, originals + variants))
        .filter("removed_lines > 0")
        .collect()
    )
    assert all(row.doc_id >= 1_000 and row.doc_id % 2 == 0 for row in rows)
    assert len(rows) / 500 == pytest.approx(LineMatching().recall(0.8), abs=0.01)


def test_short_line_recall_matches_independent_permutations(spark):
    # Each synthetic line shares 16 of its 18 shingles with its variant: Jaccard similarity 0.8.
    rng, n_pairs = random.Random(0), 20_000
    lines = ["".join(rng.choices(ascii_lowercase, k=26)) for _ in range(n_pairs)]
    docs = make_documents_df(spark, [f"{line}\n{line[:-2]}YZ" for line in lines])
    n_matches = dedup_lines(docs).filter("removed_lines > 0").count()
    assert n_matches / n_pairs == pytest.approx(LineMatching().recall(0.8), abs=0.0015)


def test_finding_shared_buckets_shuffles_entries_once(spark, no_broadcast):
    lines_df = make_df(
        spark,
        "line_id bigint, line string",
        [(i, generate_text(i, 9)) for i in range(2_000)],
    )
    n_shuffled = count_shuffled_rows(
        line_dedup._with_shared_buckets(lines_df, LineMatching())
    )
    n_entries = 2_000 * LineMatching().bands
    assert n_entries <= n_shuffled < 2 * n_entries


def test_bucket_sizes_are_exact_for_hot_and_small_buckets(spark):
    sizes = [5_000, *range(1, 200)]
    buckets = [bucket for bucket, size in enumerate(sizes) for _ in range(size)]
    entries_df = make_df(spark, "line_id bigint, bucket bigint", enumerate(buckets))
    counts_df = line_dedup._with_bucket_size(entries_df).select("line_id", "count")
    assert_rows_equal(counts_df, enumerate(sizes[bucket] for bucket in buckets))


def test_line_matches_its_prefix_down_to_similarity_threshold(spark):
    # The lines have 50, 40 and 39 shingles. Repeating a text adds bytes but no distinct shingles.
    line_a = generate_text(1, 30)[:58]
    line_b = generate_text(2, 30)[:58]
    phrase = "la di dé "
    bodies = [line_a, line_a[:48], line_b, line_b[:47], phrase * 3, phrase * 40]
    modified_df = dedup_lines(make_documents_df(spark, bodies)).filter(
        "removed_lines > 0"
    )
    assert_rows_equal(modified_df.select("doc_id"), [(1,), (5,)])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (None, "a\nb"),
        (2, "a\n\n \na\nc\n"),
        (2, "a\n\n \na\nc\n"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, "c\n"), (6, long_text), (7, long_text + "🎬")]
    docs = texts.with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduped_rows = texts.assert_columns_preserved(drop_duplicate_lines(docs), docs)
    expected = [
        (None, "b"),
        (2, "a\n\n \nc\n"),
        (2, "a\n\n \nc\n"),
        (3, None),
        (4, ""),
        (6, long_text),
    ]
    assert_rows_equal([row[:2] for row in deduped_rows], expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
