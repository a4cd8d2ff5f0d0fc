"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations_with_replacement

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, query
from tests.helpers import make_df, get_physical_plan
from tests.llm import texts
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from viewlake.llm import golay, simhash
from viewlake.llm.queries import simhash_components


def fingerprint_slowly(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = (str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def test_simhash_components_match_brute_force(spark, data_root, tmp_path):
    bodies = [
        text
        for (text,) in query(str(data_root / "sf0.001"), "SELECT text FROM documents")
    ]
    bodies += [
        *EDGE_CASE_TEXTS,
        "A b C",
        "a B\tc",
        generate_text(0, 70_000),
        generate_text(0, 70_001),
    ]
    make_documents_df(spark, bodies).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint_slowly, bodies))
    components = texts.brute_force_components(
        list(range(len(bodies))),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4,
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in components.items()
    ]
    assert_rows_equal(simhash_components(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("distance", [2, 4])
def test_finds_pairs_for_any_distribution_of_bit_flips_across_segments(spark, distance):
    rng, pairs = random.Random(0), []
    for n_errors in range(1, 6):
        for segments in (
            list(combinations_with_replacement(golay.SEGMENTS, n_errors)) * 100
        ):
            flipped_bits = {offset + rng.randrange(width) for offset, width in segments}
            original = rng.getrandbits(64)
            pairs.append(
                (
                    original - 2**63,
                    (original ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
                    len(flipped_bits),
                )
            )
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(fingerprint,) for pair in pairs for fingerprint in pair[:2]],
    )
    edges = {
        frozenset(edge)
        for edge in simhash.find_near_duplicate_edges(
            fingerprints_df, distance
        ).collect()
    }
    assert edges == {
        frozenset(endpoints) for *endpoints, n_flips in pairs if n_flips <= distance
    }


def test_dense_component_is_connected_by_few_edges(spark, no_broadcast):
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(range(1_024)))
    edges = {
        frozenset(edge)
        for edge in simhash.find_near_duplicate_edges(fingerprints_df, 4).collect()
    }
    components = texts.brute_force_components(
        list(range(1_024)), lambda a, b: frozenset((a, b)) in edges
    )
    assert set(components.values()) == {0}
    assert len(edges) < 10 * 1_024


def test_golay_decoding_yields_one_or_six_codewords():
    sizes = [len(masks) for masks in golay.index_corrections()]
    assert (sizes.count(1), sizes.count(6)) == (277, 1_771)


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (7, " "),
    ]
    docs = texts.with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduped_rows = texts.assert_columns_preserved(
        simhash.drop_near_duplicates(docs), docs
    )
    assert_rows_equal(
        [row[:2] for row in deduped_rows],
        [(5, text_a), (5, text_b), (None, text_c), (7, " ")],
    )


def test_duplicate_rows_are_salted_before_deduplication(spark, no_broadcast):
    rows = [(i, generate_text(i, 60)) for i in range(200)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1] * 100)
    deduped_df = simhash.drop_near_duplicates(
        docs.withColumn("tags", F.create_map("doc_id", "lang"))
    )
    assert "_salt" in get_physical_plan(deduped_df)
    assert_rows_equal(deduped_df.select("doc_id", "text"), rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
