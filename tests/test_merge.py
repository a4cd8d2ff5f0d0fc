"""Tests for key validation, upserts and review ID assignment."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.helpers import make_df, get_physical_plan, setting
from tests.sample import generate_edge_case_tables
from viewlake.operators.documents import (
    assign_review_ids,
    review_book_rows,
    review_movie_rows,
)
from viewlake.operators.keys import (
    find_invalid_keys,
    find_orphan_keys,
    validate_foreign_key,
    validate_primary_key,
)
from viewlake.operators.merge import merge_snapshot, replace_children, upsert
from viewlake.schemas import REVIEW_FEED
from viewlake.scratch import holding, materialize

SNAPSHOTS = st.dictionaries(st.sampled_from("abcdef"), st.sampled_from([1, 2, None]))


def make_snapshot_df(spark, values, day):
    delivery_date = date(2022, 1, day)
    rows = [(key, value, delivery_date, delivery_date) for key, value in values.items()]
    return make_df(
        spark, "key string, value int, first_seen date, last_seen date", rows
    )


@settings(max_examples=5, deadline=None, database=None)
@given(SNAPSHOTS, SNAPSHOTS)
def test_upsert_preserves_keys_and_is_idempotent_and_order_independent(spark, old, new):
    old_df = make_snapshot_df(spark, old, 1)
    new_df = make_snapshot_df(spark, new, 2)
    merged_rows = upsert(old_df, new_df, "key").collect()
    assert {row.key: row.value for row in merged_rows} == old | new
    assert {row.key for row in merged_rows if row.first_seen.day == 1} == set(old)
    assert_rows_equal(upsert(upsert(new_df, old_df, "key"), new_df, "key"), merged_rows)


def test_merge_snapshot_tags_changes_using_null_safe_comparison(spark):
    existing_df = make_df(
        spark, "key string, value int", [("a", None), ("b", 1), ("c", None)]
    )
    snapshot_df = make_df(
        spark, "key string, value int", [("a", None), ("b", None), ("d", None)]
    )
    assert_rows_equal(
        merge_snapshot(existing_df, snapshot_df, "key"),
        [
            ("a", None, "unchanged"),
            ("b", None, "updated"),
            ("c", None, "retained"),
            ("d", None, "inserted"),
        ],
    )


def test_replace_children_deletes_old_rows_when_parent_has_no_children(spark):
    existing_df = make_df(
        spark, "child int, parent string", [(1, "a"), (2, "b"), (3, "c")]
    )
    batch_df = make_df(spark, "child int, parent string", [(4, "a"), (4, "a")])
    parents_df = make_df(spark, "parent string", zip("ab"))
    assert_rows_equal(
        replace_children(existing_df, batch_df, parents_df),
        [(4, "a"), (4, "a"), (3, "c")],
    )


def test_rejects_all_rows_with_duplicate_or_null_primary_key(spark):
    invalid_rows = [("a", 1), ("a", 1), (None, 1)]
    valid_rows = [("a", 2), ("A", 1), ("", 1)]
    df = make_df(spark, "key string, night int", invalid_rows + valid_rows)
    result = validate_primary_key(df, "key", within=["night"])
    assert_rows_equal(result.sound, valid_rows)
    assert_rows_equal(result.offending, invalid_rows)
    assert_rows_equal(find_invalid_keys(df, "key"), [("a", 3), (None, 1)])


def test_null_foreign_key_is_valid(spark):
    df = make_df(spark, "key string", zip(["a", "A", "A", None]))
    parents_df = make_df(spark, "name string", zip(["a", None]))
    result = validate_foreign_key(df, "key", parents_df)
    assert_rows_equal(result.sound, [("a",), (None,)])
    assert_rows_equal(result.offending, [("A",), ("A",)])
    assert_rows_equal(find_orphan_keys(df, parents_df), [("A", 2)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    ("keys", "known"),
    [
        (["a"] * 50 + ["x"] * 50 + [None, None, "", "a "], ["a", "", None]),
        (["a", None], []),
        (["a", "a"], ["a"]),
        ([], ["a"]),
    ],
)
def test_key_validation_preserves_duplicate_rows(spark, broadcast_limit, keys, known):
    df = make_df(spark, "key string", zip(keys))
    parents_df = make_df(spark, "name string", zip(known))
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ), holding() as hold:
        valid_df, invalid_df = validate_foreign_key(df, "key", parents_df, hold)
        assert_rows_equal(valid_df, [(key,) for key in keys if key in [None, *known]])
        assert_rows_equal(
            invalid_df, [(key,) for key in keys if key not in [None, *known]]
        )

        unique_keys = [key for key in keys if key is not None and keys.count(key) == 1]
        valid_df, invalid_df = validate_primary_key(df, "key", hold=hold)
        assert_rows_equal(valid_df, zip(unique_keys))
        assert_rows_equal(
            invalid_df, [(key,) for key in keys if key not in unique_keys]
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_reading_validated_rows_avoids_parent_scan_and_shuffle(spark, broadcast_limit):
    df = materialize(spark.range(1000).toDF("key"))
    parents_df = materialize(spark.range(990))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        foreign_key_result = validate_foreign_key(df, "key", parents_df, materialize)
        for result_df in (
            *foreign_key_result,
            *validate_primary_key(df, "key", hold=materialize),
        ):
            assert set(result_df.inputFiles()).isdisjoint(parents_df.inputFiles())
            assert "Exchange hashpartitioning" not in get_physical_plan(result_df)


def test_review_ids_are_unique_and_stable_across_reordering_and_additions(spark):
    documents = generate_edge_case_tables()["reviews"]

    def collect_reviews_by_id(rows, num_partitions):
        reviews_df = assign_review_ids(
            make_df(spark, REVIEW_FEED.ddl, rows).repartition(num_partitions)
        )
        return {row.review_id: row for row in reviews_df.collect()}

    baseline = collect_reviews_by_id(documents, 1)
    assert len(baseline) == len(documents)
    assert (
        baseline.items()
        <= collect_reviews_by_id(documents[::-1] + documents[:5], 5).items()
    )


def test_review_ids_distinguish_null_empty_and_reordered_values(spark):
    movie_a, movie_b = {"id": 1}, {"id": 2}
    movie_lists = [None, [], [None], [{}], [movie_a, movie_b], [movie_b, movie_a]]
    documents = [{"movies": movies} for movies in movie_lists] + [
        {"content": {}},
        {"rating": {}},
    ]
    reviews = assign_review_ids(make_df(spark, REVIEW_FEED.ddl, documents)).collect()
    assert len({row.review_id for row in reviews if row.copy_no == 1}) == len(documents)


def test_explodes_every_array_element_into_a_child_row(spark):
    documents = generate_edge_case_tables()["reviews"]
    reviews_df = assign_review_ids(make_df(spark, REVIEW_FEED.ddl, documents))
    for field, explode_children in (
        ("books", review_book_rows),
        ("movies", review_movie_rows),
    ):
        assert explode_children(reviews_df).count() == sum(
            len(document[field] or []) for document in documents
        )
