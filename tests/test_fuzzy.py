"""Test the fuzzy join (edit distance at most 1) against a brute-force comparison of all pairs."""

from itertools import product

from tests.compare import assert_rows_equal
from tests.helpers import make_df
from viewlake.operators.fuzzy import join_within_one_edit


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fuzzy_join_matches_brute_force(spark):
    words = [
        "".join(word) for size in range(5) for word in product("aé🎬", repeat=size)
    ]
    words += ["ab" * 30, "ab" * 30 + "c", "ab" * 15 + "x" + "ab" * 15, "ba" * 30]
    expected = [
        (a, b, edit_distance(a, b))
        for a in words
        for b in words
        if edit_distance(a, b) <= 1
    ]
    source_df = make_df(spark, "a string", zip(words))
    target_df = make_df(spark, "b string", zip(words))
    matches_df = join_within_one_edit(source_df, "a", target_df, "b").select(
        "a", "b", "distance"
    )
    assert_rows_equal(matches_df.distinct(), expected)
