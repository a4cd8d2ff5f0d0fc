"""Evaluate models on held-out data and check that they handle edge-case rows."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.compare import assert_rows_equal, query
from tests.helpers import make_df, count_shuffled_rows
from tests.sample import EMAILS, generate_edge_case_tables, write_tables
from viewlake import defaults
from viewlake.models import recommendations
from viewlake.models.faults import detect_logged_faults, detect_playback_faults
from viewlake.models.ratings import predict_review_rating
from viewlake.models.recommendations import recommend, recommend_movies
from viewlake.models.segments import viewer_segments
from viewlake.models.sessions import impute_session_size, predict_half_watched

DELIVERY_DATE = date(2022, 1, 1)
HISTORY_SCHEMA = "user_email string, title string, sessions bigint"


def titles_by_user(data_dir, comparison_op):
    sql = f"""
        SELECT user_email, list(DISTINCT title) FROM typed_streams
        JOIN users ON email = user_email JOIN movies ON title = movie_title
        WHERE start_ts {comparison_op} '2021-12-25' GROUP BY user_email
    """
    return {user: set(titles) for user, titles in query(data_dir, sql)}


def is_typical_dataset(data_dir):
    return data_dir.endswith("sf0.01")


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, data_dir):
    train_titles = titles_by_user(data_dir, "<")
    test_titles = titles_by_user(data_dir, ">=")
    viewer_counts = Counter(
        title for titles in train_titles.values() for title in titles
    )
    popular_titles = sorted(
        viewer_counts, key=lambda title: (-viewer_counts[title], title)
    )
    recs_by_user = defaultdict(list)
    for row in sorted(recommend_movies(spark, data_dir).collect()):
        recs_by_user[row.user_email].append(row)
    assert set(recs_by_user) <= set(train_titles)

    hits = baseline_hits = 0
    for user, titles in train_titles.items():
        eligible = [title for title in popular_titles if title not in titles]
        recommended = {row.title for row in recs_by_user[user]}
        scores = [row.score for row in recs_by_user[user]]
        assert recommended <= set(eligible)
        assert len(recommended) == min(10, len(eligible))
        assert [row.place for row in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert scores == sorted(scores, reverse=True)
        hits += not recommended.isdisjoint(test_titles.get(user, ()))
        baseline_hits += not set(eligible[:10]).isdisjoint(test_titles.get(user, ()))
    if is_typical_dataset(data_dir):
        assert hits > 1.2 * baseline_hits


def make_viewing_history_df(spark, title_counts):
    rng = random.Random(0)
    rows = [
        (f"user {user}", f"title {title}", rng.randint(1, 4))
        for user, num_titles in enumerate(title_counts)
        for title in rng.sample(range(30), num_titles)
    ]
    return make_df(spark, HISTORY_SCHEMA, rows)


def test_recommend_shuffles_fewer_rows_than_it_returns(spark, no_broadcast):
    recs_df = recommend(make_viewing_history_df(spark, [2] * 1_000), 10)
    assert 0 < count_shuffled_rows(recs_df) < recs_df.count() == 10_000


def test_recommendations_are_unchanged_when_history_exceeds_list_limit(
    spark, monkeypatch
):
    history_df = make_viewing_history_df(spark, [30, 29, 25, *[1, 2, 3, 5, 8] * 8])
    expected = recommend(history_df, 10).collect()
    assert len(expected) == 1 + 5 + 40 * 10
    monkeypatch.setattr(recommendations, "LISTED_TITLES", 3)
    assert_rows_equal(recommend(history_df, 10), expected)


def test_predicted_ratings_beat_mean_baseline(spark, data_dir):
    sql = "SELECT created, content.text, rating.rate FROM reviews WHERE content.text <> ''"
    train_filter = "rating.rate BETWEEN 1 AND 5 AND created < '2021-10-01'"
    train_ratings = [
        rating for *_, rating in query(data_dir, f"{sql} AND {train_filter}")
    ]
    rows = predict_review_rating(spark, data_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        query(data_dir, f"{sql} AND ({train_filter}) IS NOT TRUE"),
    )
    assert all(1 <= row[3] <= 5 if train_ratings else row[3] is None for row in rows)
    assert len({(row.text, row.predicted_rate) for row in rows}) == len(
        {row.text for row in rows}
    )
    if is_typical_dataset(data_dir):
        ratings, predicted = np.array(
            [row[2:] for row in rows if row.rate in range(1, 6)]
        ).T
        assert np.linalg.norm(ratings - predicted) < 0.85 * np.linalg.norm(
            ratings - np.mean(train_ratings)
        )


def test_imputed_sizes_beat_mean_baseline(spark, data_dir):
    sql = """
        SELECT movie_title, user_email, sessions.size_mb, start_at, end_at
        FROM typed_streams AS sessions JOIN movies ON title = movie_title
        WHERE duration_s > 0 AND duration_mins > 0 AND movies.size_mb > 0
    """
    train_filter = "sessions.size_mb IS NOT NULL AND start_ts < '2021-12-25'"
    rows = impute_session_size(spark, data_dir).collect()
    assert_rows_equal(
        [row[:5] for row in rows], query(data_dir, f"{sql} AND NOT ({train_filter})")
    )
    for row in rows:
        assert 0 <= row.predicted_mb < math.inf
        assert row.filled_mb == (
            row.predicted_mb if row.size_mb is None else row.size_mb
        )
    if is_typical_dataset(data_dir):
        train_mean = np.mean(
            [row[2] for row in query(data_dir, f"{sql} AND {train_filter}")]
        )
        size_pairs = [
            (row.size_mb, row.predicted_mb) for row in rows if row.size_mb is not None
        ]
        sizes, predicted = np.array(size_pairs).T
        assert (
            np.abs(sizes - predicted).mean() < 0.6 * np.abs(sizes - train_mean).mean()
        )


def test_half_watched_probabilities_exceed_auc_threshold(spark, data_dir):
    sql = """
        SELECT movie_title, user_email, start_at, duration_s >= 30 * duration_mins
        FROM typed_streams JOIN movies ON title = movie_title
        WHERE duration_s IS NOT NULL AND user_email IS NOT NULL AND duration_mins > 0
            AND start_date BETWEEN '2021-12-25' AND '2021-12-31'
    """
    rows = predict_half_watched(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in rows], query(data_dir, sql))
    assert all(0 <= row.probability <= 1 for row in rows)
    if is_typical_dataset(data_dir):
        positive_scores = np.array(
            [row.probability for row in rows if row.half_watched]
        )
        negative_scores = np.array(
            [row.probability for row in rows if not row.half_watched]
        )
        area_under_curve = np.greater.outer(positive_scores, negative_scores).mean()
        assert area_under_curve > 0.7


def test_segments_explain_most_of_the_variance(spark, data_dir):
    sql = """
        SELECT user_email, count(*), avg(duration_s), avg(size_mb) FROM typed_streams
        WHERE user_email IS NOT NULL AND duration_s > 0 AND size_mb > 0 GROUP BY user_email
    """
    rows = viewer_segments(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in rows], query(data_dir, sql))
    if rows:
        log_features = np.log([row[1:4] for row in rows])
        segments = np.array([row[4] for row in rows])
        points = log_features / log_features.std(axis=0)
        assert set(segments) == set(range(5))
        clusters = [points[segments == segment] for segment in range(5)]
        within_cluster_variance = sum(
            cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
        ) / len(points)
        assert within_cluster_variance < 0.5 * points.var(axis=0).sum()


@pytest.mark.parametrize(
    ("model", "prediction", "outcomes"),
    [
        (
            predict_half_watched,
            "probability",
            [(1.0, "10:00:01"), (9000.0, "15:00:00")],
        ),
        (
            impute_session_size,
            "predicted_mb",
            [(1.0, "11:00:00"), (9000.0, "11:00:00")],
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, prediction, outcomes
):
    predictions = []
    for size, end in outcomes:
        tables = generate_edge_case_tables()
        times = "2021-12-28 10:00:00", f"2021-12-28 {end}"
        tables["streams"] += [
            (defaults.OUTAGE_TITLE, EMAILS[3], size, *times, DELIVERY_DATE)
        ] * 50
        data_dir = write_tables(tmp_path / str(size), **tables)
        predictions.append(
            model(spark, data_dir).select("start_at", prediction).collect()
        )
    assert_rows_equal(*predictions)


@pytest.mark.parametrize("trained", [False, True])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, trained):
    def make_session(user, day):
        return (
            "Alpha",
            user,
            100.0,
            f"2021-12-{day} 10:00:00",
            f"2021-12-{day} 11:00:00",
            DELIVERY_DATE,
        )

    def make_review(created):
        return {"content": {"text": "?"}, "rating": {"rate": 4}, "created": created}

    data_dir = write_tables(
        tmp_path,
        movies=[("Alpha", 60, None, 100)],
        streams=[make_session("a", 26)] + [make_session("b", 20)] * trained,
        reviews=[make_review(None)] + [make_review("2021-01-01")] * trained,
    )
    for model, column, expected in (
        (predict_half_watched, "probability", 1.0),
        (impute_session_size, "predicted_mb", 100.0),
        (predict_review_rating, "predicted_rate", 4.0),
    ):
        assert_rows_equal(
            model(spark, data_dir).select(column), [(expected if trained else None,)]
        )
    assert {row.segment for row in viewer_segments(spark, data_dir).collect()} == {0}


@pytest.mark.parametrize("hours", [3, 72])
def test_detects_injected_fault_and_ignores_high_baseline_abandonment(
    spark, tmp_path, hours
):
    rng = random.Random(3)
    began_at = datetime(2021, 12, 4, 22)
    ended_at = began_at + timedelta(hours=hours)
    streams = []
    for title, baseline_rate in (("Faulty", 0.05), ("Sound", 0.05), ("Dull", 0.6)):
        for minutes in range(0, 10 * 24 * 60, 5):
            start = datetime(2021, 12, 1) + timedelta(minutes=minutes)
            abandon_rate = (
                0.8
                if title == "Faulty" and began_at <= start < ended_at
                else baseline_rate
            )
            end = start + timedelta(
                seconds=30 if rng.random() < abandon_rate else rng.randint(900, 6000)
            )
            streams.append(
                (title, "a", 1.0, start.isoformat(), end.isoformat(), DELIVERY_DATE)
            )
    movies = [("Faulty", 100), ("Sound", None), ("Dull", 100)]
    faults_df = detect_playback_faults(
        spark, write_tables(tmp_path, movies=movies, streams=streams)
    )
    [fault] = faults_df.filter("conclusive").collect()
    assert fault[:4] == ("Faulty", began_at, ended_at, 12 * hours)
    assert fault.usual_rate == pytest.approx(0.05, abs=0.015)


def test_logged_faults_often_overlap_outage_tickets_and_some_span_days(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    faults = detect_logged_faults(spark, data_dir).filter("conclusive").collect()
    closed_outages_sql = (
        "SELECT movie_title, began_at, ended_at FROM outages WHERE ended_at > began_at"
    )
    matched_faults = {
        fault
        for title, began_at, ended_at in query(data_dir, closed_outages_sql)
        for fault in faults
        if title == fault.movie_title
        and began_at < fault.ended_at
        and fault.began_at < ended_at
    }
    assert len(matched_faults) > len(faults) / 4 > 2
    assert any(fault.ended_at - fault.began_at > timedelta(days=2) for fault in faults)


def test_detects_known_christmas_outage(spark, data_root, odd_dir, empty_dir):
    faults_df = detect_playback_faults(spark, str(data_root / "sf0.1")).filter(
        "conclusive"
    )
    assert_rows_equal(
        faults_df.select("movie_title", "began_at", "ended_at"),
        [(defaults.OUTAGE_TITLE, defaults.OUTAGE.start, defaults.OUTAGE.end)],
    )
    assert all(
        row.score > 0 for row in detect_playback_faults(spark, odd_dir).collect()
    )
    assert detect_playback_faults(spark, empty_dir).isEmpty()
