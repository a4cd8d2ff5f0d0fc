"""Registry of all reports, keyed by name."""

from viewlake.plans import (
    adaptations,
    estimates,
    outages,
    quality,
    questions,
    raw_files,
    usage,
    watching,
)

REPORTS = {
    report.__name__: report
    for report in (
        questions.book_based_share,
        questions.outage_sessions,
        questions.outage_affected_users,
        questions.adaptations_by_nationality,
        questions.adapted_movie_count,
        questions.average_duration,
        questions.mean_size_gb,
        questions.median_size_gb,
        questions.half_watched_sessions,
        questions.half_watched_users,
        adaptations.movie_book_links,
        adaptations.repair_review_titles,
        adaptations.adaptation_reach_by_nationality,
        adaptations.book_share_by_language,
        adaptations.author_audience,
        adaptations.publisher_top_adaptations,
        adaptations.ratings_versus_viewing,
        adaptations.adaptation_families,
        adaptations.adaptation_distance,
        outages.outage_impact,
        outages.hourly_outage_exposure,
        outages.peak_concurrency,
        outages.hourly_traffic_gb,
        watching.half_watched_across_sessions,
        watching.half_watched_users_rolling,
        watching.movie_completion,
        usage.viewer_movie_totals,
        usage.title_usage,
        usage.viewer_usage,
        usage.usage_rollup,
        usage.top_titles_daily,
        usage.simultaneous_viewing,
        estimates.approx_median_size_gb,
        estimates.approx_duration_percentiles,
        estimates.approx_rolling_viewers,
        estimates.approx_author_viewers,
        estimates.approx_heavy_hitters,
        quality.check_primary_key,
        quality.check_foreign_key,
        quality.check_unenforced_links,
        quality.repair_session_keys,
        quality.arrival_completeness,
        quality.book_snapshot_drift,
        quality.session_quality_by_delivery,
        quality.repeated_sessions,
        quality.feed_profile,
        raw_files.scan_csv_sessions,
        raw_files.scan_json_files,
        raw_files.infer_csv_types,
    )
}
