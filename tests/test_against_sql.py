"""Verify that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from clickloom.plans.deliveries import queries as deliveries
from clickloom.plans.deliveries import sql as deliveries_sql
from clickloom.plans.hashtags import queries as hashtags
from clickloom.plans.hashtags import sql as hashtags_sql
from clickloom.plans.links import queries as links
from clickloom.plans.links import sql as links_sql
from clickloom.plans.movies import queries as movies
from clickloom.plans.movies import sql as movies_sql
from clickloom.plans.social import queries as social
from clickloom.plans.social import sql as social_sql
from clickloom.plans.traffic import queries as traffic
from clickloom.plans.traffic import sql as traffic_sql
from tests.support import (
    FORCE_SPLIT_OPTIONS,
    assert_same_table,
    run_sql,
    running,
    session_options,
)

SQL_BY_QUERY = {
    traffic.page_view_totals_job: traffic_sql.PAGE_VIEW_TOTALS,
    traffic.ranked_pages_sql_job: traffic_sql.RANKED_PAGES,
    traffic.saved_log_table_job: traffic_sql.HOURLY_TRAFFIC,
    traffic.stored_page_ranking: traffic_sql.STORED_PAGE_RANKING,
    traffic.read_pagecounts: traffic_sql.TYPED_LOG_LINES,
    traffic.pagecount_strict_check: traffic_sql.STRICT_CHECK,
    traffic.page_totals_incremental_merge: traffic_sql.MERGED_DAILY_TOTALS,
    traffic.streaming_page_view_totals: traffic_sql.RUNNING_PAGE_TOTALS,
    traffic.views_per_day: traffic_sql.VIEWS_PER_DAY,
    traffic.views_per_project_page: traffic_sql.VIEWS_PER_PROJECT_PAGE,
    traffic.project_traffic_summary: traffic_sql.PROJECT_SUMMARY,
    traffic.top_pages_per_day: traffic_sql.TOP_PAGES_PER_DAY,
    traffic.rising_pages_per_day: traffic_sql.RISING_PAGES_PER_DAY,
    hashtags.trending_hashtags_job: hashtags_sql.ARRIVAL_WINDOW_COUNTS,
    hashtags.trending_hashtags_restart: hashtags_sql.ARRIVAL_WINDOW_COUNTS,
    hashtags.hashtag_top_ten: hashtags_sql.TOP_TEN_TAGS,
    hashtags.hashtag_rarest_ten: hashtags_sql.RAREST_TEN_TAGS,
    hashtags.hashtag_event_time_windows: hashtags_sql.EVENT_TIME_WINDOW_COUNTS,
    hashtags.hashtag_running_totals: hashtags_sql.RUNNING_TAG_TOTALS,
    hashtags.hashtag_surges: hashtags_sql.SURGES,
    hashtags.hashtag_page_mentions: hashtags_sql.PAGE_MENTIONS,
    hashtags.status_stream_archive: hashtags_sql.STATUS_ARCHIVE,
    hashtags.status_token_counts: hashtags_sql.TOKEN_COUNTS,
    hashtags.hashtag_pairs: hashtags_sql.TAG_PAIRS,
    hashtags.hashtag_window_backfill: hashtags_sql.BACKFILLED_WINDOWS,
    hashtags.hashtag_restatement_job: hashtags_sql.RESTATED_WINDOWS,
    movies.read_ratings: movies_sql.VALID_RATING_LINES,
    movies.read_movies: movies_sql.MOVIE_TITLES,
    movies.ratings_upsert: movies_sql.LATEST_RATINGS,
    movies.rating_profile: movies_sql.RATING_PROFILE,
    movies.ratings_per_movie: movies_sql.RATINGS_PER_MOVIE,
    movies.most_rated_movies: movies_sql.MOST_RATED,
    movies.top_by_rating_sum: movies_sql.HIGHEST_RATING_SUMS,
    movies.rating_candidates_sample: movies_sql.RATING_CANDIDATES,
    movies.popular_unseen_movies: movies_sql.POPULAR_UNSEEN,
    movies.rating_split: movies_sql.SPLIT_SIZES,
    movies.training_set_with_new_user: movies_sql.TRAINING_WITH_ANSWERS,
    movies.cold_start_ratings: movies_sql.COLD_START_RATINGS,
    movies.baseline_rmse: movies_sql.BASELINE_ERRORS,
    social.social_graph_report_job: social_sql.PERSON_PROFILES,
    social.build_social_graph: social_sql.VERTICES,
    social.like_triplets: social_sql.LIKE_TRIPLETS,
    social.person_degrees: social_sql.PERSON_DEGREES,
    social.social_report_lines: social_sql.DEGREE_REPORTS,
    social.oldest_follower_all: social_sql.OLDEST_FOLLOWERS,
    social.follower_age_stats: social_sql.FOLLOWER_AGES,
    social.older_subgraph: social_sql.OLDER_LIKES,
    social.mutual_likes: social_sql.MUTUAL_LIKES,
    social.social_components: social_sql.COMPONENTS,
    social.strong_like_communities: social_sql.STRONG_COMMUNITIES,
    social.social_pagerank: social_sql.PERSON_RANKS,
    social.follower_hops: social_sql.HOPS_TO_MOST_LIKED,
    social.follow_suggestions_job: social_sql.FOLLOW_SUGGESTIONS,
    social.social_triangles: social_sql.TRIANGLES,
    links.article_pagerank_job: links_sql.ARTICLE_RANKS,
    links.read_articles: links_sql.ARTICLES,
    links.read_articles_raw: links_sql.CLASSIFIED_DUMP_LINES,
    links.article_vertices: links_sql.PAGE_VERTICES,
    links.title_id_collisions: links_sql.TITLE_ID_COLLISIONS,
    links.link_edges: links_sql.LINK_OCCURRENCES,
    links.link_graph: links_sql.LINKED_PAIRS,
    links.missing_link_targets: links_sql.MISSING_TARGETS,
    links.page_link_degrees: links_sql.LINK_DEGREES,
    links.pagerank_by_title_id: links_sql.RANKS_BY_TITLE_ID,
    links.link_components: links_sql.LINK_COMPONENTS,
    links.redirect_resolution_job: links_sql.RESOLVED_REDIRECTS,
    links.link_core_structure: links_sql.CORE_STRUCTURE,
    links.pagerank_with_traffic: links_sql.RANKS_WITH_VIEWS,
    links.viewed_pages_without_article: links_sql.VIEWED_WITHOUT_ARTICLE,
    deliveries.text_scan_glob: deliveries_sql.MATCHING_FILE_SIZES,
    deliveries.file_preview_job: deliveries_sql.FIRST_LINES,
    deliveries.job_entry_point: deliveries_sql.OUTPUT_LINE_COUNTS,
}

# The edge-case dataset also exercises the skew-handling code paths and a non-UTC session time zone.
OPTIONS_BY_DATASET = {
    "sample": {},
    "awkward": FORCE_SPLIT_OPTIONS | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty": {},
}


@pytest.fixture(scope="module", params=OPTIONS_BY_DATASET)
def started(request, spark):
    """Submit the selected queries for one dataset and yield its directory and the result futures."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [
        case["query"] for case in cases if case["started"] == request.param
    ]
    with session_options(spark, OPTIONS_BY_DATASET[request.param]), running(
        spark, selected_queries, data_dir
    ) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(started, query):
    data_dir, futures = started
    assert_same_table(futures[query].result(), run_sql(SQL_BY_QUERY[query], data_dir))
