"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from clickloom.plans.hashtags import queries as hashtags
from clickloom.plans.links import queries as links
from clickloom.plans.movies import queries as movies
from clickloom.plans.social import queries as social
from clickloom.plans.traffic import queries as traffic
from clickloom.sources.ratings import parse_ratings
from clickloom.sources.tables import read_table
from tests.support import session_options

NO_BROADCAST_OPTIONS = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Maximum number of shuffles per query when no table is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    traffic.views_per_day: 1,
    traffic.pagecount_strict_check: 1,
    traffic.top_pages_per_day: 2,
    traffic.rising_pages_per_day: 3,
    traffic.approx_distinct_pages: 2,
    traffic.approx_page_total_quantiles: 2,
    hashtags.status_token_counts: 2,
    movies.training_set_with_new_user: 0,
    movies.ratings_per_movie: 2,
    movies.approx_raters_per_movie: 1,
    movies.popular_unseen_movies: 1,
    social.mutual_likes: 1,
    social.person_degrees: 2,
    social.follower_age_stats: 3,
    links.read_articles: 0,
    links.link_edges: 0,
    links.article_vertices: 1,
    links.viewed_pages_without_article: 3,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_stays_within_shuffle_limit_without_cross_joins_or_python_udfs(
    spark, plan_of, query
):
    with session_options(spark, NO_BROADCAST_OPTIONS):
        plan = plan_of(query)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLE_COUNTS[query]
    )
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(traffic.views_per_day)
    assert "EqualTo(project_code,en)" in plan
    assert "ReadSchema: struct<dt:string,project_code:string,page_views:bigint>" in plan


@pytest.mark.parametrize(
    "query", [traffic.top_pages_per_day, traffic.rising_pages_per_day]
)
def test_top_k_applies_partial_limit_before_shuffle(plan_of, query):
    assert "row_number(), 10, Partial" in plan_of(query)


def valid_rating_lines(spark, data_dir):
    return parse_ratings(read_table(spark, data_dir, "rating_lines")).valid


@pytest.mark.parametrize(
    "query",
    [links.article_vertices, traffic.pagecount_strict_check, valid_rating_lines],
)
def test_each_line_is_split_once(plan_of, query):
    assert plan_of(query).count("split(") == 1


def test_broadcast_join_is_used_only_below_size_threshold(spark, plan_of):
    assert "BroadcastHashJoin" in plan_of(social.like_triplets)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert "BroadcastHashJoin" not in plan_of(social.like_triplets)
