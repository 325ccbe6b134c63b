"""Verify that sketch-based estimates match the exact results within their error bounds."""

import bisect
import random
from collections import Counter

import pytest

from clickloom.operators.heavy_hitters import heavy_hitters
from clickloom.plans.hashtags.queries import approx_window_tag_reach
from clickloom.plans.hashtags.sql import EXACT_WINDOW_REACH
from clickloom.plans.movies.queries import approx_raters_per_movie
from clickloom.plans.movies.sql import EXACT_RATERS_PER_MOVIE
from clickloom.plans.social.queries import approx_two_hop_audience
from clickloom.plans.social.sql import EXACT_TWO_HOP_AUDIENCE
from clickloom.plans.traffic.queries import (
    approx_distinct_pages,
    approx_heavy_pages,
    approx_page_total_quantiles,
)
from clickloom.plans.traffic.sql import (
    EXACT_DISTINCT_PAGES,
    POSITIVE_VIEWS_PER_PAGE,
    SORTED_PAGE_TOTALS,
)
from tests.support import (
    assert_estimates_within_tolerance,
    run_sql,
    session_options,
    collect_sorted_rows,
)


def index_by_leading_columns(rows: list[tuple]) -> dict:
    return {row[:-1]: row[-1] for row in rows}


@pytest.mark.parametrize(
    ("query", "exact_sql", "usual", "worst"),
    [
        pytest.param(
            approx_distinct_pages, EXACT_DISTINCT_PAGES, 0.05, 0.15, id="pages"
        ),
        pytest.param(
            approx_raters_per_movie, EXACT_RATERS_PER_MOVIE, 0.05, 0.15, id="raters"
        ),
        pytest.param(
            approx_two_hop_audience, EXACT_TWO_HOP_AUDIENCE, 0.10, 0.25, id="audience"
        ),
    ],
)
def test_distinct_counts_are_within_tolerance(
    spark, data_dir, query, exact_sql, usual, worst
):
    estimates = collect_sorted_rows(query(spark, data_dir))
    exact = collect_sorted_rows(run_sql(exact_sql, data_dir))
    assert len(estimates) == len(exact)
    assert_estimates_within_tolerance(
        index_by_leading_columns(estimates),
        index_by_leading_columns(exact),
        usual,
        worst,
    )


def test_window_reach_is_within_tolerance(spark, data_dir):
    estimates = collect_sorted_rows(approx_window_tag_reach(spark, data_dir))
    exact = collect_sorted_rows(run_sql(EXACT_WINDOW_REACH, data_dir))
    assert len(estimates) == len(exact)
    for column_index in (3, 4):
        actual, expected = (
            {row[:3]: row[column_index] for row in rows} for rows in (estimates, exact)
        )
        assert_estimates_within_tolerance(actual, expected, 0.05, 0.15)


def test_heavy_pages_are_within_error_bounds(spark, data_dir):
    exact = dict(collect_sorted_rows(run_sql(POSITIVE_VIEWS_PER_PAGE, data_dir)))
    total = sum(exact.values())
    estimates = collect_sorted_rows(approx_heavy_pages(spark, data_dir))
    assert {page for page, views in exact.items() if views >= 0.001 * total} <= {
        row[0] for row in estimates
    }
    for page, views, total_views in estimates:
        assert total_views == total
        assert exact[page] >= 0.0005 * total
        assert 0 <= exact[page] - views <= 0.0005 * total


def test_heavy_hitters_are_within_error_bounds_when_sketches_overflow(spark):
    rng = random.Random(1)
    rows = (
        [(f"tail{i}", rng.randint(1, 9)) for i in range(3000)]
        + [("", 2)] * 900
        + [("once", 2000)]
    )
    rng.shuffle(rows)
    exact = Counter()
    for item, weight in rows:
        exact[item] += weight
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        estimates = collect_sorted_rows(
            heavy_hitters(
                spark.createDataFrame(rows, "name STRING, n INT"),
                "name",
                "n",
                0.05,
                0.02,
            )
        )
    assert [row[0] for row in estimates] == ["", "once"]
    assert all(
        total == exact.total() and 0 < exact[item] - weight <= 0.02 * total
        for item, weight, total in estimates
    )


def test_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = dict(collect_sorted_rows(run_sql(SORTED_PAGE_TOTALS, data_dir)))
    rows = collect_sorted_rows(approx_page_total_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (project, percentile) for project in exact for percentile in (50, 90, 99)
    ]
    for project, percentile, n_pages, views in rows:
        totals = exact[project]
        min_rank = bisect.bisect_left(totals, views) + 1
        max_rank = bisect.bisect_right(totals, views)
        tolerance = 0.001 * n_pages + 1
        assert n_pages == len(totals) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= n_pages * percentile / 100 <= max_rank + tolerance
        )
