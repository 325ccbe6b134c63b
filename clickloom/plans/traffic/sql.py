"""DuckDB reference queries for cross-checking page-view results. Expects views named after the source tables."""

_LOG_LINES_CTES = """
    split_lines AS (SELECT *, string_split(line, ' ') AS f FROM pagecount_lines),
    log_lines AS (
        SELECT file_name, line_no, nullif(f[1], '') AS dt, nullif(f[2], '') AS project_code,
               nullif(f[3], '') AS page_name,
               CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS page_views,
               CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS bytes,
               NOT contains(rtrim(line, ' '), ' ') AS is_short
        FROM split_lines)
"""

_RANKING_TEMPLATE = """
    SELECT row_number() OVER (ORDER BY sum(page_views) DESC NULLS LAST, page_name NULLS FIRST) - 1 AS position,
           page_name, sum(page_views)::BIGINT AS views
    FROM {rows} WHERE project_code = 'en' GROUP BY page_name
"""

PAGE_VIEW_TOTALS = f"""
    WITH {_LOG_LINES_CTES}
    SELECT page_name, sum(page_views)::BIGINT AS views
    FROM log_lines WHERE project_code = 'en' AND page_views IS NOT NULL GROUP BY page_name
"""

RANKED_PAGES = f"WITH {_LOG_LINES_CTES} {_RANKING_TEMPLATE.format(rows='log_lines')}"

STORED_PAGE_RANKING = _RANKING_TEMPLATE.format(rows="pagecounts")

HOURLY_TRAFFIC = f"""
    WITH {_LOG_LINES_CTES}
    SELECT dt, project_code, count(*) AS n_lines, sum(page_views)::BIGINT AS views, sum(bytes)::BIGINT AS total_bytes,
           max(page_views) AS max_views
    FROM log_lines GROUP BY ALL
"""

TYPED_LOG_LINES = f"""
    WITH {_LOG_LINES_CTES}
    SELECT * EXCLUDE (is_short),
           dt IS NOT NULL AND project_code IS NOT NULL AND page_name IS NOT NULL
               AND page_views IS NOT NULL AND bytes IS NOT NULL AS complete
    FROM log_lines
"""

STRICT_CHECK = f"""
    WITH {_LOG_LINES_CTES},
    checked AS (SELECT *, coalesce(project_code = 'en' AND page_views IS NULL, false) AS bad_views FROM log_lines)
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_short) AS n_short,
           count(*) FILTER (bad_views) AS n_bad_views, min(line_no) FILTER (is_short OR bad_views) AS first_bad_line_no,
           NOT bool_or(is_short OR bad_views) AS accepted
    FROM checked GROUP BY file_name
"""

MERGED_DAILY_TOTALS = f"""
    WITH {_LOG_LINES_CTES},
    everything AS (
        SELECT dt, project_code, page_name, page_views FROM pagecounts
        UNION ALL SELECT dt, project_code, page_name, page_views FROM log_lines)
    SELECT split_part(dt, '-', 1) AS day, page_name, sum(page_views)::BIGINT AS views
    FROM everything
    WHERE project_code = 'en' AND dt IS NOT NULL AND page_name IS NOT NULL AND page_views IS NOT NULL
    GROUP BY ALL
"""

RUNNING_PAGE_TOTALS = f"""
    WITH {_LOG_LINES_CTES}
    SELECT page_name, sum(page_views)::BIGINT AS views, count(*) AS n_lines
    FROM log_lines WHERE project_code = 'en' AND page_name IS NOT NULL AND page_views IS NOT NULL GROUP BY page_name
"""

VIEWS_PER_DAY = """
    SELECT string_split(dt, '-')[1] AS day, sum(page_views)::BIGINT AS views
    FROM pagecounts WHERE project_code = 'en' GROUP BY ALL
"""

VIEWS_PER_PROJECT_PAGE = """
    SELECT project_code, page_name, count(*) AS n_rows, sum(page_views)::BIGINT AS views, sum(bytes)::BIGINT AS bytes
    FROM pagecounts WHERE project_code IS NOT NULL AND page_name IS NOT NULL GROUP BY ALL
"""

PROJECT_SUMMARY = """
    SELECT project_code, count(*) AS n_rows, count(DISTINCT page_name) AS n_pages, sum(page_views)::BIGINT AS views,
           avg(page_views) AS mean_views,
           sum(page_views) / nullif((SELECT sum(page_views) FROM pagecounts), 0) AS view_share
    FROM pagecounts GROUP BY project_code
"""

TOP_PAGES_PER_DAY = """
    WITH daily AS (
        SELECT project_code, split_part(dt, '-', 1) AS day, page_name, sum(page_views)::BIGINT AS views
        FROM pagecounts
        WHERE dt IS NOT NULL AND project_code IS NOT NULL AND page_name IS NOT NULL AND page_views IS NOT NULL
        GROUP BY ALL)
    SELECT project_code, day,
           (row_number() OVER (PARTITION BY project_code, day ORDER BY views DESC, page_name) - 1)::INT AS position,
           page_name, views
    FROM daily QUALIFY position < 10
"""

RISING_PAGES_PER_DAY = """
    WITH daily AS (
        SELECT try_strptime(split_part(dt, '-', 1), '%Y%m%d')::DATE AS day, page_name, sum(page_views)::BIGINT AS views
        FROM pagecounts
        WHERE project_code = 'en' AND page_name IS NOT NULL AND page_views IS NOT NULL
          AND regexp_full_match(split_part(dt, '-', 1), '[0-9]{8}') AND NOT starts_with(dt, '0000')
        GROUP BY ALL),
    gains AS (
        SELECT today.*, coalesce(earlier.views, 0) AS previous_views, today.views - coalesce(earlier.views, 0) AS gain
        FROM daily today LEFT JOIN daily earlier ON earlier.page_name = today.page_name AND earlier.day = today.day - 1
        WHERE today.day IS NOT NULL)
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, page_name) - 1)::INT AS position,
           page_name, views, previous_views, gain
    FROM gains WHERE gain > 0 QUALIFY position < 10
"""

# Exact baselines for the sketch-based estimates.

EXACT_DISTINCT_PAGES = """
    WITH named AS (
        SELECT project_code, split_part(dt, '-', 1) AS day, page_name FROM pagecounts
        WHERE dt IS NOT NULL AND project_code IS NOT NULL AND page_name IS NOT NULL)
    SELECT project_code, 'day' AS period, day, count(DISTINCT page_name) AS pages FROM named GROUP BY project_code, day
    UNION ALL SELECT project_code, 'all', NULL, count(DISTINCT page_name) FROM named GROUP BY project_code
"""

POSITIVE_VIEWS_PER_PAGE = """
    SELECT page_name, sum(page_views)::BIGINT AS views
    FROM pagecounts WHERE project_code = 'en' AND page_name IS NOT NULL AND page_views > 0 GROUP BY page_name
"""

SORTED_PAGE_TOTALS = f"""
    SELECT project_code, list(views ORDER BY views) AS totals
    FROM ({VIEWS_PER_PROJECT_PAGE}) WHERE views IS NOT NULL GROUP BY project_code
"""
