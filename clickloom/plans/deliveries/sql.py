"""DuckDB SQL equivalents of the file checks, for cross-checking. They read views named after the tables."""

from clickloom.plans.links.sql import PAGES_CTES
from clickloom.plans.traffic.sql import PAGE_VIEW_TOTALS, RANKED_PAGES

MATCHING_FILE_SIZES = """
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (line = '') AS n_blank, sum(length(line))::BIGINT AS n_chars,
           max(length(line)) AS max_chars
    FROM article_lines WHERE file_name LIKE 'part%1' GROUP BY file_name
"""

FIRST_LINES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, file_name,
           (row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1)::INT AS position, line
    FROM {source} QUALIFY position < 2"""
    for source in ("pagecount_lines", "rating_lines", "article_lines")
)

OUTPUT_LINE_COUNTS = f"""
    WITH {PAGES_CTES}
    SELECT 'page_view_totals_job' AS job, 'totals' AS folder, count(*) AS n_lines FROM ({PAGE_VIEW_TOTALS})
    UNION ALL SELECT 'ranked_pages_sql_job', 'ranking', count(*) FROM ({RANKED_PAGES})
    UNION ALL SELECT 'article_pagerank_job', 'all', count(*) FROM dump_pages
    UNION ALL SELECT 'article_pagerank_job', 'keyword', count(*)
    FROM dump_pages WHERE contains(lower(title), 'berkeley')
"""
