"""DuckDB reference queries for validating the link analysis results, run against views named after the tables."""

from clickloom.operators.graph_sql import components_sql, pagerank_sql

_DUMP_CTES = r"""
    dump_fields AS (SELECT file_name, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM article_lines),
    dump AS (
        SELECT file_name, line_no, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
               regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS body
        FROM dump_fields),
    articles AS (SELECT *, replace(lower(title), ' ', '') AS page_key FROM dump WHERE NOT contains(body, 'REDIRECT'))
"""

PAGES_CTES = f"""{_DUMP_CTES},
    dump_pages AS (
        SELECT page_key, page_key AS id, min(title) AS title, count(*) AS n_articles
        FROM articles WHERE page_key <> '' GROUP BY page_key)
"""

_LINKS_CTES = rf"""{PAGES_CTES},
    bracketed AS (SELECT *, regexp_extract_all(body, '(?s)\[\[.+?\]\]') AS found FROM articles),
    targets AS (
        SELECT file_name, line_no, (generate_subscripts(found, 1) - 1)::INT AS link_no, page_key AS src_key,
               replace(replace(unnest(found), '[[', ''), ']]', '') AS target
        FROM bracketed),
    links AS (SELECT *, replace(lower(target), ' ', '') AS dst_key FROM targets),
    edges AS (
        SELECT src_key AS src, dst_key AS dst FROM links WHERE src_key <> '' AND dst_key IN (SELECT id FROM dump_pages))
"""

_TITLE_IDS_CTES = f"""{_LINKS_CTES},
    code_units AS (
        SELECT id, flatten([CASE WHEN point < 65536 THEN [point]
                                 ELSE [55296 + (point - 65536) // 1024, 56320 + point % 1024] END
                            FOR point IN [unicode(c)::BIGINT FOR c IN regexp_extract_all(id, '(?s).')]]) AS units
        FROM (SELECT id FROM dump_pages UNION SELECT dst_key FROM links)),
    key_ids AS (
        SELECT id, (list_reduce([0] || units, lambda total, unit: (total * 31 + unit) % 4294967296) + 2147483648)
                       % 4294967296 - 2147483648 AS title_id
        FROM code_units),
    title_ids AS (FROM dump_pages JOIN key_ids USING (id))
"""

_REQUESTS_CTE = """
    requests AS (
        SELECT replace(replace(lower(page_name), '_', ''), ' ', '') AS page_key, page_name, page_views
        FROM pagecounts WHERE project_code = 'en' AND page_name IS NOT NULL AND page_views IS NOT NULL)
"""

ARTICLES = f"WITH {_DUMP_CTES} SELECT file_name, line_no, title, body FROM articles"

CLASSIFIED_DUMP_LINES = f"""
    WITH {_DUMP_CTES}
    SELECT *, CASE WHEN body IS NULL THEN 'no_body' WHEN contains(body, 'REDIRECT') THEN 'redirect'
                   WHEN title = '' THEN 'no_title' ELSE 'article' END AS status
    FROM dump
"""

PAGE_VERTICES = f"WITH {_TITLE_IDS_CTES} SELECT page_key, title, title_id, n_articles FROM title_ids"

TITLE_ID_COLLISIONS = f"""
    WITH {_TITLE_IDS_CTES}
    SELECT page_key, title_id, count(*) OVER (PARTITION BY title_id) AS n_pages FROM title_ids QUALIFY n_pages > 1
"""

LINK_OCCURRENCES = f"WITH {_LINKS_CTES} SELECT *, 1.0::DOUBLE AS weight FROM links"

LINKED_PAIRS = f"WITH {_LINKS_CTES} SELECT src AS src_key, dst AS dst_key, count(*) AS n_links FROM edges GROUP BY ALL"

MISSING_TARGETS = f"""
    WITH {_LINKS_CTES}
    SELECT dst_key, count(*) AS n_links, count(DISTINCT src_key) AS n_pages
    FROM links WHERE src_key <> '' AND dst_key <> '' AND dst_key NOT IN (SELECT id FROM dump_pages) GROUP BY dst_key
"""

LINK_DEGREES = f"""
    WITH {_LINKS_CTES}
    SELECT page_key, title, (SELECT count(*) FROM edges WHERE dst = id) AS in_deg,
           (SELECT count(*) FROM edges WHERE src = id) AS out_deg,
           NOT EXISTS (FROM edges WHERE dst = id AND src <> dst) AS orphan,
           NOT EXISTS (FROM edges WHERE src = id AND src <> dst) AS dead_end
    FROM dump_pages
"""

LINK_COMPONENTS = f"""
    WITH RECURSIVE {_LINKS_CTES}, {components_sql("islands", "dump_pages", "edges")}
    SELECT id AS page_key, component, count(*) OVER (PARTITION BY component) AS component_size FROM islands
"""

CORE_STRUCTURE = f"""
    WITH RECURSIVE {_LINKS_CTES},
    steps AS MATERIALIZED (SELECT DISTINCT src, dst FROM edges),
    reach(origin, reached) AS (
        SELECT id, id FROM dump_pages UNION SELECT origin, dst FROM reach JOIN steps ON src = reached),
    circles AS (
        SELECT a.origin AS page_key, min(a.reached) AS component, count(*) AS component_size
        FROM reach a JOIN reach b ON a.origin = b.reached AND a.reached = b.origin GROUP BY ALL),
    core AS (SELECT component FROM circles ORDER BY component_size DESC, component LIMIT 1)
    SELECT *, CASE WHEN component = (FROM core) THEN 'core'
                   WHEN page_key IN (SELECT origin FROM reach WHERE reached = (FROM core)) THEN 'in'
                   WHEN page_key IN (SELECT reached FROM reach WHERE origin = (FROM core)) THEN 'out'
                   ELSE 'other' END AS region
    FROM circles
"""

RESOLVED_REDIRECTS = rf"""
    WITH RECURSIVE {_LINKS_CTES},
    forwards AS (
        SELECT replace(lower(title), ' ', '') AS redirect_key,
               nullif(regexp_extract(body[instr(body, 'REDIRECT'):], '(?s)\[\[.+?\]\]'), '') AS link
        FROM dump WHERE contains(body, 'REDIRECT') AND title <> ''),
    pointers AS MATERIALIZED (
        SELECT redirect_key, min(replace(lower(replace(replace(link, '[[', ''), ']]', '')), ' ', '')) AS next_key
        FROM forwards WHERE redirect_key NOT IN (SELECT id FROM dump_pages) GROUP BY ALL),
    walks(redirect_key, reached, seen) AS (
        SELECT redirect_key, next_key, [redirect_key] FROM pointers
        UNION ALL
        SELECT walks.redirect_key, next_key, seen || [reached]
        FROM walks JOIN pointers ON pointers.redirect_key = reached WHERE NOT list_contains(seen, reached)),
    ends AS (FROM walks QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY redirect_key))
    SELECT redirect_key, next_key,
           CASE WHEN id IS NOT NULL THEN 'resolved' WHEN list_contains(seen, reached) THEN 'loop'
                ELSE 'broken' END AS status,
           page_key, CASE WHEN id IS NOT NULL THEN len(seen)::INT END AS hops,
           (SELECT count(*) FROM links WHERE src_key <> '' AND dst_key = pointers.redirect_key) AS n_links
    FROM pointers JOIN ends USING (redirect_key) LEFT JOIN dump_pages ON id = reached
"""

ARTICLE_RANKS = f"""
    WITH {_LINKS_CTES},
    keyword_pages AS (FROM dump_pages WHERE contains(lower(title), 'berkeley')),
    keyword_edges AS (FROM edges WHERE src IN (SELECT id FROM keyword_pages) AND dst IN (SELECT id FROM keyword_pages)),
    {pagerank_sql("overall", "dump_pages", "edges")},
    {pagerank_sql("on_keyword", "keyword_pages", "keyword_edges")}
    SELECT 'all' AS scope, page_key, title, pagerank FROM overall JOIN dump_pages USING (id)
    UNION ALL SELECT 'keyword', page_key, title, pagerank FROM on_keyword JOIN dump_pages USING (id)
"""

RANKS_BY_TITLE_ID = f"""
    WITH {_TITLE_IDS_CTES},
    merged_pages AS (SELECT title_id AS id, min(title) AS title FROM title_ids GROUP BY title_id),
    merged_edges AS (
        SELECT a.title_id AS src, b.title_id AS dst
        FROM links JOIN title_ids a ON a.id = src_key JOIN key_ids b ON b.id = dst_key
        WHERE b.title_id IN (SELECT id FROM merged_pages)),
    {pagerank_sql("ranks", "merged_pages", "merged_edges")}
    SELECT id AS title_id, title, pagerank FROM ranks JOIN merged_pages USING (id)
"""

RANKS_WITH_VIEWS = f"""
    WITH {_LINKS_CTES}, {_REQUESTS_CTE}, {pagerank_sql("ranks", "dump_pages", "edges")}
    SELECT id AS page_key, pagerank,
           coalesce((SELECT sum(page_views) FROM requests WHERE requests.page_key = id), 0)::BIGINT AS views
    FROM ranks
"""

VIEWED_WITHOUT_ARTICLE = f"""
    WITH {PAGES_CTES}, {_REQUESTS_CTE}
    SELECT page_key, min(page_name) AS page_name, count(DISTINCT page_name) AS n_spellings,
           sum(page_views)::BIGINT AS views
    FROM requests WHERE page_key <> '' AND page_key NOT IN (SELECT id FROM dump_pages) GROUP BY page_key
"""
