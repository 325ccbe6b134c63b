"""DuckDB reference queries for validating the hashtag results, run against views named after the tables.

Timestamps are returned as timezone-naive UTC values.
"""

from clickloom.plans.links.sql import PAGES_CTES

_DEDUPLICATED_STATUSES = "(FROM statuses QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at) = 1)"
_STATUSES_WITHIN_TOLERANCE = "(FROM statuses WHERE abs(epoch_us(created_at) - epoch_us(received_at)) <= 300000000)"


def _explode_tags_sql(relation: str) -> str:
    return f"(FROM (SELECT *, unnest(string_split(text, ' ')) AS tag FROM {relation}) WHERE starts_with(tag, '#'))"


def _windowed_tags_sql(relation: str, time_column: str) -> str:
    """Build a subquery that assigns each hashtag occurrence to the four sliding windows that contain it."""
    return f"""(
        SELECT *, make_timestamp(micros) AS window_start, make_timestamp(micros + 120000000) AS window_end
        FROM (SELECT *, epoch_us({time_column}) - (epoch_us({time_column}) % 30000000 + 30000000) % 30000000
                            - 30000000 * unnest([0, 1, 2, 3]) AS micros
              FROM {_explode_tags_sql(relation)} WHERE {time_column} IS NOT NULL))"""


def _window_counts_sql(relation: str, time_column: str) -> str:
    return f"SELECT window_start, window_end, tag, count(*) AS n FROM {_windowed_tags_sql(relation, time_column)} GROUP BY ALL"


def _rank_ten_tags_sql(direction: str) -> str:
    return f"""
        SELECT window_start, window_end,
               (row_number() OVER (PARTITION BY window_start ORDER BY n {direction}, tag) - 1)::INT AS position, tag, n
        FROM ({ARRIVAL_WINDOW_COUNTS}) QUALIFY position < 10"""


ARRIVAL_WINDOW_COUNTS = _window_counts_sql("statuses", "received_at")

EVENT_TIME_WINDOW_COUNTS = _window_counts_sql(_STATUSES_WITHIN_TOLERANCE, "created_at")

TOP_TEN_TAGS = _rank_ten_tags_sql("DESC")

RAREST_TEN_TAGS = _rank_ten_tags_sql("ASC")

BACKFILLED_WINDOWS = f"""
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) - 1 AS position
    FROM ({_window_counts_sql(_DEDUPLICATED_STATUSES, "created_at")})
"""

RESTATED_WINDOWS = f"""
    WITH streamed AS (
        SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n, tag) - 1 AS old_position
        FROM ({ARRIVAL_WINDOW_COUNTS})),
    recounted AS ({_window_counts_sql(_DEDUPLICATED_STATUSES, "created_at")})
    SELECT window_start, window_end, tag,
           CASE WHEN streamed.n IS NULL THEN 'insert' WHEN recounted.n IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           coalesce(streamed.n, 0) AS old_n, coalesce(recounted.n, 0) AS new_n, old_position
    FROM streamed FULL JOIN recounted USING (window_start, window_end, tag) WHERE old_n <> new_n
"""

SURGES = f"""
    WITH counts AS ({ARRIVAL_WINDOW_COUNTS})
    SELECT recent.*, coalesce(earlier.n, 0) AS previous_n
    FROM counts recent LEFT JOIN counts earlier ON earlier.tag = recent.tag AND earlier.window_end = recent.window_start
    WHERE recent.n >= 5 AND recent.n >= 3 * coalesce(earlier.n, 0)
"""

RUNNING_TAG_TOTALS = f"""
    SELECT tag, count(*) AS n, make_timestamp(min(epoch_us(received_at))) AS first_seen,
           make_timestamp(max(epoch_us(received_at))) AS last_seen
    FROM {_explode_tags_sql("statuses")} GROUP BY tag
"""

PAGE_MENTIONS = f"""
    WITH {PAGES_CTES}
    SELECT page_key, title, count(*) AS n_mentions, make_timestamp(max(epoch_us(received_at))) AS last_seen
    FROM {_explode_tags_sql("statuses")} JOIN dump_pages ON page_key = lower(tag)[2:] GROUP BY ALL
"""

STATUS_ARCHIVE = f"""
    SELECT status_id, make_timestamp(epoch_us(received_at)) AS received_at,
           make_timestamp(epoch_us(created_at)) AS created_at, author_id, text,
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM {_DEDUPLICATED_STATUSES}
"""

TOKEN_COUNTS = """
    SELECT token, starts_with(token, '#') AS is_tag, count(*) AS n, count(DISTINCT status_id) AS n_statuses
    FROM (SELECT status_id, unnest(string_split(text, ' ')) AS token FROM statuses) WHERE token <> '' GROUP BY token
"""

TAG_PAIRS = f"""
    WITH held AS (SELECT DISTINCT status_id, tag FROM {_explode_tags_sql(_DEDUPLICATED_STATUSES)}),
    counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM held)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b ON a.status_id = b.status_id AND a.tag < b.tag GROUP BY ALL
"""

# Exact counts for validating the HyperLogLog estimates.
EXACT_WINDOW_REACH = f"""
    SELECT window_start, window_end, count(*) AS n_uses, count(DISTINCT tag) AS tags,
           count(DISTINCT author_id) AS authors
    FROM {_windowed_tags_sql("statuses", "received_at")} GROUP BY ALL
"""
