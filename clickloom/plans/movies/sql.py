"""DuckDB reference queries for cross-checking the rating results. They expect views named after the input tables."""

_VALID_RATINGS_CTES = """
    usable AS (
        SELECT CASE WHEN ts % 10 < 6 THEN 'train' WHEN ts % 10 < 8 THEN 'test' ELSE 'validation' END AS split_name, *
        FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND isfinite(rating)),
    training AS (FROM usable WHERE split_name = 'train'),
    held_out AS (
        SELECT *, (SELECT avg(rating) FROM training) AS global_mean,
               (SELECT avg(t.rating) FROM training t WHERE t.user_id = usable.user_id) AS user_mean,
               (SELECT avg(t.rating) FROM training t WHERE t.item_id = usable.item_id) AS item_mean
        FROM usable WHERE split_name <> 'train')
"""


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _top_movies_sql(agg_expr: str, alias: str) -> str:
    return f"""
        WITH {_VALID_RATINGS_CTES}, measured AS (SELECT item_id, {agg_expr} AS {alias} FROM usable GROUP BY item_id)
        SELECT (row_number() OVER (ORDER BY {alias} DESC, item_id) - 1)::INT AS position, item_id, title, {alias}
        FROM measured LEFT JOIN movies USING (item_id) QUALIFY position < 50"""


VALID_RATINGS = f"WITH {_VALID_RATINGS_CTES} FROM usable"

VALID_RATING_LINES = f"""
    SELECT *, (ts % 10)::INT AS split_bucket
    FROM (SELECT file_name, line_no, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS item_id,
                 CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?')
                      THEN try_cast(f[3] AS DOUBLE) END AS rating,
                 {_parse_integer_sql("f[4]")} AS ts
          FROM (SELECT *, string_split(line, '::') AS f FROM rating_lines))
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""

MOVIE_TITLES = f"""
    SELECT {_parse_integer_sql("f[1]")} AS item_id, arg_max(f[2], line_no) AS title
    FROM (SELECT line_no, string_split(line, '::') AS f FROM movie_lines)
    WHERE item_id IS NOT NULL AND array_to_string(f[2:], '') <> '' GROUP BY item_id
"""

LATEST_RATINGS = f"""
    WITH {_VALID_RATINGS_CTES},
    offers AS (
        SELECT user_id, item_id, rating, ts, 'stored' AS origin FROM usable
        UNION ALL SELECT user_id, item_id, rating, ts, 'delivered' FROM ({VALID_RATING_LINES}))
    FROM offers QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, origin, rating DESC) = 1
"""

RATING_PROFILE = f"""
    WITH {_VALID_RATINGS_CTES}
    SELECT count(*) AS n_ratings, (SELECT count(*) FROM ratings) - count(*) AS n_skipped,
           count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
    FROM usable
"""

RATINGS_PER_MOVIE = f"""
    WITH {_VALID_RATINGS_CTES}
    SELECT item_id, title, listed IS NOT NULL AS in_catalogue, count(rating) AS n_ratings, avg(rating) AS mean_rating
    FROM (SELECT *, true AS listed FROM movies) FULL JOIN usable USING (item_id) GROUP BY ALL
"""

MOST_RATED = _top_movies_sql("count(*)", "n_ratings")

HIGHEST_RATING_SUMS = _top_movies_sql("sum(rating)", "rating_sum")

RATING_CANDIDATES = f"FROM ({MOST_RATED}) WHERE position IN (11, 12, 13, 16, 28, 29, 33, 35, 36, 43, 46)"

POPULAR_UNSEEN = f"""
    WITH {_VALID_RATINGS_CTES}, popular AS ({MOST_RATED}),
    offers AS (SELECT user_id, list(item_id) AS seen, unnest(range(50)) AS place FROM usable GROUP BY user_id),
    numbered AS (
        SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY place) - 1)::INT AS position,
               item_id, title, n_ratings
        FROM offers JOIN popular ON popular.position = place WHERE NOT list_contains(seen, item_id))
    FROM numbered WHERE position < 10
"""

SPLIT_SIZES = f"""
    WITH {_VALID_RATINGS_CTES}
    SELECT split_name, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
    FROM (SELECT unnest(['train', 'test', 'validation']) AS split_name) LEFT JOIN usable USING (split_name)
    GROUP BY split_name
"""

TRAINING_WITH_ANSWERS = f"""
    WITH {_VALID_RATINGS_CTES}
    SELECT user_id, item_id, rating, 'stored' AS origin FROM training
    UNION ALL SELECT 0, item_id, rating, 'personal' FROM personal_ratings WHERE rating BETWEEN 1 AND 5
"""

COLD_START_RATINGS = f"""
    WITH {_VALID_RATINGS_CTES}
    SELECT split_name, user_id, item_id, rating, ts, user_mean IS NULL AS cold_user, item_mean IS NULL AS cold_item
    FROM held_out WHERE user_mean IS NULL OR item_mean IS NULL
"""

BASELINE_ERRORS = f"WITH {_VALID_RATINGS_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{predictor}' AS predictor, '{split}' AS split_name, count(user_mean + item_mean) AS n_scored,
           count(*) - count(user_mean + item_mean) AS n_dropped,
           sqrt(avg(pow(rating - {predictor}, 2)) FILTER (user_mean + item_mean IS NOT NULL)) AS rmse
    FROM held_out WHERE held_out.split_name = '{split}'"""
    for predictor in ("global_mean", "item_mean", "user_mean")
    for split in ("test", "validation")
)

# Exact distinct counts to compare with the HyperLogLog estimates.
EXACT_RATERS_PER_MOVIE = f"""
    WITH {_VALID_RATINGS_CTES} SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS users FROM usable GROUP BY item_id
"""
