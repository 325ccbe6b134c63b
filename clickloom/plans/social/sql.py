"""DuckDB reference queries for cross-checking social graph results. Expects views named after the source tables."""

from clickloom.operators.graph_sql import components_sql, pagerank_sql

_GRAPH_CTES = """
    members AS (SELECT DISTINCT *, true AS known FROM people),
    all_ids AS (SELECT DISTINCT id FROM (SELECT id FROM people UNION ALL SELECT unnest([src, dst]) FROM likes)),
    vertices AS (SELECT id, name, age, known IS NOT NULL AS known FROM all_ids LEFT JOIN members USING (id)),
    degrees AS (
        SELECT *, (SELECT count(*) FROM likes WHERE dst = id) AS in_deg,
               (SELECT count(*) FROM likes WHERE src = id) AS out_deg
        FROM vertices),
    followers AS (
        SELECT dst AS id, src AS follower_id, name AS follower_name, age AS follower_age
        FROM likes JOIN vertices ON src = vertices.id),
    oldest AS (
        FROM followers WHERE follower_age IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY follower_age DESC, follower_id) = 1),
    older_people AS (FROM vertices WHERE age >= 30),
    older_likes AS (FROM likes WHERE src IN (SELECT id FROM older_people) AND dst IN (SELECT id FROM older_people))
"""

VERTICES = f"WITH {_GRAPH_CTES} FROM vertices"

PERSON_PROFILES = f"""
    WITH RECURSIVE {_GRAPH_CTES}, {components_sql("circles", "older_people", "older_likes")},
    mean_ages AS (SELECT id, avg(follower_age) AS mean_follower_age FROM followers GROUP BY id)
    SELECT id, name, age, in_deg, out_deg, in_deg = out_deg AS balanced, follower_id AS oldest_follower_id,
           mean_follower_age, component
    FROM degrees LEFT JOIN oldest USING (id) LEFT JOIN mean_ages USING (id) LEFT JOIN circles USING (id)
"""

LIKE_TRIPLETS = f"""
    WITH {_GRAPH_CTES}
    SELECT src, a.name AS src_name, a.age AS src_age, dst, b.name AS dst_name, b.age AS dst_age, weight,
           weight > 5 AS strong
    FROM likes JOIN vertices a ON a.id = src JOIN vertices b ON b.id = dst WHERE weight > 0
"""

PERSON_DEGREES = f"WITH {_GRAPH_CTES} SELECT id, name, in_deg, out_deg, in_deg = out_deg AS balanced FROM degrees"

DEGREE_REPORTS = f"""
    WITH {_GRAPH_CTES}, named AS (SELECT *, coalesce(name, 'null') AS shown FROM degrees)
    SELECT 'age' AS report, id, shown || ' is ' || age || ' years old' AS line FROM named WHERE age > 30
    UNION ALL
    SELECT 'liked', id, 'User ' || id || ' is called ' || shown || ' and is liked by ' || in_deg || ' people' FROM named
    UNION ALL
    SELECT 'balanced', id,
           'User ' || id || ', ' || shown || ', likes and is liked by the same amount of people (' || in_deg || ')'
    FROM named WHERE in_deg = out_deg
"""

OLDEST_FOLLOWERS = f"""
    WITH {_GRAPH_CTES} SELECT id, name, follower_id, follower_name, follower_age FROM vertices LEFT JOIN oldest USING (id)
"""

FOLLOWER_AGES = f"""
    WITH {_GRAPH_CTES}
    SELECT id, count(*) AS n_edges, count(follower_age) AS n_aged, min(follower_age) AS min_age,
           max(follower_age) AS max_age, avg(follower_age) AS mean_age
    FROM followers GROUP BY id
"""

OLDER_LIKES = f"WITH {_GRAPH_CTES} FROM older_likes"

MUTUAL_LIKES = """
    WITH directed AS (
        SELECT src, dst, count(*) AS n, max(weight) > 5 AS strong FROM likes WHERE weight > 0 GROUP BY ALL)
    SELECT a.src AS id_a, a.dst AS id_b, a.n AS n_ab, b.n AS n_ba, a.strong AND b.strong AS both_strong
    FROM directed a JOIN directed b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES}, {components_sql("circles", "vertices", "likes")}
    SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM circles
"""

STRONG_COMMUNITIES = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    strong_likes AS (FROM likes WHERE weight > 5),
    strong_people AS (
        SELECT id, age, (SELECT count(*) FROM strong_likes WHERE dst = id) AS received
        FROM vertices WHERE id IN (SELECT unnest([src, dst]) FROM strong_likes)),
    {components_sql("circles", "strong_people", "strong_likes")}
    SELECT component, count(*) AS n_people, sum(received)::BIGINT AS n_edges, avg(age) AS mean_age
    FROM circles JOIN strong_people USING (id) GROUP BY component
"""

PERSON_RANKS = f"""
    WITH {_GRAPH_CTES}, {pagerank_sql("ranks", "vertices", "likes")}
    SELECT id, name, pagerank FROM ranks JOIN vertices USING (id)
"""

HOPS_TO_MOST_LIKED = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    hub AS (SELECT id FROM degrees ORDER BY in_deg DESC, id LIMIT 1),
    reached(id, hops) USING KEY (id) AS (
        SELECT id, 0 FROM hub
        UNION ALL
        SELECT DISTINCT src, hops + 1 FROM reached JOIN likes ON dst = id
        WHERE src NOT IN (SELECT id FROM recurring.reached))
    SELECT id, (FROM hub) AS hub_id, hops FROM vertices LEFT JOIN reached USING (id)
"""

TRIANGLES = f"""
    WITH {_GRAPH_CTES},
    neighbours AS (FROM (SELECT src, dst FROM likes UNION SELECT dst, src FROM likes) WHERE src <> dst),
    corners AS (
        SELECT unnest([a.src, a.dst, b.dst]) AS corner
        FROM neighbours a JOIN neighbours b ON b.src = a.dst JOIN neighbours c ON c.src = a.src AND c.dst = b.dst
        WHERE a.src < a.dst AND b.src < b.dst),
    counts AS (
        SELECT id, (SELECT count(*) FROM neighbours WHERE src = id) AS n_neighbours,
               (SELECT count(*) FROM corners WHERE corner = id) AS n_triangles
        FROM vertices)
    SELECT *, 2 * n_triangles / nullif(n_neighbours * (n_neighbours - 1), 0) AS clustering FROM counts
"""

FOLLOW_SUGGESTIONS = f"""
    WITH {_GRAPH_CTES},
    follows AS (SELECT DISTINCT src, dst FROM likes WHERE src <> dst),
    reached AS (
        SELECT a.src, b.dst, count(*) AS n_via FROM follows a JOIN follows b ON b.src = a.dst
        WHERE a.src <> b.dst GROUP BY ALL)
    SELECT src AS id, (row_number() OVER (PARTITION BY src ORDER BY n_via DESC, dst) - 1)::INT AS position,
           dst AS suggested_id, name AS suggested_name, n_via
    FROM reached ANTI JOIN follows USING (src, dst) JOIN members ON members.id = dst
    WHERE src IN (SELECT id FROM people) QUALIFY position < 10
"""

# Exact baseline for the sketch-based estimates.
EXACT_TWO_HOP_AUDIENCE = """
    WITH follows AS (SELECT DISTINCT src, dst FROM likes WHERE src <> dst),
    paths AS (
        SELECT near.dst AS id, near.src AS follower, unnest([near.dst, near.src, far.src]) AS member
        FROM follows near LEFT JOIN follows far ON far.dst = near.src)
    SELECT id, count(DISTINCT follower) AS n_followers, count(DISTINCT member) AS audience FROM paths GROUP BY id
"""
