"""DuckDB SQL versions of the graph algorithms, as common table expressions (CTEs) for cross-checking Spark results.

Both functions take the names of a vertex relation (unique ``id``) and an edge relation (one ``src``, ``dst`` row per
edge).
"""


def pagerank_sql(name: str, vertices: str, edges: str, iterations: int = 5) -> str:
    """Build the CTE ``name`` with columns ``id`` and ``pagerank``, using one intermediate CTE per iteration."""
    ctes = [
        f"{name}_edges AS (SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_deg FROM {edges})",
        f"{name}_0 AS (SELECT id, 0.15::DOUBLE AS pagerank FROM {vertices})",
    ]
    for step in range(iterations):
        ctes.append(f"""{name}_{step + 1} AS (
            SELECT v.id, 0.15 + 0.85 * coalesce(sum(r.pagerank / e.out_deg), 0) AS pagerank
            FROM {vertices} v LEFT JOIN {name}_edges e ON e.dst = v.id LEFT JOIN {name}_{step} r ON r.id = e.src
            GROUP BY v.id)""")
    return ",\n".join([*ctes, f"{name} AS (FROM {name}_{iterations})"])


def components_sql(name: str, vertices: str, edges: str) -> str:
    """Build the CTE ``name`` with ``id`` and ``component`` by min-label propagation. Requires ``WITH RECURSIVE``."""
    return f"""
        {name}_links AS (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}),
        {name}(id, component) USING KEY (id) AS (
            SELECT id, id FROM {vertices}
            UNION ALL
            SELECT l.dst, min(c.component)
            FROM {name} c JOIN {name}_links l ON l.src = c.id JOIN recurring.{name} held ON held.id = l.dst
            WHERE c.component < held.component GROUP BY l.dst)"""
