"""Directed property multigraphs represented as vertex and edge DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import lookup_join
from clickloom.storage.outputs import write_table

ENDPOINT_COLUMNS = ("src", "dst")
_DEGREE_COLUMNS = {"src": "out_deg", "dst": "in_deg"}


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` (unique ``id``) and ``edges`` (``src``, ``dst``). All other columns are attributes.

    Self-loops and parallel edges are allowed. ``multiplicity`` optionally names an edge column holding the number of
    parallel edges each row represents. An endpoint missing from ``vertices`` has null attributes, and no row in
    per-vertex results until :meth:`with_all_ends` or :meth:`with_degrees` adds one.
    """

    vertices: DataFrame
    edges: DataFrame
    multiplicity: str | None = None

    @property
    def edge_count(self) -> Column:
        """The number of edges that a row of ``edges`` represents."""
        return F.col(self.multiplicity) if self.multiplicity else F.lit(1)

    def save(self, path: str) -> "Graph":
        """Write the ``vertices`` and ``edges`` tables under ``path`` and return a graph backed by them."""
        vertices = write_table(self.vertices, f"{path}/vertices")
        return replace(
            self, vertices=vertices, edges=write_table(self.edges, f"{path}/edges")
        )

    def map_vertices(self, attributes: Mapping[str, Column]) -> "Graph":
        """Add or replace vertex attributes."""
        return replace(self, vertices=self.vertices.withColumns(dict(attributes)))

    def join_vertices(
        self, values: DataFrame, defaults: Mapping[str, int | float] | None = None
    ) -> "Graph":
        """Left join ``values``, one row per ``id``, to the vertices. Unmatched vertices get ``defaults`` or null."""
        joined = replace(self, vertices=self.vertices.join(values, "id", "left"))
        return joined.map_vertices(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in (defaults or {}).items()
            }
        )

    def with_all_ends(self) -> "Graph":
        """Add a vertex for every missing endpoint, and a ``known`` flag that is true for the original vertices."""
        endpoints = self.edges.select(
            F.explode(F.array(*ENDPOINT_COLUMNS)).alias("id")
        ).distinct()
        known_vertices = self.vertices.withColumn("known", F.lit(True))
        return replace(
            self,
            vertices=known_vertices.join(endpoints, "id", "full").fillna(
                {"known": False}
            ),
        )

    def with_degrees(self) -> "Graph":
        """Add ``in_deg``, ``out_deg`` and ``self_loops``, plus any missing endpoints, in one pass over the edges."""
        endpoints = self.edges.select(
            F.posexplode(F.array(*ENDPOINT_COLUMNS)).alias("incoming", "id"),
            self.edge_count.alias("n"),
            (F.col("src") == F.col("dst")).alias("loop"),
        )
        is_incoming = F.col("incoming") == 1
        edge_count = F.col("n")
        degrees = endpoints.groupBy("id").agg(
            F.sum(F.when(is_incoming, edge_count)).alias("in_deg"),
            F.sum(F.when(~is_incoming, edge_count)).alias("out_deg"),
            F.sum(F.when(is_incoming & F.col("loop"), edge_count)).alias("self_loops"),
        )
        return replace(
            self,
            vertices=self.vertices.join(degrees, "id", "full").fillna(
                0, degrees.columns[1:]
            ),
        )

    def filter_edges(self, condition: Column) -> "Graph":
        """Filter the edges by ``condition``, keeping all vertices."""
        return replace(self, edges=self.edges.filter(condition))

    def subgraph(self, condition: Column) -> "Graph":
        """Return the subgraph induced by the vertices that match ``condition``."""
        vertices = self.vertices.filter(condition)
        edges = self.edges
        for key in ENDPOINT_COLUMNS:
            edges = lookup_join(
                edges,
                vertices.select(F.col("id").alias(key)),
                key,
                "left_semi",
                keys_from=self.edges,
            )
        return replace(self, vertices=vertices, edges=edges.select(*self.edges.columns))

    def triplets(
        self, attributes: Sequence[str], endpoints: Sequence[str] = ENDPOINT_COLUMNS
    ) -> DataFrame:
        """Return the edges joined with vertex attributes, as ``src_<attribute>`` and ``dst_<attribute>``.

        If the vertices have degree columns, these identify the hot keys, which avoids sampling the edges.
        """
        edges = self.edges
        for key in endpoints:
            prefixed_columns = (
                F.col(name).alias(f"{key}_{name}") for name in attributes
            )
            lookup = self.vertices.select(F.col("id").alias(key), *prefixed_columns)
            degrees = (
                self.vertices.select("id", _DEGREE_COLUMNS[key])
                if _DEGREE_COLUMNS[key] in self.vertices.columns
                else None
            )
            edges = lookup_join(
                edges, lookup, key, "left", keys_from=self.edges, counts=degrees
            )
        return edges

    def aggregate_neighbors(
        self, attributes: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate the ``src_<attribute>`` columns of incoming edges per ``id``, omitting vertices that have none."""
        return (
            self.triplets(attributes, ["src"])
            .groupBy(F.col("dst").alias("id"))
            .agg(*aggregates)
        )


def undirected(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges without self-loops, with the smaller id as ``src``."""
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    return non_loops.select(
        F.least(*ENDPOINT_COLUMNS).alias("src"),
        F.greatest(*ENDPOINT_COLUMNS).alias("dst"),
    ).distinct()
