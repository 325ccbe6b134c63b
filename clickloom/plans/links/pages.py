"""Extract pages and links from parsed articles.

A page is identified by a non-empty normalized title key, so titles that differ only in case or spaces map to the same
page. The key is used as the vertex id because 32-bit title ids would collide and merge unrelated pages in any sizable
dump.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.titles import link_target, page_key, raw_links, title_id
from clickloom.operators.graph import ENDPOINT_COLUMNS, Graph
from clickloom.operators.skew import lookup_join
from clickloom.operators.strong_components import (
    condensation,
    reachability,
    strong_components,
)
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import Snapshot, materialize


def extract_pages(articles: DataFrame) -> DataFrame:
    """Return one row per ``page_key`` with its minimum ``title`` and its article count."""
    return _deduplicate_pages(_with_page_key(articles))


def with_title_ids(pages: DataFrame) -> DataFrame:
    """Add each page's 32-bit ``title_id``."""
    return pages.withColumn("title_id", title_id(F.col("page_key")))


def find_title_id_collisions(pages: DataFrame) -> DataFrame:
    """Return the pages with a colliding ``title_id``, along with the number of pages sharing that id."""
    page_ids = Snapshot(with_title_ids(pages).select("page_key", "title_id"))
    collisions = (
        page_ids.rows.groupBy("title_id")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
    )
    return lookup_join(
        page_ids.rows, collisions, "title_id", max_rows=page_ids.count
    ).select("page_key", "title_id", "n_pages")


def extract_link_occurrences(articles: DataFrame) -> DataFrame:
    """Return a row of weight 1 for every link in every article, whether or not its target exists."""
    lineage_columns = [
        name for name in articles.columns if name not in ("title", "body")
    ]
    sources = articles.select(
        *lineage_columns, page_key(F.col("title")).alias("src_key"), "body"
    )
    links = sources.select(
        *lineage_columns,
        "src_key",
        F.posexplode(raw_links(F.col("body"))).alias("link_no", "link"),
    )
    target = link_target(F.col("link"))
    return links.select(
        *lineage_columns,
        "link_no",
        "src_key",
        target.alias("target"),
        page_key(target).alias("dst_key"),
        F.lit(1.0).alias("weight"),
    )


def link_graph(articles: DataFrame, path: str, use_title_ids: bool = False) -> Graph:
    """Write the graph of links between existing pages to ``path``, with one edge per pair and its ``n_links``.

    With ``use_title_ids``, vertices are keyed by 32-bit title id, so pages and targets with colliding ids are merged.
    """
    snapshot = Snapshot(_extract_page_links(articles), n_links=F.sum(F.size("links")))
    page_links = (
        snapshot.rows.withColumn("page_key", title_id(F.col("page_key")))
        if use_title_ids
        else snapshot.rows
    )
    links = _links(page_links)
    link_counts = links.groupBy(*ENDPOINT_COLUMNS).agg(F.count("*").alias("n_links"))
    if use_title_ids:
        # Hashing is expensive, so compute the target id once per pair instead of once per link.
        grouped_by_ids = link_counts.withColumn("dst", title_id(F.col("dst"))).groupBy(
            *ENDPOINT_COLUMNS
        )
        link_counts = links = materialize(
            grouped_by_ids.agg(F.sum("n_links").alias("n_links"))
        )
    vertices = write_table(
        _deduplicate_pages(page_links).select(F.col("page_key").alias("id"), "title"),
        f"{path}/vertices",
    )

    targets = vertices.select(F.col("id").alias("dst"))
    valid_edges = lookup_join(
        link_counts,
        targets,
        "dst",
        "left_semi",
        keys_from=links,
        max_rows=snapshot.measures["n_links"],
    )
    edges = write_table(valid_edges.select(*link_counts.columns), f"{path}/edges")
    snapshot.discard()
    return Graph(vertices, edges, multiplicity="n_links")


def find_missing_targets(articles: DataFrame) -> DataFrame:
    """Return each non-empty ``dst_key`` with no matching page, with its counts of links and distinct source pages."""
    page_links = materialize(_extract_page_links(articles).drop("title"))
    grouped_by_target = (
        _links(page_links)
        .filter(F.col("dst") != "")
        .groupBy(F.col("dst").alias("dst_key"))
    )
    target_counts = grouped_by_target.agg(
        F.count("*").alias("n_links"), F.count_distinct("src").alias("n_pages")
    )
    return target_counts.join(
        page_links.select(F.col("page_key").alias("dst_key")).distinct(),
        "dst_key",
        "left_anti",
    )


def compute_link_degrees(graph: Graph) -> DataFrame:
    """Compute each page's in-degree and out-degree. The ``orphan`` and ``dead_end`` flags ignore self-loops."""
    return graph.with_degrees().vertices.select(
        F.col("id").alias("page_key"),
        "title",
        "in_deg",
        "out_deg",
        (F.col("in_deg") == F.col("self_loops")).alias("orphan"),
        (F.col("out_deg") == F.col("self_loops")).alias("dead_end"),
    )


def compute_core_structure(graph: Graph) -> DataFrame:
    """Label each page with its strongly connected component and its bow-tie ``region``.

    The region is ``core`` for the largest component, ``in`` for pages that can reach the core, ``out`` for pages
    reachable from it, or ``other``.
    """
    components = materialize(strong_components(graph))
    largest = components.orderBy(F.desc("component_size"), "component").first()
    core_reachability = reachability(
        condensation(Graph(components, graph.edges)),
        largest.component if largest else None,
    )
    reaches_core = F.col("leads_in")
    reachable_from_core = F.col("leads_out")
    region = (
        F.when(reaches_core & reachable_from_core, "core")
        .when(reaches_core, "in")
        .when(reachable_from_core, "out")
        .otherwise("other")
    )
    regions = materialize(
        core_reachability.select(F.col("id").alias("component"), region.alias("region"))
    )
    labeled_pages = lookup_join(components, regions, "component")
    return labeled_pages.select(
        F.col("id").alias("page_key"), "component", "component_size", "region"
    )


def _with_page_key(articles: DataFrame) -> DataFrame:
    return articles.withColumn("page_key", page_key(F.col("title"))).filter(
        F.col("page_key") != ""
    )


def _deduplicate_pages(keyed_articles: DataFrame) -> DataFrame:
    return keyed_articles.groupBy("page_key").agg(
        F.min("title").alias("title"), F.count("*").alias("n_articles")
    )


def _extract_page_links(articles: DataFrame) -> DataFrame:
    """Project each article to its page key, title and links, so the body only needs to be scanned once."""
    return _with_page_key(articles).select(
        "page_key", "title", raw_links(F.col("body")).alias("links")
    )


def _links(page_links: DataFrame) -> DataFrame:
    links = page_links.select(
        F.col("page_key").alias("src"), F.explode("links").alias("link")
    )
    return links.select("src", page_key(link_target(F.col("link"))).alias("dst"))
