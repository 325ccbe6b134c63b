"""Resolve the redirects in a dump to their final target articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.titles import link_target, page_key, raw_links
from clickloom.operators.graph import ENDPOINT_COLUMNS, Graph
from clickloom.operators.skew import lookup_join
from clickloom.sources.articles import REDIRECT_MARKER, classify_dump_lines
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import Snapshot, materialize


def resolve_redirects(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``redirects`` table and a ``graph`` with links to resolved redirects remapped to their final pages.

    A redirect is ignored if an article has the same page key. Its target is the first link after the redirect marker,
    or the minimum such key if it has multiple bodies. Its ``status`` is ``resolved``, ``broken`` or ``loop``, and
    ``n_links`` counts its incoming links from articles.
    """
    is_redirect = F.col("status") == "redirect"
    body = F.col("body")
    text_to_scan = F.when(
        is_redirect, F.substr(body, F.instr(body, REDIRECT_MARKER))
    ).otherwise(body)
    entries = classify_dump_lines(lines).filter(
        F.col("status").isin("article", "redirect") & (F.col("title") != "")
    )
    targets = F.transform(
        raw_links(text_to_scan), lambda link: page_key(link_target(link))
    ).alias("targets")
    page_links = materialize(
        entries.select(page_key(F.col("title")).alias("id"), "title", "status", targets)
    )

    articles = page_links.filter(~is_redirect)
    pages = materialize(articles.groupBy("id").agg(F.min("title").alias("title")))
    link_occurrences = articles.select(
        F.col("id").alias("src"), F.explode("targets").alias("dst")
    )
    link_counts = materialize(
        link_occurrences.groupBy(*ENDPOINT_COLUMNS).agg(F.count("*").alias("n_links"))
    )
    redirect_targets = (
        page_links.filter(is_redirect)
        .groupBy("id")
        .agg(F.min(F.get("targets", 0)).alias("next_key"))
    )
    chains = _resolve_redirect_chains(
        Snapshot(redirect_targets.join(pages, "id", "left_anti"))
    )

    page_lookup = pages.select(
        F.col("id").alias("reached"), F.col("id").alias("page_key")
    )
    in_degrees = link_counts.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n_links").alias("n_links")
    )
    is_resolved = F.col("page_key").isNotNull()
    report = (
        lookup_join(chains, page_lookup, "reached", "left")
        .join(in_degrees, "id", "left")
        .select(
            F.col("id").alias("redirect_key"),
            "next_key",
            F.when(is_resolved, "resolved")
            .when(F.col("open"), "loop")
            .otherwise("broken")
            .alias("status"),
            "page_key",
            F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    redirects = write_table(report, f"{output_dir}/redirects")

    target_lookup = page_lookup.union(
        redirects.filter(is_resolved).select("redirect_key", "page_key")
    ).toDF("dst", "page_key")
    remapped_links = lookup_join(link_counts, target_lookup, "dst").groupBy(
        "src", F.col("page_key").alias("dst")
    )
    Graph(pages, remapped_links.agg(F.sum("n_links").alias("n_links")), "n_links").save(
        f"{output_dir}/graph"
    )
    return redirects


def _resolve_redirect_chains(redirect_targets: Snapshot) -> DataFrame:
    """Add each chain's terminal key (``reached``) and length (``hops``) using pointer jumping.

    Each iteration completes at least one chain while any acyclic chain remains, so chains that stay ``open`` lead into
    a cycle.
    """
    initial_chains = redirect_targets.rows.withColumns(
        {"reached": F.col("next_key"), "hops": F.lit(1).cast("bigint")}
    )
    chains = initial_chains.withColumn("open", F.lit(True))
    previous_open_count = redirect_targets.count
    while True:
        successors = chains.select(
            F.col("id").alias("reached"),
            F.struct("reached", "hops", "open").alias("onward"),
        )
        joined = lookup_join(
            chains, successors, "reached", "left", max_rows=redirect_targets.count
        )
        updated_chains = joined.select(
            "id",
            "next_key",
            F.nvl2("onward", "onward.reached", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.open", F.lit(False)).alias("open"),
        )
        snapshot = Snapshot(updated_chains, open=F.count_if("open"))
        if snapshot.measures["open"] in (0, previous_open_count):
            return snapshot.rows
        chains = snapshot.rows
        previous_open_count = snapshot.measures["open"]
