"""Batch job that computes PageRank from a raw article dump and writes the rankings as text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.concurrency import map_concurrently
from clickloom.functions.text import lower_case
from clickloom.operators.pagerank import pagerank
from clickloom.plans.links.pages import link_graph
from clickloom.sources.articles import parse_articles
from clickloom.sources.text_files import TextFiles
from clickloom.storage.folders import create_run_folder
from clickloom.storage.outputs import JobResult, write_lines

# Text output format: (rank,title).
RANK_LINE_FORMAT = "(%s,%s)"

# Default title filter for the keyword subgraph ranking.
DEFAULT_KEYWORD = "berkeley"


def rank_articles(
    dump: TextFiles, output: str, keyword: str = DEFAULT_KEYWORD, iterations: int = 5
) -> JobResult:
    """Write two rankings as text in descending PageRank order, and save their ``graph`` and ``keyword_graph``.

    ``all`` ranks every page. ``keyword`` recomputes PageRank on the subgraph induced by the pages whose title contains
    the keyword (case-insensitive).
    """
    run_dir = create_run_folder(dump.spark, output)
    graph = link_graph(parse_articles(dump.lines()), f"{run_dir}/graph")
    matches_keyword = lower_case(F.col("title")).contains(lower_case(F.lit(keyword)))

    def rank_and_write(scope: str) -> DataFrame:
        scoped_graph = (
            graph
            if scope == "all"
            else graph.subgraph(matches_keyword).save(f"{run_dir}/keyword_graph")
        )
        ranks = pagerank(scoped_graph, iterations)
        write_lines(
            ranks.orderBy(F.desc("pagerank"), "id"),
            f"{run_dir}/{scope}",
            RANK_LINE_FORMAT,
            "pagerank",
            "title",
        )
        return ranks.select(
            F.lit(scope).alias("scope"),
            F.col("id").alias("page_key"),
            "title",
            "pagerank",
        )

    overall_ranks, keyword_ranks = map_concurrently(
        dump.spark, rank_and_write, ["all", "keyword"]
    )
    return JobResult(run_dir, overall_ranks.unionByName(keyword_ranks))
