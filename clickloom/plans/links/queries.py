"""Link analysis queries over the ``article_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.components import connected_components
from clickloom.operators.graph import Graph
from clickloom.operators.pagerank import converged_pagerank, pagerank
from clickloom.plans.links import jobs, pages, readership, redirects
from clickloom.sources.articles import classify_dump_lines, parse_articles
from clickloom.sources.tables import read_table
from clickloom.sources.text_files import restore_files
from clickloom.storage.scratch import resolve_output_path


def article_pagerank_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute PageRank for all pages and for pages matching the default keyword, and write both as text.

    Identifies the most central pages overall and within one topic.
    """
    dump = restore_files(read_table(spark, data_dir, "article_lines"))
    return jobs.rank_articles(
        dump, resolve_output_path(spark, output, "article-ranks")
    ).rows


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles in the dump, excluding redirects and lines without a body.

    This is the cleaned input for the downstream queries in this module.
    """
    return parse_articles(read_table(spark, data_dir, "article_lines"))


def read_articles_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the dump with its classification status.

    Shows which lines are dropped during cleaning, and why.
    """
    return classify_dump_lines(read_table(spark, data_dir, "article_lines"))


def article_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page with its key, title and 32-bit title id.

    Titles that differ only in case or spaces map to one page; link targets are normalized the same way.
    """
    vertices = pages.with_title_ids(pages.extract_pages(read_articles(spark, data_dir)))
    return vertices.select("page_key", "title", "title_id", "n_articles")


def title_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrelated pages whose 32-bit title ids collide.

    Shows which pages would be merged if keyed by title id, and so why this library uses page keys.
    """
    return pages.find_title_id_collisions(
        pages.extract_pages(read_articles(spark, data_dir))
    )


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link in the article bodies, whether or not its target exists.

    Each link includes its source file, line number and position, so an editor can locate it.
    """
    return pages.extract_link_occurrences(read_articles(spark, data_dir))


def link_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the graph of links between existing pages and return its edges.

    Link extraction is the expensive step; the saved graph can be reused for ranking and traversal.
    """
    return _build_graph(spark, data_dir, output).edges.toDF(
        "src_key", "dst_key", "n_links"
    )


def missing_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link targets that have no article.

    Identifies the missing articles that authors link to most often.
    """
    return pages.find_missing_targets(read_articles(spark, data_dir))


def page_link_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each page's in-degree and out-degree, flagging orphans and dead ends.

    Readers cannot navigate to an orphan or away from a dead end, so both need editorial review.
    """
    return pages.compute_link_degrees(_build_graph(spark, data_dir, output))


def pagerank_converged(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Compute each page's PageRank to within 0.1% of its converged value.

    Five iterations give an approximate ordering; running to convergence gives comparable scores. Pass the
    ``checkpoint_dir`` of an earlier run to resume it.
    """
    checkpoint_dir = checkpoint_dir or resolve_output_path(
        spark, output, "pagerank-progress"
    )
    ranks = converged_pagerank(_build_graph(spark, data_dir, output), checkpoint_dir)
    return ranks.withColumnRenamed("id", "page_key")


def pagerank_by_title_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five PageRank iterations on 32-bit title ids, for comparison with systems that key pages by that hash.

    Pages with colliding ids are merged into one vertex, which takes the minimum title.
    """
    return pagerank(
        _build_graph(spark, data_dir, output, title_ids=True)
    ).withColumnRenamed("id", "title_id")


def link_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each page's connected component and the component's size.

    Small components are topics disconnected from the rest of the encyclopedia.
    """
    return connected_components(
        _build_graph(spark, data_dir, output)
    ).withColumnRenamed("id", "page_key")


def link_core_structure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each page's strongly connected component and its bow-tie region relative to the largest component.

    Shows which pages are reachable by following links, and which have no return path.
    """
    return pages.compute_core_structure(_build_graph(spark, data_dir, output))


def redirect_resolution_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each redirect to its final article, or flag it as broken or circular.

    Identifies redirects that need fixing, and saves a link graph that includes the links lost by dropping redirects.
    """
    output_dir = resolve_output_path(spark, output, "redirect-resolution")
    return redirects.resolve_redirects(
        read_table(spark, data_dir, "article_lines"), output_dir
    )


def pagerank_with_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each page's PageRank after five iterations, joined with its English page views.

    Highlights pages with high traffic but few links, and vice versa.
    """
    ranks = (
        pagerank(_build_graph(spark, data_dir, output))
        .select("id", "pagerank")
        .withColumnRenamed("id", "page_key")
    )
    return readership.with_views(ranks, read_table(spark, data_dir, "pagecounts"))


def viewed_pages_without_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested English page names that have no article.

    Identifies the missing articles that readers request most often.
    """
    existing_pages = pages.extract_pages(read_articles(spark, data_dir))
    return readership.find_views_without_article(
        existing_pages, read_table(spark, data_dir, "pagecounts")
    )


def _build_graph(
    spark: SparkSession, data_dir: str, output: str | None, title_ids: bool = False
) -> Graph:
    return pages.link_graph(
        read_articles(spark, data_dir),
        resolve_output_path(spark, output, "link-graph"),
        title_ids,
    )
