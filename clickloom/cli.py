"""Command-line interface: ``python -m clickloom MASTER JOB INPUT OUTPUT [options]``."""

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from importlib import import_module
from inspect import signature
from itertools import chain
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import BadLineError
from clickloom.plans.deliveries.jobs import preview_files
from clickloom.plans.hashtags.jobs import Trending, live_trending
from clickloom.plans.hashtags.slides import COUNT_LINE_FORMAT, Slide
from clickloom.plans.hashtags.trends import NO_WATERMARK_DELAY
from clickloom.plans.links.jobs import DEFAULT_KEYWORD, rank_articles
from clickloom.plans.movies.jobs import recommend_for_new_user
from clickloom.plans.social.jobs import report_social_graph
from clickloom.plans.traffic.jobs import LOG_TABLE, rank_pages_by_sql, sum_page_views
from clickloom.session import build_session
from clickloom.sources.pagecounts import ENGLISH
from clickloom.sources.ratings import parse_answers
from clickloom.sources.statuses import (
    read_message_stream,
    read_status_stream,
    with_heartbeat,
)
from clickloom.sources.tables import read_table
from clickloom.sources.text_files import TextFiles
from clickloom.storage.folders import create_run_folder


def _page_view_totals(spark: SparkSession, args: argparse.Namespace) -> str:
    """views per page, from log files"""
    return sum_page_views(
        _text_input(spark, args), args.output, args.project, args.strict
    ).folder


def _ranked_pages(spark: SparkSession, args: argparse.Namespace) -> str:
    """pages by views, through a SQL table over log files"""
    return rank_pages_by_sql(
        _text_input(spark, args), args.output, args.project, args.table
    ).folder


def _trending_hashtags(spark: SparkSession, args: argparse.Namespace) -> str:
    """sliding hashtag counts, from the status files that are new in a folder"""
    statuses = read_status_stream(spark, args.input, args.format)
    job = Trending(
        statuses,
        args.output,
        _print_slide,
        disorder=args.disorder,
        ascending=args.ascending,
    ).job
    job.catch_up()
    job.flush()
    return args.output


def _live_feed_trending(spark: SparkSession, args: argparse.Namespace) -> str:
    """sliding hashtag counts without end, from any streaming source (INPUT is - if it has no path)"""
    feed = read_message_stream(
        spark,
        args.format,
        None if args.input == "-" else args.input,
        dict(args.source_option),
    )
    job = live_trending(
        with_heartbeat(feed), args.output, _print_slide, ascending=args.ascending
    ).job
    job.start().awaitTermination()
    return args.output


def _movie_recommender(spark: SparkSession, args: argparse.Namespace) -> str:
    """50 movies for a new user, from a folder with ratings*, movies.dat and answers.dat"""
    files = _text_input(spark, args)
    answers = parse_answers(files.matching("answers.dat").lines())
    if invalid_row := answers.invalid.filter("line != ''").first():
        raise BadLineError(
            f"{invalid_row.line!r} in answers.dat is not item_id::rating"
        )
    ratings, movies = (
        files.matching(glob, optional=False) for glob in ("ratings*", "movies.dat")
    )
    result = recommend_for_new_user(
        ratings, movies, answers.valid, args.output, seed=args.seed
    )
    args.show_summary(result.summary)
    return result.folder


def _social_graph_report(spark: SparkSession, args: argparse.Namespace) -> str:
    """reports on a social graph, from a folder with people.parquet and likes.parquet"""
    people, likes = (
        read_table(spark, args.input, name) for name in ("people", "likes")
    )
    return report_social_graph(people, likes, args.output).folder


def _article_pagerank(spark: SparkSession, args: argparse.Namespace) -> str:
    """page ranks, overall and for a keyword, from dump files"""
    return rank_articles(_text_input(spark, args), args.output, args.keyword).folder


def _file_preview(spark: SparkSession, args: argparse.Namespace) -> str:
    """the first two lines of each text file"""
    return preview_files(_text_input(spark, args), args.output).folder


def _query(spark: SparkSession, args: argparse.Namespace) -> str:
    """the ready-made result named by --query, as a Parquet table, from a data folder"""
    folder = create_run_folder(spark, args.output)
    # Side outputs are written next to the result. Checkpoints are shared across runs so that a later run can resume.
    paths = {"output": folder, "progress": f"{args.output}/progress"}
    query_kwargs = {
        name: path
        for name, path in paths.items()
        if name in signature(args.query).parameters
    }
    args.query(spark, args.input, **query_kwargs).write.parquet(
        f"{folder}/{args.query.__name__}"
    )
    return folder


JOBS: dict[str, Callable[[SparkSession, argparse.Namespace], str]] = {
    "page_view_totals_job": _page_view_totals,
    "ranked_pages_sql_job": _ranked_pages,
    "trending_hashtags_job": _trending_hashtags,
    "live_feed_trending_job": _live_feed_trending,
    "movie_recommender_job": _movie_recommender,
    "social_graph_report_job": _social_graph_report,
    "article_pagerank_job": _article_pagerank,
    "file_preview_job": _file_preview,
    "query_job": _query,
}


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments. If they are invalid, print usage and exit with status 1 before Spark starts."""
    job_list = "\n".join(f"  {name:<25}{job.__doc__}" for name, job in JOBS.items())
    parser = _Parser(
        "clickloom",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("master", help="Spark master URL, such as local[4] or yarn")
    add("job", choices=JOBS, metavar="job", help="one of the jobs below")
    add("input", help="file, folder or glob on any file system that Spark can reach")
    add("output", help="folder for the results; nothing in it is ever deleted")
    add(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark option",
    )
    add(
        "--lf-only",
        action="store_true",
        help="treat a carriage return in text input as text, not as a line end",
    )
    add(
        "--project",
        default=ENGLISH,
        help="project code of the pages to count (default: %(default)s)",
    )
    add(
        "--strict",
        action="store_true",
        help="fail the page totals on a bad line instead of quarantining it",
    )
    add(
        "--table",
        default=LOG_TABLE,
        help="name of the SQL table over the logs (default: %(default)s)",
    )
    add(
        "--keyword",
        default=DEFAULT_KEYWORD,
        help="title keyword of the second ranking (default: %(default)s)",
    )
    add(
        "--seed",
        default=0,
        type=int,
        help="seed of the models and the candidate sample (default: %(default)s)",
    )
    add(
        "--format",
        default="parquet",
        help="format of the message stream (default: %(default)s)",
    )
    add(
        "--source-option",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="live source option",
    )
    add(
        "--disorder",
        default=NO_WATERMARK_DELAY,
        help="how long windows stay open for late statuses (default: %(default)s)",
    )
    add("--ascending", action="store_true", help="list the rarest hashtags first")
    add(
        "--query",
        type=_ready_made_query,
        metavar="SUBJECT.NAME",
        help="such as traffic.views_per_day",
    )
    parser.set_defaults(show_summary=print_summary)
    args = parser.parse_args(argv)
    if args.job == "query_job" and args.query is None:
        parser.error("query_job needs --query")
    return args


def run(args: argparse.Namespace, spark: SparkSession) -> str:
    """Run the job selected by ``args`` and return its output folder."""
    return JOBS[args.job](spark, args)


def main(argv: Sequence[str]) -> None:
    """Run the requested job in its own Spark session and print the output folder."""
    args = parse_arguments(argv)
    with build_session(args.master, f"clickloom-{args.job}", dict(args.conf)) as spark:
        print(run(args, spark))


def print_summary(sections: Mapping[str, Sequence[str]]) -> None:
    """Print a job's summary. Programmatic callers can override this by setting ``args.show_summary``."""
    print(*chain.from_iterable(sections.values()), sep="\n", flush=True)


def _text_input(spark: SparkSession, args: argparse.Namespace) -> TextFiles:
    return TextFiles(spark, args.input, args.lf_only)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _ready_made_query(text: str) -> Callable[[SparkSession, str], DataFrame]:
    subject, _, name = text.partition(".")
    with suppress(ModuleNotFoundError, AttributeError):
        queries = import_module(f"clickloom.plans.{subject}.queries")
        if (
            not name.startswith("_")
            and getattr(queries, name).__module__ == queries.__name__
        ):
            return getattr(queries, name)
    raise argparse.ArgumentTypeError(f"{text!r} is not a ready-made query")


def _print_slide(slide: Slide) -> None:
    heading = f"Top hashtags until {slide.window_end:%Y-%m-%d %H:%M:%S} UTC{'' if slide.final else ' (still open)'}:"
    print(
        heading,
        *(COUNT_LINE_FORMAT % entry for entry in slide.tags),
        sep="\n",
        end="\n\n",
        flush=True,
    )
