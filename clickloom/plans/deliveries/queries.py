"""Queries over the text files stored in a data folder's ``*_lines`` tables."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom import cli
from clickloom.concurrency import map_concurrently
from clickloom.plans.deliveries.inspection import file_sizes, first_lines
from clickloom.sources.tables import read_table
from clickloom.sources.text_files import TextFiles, restore_files
from clickloom.storage.scratch import resolve_output_path

# Matches the dump part files whose number ends in 1.
DUMP_GLOB = "part*1"

# Maps each text-to-text job to its input table and output folders.
_TEXT_JOB_SPECS = {
    "page_view_totals_job": ("pagecount_lines", ["totals"]),
    "ranked_pages_sql_job": ("pagecount_lines", ["ranking"]),
    "article_pagerank_job": ("article_lines", ["all", "keyword"]),
}


def text_scan_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the dump files whose name matches ``part*1``.

    This is a cheap input check, since files that do not match are never opened.
    """
    return file_sizes(_files(spark, data_dir, "article_lines").matching(DUMP_GLOB))


def file_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two lines of every log, rating and dump file.

    Verifies that the files are readable from their storage location, and shows their format.
    """

    def preview(source: str) -> DataFrame:
        return first_lines(_files(spark, data_dir, source, keep_order=True)).select(
            F.lit(source).alias("source"), "*"
        )

    previews = map_concurrently(
        spark, preview, ["pagecount_lines", "rating_lines", "article_lines"]
    )
    return reduce(DataFrame.unionByName, previews)


def job_entry_point(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the text jobs through the CLI and return the line count of each output folder.

    An end-to-end check that each job can be invoked by name and writes one line per row.
    """
    inputs = {
        table: _files(spark, data_dir, table)
        for table in ("pagecount_lines", "article_lines")
    }

    def run_and_count(job: str) -> list[DataFrame]:
        table, outputs = _TEXT_JOB_SPECS[job]
        arguments = [
            spark.sparkContext.master,
            job,
            inputs[table].path,
            resolve_output_path(spark, output, job),
        ]
        run_folder = cli.run(
            cli.parse_arguments([*arguments, "--lf-only", "--table", "delivered_log"]),
            spark,
        )
        lines = {
            folder: TextFiles(spark, f"{run_folder}/{folder}", lf_only=True).lines()
            for folder in outputs
        }
        return [
            df.agg(F.lit(job), F.lit(folder), F.count("*"))
            for folder, df in lines.items()
        ]

    counts = chain.from_iterable(
        map_concurrently(spark, run_and_count, _TEXT_JOB_SPECS)
    )
    return reduce(DataFrame.union, counts).toDF("job", "folder", "n_lines")


def recommender_printed_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the recommender through the CLI and return its printed lines by section.

    Captures what an operator sees: counts, split sizes, each model's error, the best model and the recommended titles.
    """
    prefixed_name = F.concat(F.lit("ratings-"), "file_name")
    ratings = read_table(spark, data_dir, "rating_lines").withColumn(
        "file_name", prefixed_name
    )
    movies = read_table(spark, data_dir, "movie_lines").select(F.lit("movies.dat"), "*")
    rating_line = F.format_string("%s::%.16f", "item_id", "rating")
    personal_ratings = read_table(spark, data_dir, "personal_ratings").filter(
        F.abs("rating") < float("inf")
    )
    lines = ratings.union(movies).union(
        personal_ratings.select(F.lit("answers.dat"), "item_id", rating_line)
    )
    files = restore_files(lines, keep_order=True)

    folder = resolve_output_path(spark, output, "recommender")
    report_rows = []
    args = cli.parse_arguments(
        [
            spark.sparkContext.master,
            "movie_recommender_job",
            files.path,
            folder,
            "--lf-only",
        ]
    )

    def print_and_capture(sections: dict[str, list[str]]) -> None:
        cli.print_summary(sections)
        report_rows.extend(
            (section, *line)
            for section, lines in sections.items()
            for line in enumerate(lines)
        )

    args.show_summary = print_and_capture
    cli.run(args, spark)
    return spark.createDataFrame(
        report_rows, "section STRING, position INT, line STRING"
    )


def _files(
    spark: SparkSession, data_dir: str, table: str, keep_order: bool = False
) -> TextFiles:
    return restore_files(read_table(spark, data_dir, table), keep_order)
