"""End-to-end tests that run jobs by name on plain files and check their output. All input is synthetic."""

import json
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import clickloom
from clickloom import cli
from clickloom.errors import BadLineError
from clickloom.operators.factors import FactorModel
from clickloom.plans.deliveries.queries import recommender_printed_report
from clickloom.plans.movies.queries import movie_recommender_job
from clickloom.plans.movies.sql import MOVIE_TITLES, VALID_RATING_LINES
from clickloom.plans.social.jobs import report_social_graph
from clickloom.sources.log_table import drop_log_table, run_script
from tests import awkward_tables
from tests.support import (
    FORCE_SPLIT_OPTIONS,
    read_file_contents,
    make_dataframe,
    numbered,
    run_sql,
    session_options,
    text_lines,
    collect_sorted_rows,
    write_files,
    write_tables,
)

PAGECOUNT_LINES = [
    "20090505-000000 en Main_Page 7 100",
    "20090505-010000 en Main_Page 5 90",
    '20090506-000000 en "Quoted 2 10',
    "20090506-000000 en A,B 2 10",
    "20090506-000000 en  2 10",
    "20090506-000000 en.b Main_Page 9 10",
    "20090506-000000 de Main_Page 4 10",
]
BAD_LINES = ["20090506-000000 en Bad x 10", "short", "short"]

WIKI_DUMP_LINES = [
    "UC Berkeley\t[[Berkeley]] [[berkeley]] [[California]] [[Missing]]",
    "Berkeley\t[[UCBerkeley]] [[California|the state]]",
    "California\t[[Berkeley]] [[California]] [[Sink]]",
    "Sink\tno links\t[[Berkeley]]",
    "Island\tnothing here",
    "Cal\t#REDIRECT [[UC Berkeley]]",
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, input_path: str, *options: str) -> Path:
        return Path(
            cli.run(
                cli.parse_arguments(
                    ["local", job_name, input_path, str(tmp_path / "out"), *options]
                ),
                spark,
            )
        )

    return run_job


def records(directory: Path) -> list[dict]:
    return [json.loads(line) for line in text_lines(directory)]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["local", "file_preview_job", "in"],
        ["local", "no_such_job", "in", "out"],
        ["local", "query_job", "in", "out"],
        ["local", "query_job", "in", "out", "--query", "traffic.read_table"],
        ["local", "query_job", "in", "out", "--query", "views_per_day"],
    ],
)
def test_invalid_arguments_print_usage_and_write_nothing(
    arguments, capsys, tmp_path, monkeypatch
):
    monkeypatch.chdir(tmp_path)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 1
    assert "usage:" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_module_runs_job_in_subprocess_with_uri_input(tmp_path):
    write_files(tmp_path / "in", {"a": ["first", "", "third"], "b": ["only"]})
    arguments = [
        "local[2]",
        "file_preview_job",
        (tmp_path / "in").as_uri(),
        str(tmp_path / "out"),
    ]
    command = [sys.executable, "-m", "clickloom", *arguments]
    result = subprocess.run(
        command,
        cwd=Path(clickloom.__file__).parents[1],
        capture_output=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert text_lines(Path(result.stdout.decode().splitlines()[-1]) / "preview") == [
        "a:0:first",
        "a:1:",
        "b:0:only",
    ]


def test_query_job_writes_result_as_parquet(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path, pagecounts=[("20240101-000000", "en", "A", 3, 0)] * 2
    )
    output_dir = run("query_job", data_dir, "--query", "traffic.views_per_day")
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "views_per_day"))
    ) == [("20240101", 6)]


def test_query_job_writes_side_outputs_to_output_dir(spark, run, awkward_dir):
    def run_and_collect(query: str, table: str) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(
                str(run("query_job", awkward_dir, "--query", query) / table)
            )
        )

    likes = collect_sorted_rows(make_dataframe(spark, "likes", awkward_tables.LIKES))
    assert run_and_collect("social.build_social_graph", "social-graph/edges") == likes
    older_people = {
        person for person in awkward_tables.PEOPLE if (person[2] or 0) >= 30
    }
    assert run_and_collect(
        "social.older_subgraph", "older-subgraph/vertices"
    ) == sorted(older_people)
    assert [
        row[0] for row in run_and_collect("movies.read_movies", "movie-quarantine")
    ] == [4, 5, 10, 11, 12, 13]
    output_dir = run("query_job", awkward_dir, "--query", "movies.factor_model_train")
    model = FactorModel.load(spark, str(output_dir / "model"))
    assert collect_sorted_rows(model.factors) == collect_sorted_rows(
        spark.read.parquet(str(output_dir / "factor_model_train"))
    )


def test_converged_pagerank_rerun_reuses_checkpoints(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path, article_lines=[("dump", 1, "A\t[[B]]"), ("dump", 2, "B\tend")]
    )
    first_dir = run("query_job", data_dir, "--query", "links.pagerank_converged")
    checkpoint_files = read_file_contents(tmp_path / "out/progress")
    second_dir = run("query_job", data_dir, "--query", "links.pagerank_converged")
    assert (
        checkpoint_files
        and read_file_contents(tmp_path / "out/progress") == checkpoint_files
    )
    ranks = [
        collect_sorted_rows(spark.read.parquet(str(output_dir / "pagerank_converged")))
        for output_dir in (first_dir, second_dir)
    ]
    assert first_dir != second_dir and ranks[0] == ranks[1] == [
        ("a", "A", 0.15),
        ("b", "B", pytest.approx(0.2775)),
    ]


def test_page_totals_are_written_and_bad_lines_quarantined(spark, run, tmp_path):
    output_dir = run(
        "page_view_totals_job",
        write_files(tmp_path / "in", {"good": PAGECOUNT_LINES, "bad": BAD_LINES}),
    )
    assert sorted(text_lines(output_dir / "totals")) == [
        '("Quoted,2)',
        "(,2)",
        "(A,B,2)",
        "(Main_Page,12)",
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine"))
    )
    assert quarantined == [
        ("bad", line, reason)
        for line, reason in zip(BAD_LINES, ["bad_views", "short", "short"])
    ]


def test_strict_page_totals_fail_only_on_bad_lines_in_selected_project(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"good": PAGECOUNT_LINES, "bad": BAD_LINES[:1]}
    )
    with pytest.raises(BadLineError, match="en Bad x"):
        run("page_view_totals_job", input_dir, "--strict")
    assert not (tmp_path / "out").exists()
    german_output_dir = run(
        "page_view_totals_job", input_dir, "--strict", "--project", "de"
    )
    assert text_lines(german_output_dir / "totals") == ["(Main_Page,4)"]


def test_sql_ranking_is_idempotent_and_preserves_input_and_table(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "it's in here", {"log": PAGECOUNT_LINES + BAD_LINES}
    )
    original_contents = read_file_contents(input_dir)
    for _ in range(2):
        lines = text_lines(
            run("ranked_pages_sql_job", input_dir, "--table", "hourly_log") / "ranking"
        )
        assert lines == [
            "[Main_Page,12]",
            "[null,2]",
            '["Quoted,2]',
            "[A,B,2]",
            "[Bad,null]",
        ]
    assert read_file_contents(input_dir) == original_contents
    assert spark.catalog.getTable("hourly_log_lines").tableType == "EXTERNAL"
    german_df = spark.sql("SELECT * FROM hourly_log WHERE project_code = 'de'")
    assert collect_sorted_rows(german_df) == [
        ("20090506-000000", "de", "Main_Page", 4, 10)
    ]


def test_saved_ddl_creates_typed_table_in_new_session_and_tolerates_bad_lines(
    spark, run, tmp_path
):
    lines = ["t en A 9 1", "t en A 10 x", "t en A x 1", "t en B 1 1" + " " * 2_000_000]
    output_dir = run(
        "ranked_pages_sql_job",
        write_files(tmp_path / "in;$x", {"log": lines}),
        "--table",
        "saved_log",
    )
    drop_log_table(spark, "saved_log")
    new_session = spark.newSession()
    run_script(new_session, (output_dir / "table.sql").read_text())
    assert [dtype for _, dtype in new_session.table("saved_log").dtypes] == [
        "string"
    ] * 3 + ["bigint"] * 2
    totals_df = new_session.sql(
        "SELECT page_name, sum(page_views), max(page_views) FROM saved_log GROUP BY 1 ORDER BY 2 DESC"
    )
    assert totals_df.collect() == [("A", 19, 10), ("B", 1, 1)]
    assert text_lines(output_dir / "ranking") == ["[A,19]", "[B,1]"]


def test_sql_ranking_refuses_to_replace_managed_table(spark, run, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError):
        run(
            "ranked_pages_sql_job",
            write_files(tmp_path / "in", {"log": PAGECOUNT_LINES}),
            "--table",
            "precious",
        )
    assert spark.table("precious").count() == 3


def test_article_ranks_are_written_in_descending_order(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"part-01": WIKI_DUMP_LINES, "part-02": ["Unread\t[[Sink]]"]}
    )
    output_dir = run("article_pagerank_job", f"{input_dir}/part*1")

    def read_ranking(name: str) -> list[tuple]:
        entries = (
            line.removeprefix("(").removesuffix(")").split(",")
            for line in text_lines(output_dir / name)
        )
        return [(title, round(float(rank), 6)) for rank, title in entries]

    titles = ["UC Berkeley", "Berkeley", "California", "Sink", "Island"]
    assert read_ranking("all") == list(
        zip(titles, [0.585403, 0.560444, 0.409014, 0.257584, 0.15])
    )
    assert read_ranking("keyword") == [("Berkeley", 0.62285), ("UC Berkeley", 0.62285)]


def test_saved_graph_resolves_redirects_to_target_article(spark, run, tmp_path):
    dump_lines = [
        "A\t[[Old]] [[B]] [[Loop]]",
        "B\tend",
        "Old\t#REDIRECT [[B]]",
        "Loop\t#REDIRECT [[Loop]]",
    ]
    data_dir = write_tables(tmp_path, article_lines=numbered({"dump": dump_lines}))
    output_dir = run("query_job", data_dir, "--query", "links.redirect_resolution_job")
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/redirect-resolution/graph/edges")
    ) == [("a", "b", 2)]


def test_social_graph_job_writes_all_seven_reports(run, tmp_path):
    people = [(1, "Ana", 29), (2, "Ben", 30), (3, "Cleo", 65), (4, "Dev", 41)]
    likes = [(2, 1, 6), (3, 1, 5), (3, 2, 0), (9, 3, 1)]
    output_dir = run(
        "social_graph_report_job", write_tables(tmp_path, people=people, likes=likes)
    )
    assert {
        path.name.partition("=")[2]: sorted(text_lines(path))
        for path in output_dir.glob("reports/report=*")
    } == {
        "age": ["Cleo is 65 years old", "Dev is 41 years old"],
        "likes": ["Ben likes Ana !", "Cleo likes Ana", "null likes Cleo"],
        "liked": [
            "User 1 is called Ana and is liked by 2 people",
            "User 2 is called Ben and is liked by 1 people",
            "User 3 is called Cleo and is liked by 1 people",
            "User 4 is called Dev and is liked by 0 people",
            "User 9 is called null and is liked by 0 people",
        ],
        "balanced": [
            "User 2, Ben, likes and is liked by the same amount of people (1)",
            "User 4, Dev, likes and is liked by the same amount of people (0)",
        ],
        "oldest_follower": [
            "Cleo is the oldest follower of Ana (65)",
            "Cleo is the oldest follower of Ben (65)",
        ],
        "follower_age": [
            "Ana's followers' average age is 47.5",
            "Ben's followers' average age is 65.0",
            "Cleo's followers' average age is unknown",
            "Dev doesn't have followers",
            "null doesn't have followers",
        ],
        "component": [
            "Ben is in component 2",
            "Cleo is in component 2",
            "Dev is in component 4",
        ],
    }


def test_social_report_scans_people_once_and_likes_twice(spark, awkward_dir, tmp_path):
    def read_with_row_counter(table_name: str):
        df = spark.read.parquet(f"{awkward_dir}/{table_name}.parquet")
        rows_read = spark.sparkContext.accumulator(0)
        return (
            df.filter(
                F.udf(
                    lambda: rows_read.add(1) is None, "boolean"
                ).asNondeterministic()()
            ),
            rows_read,
        )

    (people_df, people_read), (likes_df, likes_read) = read_with_row_counter(
        "people"
    ), read_with_row_counter("likes")
    with session_options(spark, FORCE_SPLIT_OPTIONS):
        report_social_graph(people_df, likes_df, str(tmp_path))
    assert (people_read.value, likes_read.value) == (
        len(awkward_tables.PEOPLE),
        2 * len(awkward_tables.LIKES),
    )


@pytest.mark.parametrize(
    ("options", "lines"),
    [([], ["(2,#b)", "(1,#a)"]), (["--ascending"], ["(1,#a)", "(2,#b)"])],
)
def test_trending_job_prints_each_sliding_window(run, tmp_path, capsys, options, lines):
    messages = [
        {"received_at": f"2024-01-01T00:0{minute}:00Z", "text": "#b #a #b"}
        for minute in (0, 3)
    ]
    input_dir = write_files(tmp_path / "in", {"feed": list(map(json.dumps, messages))})
    output_dir = run("trending_hashtags_job", input_dir, "--format", "json", *options)
    assert (
        "\n".join(["Top hashtags until 2024-01-01 00:00:30 UTC:", *lines, ""])
        in capsys.readouterr().out
    )
    assert text_lines(output_dir / "slides/window_end=20240101T000030Z") == lines


def test_recommender_reports_each_stage_and_is_deterministic(
    spark, run, tmp_path, capsys
):
    ratings = [
        (user, item)
        for user in range(1, 21)
        for item in range(1, 15)
        if user + item < 31
    ]
    lines = [
        f"{user}::{item}::{1 + (user % 3) * (item % 3)}::{user + 3 * item}"
        for user, item in ratings
    ]
    files = {
        "ratings.dat": [*lines[:5], "1::2::NaN::3", *lines[5:]],
        "movies.dat": [
            "12::Old title",
            "no id",
            *(f"{item}::Movie {item}::Drama" for item in range(2, 15)),
        ],
        "answers.dat": ["2::5", "3::1", "4::0"],
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = run("movie_recommender_job", input_dir)

    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/ratings"))
    ) == [("ratings.dat", 6, "1::2::NaN::3")]
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "quarantine/movies"))
    ) == [("movies.dat", 2, "no id")]
    [profile] = records(output_dir / "reports/profile")
    assert (profile["n_ratings"], profile["n_users"], profile["n_items"]) == (
        len(ratings),
        20,
        14,
    )
    candidates = records(output_dir / "reports/candidates")
    assert sorted(row["title"] for row in candidates) == [
        "Movie 12",
        "Movie 13",
        "Movie 14",
    ]
    assert (
        sum(row["n_ratings"] for row in records(output_dir / "reports/splits"))
        == len(ratings) + 2
    )
    assert (
        len([row["validation_rmse"] for row in records(output_dir / "reports/models")])
        == 8
    )
    model = FactorModel.load(spark, str(output_dir / "model"))
    assert model.factors.filter("side = 'user' AND id = 0").first().n_ratings == 2

    recommendations = text_lines(output_dir / "reports/recommendations")
    assert [line.partition(": ")[0] for line in recommendations] == [
        str(position) for position in range(14)
    ]
    assert {line.partition(": ")[2] for line in recommendations[:5]} == {
        f"Movie {item}" for item in (2, 5, 8, 11, 14)
    }
    stdout_lines = capsys.readouterr().out.splitlines()
    n_training = sum((user + 3 * item) % 10 < 6 for user, item in ratings) + 2
    assert stdout_lines[0] == f"Got {len(ratings)} ratings from 20 users on 14 movies."
    assert stdout_lines[1].startswith(f"Training: {n_training} , Validation: ")
    assert stdout_lines[9].endswith(
        "for the model trained with rank = 12, lambda = 10.0, and numIter = 20."
    )
    assert (
        "and lambda 0.1, and its RMSE on test is" in stdout_lines[10]
        and stdout_lines[11:] == recommendations
    )
    assert (
        text_lines(run("movie_recommender_job", input_dir) / "reports/recommendations")
        == recommendations
    )


def test_printed_report_returns_one_row_per_line(spark, awkward_dir, capsys):
    rows = recommender_printed_report(spark, awkward_dir).collect()
    assert [row.line for row in rows] == capsys.readouterr().out.splitlines()
    section_sizes = {"counts": 1, "splits": 1, "grid": 8, "best": 1, "movies": 6}
    assert [row[:2] for row in rows] == [
        (name, position)
        for name, size in section_sizes.items()
        for position in range(size)
    ]
    assert rows[0].line == "Got 9 ratings from 5 users on 5 movies."
    assert rows[1].line == "Training: 13 , Validation: 0, Test: 0"
    assert (
        rows[10].line
        == "The best model was trained using rank 8 and lambda 0.1, and its RMSE on test is null"
    )


def test_recommender_outperforms_training_mean_baseline(spark, sample_dir):
    ratings = collect_sorted_rows(
        run_sql(
            f"SELECT user_id, item_id, rating, split_bucket FROM ({VALID_RATING_LINES})",
            sample_dir,
        )
    )
    users, items, train_ratings = zip(*(row[:3] for row in ratings if row[3] < 6))
    test_ratings = [
        rating
        for user, item, rating, bucket in ratings
        if bucket in (6, 7) and user in users and item in items
    ]
    train_mean = sum(train_ratings) / len(train_ratings)
    baseline_rmse = (
        sum((rating - train_mean) ** 2 for rating in test_ratings) / len(test_ratings)
    ) ** 0.5
    titles = dict(collect_sorted_rows(run_sql(MOVIE_TITLES, sample_dir)))

    rows = movie_recommender_job(spark, sample_dir).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(50))
    assert rows == sorted(rows, key=lambda row: (-row.score, row.item_id))
    assert all(
        row.title == titles.get(row.item_id) and row.model_lambda == 0.1 for row in rows
    )
    assert rows[0].test_rmse <= 0.8 * baseline_rmse


def test_recommender_returns_no_rows_without_ratings(spark, empty_dir):
    assert movie_recommender_job(spark, empty_dir).count() == 0
