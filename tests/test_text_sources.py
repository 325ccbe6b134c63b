"""Reading and parsing delivered text. The damaged lines are made up for the tests."""

import gzip
import random
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickloom.functions.titles import link_target, page_key, raw_links, title_id
from clickloom.plans.deliveries.inspection import first_lines
from clickloom.sources.articles import parse_articles
from clickloom.sources.log_table import register_log_table
from clickloom.sources.pagecounts import parse_pagecounts
from clickloom.sources.ratings import parse_movies, parse_ratings
from clickloom.sources.text_files import TextFiles, file_name, restore_files
from tests.awkward_tables import PAGECOUNT_FILES
from tests.support import (
    FORCE_SPLIT_OPTIONS,
    bytes_read,
    make_dataframe,
    numbered,
    session_options,
    collect_sorted_rows,
    write_files,
)

PADDING_CHARS = "".join(map(chr, range(33)))


def generate_random_lines(
    tokens: list[str], max_tokens: int, num_lines: int = 3000
) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(num_lines)
    ]


def make_lines_dataframe(spark, lines: list[str]):
    return make_dataframe(spark, "movie_lines", list(enumerate(lines)))


def split_fields(line: str, separator: str) -> list[str]:
    fields = line.split(separator)
    while fields and not fields[-1]:
        fields.pop()
    return fields


def integer(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_log_fields(line: str) -> list[str | None]:
    return [value or None for value in (line.split(" ") + [""] * 5)[:5]]


LOG_LINES = generate_random_lines(["en", "9" * 10, *'   7-+"\\\t\0#,\r٣'], 14)


def test_log_parser_on_random_lines(spark):
    expected = [
        (
            line_no,
            *parse_log_fields(line)[:3],
            *map(integer, parse_log_fields(line)[3:]),
            len(split_fields(line, " ")) < 2,
        )
        for line_no, line in enumerate(LOG_LINES)
    ]
    assert (
        collect_sorted_rows(
            parse_pagecounts(make_lines_dataframe(spark, LOG_LINES)).drop("line")
        )
        == expected
    )


def test_sql_table_matches_log_parser_on_random_lines(spark, tmp_path):
    register_log_table(
        TextFiles(spark, write_files(tmp_path, {"log": LOG_LINES}), lf_only=True),
        "random_log",
    )
    actual = collect_sorted_rows(spark.sql("SELECT * FROM random_log"))
    expected = [
        (*parse_log_fields(line)[:3], *map(integer, parse_log_fields(line)[3:]))
        for line in LOG_LINES
    ]
    assert expected and sorted(actual, key=repr) == sorted(expected, key=repr)


def test_rating_and_movie_parsers_on_random_lines(spark):
    lines = generate_random_lines(
        ["1::", "1::", "-2::", "0.5::", "::", ":", "3", "3", ".", "+", " ", "x"], 7
    )
    ratings, movies = [], []
    for line_no, line in enumerate(lines):
        user, item, rating, ts = (line.split("::") + [""] * 4)[:4]
        if None not in map(integer, (user, item, ts)) and re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?", rating
        ):
            ratings.append((line_no, int(user), int(item), float(rating), int(ts)))
        if integer(user) is not None and len(split_fields(line, "::")) > 1:
            movies.append((line_no, int(user), item))
    for parse, expected in ((parse_ratings, ratings), (parse_movies, movies)):
        parsed = parse(make_lines_dataframe(spark, lines))
        assert expected and collect_sorted_rows(parsed.valid) == expected
        valid_line_numbers = {row[0] for row in expected}
        assert collect_sorted_rows(parsed.invalid) == [
            row for row in enumerate(lines) if row[0] not in valid_line_numbers
        ]


def test_article_parser_on_random_lines(spark):
    lines = generate_random_lines(
        ["\t", "\t", " ", "\x1f", "\0", "\u00a0", "a", "é", "REDIRECT", "redirect"], 8
    )
    expected = [
        (line_no, fields[0].strip(PADDING_CHARS), fields[1].strip(PADDING_CHARS))
        for line_no, fields in enumerate(split_fields(line, "\t") for line in lines)
        if len(fields) > 1 and "REDIRECT" not in fields[1]
    ]
    assert (
        collect_sorted_rows(parse_articles(make_lines_dataframe(spark, lines)))
        == expected
    )


def test_link_extraction_on_random_bodies(spark):
    bodies = generate_random_lines(["[[", "]]", "[", "]", "a", " ", "\r"], 14)
    links = raw_links(F.col("line"))
    actual = collect_sorted_rows(
        make_lines_dataframe(spark, bodies).select(
            "line_no", links, F.transform(links, link_target)
        )
    )
    for body, (_, extracted_links, targets) in zip(bodies, actual, strict=True):
        expected = re.findall(r"(?s)\[\[.+?\]\]", body)
        assert [f"[[{link}" for link in extracted_links] == expected
        assert targets == [
            link.replace("[[", "").replace("]]", "") for link in expected
        ]


def test_link_extraction_skips_a_million_unclosed_links_in_one_pass(spark):
    body = F.concat(F.lit("[[a]]"), F.repeat(F.lit("[["), 1_000_000))
    assert spark.range(1).select(raw_links(body)).first()[0] == ["a]]"]


def test_title_ids(spark):
    expected_ids = {
        "Berkeley": 1805935447,
        "UC Berkeley": 1739326437,
        "Zürich": -565983330,
        "a😀": 1866116,
        "": 0,
        "b_": 3133,
    }
    assert (
        dict(
            collect_sorted_rows(
                make_lines_dataframe(spark, list(expected_ids)).select(
                    "line", title_id(page_key(F.col("line")))
                )
            )
        )
        == expected_ids
    )


@pytest.fixture
def turkish_locale(spark):
    """Temporarily set the default JVM locale to Turkish, where "I" lowercases to a dotless i."""
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    yield
    locale_class.setDefault(original_locale)


def test_page_keys_use_locale_independent_unicode_lowercasing(spark, turkish_locale):
    titles = ["İstanbul", "ΟΔΟΣ Α", "I É", "A_b\u00a0C", "ẞ"]
    keys = collect_sorted_rows(
        make_lines_dataframe(spark, titles).select("line_no", page_key(F.col("line")))
    )
    assert [key for _, key in keys] == [
        title.lower().replace(" ", "") for title in titles
    ]


def test_lines_are_numbered_across_splits_of_plain_and_compressed_files(
    spark, tmp_path
):
    files = {"a b+%20.txt": [f"line {i}" * (i % 3) for i in range(400)], "one": [""]}
    text_files = TextFiles(spark, write_files(tmp_path, files))
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"x\r\ny\r\nz"))
    expected = sorted(numbered(files | {"packed.gz": ["x", "y", "z"]}))
    with session_options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 300,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert collect_sorted_rows(text_files.numbered_lines()) == expected
        assert collect_sorted_rows(first_lines(text_files)) == [
            (name, line_no - 1, line)
            for name, line_no, line in expected
            if line_no <= 2
        ]


def test_no_lines_are_lost_when_split_size_changes_before_collect(spark, tmp_path):
    files = {"log": [f"line {i}" for i in range(1000)]}
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = TextFiles(spark, write_files(tmp_path, files)).numbered_lines()
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": 1700}):
        assert collect_sorted_rows(lines_df) == numbered(files)


def test_preview_bytes_read_do_not_grow_with_file_size(spark, tmp_path):
    byte_counts = []
    for megabytes in (2, 20):
        text_files = TextFiles(
            spark,
            write_files(
                tmp_path / str(megabytes), {"log": ["x" * 999] * 1000 * megabytes}
            ),
        )
        with bytes_read(spark) as get_bytes_read:
            assert first_lines(text_files).count() == 2
            byte_counts.append(get_bytes_read())
    assert byte_counts[0] == byte_counts[1] < 500_000


def test_restore_files_round_trips_with_multiple_part_files(spark):
    rows = numbered(PAGECOUNT_FILES | {"large": [str(i) for i in range(500)]})
    with session_options(spark, FORCE_SPLIT_OPTIONS):
        text_files = restore_files(
            make_dataframe(spark, "pagecount_lines", rows[::-1]), keep_order=True
        )
    assert (
        sum("file_name=large" in path for path in text_files.lines().inputFiles()) > 1
    )
    assert collect_sorted_rows(text_files.numbered_lines()) == sorted(rows)


def test_glob_skips_non_matching_files(spark, tmp_path):
    # The .gz file is deliberately not valid gzip, so reading it would fail.
    text_files = TextFiles(
        spark,
        write_files(
            tmp_path, {"part-01": ["a"], "Part-11": ["b"], "part-1.gz": ["not gzip"]}
        ),
    )
    assert collect_sorted_rows(
        text_files.matching("part*1").lines().select(file_name(), "line")
    ) == [("part-01", "a")]
    assert text_files.matching("nothing*").lines().count() == 0
    with pytest.raises(AnalysisException):
        text_files.matching("nothing*", optional=False).lines()
