"""Tests that secret scanning with the trigram index has no false negatives. All credentials are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickloom.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets
from clickloom.llm.spans import redact_documents
from clickloom.llm.trigrams import Query, build_index, required_trigrams, search_index
from tests.llm import brute_force
from tests.llm.corpus import (
    NO_FAST_PATHS_CONF,
    EDGE_CASE_ROWS,
    documents,
    generate_random_texts,
    records,
)
from tests.support import session_options, collect_sorted_rows

SECRET_EXAMPLES = {
    "assign": "API_KEY: 'made-up",
    "access": "AKIA" + "X" * 16,
    "hex": "0a" * 12,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmadeup==\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "google_key": "AIza" + "x" * 35,
    "stripe_key": "sk_live_" + "x" * 16,
    "web_token": "eyJx.eyJx.x",
    "url_password": "://user:madeup@",
}

REGEX_PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\d", "[a-c]"]),
    lambda children: st.builds("{}{}".format, children, children)
    | st.builds("({}|{})".format, children, children)
    | st.builds(
        "(?:{}){}".format,
        children,
        st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}"]),
    ),
    max_leaves=8,
)


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def collect_spans(df) -> list[list[tuple]]:
    return [[tuple(span.values()) for span in row["spans"]] for row in records(df)]


@settings(max_examples=300, deadline=None)
@given(st.data(), REGEX_PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    assert matches_query(
        required_trigrams(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)),
    )


def test_required_trigrams_builds_expected_queries():
    assert required_trigrams("AKIA[A-Z]+") == Query(("aki", "kia"))
    assert required_trigrams("ab(c|de)") == Query(
        (Query(("abc",)), Query(("abd", "bde"))), needs_all=False
    )
    assert required_trigrams("abc|x") == required_trigrams("(abc)*") == Query()
    assert [
        rule.kind for rule in RULES if not required_trigrams(rule.pattern).terms
    ] == ["hex"]


def test_search_intersects_postings_and_full_index_supports_custom_rules(spark):
    docs = documents(
        spark,
        [
            (0, "TOKEN"),
            (1, "tok ken"),
            (2, "ken oke tok"),
            (3, None),
            (64, "token"),
            (200, "no"),
        ],
    )
    index = build_index(docs)
    assert collect_sorted_rows(
        search_index(index, {"found": required_trigrams("token")})
    ) == [(0, 0b101), (1, 0b1)]
    spans_df = find_secrets(docs, [SecretRule("word", "token")], index).orderBy(
        "doc_id"
    )
    assert collect_spans(spans_df) == [[], [], [], [], [("word", 0, 5)], []]


def test_base_rules_match_brute_force(spark):
    fragments = [
        "ToKeN=",
        "passwd",
        "api_key: ",
        "ſecret=",
        "AKIA",
        "X7" * 4,
        "0a" * 6,
        "0a" * 6,
        *" =:\"'\n\U0001f600",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (None, "token=" + "a" * 50_000),
        (2, "secret=123456 " * 5000),
    ]
    rows += enumerate(generate_random_texts(fragments, 14, 1500))
    actual = (
        find_secrets(
            documents(spark, rows).withColumn("spans", F.lit("clash")), BASE_RULES
        )
        .toArrow()
        .to_pylist()
    )
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        repr(row[:2]) for row in rows
    )
    for row in actual:
        assert [
            tuple(span.values()) for span in row["spans"]
        ] == brute_force.base_secrets(row["text"])


@pytest.mark.parametrize(
    "options", [{}, NO_FAST_PATHS_CONF], ids=["broadcast", "shuffle"]
)
def test_each_secret_example_is_detected_and_redacted(spark, options):
    docs = documents(
        spark,
        [(i, f"é {SECRET_EXAMPLES[rule.kind]} end") for i, rule in enumerate(RULES)],
    )
    with session_options(spark, options):
        redacted = collect_sorted_rows(
            redact_documents(find_secrets(docs)).select("doc_id", "text")
        )
    assert redacted == [
        (i, f"é [{rule.kind.upper()}] end") for i, rule in enumerate(RULES)
    ]


def test_empty_input_returns_no_rows_and_empty_rule_list_raises(spark):
    assert find_secrets(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        find_secrets(documents(spark, []), [])
