"""Tests for the threshold-based quality rules, checked against brute-force counts."""

import pytest

from clickloom.llm.quality_rules import RULES, Rule, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    generate_random_texts,
    records,
)

GOOD_TEXT = generate_prose(0, 200)
LINES = GOOD_TEXT.split("\n")

# Each text is constructed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "length": generate_prose(0, 9),
    "word_length": " ".join(
        word if len(word) < 4 else word * 4 for word in GOOD_TEXT.split()
    ),
    "symbols": GOOD_TEXT.replace(" the ", " the ### "),
    "stop_words": " ".join(word for word in GOOD_TEXT.split() if len(word) > 3),
    "repeated_words": f"{GOOD_TEXT} {' '.join(GOOD_TEXT.split()[:40])}",
    "repeated_lines": "\nShare\n".join(LINES),
    "bullet_lines": "\n".join(f"  • {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}.. " for line in LINES),
}


def test_counts_match_brute_force(spark):
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\n",
        "\n",
        " \n",
        "\t",
        "\x0b",
        "\r",
        "\u00a0",
        "\U0001f600",
        "#",
        "|",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(generate_random_texts(fragments, 60, 500)))
    for row, actual in zip(
        rows, records(apply_quality_rules(documents(spark, rows))), strict=True
    ):
        assert (
            actual["doc_id"] == row[0]
            and brute_force.compute_rule_counts(row[1]).items() <= actual.items()
        )


def test_each_invalid_text_fails_only_its_target_rule(spark):
    texts = [GOOD_TEXT, None, *FAILING_TEXT_BY_RULE.values()]
    actual = records(apply_quality_rules(documents(spark, list(enumerate(texts)))))
    assert [row["failed_rules"] for row in actual] == [
        [],
        ["length"],
        *([rule.name] for rule in RULES),
    ]
    assert [row["kept"] for row in actual] == [True] + [False] * (len(texts) - 1)


def test_threshold_is_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    docs = documents(spark, [(1, "a b c #"), (2, "a b #"), (3, None)])
    actual = records(
        apply_quality_rules(docs, [Rule("few", "n_symbols", "n_words", highest=0.25)])
    )
    assert [(row["kept"], dict(row["measures"])["few"]) for row in actual] == [
        (True, 0.25),
        (False, 1 / 3),
        (True, 0),
    ]
    assert apply_quality_rules(docs, []).filter("kept").count() == 3
    assert apply_quality_rules(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        Rule("unknown", "n_emoji")
