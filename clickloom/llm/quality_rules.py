"""Rule-based quality filtering: threshold rules compiled into a single projection of built-in functions.

The default thresholds follow the web-text heuristics of Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import (
    SPACE,
    let,
    map_windows,
    safe_divide,
    split_words,
    text_or_empty,
    window_hashes,
)
from clickloom.llm.word_lists import STOP_WORDS

REPEAT_WINDOW = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A document passes if ``count / per`` (or ``count`` alone) is between ``lowest`` and ``highest``, inclusive.

    ``count`` and ``per`` are names from :data:`COUNTS`. Documents under ``from_words`` words are too short to evaluate
    and always pass.
    """

    name: str
    count: str
    per: str | None = None
    lowest: float = 0.0
    highest: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.count not in COUNTS or self.per not in (None, *COUNTS):
            raise ValueError(f"the rule {self.name} must use counts from {COUNTS}")

    def measure(self, counts: Column) -> Column:
        """Return the metric that is compared with the thresholds. A zero denominator gives 0."""
        return safe_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )

    def broken(self, counts: Column) -> Column:
        """Return whether a document with these counts fails the rule."""
        return (counts["n_words"] >= self.from_words) & ~self.measure(counts).between(
            self.lowest, self.highest
        )


RULES = (
    Rule("length", "n_words", lowest=10),
    Rule("word_length", "word_chars", "n_words", lowest=3, highest=12, from_words=25),
    Rule("symbols", "n_symbols", "n_words", highest=0.1),
    Rule("stop_words", "n_stop_words", "n_words", lowest=0.04, from_words=50),
    Rule("repeated_words", "n_repeat_words", "n_words", highest=0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", highest=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", highest=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", highest=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the :data:`COUNTS`, ``measures`` by rule, ``failed_rules`` and ``kept`` for every row.

    Null text is treated as empty, with all counts 0. Rows are evaluated independently, so duplicate rows and null ids
    are preserved, and empty input gives empty output. Other columns are ignored.
    """
    return docs.select(
        "doc_id", F.inline(F.array(compile_rules(text_or_empty(), rules, stop_words)))
    )


def compile_rules(
    text: Column,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Compile the rules into one struct expression, with the fields that :func:`apply_quality_rules` returns."""

    def evaluate_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.filter(rule_names, lambda name: name.isNotNull())
        measures = F.create_map(
            *(col for rule in rules for col in (F.lit(rule.name), rule.measure(counts)))
        )
        return F.struct(
            *(counts[name].alias(name) for name in COUNTS),
            measures.cast("map<string,double>").alias("measures"),
            failed_rules.alias("failed_rules"),
            (F.size(failed_rules) == 0).alias("kept"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    tokenized = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return let(
        let(
            tokenized,
            lambda doc: _compute_counts(text, doc["words"], doc["lines"], stop_words),
        ),
        evaluate_rules,
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
    }
    return F.struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \r"))
    return (line.contains("...") & trimmed.endswith("...")) | (
        line.contains("…") & trimmed.endswith("…")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Hashes are only a prefilter to skip texts with no duplicates."""

    def build_ngram(window: Column, start: Column) -> Column:
        return F.struct(F.concat_ws(" ", window).alias("text"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    has_duplicate_hashes = (
        F.size(F.array_distinct(window_hashes(words, REPEAT_WINDOW)))
        <= F.size(words) - REPEAT_WINDOW
    )
    duplicate_starts = let(
        F.sort_array(map_windows(words, REPEAT_WINDOW, build_ngram)),
        find_duplicate_starts,
    )
    return F.when(
        has_duplicate_hashes, let(duplicate_starts, count_covered_words)
    ).otherwise(0)
