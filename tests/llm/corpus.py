"""Small synthetic corpora for the tests."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F

from clickloom.llm.rows import BROADCAST_VALUES, COPIES_PER_RUN
from tests.support import FORCE_SPLIT_OPTIONS

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Lower the thresholds so that a few documents exercise the large-corpus code paths.
NO_FAST_PATHS_CONF = FORCE_SPLIT_OPTIONS | {
    BROADCAST_VALUES.option: 1,
    COPIES_PER_RUN.option: 2,
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "block",
    "bit",
    "count",
    "digest",
    "kind",
    "origin",
    "score",
    "shard",
    "size",
    "rule_0",
    "a.b",
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words and English stop words, with a few sentences per line."""
    rng = random.Random(seed)
    words, starts_sentence = [], True
    for remaining in reversed(range(n_words)):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        word = (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else random_word
        )
        ends_sentence = not remaining or rng.random() < 0.1
        separator = rng.choice([". ", ". ", ".\n"]) if ends_sentence else " "
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = ends_sentence
    return "".join(words).rstrip()


def make_near_duplicate(text: str, positions: list[int], marker: object) -> str:
    """Return a near-duplicate of ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"edit{marker}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


# (doc_id, text, source) rows covering nulls in each column, blank, long and non-Latin text, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1, generate_prose(1, 80), "web"),
    (1, generate_prose(1, 80), "web"),
    (2, generate_prose(2, 60), "web"),
    (2, generate_prose(3, 60), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\n\x0b\x0c\r ", "books"),
    (None, generate_prose(4, 70), None),
    (None, None, None),
    (-(2**62), "Ünï\u00a0ΣΊΣΥΦΟΣ \U0001f600\u2028中文 \0 é", "web"),
    (2**62, generate_prose(5, 30_000), "books"),
]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the documents schema from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in full_rows], SCHEMA
    )


def documents(spark, rows: list[tuple]):
    """Build a documents DataFrame, adding columns with conflicting names and a map column, which Spark cannot hash."""
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(table(rows)).select(
        "*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("key")
    )


def generate_random_texts(
    fragments: list[str], max_fragments: int, n_texts: int
) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def records(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, preserving row order."""
    return df.toArrow().to_pylist()
