"""Tokenization and hashtag extraction for short messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Tokenize on single spaces only, preserving case, punctuation and other whitespace."""
    return F.split(text, " ")


def is_hashtag(token: Column) -> Column:
    """Check whether a token starts with ``#``. A bare ``#`` counts as a hashtag."""
    return token.startswith("#")


def hashtags(text: Column) -> Column:
    """Extract hashtags in order of appearance, including duplicates."""
    return F.filter(tokens(text), is_hashtag)
