"""A trigram index that narrows a regular-expression search to candidate documents.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). ASCII letters are lowercased for indexing.
"""

import re
import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Stop expanding a subpattern beyond this many exact strings. The weaker filter can only add false positives.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An AND or OR of ``terms``, each a trigram or a subquery. An empty query matches everything."""

    terms: tuple["str | Query", ...] = ()
    needs_all: bool = True

    @classmethod
    def all_of(cls, terms: Iterable["str | Query"]) -> "Query":
        """Combine terms with AND."""
        parts = (
            term.terms if isinstance(term, Query) and term.needs_all else (term,)
            for term in terms
        )
        distinct = tuple(dict.fromkeys(term for part in parts for term in part))
        return (
            distinct[0]
            if len(distinct) == 1 and isinstance(distinct[0], Query)
            else cls(distinct)
        )

    @classmethod
    def any_of(cls, queries: Iterable["Query"]) -> "Query":
        """Combine queries with OR. If any of them is empty, the result matches everything."""
        distinct = tuple(dict.fromkeys(queries))
        if not all(query.terms for query in distinct):
            return cls()
        return distinct[0] if len(distinct) == 1 else cls(distinct, needs_all=False)

    @property
    def trigrams(self) -> set[str]:
        """All trigrams in the query and its subqueries."""
        return {
            trigram
            for term in self.terms
            for trigram in (term.trigrams if isinstance(term, Query) else [term])
        }

    def evaluate(self, postings: Column) -> Column:
        """Compute one block's candidate bitmap from its postings, a map from trigram to bitmap."""
        bitmaps = [
            (
                term.evaluate(postings)
                if isinstance(term, Query)
                else F.coalesce(postings[term], F.lit(0))
            )
            for term in self.terms
        ]
        combine = (
            (lambda a, b: a.bitwiseAND(b))
            if self.needs_all
            else (lambda a, b: a.bitwiseOR(b))
        )
        return reduce(combine, bitmaps) if bitmaps else F.lit(-1).cast("bigint")


def required_trigrams(pattern: str) -> Query:
    """Build a query that every matching text satisfies. The pattern must have the same semantics in Python and Java."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Return postings as ``trigram``, ``block`` and ``bitmap``, with one bit per ``doc_id`` in each block of 64 ids.

    A full index can be stored and reused for any pattern. For a fixed set of patterns, pass their trigrams as
    ``vocabulary``. Duplicate ids share a bit and null ids are treated as 0, which can only add false positives.
    """
    trigram_pattern = (
        "..." if vocabulary is None else _build_trie_pattern(sorted(vocabulary))
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?is)(?=({trigram_pattern}))"), 1)
    )
    occurrences = docs.select(
        F.explode(trigrams).alias("trigram"), doc_id_block(), doc_id_bit().alias("bit")
    )
    lowercased = F.translate(
        "trigram", string.ascii_uppercase, string.ascii_lowercase
    ).alias("trigram")
    return occurrences.groupBy(lowercased, "block").agg(F.bit_or("bit").alias("bitmap"))


def search_index(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with one bitmap column per query. Queries must be non-empty."""
    query_trigrams = sorted(
        set().union(*(query.trigrams for query in queries.values()))
    )
    postings_map = F.map_from_entries(
        F.collect_list(F.struct("trigram", "bitmap"))
    ).alias("postings")
    blocks = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings_map)
    )
    bitmaps = (
        query.evaluate(F.col("postings")).alias(name) for name, query in queries.items()
    )
    results = blocks.select("block", *bitmaps)
    return results.filter(
        reduce(lambda acc, name: acc | (F.col(name) != 0), queries, F.lit(False))
    )


def doc_id_block() -> Column:
    """Return the index block that contains a row's ``doc_id``."""
    return F.shiftright(_indexed_id(), 6).alias("block")


def doc_id_bit() -> Column:
    """Return the bitmask for a row's ``doc_id`` within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _indexed_id().bitwiseAND(63).cast("int")
    )


def _indexed_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))


def _build_trie_pattern(words: list[str]) -> str:
    """Build a trie regex from sorted, equal-length words, so each shared prefix is tested once."""
    if not words or not words[0]:
        return "" if words else "(?!)"
    suffixes = {
        re.escape(char): [word[1:] for word in group]
        for char, group in groupby(words, lambda word: word[0])
    }
    branches = "|".join(
        char + _build_trie_pattern(rest) for char, rest in suffixes.items()
    )
    return f"(?=[{''.join(suffixes)}])(?:{branches})" if len(suffixes) > 1 else branches


def _analyse_sequence(items: Iterable[tuple]) -> set[str] | Query:
    """Return the exact strings a sequence of regex nodes can match if there are few, otherwise a trigram query."""
    exact_strings, required = {""}, []
    for part in (part for item in items for part in _analyse_node(*item)):
        if isinstance(part, Query):
            required, exact_strings = [*required, exact_strings, part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        Query.all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_node(opcode: object, argument: object) -> list[set[str] | Query]:
    if opcode is syntax.LITERAL:
        return [{chr(argument).translate(_ASCII_LOWERCASE_TABLE)}]
    if opcode is syntax.IN and all(
        member_opcode is syntax.LITERAL for member_opcode, _ in argument
    ):
        return [
            {
                chr(codepoint).translate(_ASCII_LOWERCASE_TABLE)
                for _, codepoint in argument
            }
        ]
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    if opcode is syntax.SUBPATTERN:
        return [_analyse_sequence(argument[-1])]
    if opcode is syntax.BRANCH:
        branches = list(map(_analyse_sequence, argument[1]))
        all_exact = not any(isinstance(branch, Query) for branch in branches)
        return [
            (
                set().union(*branches)
                if all_exact
                else Query.any_of(map(_as_query, branches))
            )
        ]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = argument[0]
        max_repeats = argument[1]
        body = _analyse_sequence(argument[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            return [body | {""}]
        required = [body] * min(min_repeats, 3)
        return (
            required
            if min_repeats == max_repeats <= 3
            else [*required, Query(), *required]
        )
    return [Query()]


def _as_query(described: set[str] | Query) -> Query:
    if isinstance(described, Query):
        return described
    return Query.any_of(
        Query.all_of(word[i : i + 3] for i in range(len(word) - 2))
        for word in sorted(described)
    )
