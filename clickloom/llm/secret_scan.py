"""Secret scanning: a trigram index selects candidate documents for each rule, and the rule's regex verifies them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.llm import trigrams
from clickloom.llm.expressions import text_or_empty
from clickloom.llm.rows import broadcast_if_small
from clickloom.llm.spans import find_matches, sort_spans
from clickloom.storage.scratch import Snapshot


@dataclass(frozen=True)
class SecretRule:
    """Flags each leftmost non-overlapping match of ``pattern`` whose ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    def spans(self, text: Column) -> Column:
        """Return the spans in ``text`` that match this rule."""

        def meets_min_length(match: Column) -> Column:
            group_text = (
                F.regexp_extract(match["text"], self.pattern, self.group)
                if self.group
                else match["text"]
            )
            return F.length(group_text) >= self.shortest

        def to_span(match: Column) -> Column:
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )

        return F.transform(
            F.filter(find_matches(text, self.pattern), meets_min_length), to_span
        )


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+",
    ),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add or replace the ``spans`` column with the secrets in ``text``, ordered by start offset and then by rule.

    ``index`` is an optional prebuilt full index of ``docs``; by default one is built for the rules' trigrams. A rule
    with no required trigrams runs on every text. Null and empty texts have no spans. Each row is verified against its
    own text, so null ids, duplicate ids and duplicate rows are preserved. Empty input gives empty output.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = {
        f"rule_{i}": trigrams.required_trigrams(rule.pattern)
        for i, rule in enumerate(rules)
    }
    index_queries = {name: query for name, query in queries.items() if query.terms}
    bitmap_cols = [trigrams.doc_id_block(), trigrams.doc_id_bit().alias("bit")]
    df = docs.drop("spans").select(F.struct("*").alias("row"), *bitmap_cols)
    if index_queries:
        if index is None:
            index = trigrams.build_index(
                docs, set().union(*(query.trigrams for query in index_queries.values()))
            )
        df = df.join(
            broadcast_if_small(Snapshot(trigrams.search_index(index, index_queries))),
            "block",
            "left",
        )

    def apply_rule(name: str, rule: SecretRule) -> Column:
        is_candidate = (
            F.col(name).bitwiseAND(F.col("bit")) != 0
            if name in index_queries
            else F.lit(True)
        )
        return F.when(is_candidate, rule.spans(text_or_empty("row.text"))).otherwise(
            F.array()
        )

    spans = sort_spans(F.concat(*map(apply_rule, queries, rules)))
    return df.withColumn("spans", once(spans)).select("row.*", "spans")
