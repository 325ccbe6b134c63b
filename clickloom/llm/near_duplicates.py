"""Cluster near-duplicate documents using MinHash, verifying every match against the full shingle sets.

Identical sets are first collapsed into one node, so exact duplicates add no further cost. An LSH forest generates
candidate pairs, and the verified pairs form connected components. The forest selects only the best neighbours in an
oversized region, so if such a region still spans several components, an exact prefix join finds the edges between them.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.llm.lsh_forest import LSHForest
from clickloom.llm.prefix_join import cross_component_candidates
from clickloom.llm.rows import broadcast_if_small, join_snapshot
from clickloom.llm.shingles import Shingler
from clickloom.operators.components import find_leaders
from clickloom.operators.graph import ENDPOINT_COLUMNS
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import Snapshot


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    width: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for every row.

        Null or blank texts have no shingles and never match. Each row is grouped by its own text, so duplicate rows
        get identical results. A row with a null id is matched normally, but is kept only if all ids in its component
        are null. Empty input gives an empty result, and other columns are ignored.
        """
        is_canonical = F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept")
        return self._groups(docs).select(
            "doc_id", "n_shingles", "component_id", is_canonical
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group of :meth:`components`, preserving all columns.

        Keeps the row with the smallest ``doc_id``, breaking ties between equal or null ids by a hash of the text.
        Duplicate rows are reduced to one even if their text is blank.
        """
        is_canonical = (F.col("key") == F.col("keeper")).alias("stays")
        row_counts = (
            self._groups(docs)
            .groupBy(F.struct("doc_id", "key").alias("identity"), is_canonical)
            .count()
        )
        duplicates = Snapshot(
            row_counts.filter(~F.col("stays") | (F.col("count") > 1)),
            repeated=F.count_if("stays"),
        )
        join_key = F.struct(
            F.col("doc_id").cast("bigint").alias("doc_id"), _row_key()
        ).alias("identity")
        flagged_docs = join_snapshot(
            docs.select(F.struct("*").alias("row"), join_key),
            duplicates,
            "identity",
            "left",
        )
        deduplicated = flagged_docs.filter(F.col("stays").isNull()).select("row")
        if duplicates.measures["repeated"]:
            deduplicated = deduplicated.union(
                flagged_docs.filter("stays").dropDuplicates(["identity"]).select("row")
            )
        return deduplicated.select("row.*")

    def _groups(self, docs: DataFrame) -> DataFrame:
        """Assign each row its ``component_id`` and ``keeper``, the ``key`` of its component's canonical row."""
        forest = LSHForest(self.threshold, self.miss_rate)
        shingler = Shingler(self.width, forest.digits, self.seed)
        texts = docs.select(F.col("doc_id").cast("bigint"), _row_key(), "text")
        schema = "doc_id BIGINT, key BIGINT, digest BINARY, n_shingles BIGINT, signature BINARY"
        signatures = Snapshot(texts.mapInArrow(shingler.sign_batches, schema))
        by_digest = signatures.rows.filter(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles", "signature"
        )
        first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias(
            "first"
        )
        distinct_sets = by_digest.agg(first_row, F.count("*").alias("copies"))
        nodes = Snapshot(
            distinct_sets.withColumn("id", F.monotonically_increasing_id())
        )

        joined = nodes.rows.join(
            broadcast_if_small(self._leaders(forest, shingler, texts, nodes.rows)),
            "id",
            "left",
        )
        duplicate_nodes = joined.filter(
            F.col("leader").isNotNull() | (F.col("copies") > 1)
        )
        members = Snapshot(
            duplicate_nodes.select(
                "digest", "first", F.coalesce("leader", "id").alias("leader")
            )
        )
        nodes.discard()
        canonical_ids = members.rows.groupBy("leader").agg(
            F.min("first")["doc_id"].alias("component_id"),
            F.min("first")["key"].alias("keeper"),
        )
        assignments = Snapshot(
            join_snapshot(members.rows, Snapshot(canonical_ids), "leader").drop(
                "leader", "first"
            )
        )
        rows = join_snapshot(
            signatures.rows.drop("signature"), assignments, "digest", "left"
        )
        return rows.withColumns(
            {
                "component_id": F.nvl("component_id", "doc_id"),
                "keeper": F.nvl("keeper", "key"),
            }
        )

    def _leaders(
        self, forest: LSHForest, shingler: Shingler, texts: DataFrame, nodes: DataFrame
    ) -> Snapshot:
        """Map each matched node to the ``leader`` of its connected component."""
        index = Snapshot(forest.plant(nodes), crowded=F.count_if(forest.is_crowded))
        shingle_sets = _recompute_shingles(
            shingler,
            texts,
            nodes.join(index.rows.select("id").distinct(), "id", "left_semi"),
        )
        leaders = find_leaders(
            self._confirm(forest.candidates(index.rows), shingle_sets.rows)
        )
        if index.measures["crowded"]:
            unresolved = _find_unresolved_nodes(
                index.rows.filter(forest.is_crowded), leaders
            )
            if unresolved.count:
                candidates = cross_component_candidates(
                    shingle_sets.rows.join(broadcast_if_small(unresolved), "id"),
                    self.threshold,
                )
                new_edges = Snapshot(self._confirm(candidates, shingle_sets.rows))
                if new_edges.count:
                    leaders = find_leaders(
                        leaders.rows.toDF(*ENDPOINT_COLUMNS).union(new_edges.rows)
                    )
        index.discard()
        shingle_sets.discard()
        return leaders

    def _confirm(self, candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        snapshot = Snapshot(candidates)
        if not snapshot.count:
            return snapshot.rows
        pairs = snapshot.rows
        for endpoint in ENDPOINT_COLUMNS:
            lookup = shingle_sets.select(
                F.col("id").alias(endpoint), F.col("shingles").alias(f"{endpoint}_set")
            )
            pairs = lookup_join(
                pairs,
                lookup,
                endpoint,
                keys_from=snapshot.rows,
                max_rows=snapshot.count,
            )
        total_size = (F.size("src_set").cast("bigint") + F.size("dst_set")).alias(
            "sizes"
        )
        overlap = once(
            F.size(F.array_intersect("src_set", "dst_set")).cast("bigint")
        ).alias("shared")
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        is_similar = (
            F.col("shared") * threshold.denominator
            >= (F.col("sizes") - F.col("shared")) * threshold.numerator
        )
        return (
            pairs.select(*ENDPOINT_COLUMNS, total_size, overlap)
            .filter(is_similar)
            .select(*ENDPOINT_COLUMNS)
        )


def _row_key() -> Column:
    """Return a hash key that distinguishes rows even when their ids are equal or null."""
    return F.xxhash64("doc_id", "text", F.col("text").isNull()).alias("key")


def _recompute_shingles(
    shingler: Shingler, texts: DataFrame, nodes: DataFrame
) -> Snapshot:
    """Recompute ``shingles`` for the given nodes only. The sets for all documents would be larger than the corpus."""
    node_keys = Snapshot(
        nodes.select("id", "first.key", F.col("digest").alias("expected"))
    )
    docs = join_snapshot(texts, node_keys, "key").select("id", "expected", "text")
    sets = docs.mapInArrow(
        shingler.set_batches,
        "id BIGINT, expected BINARY, digest BINARY, shingles ARRAY<BIGINT>",
    )
    return Snapshot(
        sets.filter(F.col("digest") == F.col("expected"))
        .select("id", "shingles")
        .dropDuplicates(["id"])
    )


def _find_unresolved_nodes(oversized: DataFrame, leaders: Snapshot) -> Snapshot:
    """Return ``id`` and ``component`` for nodes in oversized regions that span more than one component."""
    with_leaders = oversized.join(broadcast_if_small(leaders), "id", "left")
    members = with_leaders.select(
        "region", "id", F.coalesce("leader", "id").alias("component")
    )
    unresolved = (
        members.groupBy("region")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return Snapshot(
        join_snapshot(members, Snapshot(unresolved), "region", "left_semi")
        .drop("region")
        .distinct()
    )
