"""An LSH forest implemented as sorted tables (Bawa, Condie and Ganesan, "LSH Forest", WWW 2005).

Each tree labels a document with a different rotation of its MinHash signature, and sorting by label gives the tree's
leaf order. A *region* is an LSH bucket: the subtree of labels that share their first ``root_depth`` digits. Similar
documents share a region in at least one tree with high probability. Search depth depends on the region's size:

- In a small region, the search stops at the root and all documents are paired with each other.
- In an oversized region, the search goes deeper. A document is paired only with the neighbour that shares its longest
  prefix in any tree, and with the most central document of its largest region.

This bounds the number of candidates per document for any corpus.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.rows import join_snapshot
from clickloom.llm.shingles import DIGIT_BYTES
from clickloom.operators.ranking import number_rows
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import Snapshot, materialize

# Number of digits to search below the root of an oversized region.
_DEPTH_STEP = 16


@dataclass(frozen=True)
class LSHForest:
    """LSH forest sized so that a pair with similarity ``threshold`` shares no region with probability ``miss_rate``."""

    threshold: float
    miss_rate: float = 1e-6
    root_depth: int = 5
    leaf_size: int = 4

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.root_depth >= 1
            and self.leaf_size >= 2
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, root_depth positive and leaf_size at least 2"
            )

    @property
    def trees(self) -> int:
        """The number of trees (sort orders)."""
        return ceil(
            log(self.miss_rate)
            / log(max(1 - self.threshold**self.root_depth, self.miss_rate))
        )

    @property
    def digits(self) -> int:
        """The signature length needed to give each tree its own root prefix."""
        return self.trees * self.root_depth

    @property
    def is_crowded(self) -> Column:
        """Whether a row from :meth:`plant` is in an oversized region, one larger than ``leaf_size``."""
        return F.col("size") > self.leaf_size

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Index non-singleton regions as ``id``, ``n_shingles``, ``region``, ``size`` and ``path`` (deeper digits)."""
        root_bytes = self.root_depth * DIGIT_BYTES
        rotations = signatures.select(
            "id",
            "n_shingles",
            F.concat(
                "signature", F.substring("signature", 1, _DEPTH_STEP * DIGIT_BYTES)
            ).alias("ring"),
            F.explode(
                F.sequence(
                    F.lit(1), F.lit(self.digits * DIGIT_BYTES), F.lit(root_bytes)
                )
            ).alias("turn"),
        )
        region = F.xxhash64(
            "turn", F.substring("ring", F.col("turn"), root_bytes)
        ).alias("region")
        path = F.substring(
            "ring", F.col("turn") + root_bytes, _DEPTH_STEP * DIGIT_BYTES
        ).alias("path")
        labels = rotations.select("id", "n_shingles", region, path)
        region_sizes = Snapshot(
            labels.groupBy("region")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        return join_snapshot(labels, region_sizes, "region").withColumn(
            "path", F.when(self.is_crowded, F.col("path"))
        )

    def candidates(self, index: DataFrame) -> DataFrame:
        """Return distinct candidate pairs with ``src`` < ``dst``, pruning those whose set sizes differ too much."""
        members = index.withColumn("own", F.struct("id", "n_shingles"))
        oversized = members.filter(self.is_crowded)
        pairs = (
            self._neighbours(members.filter(~self.is_crowded))
            .union(_longest_prefix_pairs(oversized))
            .union(_central_document_pairs(oversized))
        )
        size_cols = ("own.n_shingles", "other.n_shingles")
        id_cols = ("own.id", "other.id")
        filtered_pairs = pairs.filter(
            F.least(*size_cols) + 1 > self.threshold * F.greatest(*size_cols)
        )
        ordered_pairs = filtered_pairs.select(
            F.least(*id_cols).alias("src"), F.greatest(*id_cols).alias("dst")
        )
        return ordered_pairs.filter(F.col("src") < F.col("dst")).distinct()

    def _neighbours(self, members: DataFrame) -> DataFrame:
        window = Window.partitionBy("region").orderBy("id")
        next_members = F.array(
            *(F.lead("own", offset).over(window) for offset in range(1, self.leaf_size))
        )
        with_neighbours = members.withColumn("others", next_members)
        return with_neighbours.select(
            "own", F.explode(F.array_compact("others")).alias("other")
        )


def _longest_prefix_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with the adjacent document that shares its longest label prefix across all trees.

    The sort is range-partitioned, so even the largest region is distributed across all tasks.
    """
    labels = number_rows(
        members.select("region", "path", "own"), ["region", "path", "own"]
    )
    next_labels = labels.withColumn("position", F.col("position") - 1).toDF(
        "region", "next", "other", "position"
    )
    lengths = range(DIGIT_BYTES, (_DEPTH_STEP + 1) * DIGIT_BYTES, DIGIT_BYTES)
    depth = sum(
        (F.substring("path", 1, n) == F.substring("next", 1, n)).cast("int")
        for n in lengths
    ).alias("depth")
    symmetric = F.array(
        F.struct("own", "other"),
        F.struct(F.col("other").alias("own"), F.col("own").alias("other")),
    )
    adjacent_pairs = labels.join(next_labels, ["region", "position"]).select(
        depth, F.inline(symmetric)
    )
    return adjacent_pairs.groupBy("own").agg(
        F.max_by("other", F.struct("depth", "other.id")).alias("other")
    )


def _central_document_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with the most central document in its largest region.

    Near-duplicates may each match the original but not each other. The original appears in the most oversized regions.
    """
    doc_centrality = materialize(
        members.groupBy("own").agg(
            F.sum("size").alias("centrality"),
            F.max_by("region", "size").alias("region"),
        )
    )
    scored_members = members.join(doc_centrality.drop("region"), "own")
    centres = scored_members.groupBy("region").agg(
        F.max_by("own", F.struct("centrality", "id")).alias("other")
    )
    return lookup_join(doc_centrality, materialize(centres), "region").select(
        "own", "other"
    )
