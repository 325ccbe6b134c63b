"""Scaled MinHash (FracMinHash) sketches of documents.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range (Broder, 1997; Irber et al., 2022). It
grows with the document, and all documents sample the same shingles. The union of sketches is therefore the sketch of
the union, and unlike with fixed-size signatures, containment of a short document in a very long one can be detected.

A very short document may have no hash in that range. It retains its minimum hash instead, since otherwise all such
documents would have identical sketches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.expressions import let, safe_divide, split_words, window_hashes
from clickloom.llm.rows import join_snapshot
from clickloom.storage.scratch import Snapshot


@dataclass(frozen=True)
class Sketcher:
    """Samples about ``1 / scale`` of the distinct ``width``-word shingles. Comparisons require identical settings."""

    scale: int = 8
    width: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.width < 1:
            raise ValueError("scale and width must be positive")

    def sketch(self, text: Column) -> Column:
        """Return the sketch of a text as a sorted array of sampled shingle hashes.

        Text with fewer than ``width`` words is a single shingle. Null or blank text yields an empty sketch.
        """
        words = split_words(F.coalesce(text, F.lit("")))
        return self.thin(
            let(words, lambda bound_words: window_hashes(bound_words, self.width))
        )

    def thin(self, hashes: Column) -> Column:
        """Downsample shingle hashes, such as a sketch with a smaller ``scale``, to a sketch at this scale."""

        def keep_lowest(all_hashes: Column) -> Column:
            cutoff = F.greatest(F.lit(self._threshold), F.array_min(all_hashes))
            return let(
                cutoff,
                lambda max_hash: F.filter(all_hashes, lambda value: value <= max_hash),
            )

        return F.sort_array(F.array_distinct(let(hashes, keep_lowest)))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return self.thin(F.concat(left, right))

    def estimated_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles that a sketch represents."""
        return (
            F.size(F.filter(sketch, lambda value: value <= self._threshold)).cast(
                "bigint"
            )
            * self.scale
        )

    @property
    def _threshold(self) -> int:
        return -(2**63) + 2**64 // self.scale - 1


def sketch_documents(
    docs: DataFrame,
    sketcher: Sketcher = Sketcher(),
    text_col: str = "text",
    output_col: str = "sketch",
) -> DataFrame:
    """Add the sketch of ``text_col`` as ``output_col``, replacing any existing column of that name.

    This is a single projection: all rows are kept, including duplicates, and other columns are not read or modified.
    """
    return docs.withColumn(output_col, sketcher.sketch(F.col(text_col)))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. Two blank texts are considered identical and score 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    return safe_divide(
        intersection_size,
        F.size(left) + F.size(right) - intersection_size,
        if_empty=1.0,
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``. An empty ``query`` scores 0."""
    return safe_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def merge_sketches(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the ``sketch`` column into one row per distinct ``hash``, optionally grouped by ``group_cols``.

    A merged sketch grows with the corpus, so it is kept as a DataFrame rather than collected into a single array.
    """
    return sketches.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketches: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its estimated ``containment`` in a corpus sketch from :func:`merge_sketches`.

    Skewed hashes, from passages shared by many documents, are spread across tasks. Rows with the same id, including
    null, are aggregated together. Blank text scores 0.
    """
    hashes = sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    corpus_hashes = Snapshot(
        corpus_sketch.select("hash").distinct().withColumn("known", F.lit(True))
    )
    joined = join_snapshot(hashes, corpus_hashes, "hash", "left")
    return joined.groupBy("doc_id").agg(
        safe_divide(F.count("known"), F.count("hash")).alias("containment")
    )
