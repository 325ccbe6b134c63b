"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is the average number of copies per document needed to reach its target share. Each document's
copy count is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the document.
Sampling is independent of row order and partitioning, so task retries and reruns produce the same mix.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import once
from clickloom.llm.expressions import let, safe_divide, text_or_empty
from clickloom.llm.rows import replicate, shuffle_partitions
from clickloom.operators.skew import lookup_join
from clickloom.storage.scratch import Snapshot

ADDED_COLUMNS = ("rate", "n_copies", "copy", "shuffle_key")

# Beyond this many standard deviations from the mean, the tail probability is below double precision.
_POISSON_TAIL_WIDTH = 10


@dataclass(frozen=True)
class Mixture:
    """Target data mixture: ``epochs`` times the input character count, divided among the sources.

    ``weights`` maps each source to its relative share, with key ``None`` for documents without a source. Unlisted
    sources get weight 0, and the shares of sources without text are redistributed. Without ``weights``, a source's
    share is proportional to its size raised to ``exponent``: 1 keeps the natural mix and 0 weights all sources equally.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            isfinite(value) and value >= 0
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("epochs and weights must be finite and not negative")

    def weight(self, source: Column, size: Column) -> Column:
        """Return the unnormalised weight of a source with ``size`` characters."""
        if self.weights is None:
            weight = F.pow(size, self.exponent)
        else:
            weights = {
                name: float(value)
                for name, value in self.weights.items()
                if name is not None
            }
            lookup = F.create_map(
                *(F.lit(x) for entry in weights.items() for x in entry)
            ).cast("map<string,double>")
            weight = F.when(source.isNull(), self.weights.get(None, 0.0)).otherwise(
                F.try_element_at(lookup, source)
            )
        return F.coalesce(F.when(size > 0, weight), F.lit(0.0))


def source_rates(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each ``source`` with its ``size`` in characters, target ``share`` and sampling ``rate``."""
    source_sizes = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty())).alias("size")
    )
    source_weights = source_sizes.withColumn(
        "weight", mixture.weight(F.col("source"), F.col("size"))
    )
    snapshot = Snapshot(source_weights, size=F.sum("size"), weight=F.sum("weight"))
    share = safe_divide(F.col("weight"), F.lit(snapshot.measures["weight"] or 0.0))
    target_chars = float(mixture.epochs * (snapshot.measures["size"] or 0))
    rate = safe_divide(share * target_chars, F.col("size"))
    return snapshot.rows.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the resampled documents in a seeded random order, with all input columns and :data:`ADDED_COLUMNS`.

    ``copy`` is the zero-based index among a document's ``n_copies``, and rows are globally sorted by ``shuffle_key``.
    Input columns with those names are replaced. Null is treated as a separate source. Null or empty texts do not count
    towards their source's size but are sampled at its rate, and a source without any text has rate 0. Rows with equal
    ``doc_id``, ``source`` and ``text`` are all counted and get the same copy count. Empty input gives an empty result.
    """
    # Wrap the source in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    rates = source_rates(docs, mixture).select(join_key, "rate")
    row_hash = F.xxhash64(F.lit(mixture.seed), "doc_id", "source", "text").alias(
        "identity"
    )
    keyed_docs = docs.drop(*ADDED_COLUMNS).select(
        F.struct("*").alias("row"), join_key, row_hash
    )
    with_rates = lookup_join(keyed_docs, rates, "origin")
    with_counts = with_rates.withColumn(
        "n_copies",
        once(poisson_quantile(_hash_to_uniform(F.col("identity")), F.col("rate"))),
    )
    copies = replicate(
        with_counts, rates.agg(F.max("rate")).first()[0] or 0, "identity"
    )
    sampled = copies.select(
        "row.*",
        "rate",
        "n_copies",
        "copy",
        F.xxhash64("identity", "copy").alias("shuffle_key"),
    )

    # Keys are uniform, so equal-width ranges give balanced partitions without the sampling pass of a global sort.
    n_partitions = shuffle_partitions(docs)
    partition_id = F.least(
        F.floor(_hash_to_uniform(F.col("shuffle_key")) * n_partitions),
        F.lit(n_partitions - 1),
    ).cast("int")
    return sampled.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key", "doc_id"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability is at least ``probability``.

    Probability masses are accumulated relative to the lower tail cutoff and then normalised. This avoids underflow for
    large means and takes O(sqrt(mean)) steps.
    """
    spread = _POISSON_TAIL_WIDTH * F.sqrt(mean)
    lower = F.greatest(F.floor(mean - spread), F.lit(0))
    upper = F.ceil(mean + spread) + 2 * _POISSON_TAIL_WIDTH

    def make_state(mass: Column, total: Column, count: Column) -> Column:
        return F.struct(mass.alias("mass"), total.alias("total"), count.alias("count"))

    def accumulate_until(target: Column) -> Column:
        def add_mass(acc: Column, count: Column) -> Column:
            mass = acc["mass"] * mean / count
            return F.when(
                acc["total"] < target, make_state(mass, acc["total"] + mass, count)
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(lower + 1, upper),
            make_state(F.lit(1.0), F.lit(1.0), lower),
            add_mass,
        )

    return let(
        probability * accumulate_until(F.lit(float("inf")))["total"], accumulate_until
    )["count"]


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_value, 12) + 2**51 + 0.5) / 2**52
