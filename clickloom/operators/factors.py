"""Matrix factorisation of explicit ratings: training, persistence, prediction and fold-in."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import product
from math import ceil, inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.vectors import dot
from clickloom.operators.kernels import solve_linear_systems
from clickloom.operators.least_squares import STEP_SCHEMA, HalfStep, ModelVariant
from clickloom.operators.skew import lookup_join
from clickloom.settings import RATINGS_PER_BLOCK
from clickloom.sources.tables import read_parquet_paths
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import Snapshot, cached, materialize

SIDES = ("user", "item")
FACTOR_SCHEMA = "side STRING, id BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>"

# Inputs too small to fill one block per core are still parallelised, down to this many ratings per block.
_SMALL_BLOCK_SIZE = 25_000

# Skewed ids are salted so that each salt bucket ("piece") fills at most about 1 / _PIECES_PER_BLOCK of a block.
_PIECES_PER_BLOCK = 8

# Shuffling one partial sum of an id's normal equations costs about as much as shuffling this many vectors.
_VECTORS_PER_PARTIAL_SUM = 12

# Number of iterations that run as one Spark query before the vectors are checkpointed.
_ITERATIONS_PER_QUERY = 5


class ModelSettings(NamedTuple):
    """Hyperparameters for one alternating least squares (ALS) fit."""

    rank: int = 8
    iterations: int = 10
    regularization: float = 0.1
    seed: int = 0

    @property
    def track(self) -> ModelVariant:
        """The model variant: all settings except the iteration count."""
        return ModelVariant(self.rank, self.regularization, self.seed)


_SETTINGS_SCHEMA = "rank INT, iterations INT, regularization DOUBLE, seed BIGINT"


@dataclass(frozen=True)
class FactorModel:
    """User and item factor vectors in a :data:`FACTOR_SCHEMA` table. A prediction is a user-item dot product."""

    factors: DataFrame
    settings: ModelSettings

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Read a model written by :meth:`save`."""
        settings = spark.read.schema(_SETTINGS_SCHEMA).json(f"{path}/settings").first()
        return cls(
            spark.read.schema(FACTOR_SCHEMA).parquet(f"{path}/factors"),
            ModelSettings(*settings),
        )

    def save(self, path: str) -> "FactorModel":
        """Write the factors and settings under ``path`` and return the saved model."""
        saved_factors = write_table(self.factors, f"{path}/factors")
        settings = (
            F.lit(value).alias(name) for name, value in self.settings._asdict().items()
        )
        saved_factors.sparkSession.range(1, numPartitions=1).select(
            *settings
        ).write.json(f"{path}/settings")
        return FactorModel(saved_factors, self.settings)

    def vectors(self, side: str) -> DataFrame:
        """Return ``id`` and ``factors`` for the given side, ``"user"`` or ``"item"``."""
        return self.factors.filter(F.col("side") == side).select("id", "factors")

    def predict(self, pairs: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Add ``prediction`` to each ``user_id`` and ``item_id`` pair. It is null if either id is not in the model."""
        joined = _join_factors(pairs, self.factors, max_rows)
        return joined.select(
            *pairs.columns,
            dot("_user", "_item", self.settings.rank).alias("prediction"),
        )

    def fold_in(self, ratings: DataFrame, side: str = "user") -> DataFrame:
        """Fit a vector for each user (or item) in ``ratings``, holding the other side's factors fixed.

        Returns ``id``, ``n_ratings`` and ``factors``, using only ratings whose fixed-side id is in the model. The
        normal equations are additive, so Spark aggregates them and NumPy only solves one small system per id.
        """
        fixed = _other_side(side)
        joined = lookup_join(
            ratings,
            self.vectors(fixed).withColumnRenamed("id", f"{fixed}_id"),
            f"{fixed}_id",
        )
        dims = range(self.settings.rank)
        penalty = f" + {self.settings.regularization}D * count(*)"
        coefficients = (
            f"sum(double(factors[{min(i, j)}]) * factors[{max(i, j)}]){penalty if i == j else ''}"
            for i, j in product(dims, dims)
        )
        constants = (f"sum(factors[{dim}] * rating)" for dim in dims)
        systems = joined.groupBy(F.col(f"{side}_id").alias("id")).agg(
            F.count("*").alias("n_ratings"),
            F.expr(f"array({', '.join(coefficients)})").alias("coefficients"),
            F.expr(f"array({', '.join(constants)})").alias("constants"),
        )
        return systems.mapInArrow(
            solve_linear_systems, "id BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>"
        )


@dataclass(frozen=True)
class ModelGrid:
    """Models that were fitted together. Iterating yields one :class:`FactorModel` per entry in ``settings``.

    ``tables`` maps each iteration count to a :data:`FACTOR_SCHEMA` table whose ``factors`` column concatenates the
    vectors of all variants. ``starts`` maps each variant to its offset in that column.
    """

    settings: Sequence[ModelSettings]
    tables: Mapping[int, DataFrame]
    starts: Mapping[ModelVariant, int]

    def __iter__(self) -> Iterator[FactorModel]:
        for settings in self.settings:
            factors = self._vector("factors", settings).alias("factors")
            yield FactorModel(
                self.tables[settings.iterations].select(
                    "side", "id", "n_ratings", factors
                ),
                settings,
            )

    def predict(self, pairs: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Return one ``prediction`` per pair and zero-based ``model`` index, dropping pairs with an unknown id.

        The pairs are joined once per side, regardless of the number of models.
        """
        max_rank = max(settings.rank for settings in self.settings)

        def pad_vector(settings: ModelSettings) -> Column:
            zeros = F.array_repeat(F.lit(0).cast("float"), max_rank - settings.rank)
            return F.concat(
                self._vector(f"after_{settings.iterations}", settings), zeros
            )

        tables = (
            table.select("side", "id", F.col("factors").alias(f"after_{n}"))
            for n, table in self.tables.items()
        )
        wide_factors = reduce(
            lambda left, right: left.join(right, ["side", "id"]), tables
        )
        vectors = wide_factors.select(
            "side", "id", F.array(*map(pad_vector, self.settings)).alias("factors")
        )
        joined = _join_factors(pairs, materialize(vectors), max_rows)
        exploded = joined.select(
            *pairs.columns,
            F.posexplode(F.arrays_zip("_user", "_item")).alias("model", "_vectors"),
        )
        prediction = dot("_user", "_item", max_rank).alias("prediction")
        return exploded.select("*", "_vectors.*").select(
            *pairs.columns, "model", prediction
        )

    def _vector(self, column: str, settings: ModelSettings) -> Column:
        return F.slice(column, self.starts[settings.track] + 1, settings.rank)


class ALSTrainer:
    """Trains on ``user_id``, ``item_id`` and ``rating`` using alternating least squares (Zhou et al., 2008).

    Each side's ratings are partitioned into blocks once and cached. In a half-step, every block receives the vectors it
    needs from the other side and solves for its own ids. The ratings of a skewed id are salted across several blocks,
    and their partial normal equations are summed before solving. Blocks therefore only affect where sums are computed:
    the model depends on the ratings and the settings, not on sizes, limits or partitioning.

    A block of popular movies would need the vector of nearly every user. So on the side with fewer ids, an id with many
    ratings in every block is scattered: each rating is co-located with its other-side id, and only the partial sums are
    shuffled.
    """

    def __init__(self, ratings: DataFrame):
        spark = ratings.sparkSession
        cleaned = ratings.select(
            *(F.col(f"{side}_id").cast("bigint") for side in SIDES), "rating"
        ).dropna()
        pairs = cleaned.groupBy("user_id", "item_id").agg(
            F.count("*").alias("n"), F.avg("rating").alias("mean")
        )
        self._pairs = Snapshot(
            pairs, **{side: F.approx_count_distinct(f"{side}_id") for side in SIDES}
        )
        self._smaller_side = min(SIDES, key=self._pairs.measures.get)
        block_size = RATINGS_PER_BLOCK.of(spark)
        n_pairs = self._pairs.count
        min_blocks = min(
            spark.sparkContext.defaultParallelism, ceil(n_pairs / _SMALL_BLOCK_SIZE)
        )
        self._n_blocks = max(min_blocks, ceil(n_pairs / block_size))
        self._split_ids = {side: self._frequent_ids(side, block_size) for side in SIDES}

    def fit(
        self, settings: ModelSettings = ModelSettings(), path: str | None = None
    ) -> FactorModel:
        """Fit a model, and save it if ``path`` is given."""
        [model] = self.fit_all([settings])
        return model.save(path) if path else model

    def fit_all(self, grid: Sequence[ModelSettings]) -> ModelGrid:
        """Fit several models in shared passes. Models with fewer iterations are snapshots of a longer run."""
        if not all(
            min(settings.rank, settings.iterations, settings.regularization) > 0
            for settings in grid
        ):
            raise ValueError("rank, iterations and regularization must be positive")
        step = HalfStep(list(dict.fromkeys(settings.track for settings in grid)))
        iteration_counts = {settings.iterations for settings in grid}
        if self._pairs.count:
            tables = dict(self._iterate(step, iteration_counts))
        else:
            tables = {
                n: read_parquet_paths(self._pairs.rows.sparkSession, FACTOR_SCHEMA, [])
                for n in iteration_counts
            }
        return ModelGrid(grid, tables, dict(zip(step.tracks, step.starts)))

    def _iterate(
        self, step: HalfStep, iteration_counts: set[int]
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield the iteration number and the materialized user and item vectors at each of ``iteration_counts``."""
        with ExitStack() as stack:
            blocks = {
                side: stack.enter_context(cached(self._blocks(side))) for side in SIDES
            }
            users = None
            for iteration in range(1, max(iteration_counts) + 1):
                items = self._solve(step, "item", blocks["item"], users)
                if iteration in iteration_counts:
                    items = Snapshot(items).rows
                users = self._solve(step, "user", blocks["user"], items)
                if iteration in iteration_counts:
                    users = Snapshot(users).rows
                    sides = (
                        vectors.withColumn("side", F.lit(side))
                        for side, vectors in zip(SIDES, (users, items))
                    )
                    yield iteration, DataFrame.union(*sides)
                elif iteration % _ITERATIONS_PER_QUERY == 1:
                    checkpoint = Snapshot(users)
                    stack.callback(checkpoint.discard)
                    users = checkpoint.rows

    def _solve(
        self,
        step: HalfStep,
        side: str,
        blocks: DataFrame,
        fixed_factors: DataFrame | None,
    ) -> DataFrame:
        if fixed_factors is None:
            solved = blocks.groupBy("block").applyInArrow(
                lambda block: step.solve_block(block, None), STEP_SCHEMA
            )
        else:
            block_factors = self._by_block(
                fixed_factors.select(
                    F.explode("needed_by").alias("block"), "id", "factors"
                )
            )
            cogrouped = blocks.groupBy("block").cogroup(block_factors.groupBy("block"))
            solved = cogrouped.applyInArrow(
                lambda block, factors: step.solve_block(block, factors), STEP_SCHEMA
            )
        if self._split_ids[side] is None:
            return solved
        regrouped = solved.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(self._n_blocks))
        ).groupBy("block")
        return regrouped.applyInArrow(
            lambda table: step.finish(table.drop_columns("block")), STEP_SCHEMA
        )

    def _frequent_ids(self, side: str, block_size: int) -> DataFrame | None:
        """Return the skewed ids to scatter or salt, if any. For a scattered id, the salt bucket count is per block."""
        bucket_size = ceil(block_size / _PIECES_PER_BLOCK)
        if self._pairs.count <= bucket_size:
            return None
        n_pairs = F.count("*")
        is_scattered = n_pairs > (
            _VECTORS_PER_PARTIAL_SUM * self._n_blocks
            if side == self._smaller_side
            else inf
        )
        n_salts = F.ceil(
            n_pairs / bucket_size / F.when(is_scattered, self._n_blocks).otherwise(1)
        )
        grouped = self._pairs.rows.groupBy(f"{side}_id")
        id_stats = grouped.agg(
            n_salts.alias(f"{side}_pieces"), is_scattered.alias(f"{side}_scattered")
        )
        skewed_ids = Snapshot(
            id_stats.filter((F.col(f"{side}_pieces") > 1) | F.col(f"{side}_scattered"))
        )
        return skewed_ids.rows if skewed_ids.count else None

    def _blocks(self, side: str) -> DataFrame:
        """Group ``ratings`` by block, id and salt. ``needed_by`` lists the other side's blocks that need the vector."""
        pairs = self._pairs.rows
        for entity in (_other_side(self._smaller_side), self._smaller_side):
            n_salts, scattered = F.lit(1), F.lit(False)
            if self._split_ids[entity] is not None:
                pairs = lookup_join(
                    pairs,
                    self._split_ids[entity],
                    f"{entity}_id",
                    "left",
                    keys_from=self._pairs.rows,
                )
                n_salts = F.coalesce(f"{entity}_pieces", n_salts)
                scattered = F.coalesce(f"{entity}_scattered", scattered)
            salt = F.pmod(F.xxhash64(f"{_other_side(entity)}_id"), n_salts)
            block = F.pmod(
                F.xxhash64(f"{entity}_id", salt), F.lit(self._n_blocks)
            ).cast("int")
            if entity == self._smaller_side:
                block = F.when(
                    scattered, F.col(f"{_other_side(entity)}_block")
                ).otherwise(block)
            unsplit = (n_salts == 1) & ~scattered
            pairs = pairs.withColumns(
                {
                    f"{entity}_block": block,
                    f"{entity}_piece": salt,
                    f"{entity}_whole": unsplit,
                }
            )
        renamed = pairs.withColumnsRenamed(
            {f"{side}_{name}": name for name in ("block", "id", "piece", "whole")}
        )
        return (
            self._by_block(renamed)
            .groupBy("block", "id", "piece", "whole")
            .agg(
                F.sum("n").alias("n_ratings"),
                F.collect_set(f"{_other_side(side)}_block").alias("needed_by"),
                F.sort_array(
                    F.collect_list(F.struct(f"{_other_side(side)}_id", "n", "mean"))
                ).alias("ratings"),
            )
            .sortWithinPartitions("block", "id")
        )

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")


def _join_factors(
    pairs: DataFrame, factors: DataFrame, max_rows: int | None
) -> DataFrame:
    """Left-join each pair's user and item ``factors`` as ``_user`` and ``_item``, null for an unknown id."""
    joined = pairs
    for side in SIDES:
        vectors = (
            factors.filter(F.col("side") == side)
            .select("id", "factors")
            .toDF(f"{side}_id", f"_{side}")
        )
        joined = lookup_join(
            joined, vectors, f"{side}_id", "left", keys_from=pairs, max_rows=max_rows
        )
    return joined


def _other_side(side: str) -> str:
    return SIDES[1 - SIDES.index(side)]
