"""Unnormalised PageRank.

Every iteration sets ``rank = reset + (1 - reset) * sum(source rank / source out-degree)`` over a vertex's incoming
edges. Parallel edges each contribute, and the rank of dangling vertices is not redistributed. The edges are scanned up
to three times before the first iteration, so they should be materialized.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import NotConvergedError
from clickloom.operators.graph import Graph
from clickloom.operators.skew import HotKeys
from clickloom.storage.outputs import write_once
from clickloom.storage.scratch import materialize

RESET_PROBABILITY = 0.15

# Iterations that run as one Spark query before the ranks are checkpointed. Six is a multiple of two and three, so
# oscillations on cycles of those lengths do not affect the extrapolation across blocks.
ITERATIONS_PER_BLOCK = 6


def pagerank(
    graph: Graph,
    iterations: int = 5,
    reset: float = RESET_PROBABILITY,
    initial_rank: float | None = None,
) -> DataFrame:
    """Return the vertices with their ``pagerank`` after a fixed number of iterations.

    Ranks start at ``initial_rank``, which defaults to ``reset``.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    with _build_transitions(graph, reset) as transitions:
        ranks = transitions.first_ranks(reset if initial_rank is None else initial_rank)
        for completed in range(1, iterations, ITERATIONS_PER_BLOCK):
            ranks = materialize(
                transitions.advance(
                    ranks, min(ITERATIONS_PER_BLOCK, iterations - completed)
                )
            )
    return graph.join_vertices(ranks, {"pagerank": reset}).vertices


def converged_pagerank(
    graph: Graph,
    checkpoint_dir: str,
    tolerance: float = 0.001,
    max_iterations: int = 600,
    reset: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the vertices with a ``pagerank`` within relative error ``tolerance`` of the fixed point.

    The ranks are checkpointed to ``checkpoint_dir`` after each block of iterations. A later call with the same
    directory and graph resumes from the checkpoints and produces the same result. Raises :class:`NotConvergedError` if
    the ranks do not converge within ``max_iterations``.

    A block maps ranks ``x`` to ``b + Mx``, where ``b`` is the result of the first block and ``M`` is non-negative. So
    if a block changes no rank by more than ``tolerance * b``, every rank's relative error is at most ``tolerance``.
    """
    run_dir = f"{checkpoint_dir}/graph-{_fingerprint(graph)}-reset-{reset}"
    with _build_transitions(graph, reset) as transitions:
        first_block = transitions.advance(
            transitions.first_ranks(reset), ITERATIONS_PER_BLOCK - 1
        )
        baseline = write_once(first_block, run_dir, "block-0001")
        history = [baseline]
        for block in range(2, max_iterations // ITERATIONS_PER_BLOCK + 1):
            name = f"block-{block:04d}"
            history.append(
                write_once(
                    transitions.advance(history[-1], ITERATIONS_PER_BLOCK),
                    run_dir,
                    name,
                )
            )
            if _max_rank_delta(history[-2], history[-1], baseline) <= tolerance:
                return graph.join_vertices(history[-1], {"pagerank": reset}).vertices
            if len(history) == 3:
                history = [
                    write_once(
                        _extrapolate(history, reset), run_dir, f"{name}-extrapolated"
                    )
                ]
    raise NotConvergedError(
        f"the ranks have not settled within {max_iterations} iterations"
    )


class _Transitions:
    """The transition matrix, stored as edges with their transition probability in ``share``.

    Rank tables contain only vertices with incoming edges. After the first iteration all others have rank ``reset``.
    """

    def __init__(self, weighted_edges: DataFrame, hot_keys: HotKeys, reset: float):
        self._shares = weighted_edges
        self._hot = hot_keys
        self._target = F.col("dst").alias("id")
        contribution_sum = F.sum(F.col("share") * F.coalesce("pagerank", F.lit(reset)))
        self._new_rank = (reset + (1 - reset) * contribution_sum).alias("pagerank")

    def first_ranks(self, initial_rank: float) -> DataFrame:
        """Run the first iteration, which needs no join because all ranks are equal."""
        return self._gather(self._shares.withColumn("pagerank", F.lit(initial_rank)))

    def advance(self, ranks: DataFrame, iterations: int) -> DataFrame:
        """Run further iterations. Each leaves the ranks co-partitioned with the edges for a sort-merge join."""
        weighted_edges = self._shares.hint("merge")
        for _ in range(iterations):
            ranks = self._gather(
                self._hot.join(
                    weighted_edges, ranks.withColumnRenamed("id", "src"), "left"
                )
            )
        return ranks

    def _gather(self, contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(self._target).agg(self._new_rank)


@contextmanager
def _build_transitions(graph: Graph, reset: float) -> Iterator[_Transitions]:
    edges = graph.edges.select("src", "dst", graph.edge_count.alias("n"))
    hot_keys = HotKeys.find(edges, "src")
    with_degrees = hot_keys.join(
        hot_keys.salt(edges),
        edges.groupBy("src").agg(F.sum("n").alias("out_deg")),
        "left",
    )
    weighted_edges = with_degrees.select(
        *hot_keys.join_columns, "dst", (F.col("n") / F.col("out_deg")).alias("share")
    )
    with hot_keys.pinned(weighted_edges) as pinned_edges:
        yield _Transitions(pinned_edges, hot_keys, reset)


def _fingerprint(graph: Graph) -> str:
    """Return an order-independent hash of the edges, so that another graph's checkpoints are never reused."""
    hash_sum = graph.edges.agg(
        F.sum(F.xxhash64("src", "dst", graph.edge_count).cast("decimal(28, 0)"))
    ).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"


def _join_ranks(**ranks: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, "id"),
        (df.toDF("id", name) for name, df in ranks.items()),
    )


def _max_rank_delta(before: DataFrame, after: DataFrame, scale: DataFrame) -> float:
    relative_delta = F.abs(F.col("after") - F.col("before")) / F.col("scale")
    return (
        _join_ranks(before=before, after=after, scale=scale)
        .agg(F.max(relative_delta))
        .first()[0]
        or 0.0
    )


def _extrapolate(history: Sequence[DataFrame], reset: float) -> DataFrame:
    """Estimate each rank's limit from three consecutive blocks using Aitken extrapolation.

    The convergence rate is capped at the worst-case rate. While that is below 0.5, two blocks remove more error than a
    bad extrapolation can add, so the iteration still converges. Otherwise the latest ranks are returned unchanged.
    """
    worst_case_rate = (1 - reset) ** ITERATIONS_PER_BLOCK
    max_rate = worst_case_rate if worst_case_rate < 0.5 else 0.0
    previous_delta = F.col("middle") - F.col("oldest")
    last_delta = F.col("newest") - F.col("middle")
    rate = F.least(
        F.greatest(F.try_divide(last_delta, previous_delta), F.lit(0.0)),
        F.lit(max_rate),
    )
    joined = _join_ranks(oldest=history[0], middle=history[1], newest=history[2])
    return joined.select(
        "id", (F.col("newest") + last_delta * rate / (1 - rate)).alias("pagerank")
    )
