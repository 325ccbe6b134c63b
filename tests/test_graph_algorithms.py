"""Test connected components, shortest paths and PageRank against single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom import settings
from clickloom.errors import NotConvergedError
from clickloom.operators import hops
from clickloom.operators import strong_components as colouring
from clickloom.operators.components import connected_components
from clickloom.operators.graph import Graph
from clickloom.operators.hops import hops_to
from clickloom.operators.kernels import local_leaders
from clickloom.operators.pagerank import converged_pagerank, pagerank
from clickloom.operators.strong_components import strong_components
from clickloom.plans.links.pages import compute_core_structure
from clickloom.plans.links.queries import pagerank_converged
from clickloom.plans.links.sql import LINKED_PAIRS, PAGE_VERTICES
from clickloom.storage.scratch import Snapshot
from tests.support import (
    read_file_contents,
    run_sql,
    session_options,
    collect_sorted_rows,
)

TINY_BATCH_OPTIONS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1,
    settings.LINKS_PER_TASK.option: 1,
}

# A hub, closed cycles of two, three and five pages, a self-loop, a dangling vertex and parallel edges.
SLOW_CONVERGENCE_EDGES = [
    *((leaf, 0) for leaf in range(20, 60)),
    *[(0, 1), (0, 1), (0, 3), (0, 6), (0, 11), (0, 12), (0, 20), (11, 11)],
    *[(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 7), (7, 8), (8, 9), (9, 10), (10, 6)],
]


def make_graph(spark, edges: list[tuple], isolated_ids: tuple = (-1,)) -> Graph:
    sources, targets = zip(*edges)
    vertices = pa.table({"id": sorted({*sources, *targets, *isolated_ids})})
    return Graph(
        spark.createDataFrame(vertices),
        spark.createDataFrame(pa.table({"src": sources, "dst": targets})),
    )


def compute_shortest_distances(edges: list[tuple], target) -> dict:
    predecessors = defaultdict(list)
    for src, dst in edges:
        predecessors[dst].append(src)
    distances, queue = {target: 0}, [target]
    for vertex in queue:
        for src in predecessors[vertex]:
            if src not in distances:
                distances[src] = distances[vertex] + 1
                queue.append(src)
    return distances


def compute_component_labels(edges: list[tuple]) -> dict:
    undirected_edges = edges + [edge[::-1] for edge in edges]
    labels = {}
    for vertex in sorted({src for src, _ in undirected_edges}):
        if vertex not in labels:
            labels |= dict.fromkeys(
                compute_shortest_distances(undirected_edges, vertex), vertex
            )
    return labels


def build_transition_matrix(ids: list, edges: list[tuple]) -> np.ndarray:
    index_by_id = {id: i for i, id in enumerate(ids)}
    out_degrees = Counter(src for src, _ in edges)
    matrix = np.zeros((len(ids), len(ids)))
    for src, dst in edges:
        matrix[index_by_id[dst], index_by_id[src]] += 1 / out_degrees[src]
    return matrix


def compute_exact_pagerank(
    ids: list, edges: list[tuple], reset: float = 0.15
) -> np.ndarray:
    return np.linalg.solve(
        np.eye(len(ids)) - (1 - reset) * build_transition_matrix(ids, edges),
        np.full(len(ids), reset),
    )


@pytest.fixture(scope="module", autouse=True)
def arrow_is_loaded():
    """Trigger PyArrow's lazy pandas import up front so it does not count against a Hypothesis deadline."""
    pa.array([0])


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_local_leaders_fully_resolves_components_in_single_batch(edges):
    sources, targets = map(list, zip(*edges))
    batch = pa.record_batch(
        {"src": sources, "dst": targets, "src_hash": sources, "dst_hash": targets}
    )
    [result] = local_leaders([batch[:1], batch[1:]], size=len(edges))
    assert dict(
        zip(result["id"].to_pylist(), result["leader"].to_pylist())
    ) == compute_component_labels(edges)


def test_connected_components_converges_quickly_on_long_chain_with_single_edge_batches(
    spark,
):
    rng = random.Random(0)
    edges = [(i, i + 1)[:: rng.choice([1, -1])] for i in range(1000)]
    edges += [(leaf, 5000) for leaf in range(4500, 5000)] + [(7000, 7000)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    labels = compute_component_labels(edges) | {-1: -1}
    sizes = Counter(labels.values())
    with session_options(spark, TINY_BATCH_OPTIONS):
        components_df = connected_components(
            make_graph(spark, edges), max_iterations=15
        )
    assert collect_sorted_rows(components_df) == sorted(
        (id, label, sizes[label]) for id, label in labels.items()
    )


def test_connected_components_raises_when_not_converged(spark):
    with session_options(spark, TINY_BATCH_OPTIONS), pytest.raises(NotConvergedError):
        connected_components(
            make_graph(spark, [(i, i + 1) for i in range(100)]), max_iterations=1
        )


def test_strong_components_on_long_cycle_chained_cycles_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(i, (i + 1) % 200) for i in range(200)] + [
        (i, i + 1) for i in range(199, 230)
    ]
    edges += [(i + 2, i) for i in range(200, 228, 4)]
    edges += [(rng.randrange(220, 280), rng.randrange(220, 280)) for _ in range(80)]
    ancestors = {
        id: compute_shortest_distances(edges, id) for id in {-1, *sum(edges, ())}
    }
    sccs = {
        id: [other for other in ancestors[id] if id in ancestors[other]]
        for id in sorted(ancestors)
    }
    assert collect_sorted_rows(strong_components(make_graph(spark, edges))) == [
        (id, min(scc), len(scc)) for id, scc in sccs.items()
    ]


def test_giant_component_is_searched_once_per_direction_and_excluded_from_colouring(
    spark, monkeypatch
):
    coloured_counts = []
    searched_counts = []
    original_colour = colouring._colour

    def record_colouring(edges, seed):
        coloured_counts.append(edges.count)
        return original_colour(edges, seed)

    def record_search(df, **metrics):
        snapshot = Snapshot(df, **metrics)
        searched_counts.extend([snapshot.count] if "length" in df.columns else [])
        return snapshot

    monkeypatch.setattr(colouring, "_colour", record_colouring)
    monkeypatch.setattr(hops, "Snapshot", record_search)
    core_edges = [
        (page, (page + offset) % 30) for page in range(30) for offset in range(1, 11)
    ]
    cycle_edges = [
        (100, 101),
        (101, 100),
        (200, 201),
        (201, 200),
        (300, 301),
        (301, 300),
    ]
    result_df = compute_core_structure(
        make_graph(
            spark,
            core_edges + cycle_edges + [(101, 3), (4, 200), (100, 300), (301, 201)],
        )
    )
    regions = {100: "in", 200: "out", 300: "other"}
    non_core_rows = [
        (min_id + offset, min_id, 2, region)
        for min_id, region in regions.items()
        for offset in (0, 1)
    ]
    assert collect_sorted_rows(result_df) == [
        (-1, -1, 1, "other"),
        *((page, 0, 30, "core") for page in range(30)),
        *non_core_rows,
    ]
    assert coloured_counts == [len(cycle_edges)]
    assert searched_counts == [310, 310, 4, 4]


def test_hops_to_on_directed_and_bidirectional_chains_with_shortcuts_and_cycles(spark):
    edges = [(i + 1, i) for i in range(400)] + [(i, i + 1) for i in range(200, 400)]
    edges += [(150, 40), (399, 330), *((120, dst) for dst in range(100, 110))]
    edges += [
        (500, 501),
        (501, 502),
        (502, 500),
        (0, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (602, 400),
    ]
    distances = compute_shortest_distances(edges, 0)
    actual = collect_sorted_rows(hops_to(make_graph(spark, edges), 0))
    assert len(actual) == 408
    assert actual == [(id, distances.get(id)) for id, _ in actual]


def test_hops_to_uses_shortcuts_on_wide_deep_graph_and_stores_settled_vertices_once(
    spark, monkeypatch
):
    level_sizes = []

    def record_snapshot(df, **metrics):
        snapshot = Snapshot(df, **metrics)
        level_sizes.extend([snapshot.count] if df.columns == ["id", "hops"] else [])
        return snapshot

    monkeypatch.setattr(hops, "Snapshot", record_snapshot)
    edges = [
        (vertex, vertex // 5 * 5 - offset)
        for vertex in range(5, 305)
        for offset in range(1, 6)
    ]
    distances = compute_shortest_distances(edges, 0)
    assert collect_sorted_rows(hops_to(make_graph(spark, edges), 0)) == [
        (id, distances.get(id)) for id in range(-1, 305)
    ]
    assert sum(level_sizes) == len(distances)
    assert len(level_sizes) <= hops.PLAIN_BFS_LEVELS + 8


@pytest.mark.parametrize(
    ("iterations", "reset", "initial_rank"), [(1, 0.15, 1.0), (8, 0.3, None)]
)
def test_fixed_iteration_pagerank_matches_power_iteration(
    spark, iterations, reset, initial_rank
):
    ids, actual = zip(
        *collect_sorted_rows(
            pagerank(
                make_graph(spark, SLOW_CONVERGENCE_EDGES),
                iterations,
                reset,
                initial_rank,
            )
        )
    )
    expected = np.full(len(ids), initial_rank or reset)
    for _ in range(iterations):
        expected = (
            reset
            + (1 - reset)
            * build_transition_matrix(ids, SLOW_CONVERGENCE_EDGES)
            @ expected
        )
    assert actual == pytest.approx(expected)


def test_converged_pagerank_raises_at_max_iterations_and_resumes_from_checkpoint(
    spark, tmp_path
):
    graph = make_graph(spark, SLOW_CONVERGENCE_EDGES)
    with pytest.raises(NotConvergedError):
        converged_pagerank(graph, str(tmp_path / "stopped"), max_iterations=18)
    checkpoint_files = read_file_contents(tmp_path / "stopped")
    ids, resumed_ranks = zip(
        *collect_sorted_rows(converged_pagerank(graph, str(tmp_path / "stopped")))
    )
    assert (
        checkpoint_files
        and checkpoint_files.items() < read_file_contents(tmp_path / "stopped").items()
    )
    assert resumed_ranks == pytest.approx(
        compute_exact_pagerank(ids, SLOW_CONVERGENCE_EDGES), rel=0.001
    )
    assert resumed_ranks == pytest.approx(
        [
            rank
            for _, rank in collect_sorted_rows(
                converged_pagerank(graph, str(tmp_path / "whole"))
            )
        ]
    )


def test_converged_pagerank_ignores_checkpoint_from_different_graph(spark, tmp_path):
    for edges in ([(1, 2), (1, 3)], [(1, 2), (1, 3), (1, 3)]):
        ids, actual = zip(
            *collect_sorted_rows(
                converged_pagerank(make_graph(spark, edges), str(tmp_path))
            )
        )
        assert actual == pytest.approx(compute_exact_pagerank(ids, edges), rel=0.001)


def test_pagerank_converged_query_matches_exact_solution(spark, data_dir):
    pages = [row[:2] for row in collect_sorted_rows(run_sql(PAGE_VERTICES, data_dir))]
    edges = [
        (src, dst)
        for src, dst, n_links in collect_sorted_rows(run_sql(LINKED_PAIRS, data_dir))
        for _ in range(n_links)
    ]
    rows = collect_sorted_rows(pagerank_converged(spark, data_dir))
    assert [row[:2] for row in rows] == pages
    assert [row[2] for row in rows] == pytest.approx(
        list(compute_exact_pagerank([key for key, _ in pages], edges)), rel=0.001
    )
