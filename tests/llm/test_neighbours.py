"""Test graph-based nearest neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import make_df, rows
from tests.llm.corpora import with_conflicting_columns
from tillcast.llm.kernels.cells import fit_cells
from tillcast.llm.kernels.pruned_graph import (
    GraphParams,
    beam_search,
    build_graph,
    robust_prune,
)
from tillcast.llm.model_files import load_index, save_index
from tillcast.llm.neighbours import build_index, measure_recall, search_index

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(points: np.ndarray, query: int, k: int = 10) -> list[tuple[float, int]]:
    distances = np.linalg.norm(points - points[query], axis=1)
    return sorted(
        (distance, vec_id)
        for vec_id, distance in enumerate(distances)
        if vec_id != query
    )[:k]


def test_robust_prune_drops_occluded_neighbours_and_higher_alpha_keeps_long_edge():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [20, 0]], np.float32)
    strict, relaxed = (
        robust_prune(
            points,
            np.array([0]),
            np.array([[4, 0, 2, 5, 3, 1]]),
            GraphParams(4, alpha=alpha),
        )
        for alpha in (1, 1.2)
    )
    assert strict.tolist() == [[1, 3, 5, 5]] and relaxed.tolist() == [[1, 3, 4, 5]]


@pytest.mark.parametrize("layout", ["uniform", "clusters", "one tight third"])
def test_single_graph_has_high_recall(layout):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 48))
    if layout == "clusters":
        points += 8 * rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    elif layout == "one tight third":
        points[::3] = points[0] + 1e-3 * points[::3]
    points = points.astype(np.float32)
    graph = build_graph(points, GraphParams())
    for node, row in enumerate(graph):
        assert len(set(row) - {node, 3000}) == (row < 3000).sum()
    beams = beam_search(points, graph, points[1000:1100], 128)
    hits = [
        neighbour in beam[:11]
        for query, beam in enumerate(beams, 1000)
        for _, neighbour in nearest(points, query)
    ]
    assert np.mean(hits) > 0.95


def test_results_merge_across_shards_and_query_blocks_with_exact_scores(
    spark, tmp_path
):
    points = np.random.default_rng(1).normal(size=(1500, 24))
    points[::3] = points[0]
    vectors = make_df(VECTORS_SCHEMA, list(enumerate(points.tolist())))
    queries = vectors.where("vec_id % 50 = 0")
    index = build_index(vectors, GraphParams(8, 16), shard_vectors=600)
    neighbours_df = search_index(index, queries, beam=14, block_queries=16)
    results = rows(neighbours_df)
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, 1500, 50) for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(np.linalg.norm(points[a] - points[b]), rel=1e-14)
        for a, _, b, score in results
    )
    assert [neighbour for query, _, neighbour, _ in results if query == 0] == list(
        range(3, 33, 3)
    )
    recall = np.mean(
        [
            neighbour in [vec_id for _, vec_id in nearest(points, query)]
            for query, _, neighbour, _ in results
        ]
    )
    assert 0.8 < measure_recall(index, queries, neighbours_df) == pytest.approx(recall)
    save_index(index, str(tmp_path))
    assert (
        rows(search_index(load_index(spark, str(tmp_path)), queries, beam=14))
        == results
    )


def mean_cells_visited(points: np.ndarray, n_cells: int) -> float:
    """Return the mean number of cells visited per query, asserting that they contain all its true neighbours."""
    cells = fit_cells(points[: 32 * n_cells], n_cells)
    queries = np.arange(60)
    cell_ids, radii = cells.locate(points), []
    distances = np.array(
        [np.linalg.norm(points - points[query], axis=1) for query in queries]
    )
    for query in queries:
        radii.append(
            np.sort(
                np.append(distances[query, cell_ids == cell_ids[query]], [np.inf] * 11)
            )[10]
        )
    extra_cells = cells.others_within(
        points[queries], cell_ids[queries], np.array(radii)
    )
    for query in queries:
        assert set(cell_ids[distances[query] <= np.sort(distances[query])[10]]) <= {
            cell_ids[query],
            *extra_cells[query],
        }
    return 1 + np.mean([len(query_cells) for query_cells in extra_cells])


@pytest.mark.parametrize(
    "layout", ["uniform", "grid with ties", "far from the origin", "one huge", "tiny"]
)
def test_pruned_cells_contain_no_true_neighbours(layout):
    points = np.random.default_rng(2).normal(size=(2000, 3))
    points_by_layout = {
        "grid with ties": np.rint(3 * points) + 0.5,
        "far from the origin": points + 1e12,
        "one huge": np.vstack([[1e150, 0, 0], points]),
        "tiny": points * 1e-200,
    }
    assert 1 <= mean_cells_visited(points_by_layout.get(layout, points), 25) <= 25


def test_cells_visited_grows_sublinearly_on_clustered_data():
    def measure_visits(n_clusters: int) -> float:
        rng = np.random.default_rng(3)
        centroids = (
            6
            * rng.normal(size=(n_clusters, 32))[
                rng.integers(n_clusters, size=100 * n_clusters)
            ]
        )
        return mean_cells_visited(
            centroids + rng.normal(size=centroids.shape), n_clusters // 2
        )

    assert measure_visits(256) < 3 * measure_visits(16)


@pytest.mark.parametrize(
    "max_cells", [12, 2], ids=["a shard per cell", "many shards per cell"]
)
def test_search_with_cell_pruning_matches_brute_force(spark, max_cells):
    points = np.random.default_rng(4).normal(size=(900, 2))
    points[:3] += 500
    vectors = make_df(VECTORS_SCHEMA, list(enumerate(points.tolist())))
    index = build_index(vectors, shard_vectors=75, max_cells=max_cells)
    assert (
        index.nodes.groupBy("cell", "shard").count().selectExpr("max(count)").first()[0]
        < 150
    )
    actual = rows(
        search_index(index, vectors.where("vec_id % 10 = 0")),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [
        (q, rank, vec_id)
        for q in range(0, 900, 10)
        for rank, (_, vec_id) in enumerate(nearest(points, q), 1)
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1, 0]),
        (0, [1, 0]),
        (2, [1, 1]),
        (1, [1, -1]),
        (3, [1e150, 0]),
        (4, [1, 0, 0]),
        (5, [4, 4, 0]),
    ]
    invalid = [
        [0, 0],
        [-0.0, 0],
        [],
        None,
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    records = [*valid, (6, [7]), (None, [1, 0]), *enumerate(invalid, 10)]
    vectors = with_conflicting_columns(
        make_df(VECTORS_SCHEMA, records), "shard", "length", "score"
    )
    neighbours_df = search_index(
        build_index(vectors),
        vectors.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3, 5)"),
    )
    assert rows(neighbours_df) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1e150),
        (4, 1, 5, 5.0),
    ]


def test_empty_tables(spark):
    empty_df = make_df(VECTORS_SCHEMA, [])
    single_row_df = make_df(VECTORS_SCHEMA, [(1, [1.0])])
    assert rows(search_index(build_index(empty_df), single_row_df)) == []
    assert rows(search_index(build_index(single_row_df), empty_df)) == []
