"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

The space is divided into Voronoi cells, and each cell's vectors are hash-partitioned by id into as many shards as
needed, so shards stay small even when vectors are clustered or duplicated. A query first searches the shards of its own
cell. It then searches all other shards, skipping those that provably hold nothing as close as the current results. The
top candidates from each shard are scored by exact distance and merged.

Input rows are ``(vec_id, embedding)``; other columns are ignored. A row is dropped if its id or vector is null, or the
vector is empty, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Vectors of different dimensions are never neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from tillcast.functions.sql import aggregate, with_columns, literal, over
from tillcast.llm.kernels.cells import VoronoiCells, fit_cells
from tillcast.llm.kernels.pruned_graph import GraphParams, beam_search, build_graph
from tillcast.session import materialize

VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192
SEARCH_BEAM_WIDTH = 128
MAX_CELLS = 1_024
SAMPLES_PER_CELL = 32

_NODES_SCHEMA = "cell int, shard int, node int, vec_ids array<bigint>, embedding array<double>, neighbours array<int>"
_VALID_VECTOR_CONDITION = """
    vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` is a regular table of ``(cell, shard, node, vec_ids, embedding, neighbours)``.

    Shards are numbered from 0 within each cell, and ``shard_counts`` holds the number of shards per cell.
    """

    nodes: DataFrame
    cells: VoronoiCells
    shard_counts: np.ndarray


def build_index(
    vectors: DataFrame,
    graph_params: GraphParams = GraphParams(),
    shard_vectors: int = VECTORS_PER_SHARD,
    max_cells: int = MAX_CELLS,
) -> GraphIndex:
    """Index all valid vectors in shards of about ``shard_vectors``. Duplicate vectors in a shard share one node.

    There are about as many cells as shards, up to ``max_cells``. Their centres are fitted on a hash-based sample of at
    most ``SAMPLES_PER_CELL`` vectors per cell.
    """
    valid_vectors = materialize(_clean_vectors(vectors))
    n_vectors = valid_vectors.count()
    cells = _fit_cells_on_sample(
        valid_vectors, n_vectors, min(max_cells, ceil(n_vectors / shard_vectors))
    )
    with_cell = valid_vectors.withColumn("cell", _assign_cell(cells))
    cell_sizes = _count_rows_per_cell(with_cell, cells)
    shard_counts = np.maximum(
        cell_sizes > 0, np.rint(cell_sizes / shard_vectors)
    ).astype(int)
    with_shard = with_columns(
        with_cell,
        shard=f"int(pmod(xxhash64(vec_id), {_cell_lookup_sql(shard_counts)}))",
    )
    with_task = with_columns(
        with_shard,
        task=f"{_cell_lookup_sql(shard_counts.cumsum() - shard_counts)} + shard",
    )
    by_shard = with_task.repartitionById(
        max(1, int(shard_counts.sum())), "task"
    ).groupBy("task", "length")
    return GraphIndex(
        materialize(
            by_shard.applyInArrow(
                lambda rows: _build_shard(rows, graph_params), _NODES_SCHEMA
            )
        ),
        cells,
        shard_counts,
    )


def search_index(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
    radius_factor: float = 1.0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest, excluding its own id.

    ``score`` is the exact distance in double precision, ranks start at 1, and ties go to the smaller id. A wider
    ``beam`` improves recall, which can be checked with ``measure_recall``.

    A cell is pruned if it is further away than ``radius_factor`` times the ``k``-th distance found in the query's own
    cell. At 1, pruning is lossless. Smaller values prune more cells at the cost of recall.
    """
    search_fn = partial(_beam_search, width=max(beam, k + 1))
    valid_queries = materialize(
        _clean_vectors(queries).withColumn("cell", _assign_cell(index.cells))
    )
    own_cell_results = materialize(
        _rank_top_k(
            _search_shards(index, valid_queries, k, block_queries, search_fn), k
        )
    )
    radii = own_cell_results.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", f"{literal(radius_factor)} * score AS radius"
    )
    with_radius = valid_queries.join(radii, "vec_id", "left")
    probes = materialize(
        with_radius.withColumn("cell", _cells_within_radius(index.cells))
    )
    other_cell_results = _search_shards(
        index, with_columns(probes, cell="explode(cell)"), k, block_queries, search_fn
    )
    return _rank_top_k(own_cell_results.drop("rank").union(other_cell_results), k)


def measure_recall(
    index: GraphIndex, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of ``results``, using a brute-force search over all indexed vectors as ground truth."""
    probes = with_columns(
        materialize(_clean_vectors(queries)),
        cell=f"explode(sequence(0, {len(index.shard_counts) - 1}))",
    )
    ground_truth = _rank_top_k(
        _search_shards(index, probes, k, QUERIES_PER_BLOCK, _exhaustive_search), k
    )
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        _VALID_VECTOR_CONDITION
    )
    return with_columns(
        aggregate(valid_vectors, ["vec_id"], embedding="min(embedding)"),
        length="size(embedding)",
    )


def _fit_cells_on_sample(
    valid_vectors: DataFrame, n_vectors: int, n_cells: int
) -> VoronoiCells:
    """Fit cells for the sample's most common dimension. Downsampling first avoids each task sending a full sample."""
    sample_size = max(1, n_cells) * SAMPLES_PER_CELL
    downsampled = valid_vectors.where(
        f"pmod(xxhash64(vec_id, 1), {max(1, n_vectors // (2 * sample_size))}) = 0"
    )
    sample = (
        downsampled.orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    matrices = [matrix for _, matrix in _group_by_dimension(sample)]
    return (
        fit_cells(max(matrices, key=len), n_cells)
        if matrices
        else VoronoiCells(np.empty((0, 0)))
    )


def _assign_cell(cells: VoronoiCells) -> Column:
    @arrow_udf("int")
    def find_cell(embeddings: pa.Array) -> pa.Array:
        cell_ids = np.zeros(len(embeddings), np.int32)
        for rows, vectors in _group_by_dimension(embeddings):
            cell_ids[rows] = cells.locate(vectors)
        return pa.array(cell_ids)

    return find_cell("embedding")


def _cells_within_radius(cells: VoronoiCells) -> Column:
    """Return the cells other than ``cell`` that lie within ``radius`` of each vector. A null radius is unbounded."""

    @arrow_udf("array<int>")
    def find_probe_cells(
        embeddings: pa.Array, cell_ids: pa.Array, radii: pa.Array
    ) -> pa.Array:
        probe_cells = {}
        for rows, vectors in _group_by_dimension(embeddings):
            probe_cells.update(
                zip(
                    rows,
                    cells.others_within(
                        vectors, cell_ids.to_numpy()[rows], radii.to_numpy()[rows]
                    ),
                )
            )
        return pa.array(
            [probe_cells[row].astype(np.int32) for row in range(len(embeddings))],
            pa.list_(pa.int32()),
        )

    return find_probe_cells(
        "embedding", "cell", expr("coalesce(radius, double('inf'))")
    )


def _count_rows_per_cell(df: DataFrame, cells: VoronoiCells) -> np.ndarray:
    counts = aggregate(df, ["cell"], n="count(*)").toArrow()
    return np.bincount(
        counts["cell"].to_numpy(), counts["n"].to_numpy(), len(cells.centres) + 1
    )


def _cell_lookup_sql(numbers: np.ndarray) -> str:
    return f"{literal(numbers.tolist())}[cell]"


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _list_array_to_matrix(embeddings.take(rows))


def _list_array_to_matrix(
    list_array: pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(dtype)
        .reshape(len(list_array), -1)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _normalize_to_float32(vectors: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Scale and centre by the shard's statistics, so that neither magnitude nor a common offset costs precision."""
    scale = np.abs(shard).max()
    return np.clip(
        vectors / scale - np.median(shard, axis=0) / scale, -1e15, 1e15
    ).astype(np.float32)


def _build_shard(rows: pa.Table, graph_params: GraphParams) -> pa.Table:
    vec_ids = rows["vec_id"].to_numpy()
    unique_vectors, inverse = np.unique(
        _list_array_to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(permutation)]
    node_ids = permutation[inverse.ravel()]
    id_offsets = np.cumsum([0, *np.bincount(node_ids)], dtype=np.int32)
    return pa.table(
        {
            "cell": rows["cell"][: len(vectors)],
            "shard": rows["shard"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                id_offsets, vec_ids[np.lexsort([vec_ids, node_ids])]
            ),
            "embedding": _matrix_to_list_array(vectors),
            "neighbours": _matrix_to_list_array(
                build_graph(_normalize_to_float32(vectors, vectors), graph_params)
            ),
        }
    )


def _search_shards(
    index: GraphIndex,
    probes: DataFrame,
    k: int,
    block_queries: int,
    search_fn: Callable,
) -> DataFrame:
    """Cogroup the queries probing each cell with its shards, and keep the top ``k`` candidates from ``search_fn``.

    A shard is replicated once per block of queries, and is not shuffled at all if no query probes its cell.
    """
    block_counts = np.ceil(
        _count_rows_per_cell(probes, index.cells) / block_queries
    ).astype(int)
    task_counts = block_counts * index.shard_counts
    task_offset, n_blocks, n_shards, n_tasks = map(
        _cell_lookup_sql,
        (
            task_counts.cumsum() - task_counts,
            block_counts,
            index.shard_counts,
            task_counts,
        ),
    )
    queries = with_columns(
        probes.where(f"{n_tasks} > 0"), shard=f"explode(sequence(0, {n_shards} - 1))"
    )
    nodes = with_columns(
        index.nodes.where(f"{n_tasks} > 0"),
        block=f"explode(sequence(0, {n_blocks} - 1))",
    )
    sides = with_columns(
        queries, block=f"pmod(hash(vec_id), {n_blocks})"
    ), with_columns(nodes, length="size(embedding)")
    keyed_sides = (
        with_columns(side, task=f"{task_offset} + block * {n_shards} + shard")
        for side in sides
    )
    queries, nodes = (
        side.repartitionById(max(1, int(task_counts.sum())), "task").groupBy(
            "task", "length"
        )
        for side in keyed_sides
    )
    return queries.cogroup(nodes).applyInArrow(
        lambda query_block, shard: _top_k_in_shard(
            query_block, shard.sort_by("node"), k, search_fn
        ),
        "query_id bigint, vec_id bigint, score double",
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = f"row_number() {over(['query_id'], 'score, vec_id')} AS rank"
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _beam_search(
    shard: pa.Table, vectors: np.ndarray, targets: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    points = _normalize_to_float32(vectors, vectors)
    targets = _normalize_to_float32(targets, vectors)
    beams = beam_search(
        points, _list_array_to_matrix(shard["neighbours"], np.int32), targets, width
    )
    return (beam[beam < len(points)] for beam in beams)


def _exhaustive_search(
    shard: pa.Table, vectors: np.ndarray, targets: np.ndarray
) -> Iterable[np.ndarray]:
    return [shard["node"].to_numpy()] * len(targets)


def _top_k_in_shard(
    query_block: pa.Table, shard: pa.Table, k: int, search_fn: Callable
) -> pa.Table:
    results = []
    if len(query_block) and len(shard):
        vectors = _list_array_to_matrix(shard["embedding"])
        targets = _list_array_to_matrix(query_block["embedding"])
        ids_by_node = shard["vec_ids"].to_pylist()
        for query_id, target, nodes in zip(
            query_block["vec_id"].to_pylist(),
            targets,
            search_fn(shard, vectors, targets),
        ):
            distances = np.linalg.norm(vectors[nodes] - target, axis=1)
            # Keep k + 1 nodes and k + 1 ids per node, because the query itself may be among them.
            is_nearest = distances <= np.sort(distances)[: k + 1][-1]
            candidates = zip(distances[is_nearest].tolist(), nodes[is_nearest].tolist())
            ranked = sorted(
                (score, vec_id)
                for score, node in candidates
                for vec_id in ids_by_node[node][: k + 1]
                if vec_id != query_id
            )
            results += (
                {"query_id": query_id, "vec_id": vec_id, "score": score}
                for score, vec_id in ranked[:k]
            )
    return pa.Table.from_pylist(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )
