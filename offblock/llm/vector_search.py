"""Exact top-k vector search, pruned by segment statistics at several resolutions.

Split two vectors into the same segments of L components, each with a mean m and a standard deviation s. Then

    |x - q|^2  >=  L * sum((m_x - m_q)^2 + (s_x - s_q)^2)

and the bound tightens as the segments shrink (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by
Nonlinear Embedding", 2012). The statistics preserve a vector's norm, so their inner product is likewise an upper bound
on that of the vectors. A candidate is pruned at the first resolution whose bound can't reach the query's current k-th
best score, and only the remaining candidates are scored exactly.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is searched independently. Nothing
is broadcast, so both sides can be arbitrarily large.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from offblock.llm.batches import arrow_to_numpy
from offblock.llm.tiles import explode_blocks, assign_block
from offblock.llm.words import positions_within_groups

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# Squared norm limits that prevent score overflow, for integer and floating-point components respectively.
_MAX_INTEGER_NORM = 2.0**60
_MAX_FLOAT_NORM = 1e300
_ROWS_PER_STEP = 512
_COMPONENTS_PER_GATHER = 1 << 17


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 2048,
    vector_block: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product
    (descending) or the squared Euclidean distance (ascending). It is an exact integer if both sides have integer
    components. Ties are broken by the smaller ``vec_id``, and self-matches (same id) are excluded.

    Rows are dropped if their id or vector is null, or if a component is null, non-finite, or large enough to
    overflow a score. Shorter vectors are zero-padded, and rows are deduplicated by id. If either input is empty,
    so is the result. Each task holds roughly one block from each side in memory.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN) or k < 1:
        raise ValueError(
            f"need a k of at least 1, and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    )
    sql_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    num_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    num_vector_blocks = max(math.ceil(vectors.count() / vector_block), 1)

    def assign_tiles(df: DataFrame, tile_row: Column, tile_column: Column) -> DataFrame:
        return _filter_valid_vectors(df, sql_type).select(
            "*", tile_row.alias("row"), tile_column.alias("column")
        )

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_block(query_table, vector_table, k, metric, segment_lengths)

    tiled_queries = assign_tiles(
        queries, assign_block("id", num_query_blocks), explode_blocks(num_vector_blocks)
    )
    tiled_vectors = assign_tiles(
        vectors, explode_blocks(num_query_blocks), assign_block("id", num_vector_blocks)
    )
    tile_top_k = (
        tiled_queries.groupBy("row", "column")
        .cogroup(tiled_vectors.groupBy("row", "column"))
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {sql_type}")
    )
    score_order = F.desc("score") if metric == INNER_PRODUCT else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled so their inner products bound the rows'."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _filter_valid_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    """Keep rows with a non-null id and a squared norm below the overflow limit.

    Null and NaN components propagate to the norm and fail the check too, as Spark orders NaN above every number.
    """
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    is_within_limit = squared_norm < (
        _MAX_INTEGER_NORM if sql_type == "long" else _MAX_FLOAT_NORM
    )
    return df.filter(F.col("vec_id").isNotNull() & is_within_limit).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{sql_type}>").alias("vector"),
    )


def _search_block(
    query_table: pa.Table,
    vector_table: pa.Table,
    k: int,
    metric: str,
    segment_lengths: Sequence[int],
) -> pa.Table:
    """Return the top ``k`` matches in one block of vectors for each query in one block of queries.

    Both metrics maximize a gain of ``2 * <q, x> - cost(x)``, where the cost is 0 or the squared norm.
    """
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (query_table, vector_table)
    )
    (query_ids, queries), (vector_ids, vectors) = _block_to_matrix(
        query_table, dim
    ), _block_to_matrix(vector_table, dim)
    query_sq_norms, vector_sq_norms = (
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, vectors)
    )
    costs = vector_sq_norms * (metric == EUCLIDEAN)
    stats_by_level = [
        (segment_statistics(queries, length), segment_statistics(vectors, length))
        for length in segment_lengths
    ]
    tolerance = 1e-9 * (query_sq_norms + vector_sq_norms.max(initial=0))

    query_rows = np.zeros(0, np.int64)
    vector_rows = np.zeros(0, np.int64)
    gains = np.zeros(0, vectors.dtype)
    kth_best_gain = np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        thresholds = ((kth_best_gain - tolerance)[:, None] + costs[chunk]) / 2
        candidate_mask = query_ids[:, None] != vector_ids[chunk]
        for query_stats, vector_stats in stats_by_level:
            _prune_candidates(
                candidate_mask, query_stats, vector_stats[chunk], thresholds
            )

        new_query_rows, new_vector_rows = np.nonzero(candidate_mask)
        products = _pairwise_dot_products(
            queries, vectors[chunk], new_query_rows, new_vector_rows
        )
        meets_threshold = products >= thresholds[new_query_rows, new_vector_rows]
        new_query_rows = new_query_rows[meets_threshold]
        new_vector_rows = new_vector_rows[meets_threshold] + start
        query_rows = np.append(query_rows, new_query_rows)
        vector_rows = np.append(vector_rows, new_vector_rows)
        gains = np.append(gains, 2 * products[meets_threshold] - costs[new_vector_rows])

        order = np.lexsort((vector_rows, -gains, query_rows))
        ranks = positions_within_groups(np.bincount(query_rows, minlength=len(queries)))
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        kth_best_gain[query_rows[kth_best]] = gains[kth_best]
        query_rows = query_rows[top_k]
        vector_rows = vector_rows[top_k]
        gains = gains[top_k]

    differences = queries[query_rows] - vectors[vector_rows]
    operands = (
        (queries[query_rows], vectors[vector_rows])
        if metric == INNER_PRODUCT
        else (differences, differences)
    )
    return pa.table(
        {
            "query_id": query_ids[query_rows],
            "vec_id": vector_ids[vector_rows],
            "score": np.einsum("ij,ij->i", *operands),
        }
    )


def _block_to_matrix(block: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct ids in ascending order and a matrix of their zero-padded vectors, one per row."""
    lengths = arrow_to_numpy(pc.list_value_length(block["vector"]))
    values = arrow_to_numpy(pc.list_flatten(block["vector"]))
    vectors = np.zeros((len(block), dim), values.dtype)
    vectors[np.arange(dim) < lengths[:, None]] = values
    ids, first_indices = np.unique(arrow_to_numpy(block["id"]), return_index=True)
    return ids, vectors[first_indices]


def _prune_candidates(
    candidate_mask: np.ndarray,
    query_stats: np.ndarray,
    vector_stats: np.ndarray,
    thresholds: np.ndarray,
) -> None:
    """Clear pairs whose upper bound is below the threshold, in place. A matrix product is faster for a dense mask."""
    if 32 * np.count_nonzero(candidate_mask) > candidate_mask.size:
        candidate_mask &= query_stats @ vector_stats.T >= thresholds
    else:
        pairs = np.nonzero(candidate_mask)
        candidate_mask[pairs] = (
            _pairwise_dot_products(query_stats, vector_stats, *pairs)
            >= thresholds[pairs]
        )


def _pairwise_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(left_rows), left.dtype)
    chunk_size = _COMPONENTS_PER_GATHER // left.shape[1] + 1
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return products
