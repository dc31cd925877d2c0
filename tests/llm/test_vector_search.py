"""Test that pruned nearest-neighbour search returns the same results as brute-force search."""

import numpy as np
import pytest

from offblock.llm import queries
from offblock.llm.vector_search import (
    EUCLIDEAN,
    INNER_PRODUCT,
    nearest_neighbours,
    segment_statistics,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns, run_reference_sql


@pytest.mark.parametrize(
    ("metric", "kind"),
    [(INNER_PRODUCT, "long"), (EUCLIDEAN, "long"), (EUCLIDEAN, "double")],
)
def test_search_matches_brute_force(spark, metric, kind):
    rng = np.random.default_rng(0)
    vectors = (
        rng.integers(-4, 5, (3000, 21))
        if kind == "long"
        else rng.normal(size=(3000, 21))
    )
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"vec_id long, embedding array<{kind}>"
    )
    expected = []
    for query_id in range(0, 3000, 50):
        inner_products = vectors @ vectors[query_id]
        squared_distances = np.square(vectors - vectors[query_id]).sum(axis=1)
        scores, sort_keys = (
            (inner_products, -inner_products)
            if metric == INNER_PRODUCT
            else (squared_distances, squared_distances)
        )
        top_ids = [
            vec_id
            for vec_id in np.argsort(sort_keys, kind="stable").tolist()
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        4,
        metric,
        query_block=25,
        vector_block=1500,
    )
    assert_same_rows(neighbours_df, expected)


def test_upper_bounds_hold_and_tighten_with_shorter_segments():
    vectors = np.random.default_rng(1).normal(size=(40, 30))
    stats_by_level = [
        segment_statistics(vectors, segment_length) for segment_length in (16, 4, 2)
    ]
    upper_bounds = [stats @ stats.T for stats in stats_by_level]
    assert (np.diff([*upper_bounds, vectors @ vectors.T], axis=0) <= 1e-9).all()


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (8, [1e200]),
        (None, [9.0]),
    ]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<double>"
        ),
        "row",
        "id",
    )
    expected = [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_same_rows(nearest_neighbours(vectors_df, vectors_df, 5), expected)
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.top_inner_products(spark, sample_dir),
        run_reference_sql(sample_dir, "top_inner_products"),
    )
