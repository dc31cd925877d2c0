"""Test that prefiltering with a Bloom filter does not change join results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offblock.llm import bloom
from tests.comparing import assert_same_rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(22_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = bloom.BloomFilter.of(hashes_df.filter("id < 2000").select("hash"))
    might_contain = bloom_filter.passes(
        hashes_df.orderBy("id").toArrow()["hash"].to_numpy()
    )
    assert might_contain[:2000].all()
    assert np.mean(might_contain[2000:]) < 0.002


@pytest.mark.parametrize("max_cells", [1, 1 << 20], ids=["overfull", "roomy"])
def test_semi_and_anti_joins_are_exact(spark, monkeypatch, max_cells):
    monkeypatch.setattr(bloom, "_MAX_CELLS", max_cells)
    rows = [("a", doc_id) for doc_id in [*range(900), 3, 4, None]]
    documents_df = spark.createDataFrame(rows, "text string, doc_id int")
    ids_df = spark.range(0, 900, 3).toDF("doc_id")
    assert_same_rows(
        bloom.anti_join_documents(documents_df, ids_df),
        [row for row in rows if row[1] not in range(0, 900, 3)],
    )
    assert bloom.semi_join_documents(documents_df, ids_df).count() == 301
