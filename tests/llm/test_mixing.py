"""Test that the source mix meets its targets, stays balanced throughout and preserves document text."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offblock.llm import queries
from offblock.llm.mixing import (
    document_sizes,
    golden_ratio_sequence,
    add_segment_text,
    plan_mix,
    source_targets,
    summarize_sampled_words,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns, generate_text, run_reference_sql

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["web"] * 150 + ["books"] * 40 + [None] * 8 + ["tiny"] * 2
    rows = [
        (doc_id, source, generate_text(rng, 25) + "\n" + generate_text(rng, 25))
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        rows[0],
        (None, "web", "no id"),
        (900, "empty", None),
        (901, "web", " "),
    ]
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, SCHEMA), "size", "slot", "words"
    )
    weights = [
        ("web", 1),
        ("books", 3),
        (None, 1),
        ("tiny", 2),
        ("empty", 5),
        ("absent", 1),
    ]
    sizes_df = document_sizes(documents_df)
    targets_df = source_targets(
        sizes_df, spark.createDataFrame(weights, "source string, weight int")
    )
    return (
        documents_df,
        sizes_df,
        targets_df,
        plan_mix(sizes_df, targets_df, block_words=16),
    )


def test_excess_from_capped_sources_is_redistributed_by_weight(corpus):
    expected = [
        ("web", 7500, 2500.0),
        ("books", 2000, 6000.0),
        (None, 400, 1200.0),
        ("tiny", 100, 300.0),
    ]
    assert_same_rows(corpus[2], [*expected, ("empty", 0, 0.0)])


def test_slots_follow_golden_ratio_sequence_and_every_prefix_is_balanced(corpus):
    slots = sorted(corpus[3].groupBy("slot", "source").agg(F.sum("n_words")).collect())
    shares = {"books": 0.6, "tiny": 0.03, "web": 0.25, None: 0.12}
    slot_counts = Counter()
    assert len(slots) == len({slot for slot, _, _ in slots}) == 375 + 19 + 157 + 75
    assert [
        sum(n_words for _, source, n_words in slots if source == name)
        for name in shares
    ] == [6000, 300, 2500, 1200]
    assert sum(n_words != 16 for _, _, n_words in slots) <= len(shares)
    for slot, source, _ in slots:
        point = (slot + 1) * (5**0.5 - 1) / 2 % 1
        assert (
            source
            == list(shares)[sum(point >= boundary for boundary in (0.6, 0.63, 0.88))]
        )
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - share * (slot + 1)) < 4
            for name, share in shares.items()
        )


def test_skewed_sources_meet_targets_at_max_block_size(spark):
    rows = [(doc_id, "web", 100_000) for doc_id in range(1400)]
    rows += [(-1, "notes", 200), (-2, "poems", 1000), (-3, None, 1)]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets_df = source_targets(sizes_df, queries.rotating_weights(sizes_df))
    slots = (
        plan_mix(sizes_df, targets_df)
        .groupBy("slot", "source")
        .agg(F.sum("n_words"))
        .collect()
    )
    words_by_source = Counter()
    for _, source, n_words in slots:
        words_by_source[source] += n_words
    assert words_by_source == {
        "notes": 600,
        "poems": 3000,
        None: 3,
        "web": 140_001_201 - 3603,
    }
    assert max(n_words for _, _, n_words in slots) == 2048
    assert len({slot for slot, _, _ in slots}) == len(slots)


def test_concatenated_segments_reconstruct_documents(corpus):
    documents_df, _, _, segments_df = corpus
    texts_by_id = {row["doc_id"]: row["text"] for row in documents_df.collect()}
    parts_by_doc_epoch = {}
    for segment in (
        add_segment_text(documents_df, segments_df)
        .orderBy("slot", "position")
        .collect()
    ):
        parts_by_doc_epoch.setdefault((segment["doc_id"], segment["epoch"]), []).append(
            segment["text"]
        )
    assert all(
        texts_by_id[doc_id].startswith("".join(parts))
        for (doc_id, _), parts in parts_by_doc_epoch.items()
    )
    assert (
        sum(
            texts_by_id[doc_id] != "".join(parts)
            for (doc_id, _), parts in parts_by_doc_epoch.items()
        )
        <= 4
    )
    assert max(epoch for _, epoch in parts_by_doc_epoch) == 2


def test_plan_depends_on_seed_but_not_partitioning(corpus):
    _, sizes_df, targets_df, segments_df = corpus
    baseline_plan = set(segments_df.collect())
    assert (
        set(plan_mix(sizes_df.repartition(5), targets_df, 16).collect())
        == baseline_plan
    )
    assert set(plan_mix(sizes_df, targets_df, 16, seed=1).collect()) != baseline_plan


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a", None)], [(1, "a", "word " * 200_000)]],
    ids=["none", "null", "long"],
)
def test_empty_and_single_document_corpora(spark, rows):
    sizes_df = document_sizes(spark.createDataFrame(rows, SCHEMA))
    targets_df = source_targets(sizes_df, queries.rotating_weights(sizes_df))
    summary = (
        summarize_sampled_words(sizes_df, targets_df, plan_mix(sizes_df, targets_df))
        .select("size", "target", "taken")
        .collect()
    )
    assert summary == [(len((text or "").split()),) * 3 for _, _, text in rows]


def test_golden_ratio_sequence_is_precise_for_large_indexes(spark):
    index = 10**11 + 7
    (point,) = (
        spark.range(index, index + 1).select(golden_ratio_sequence(F.col("id"))).first()
    )
    assert point == pytest.approx(
        float(index * (Decimal(5).sqrt() - 1) / 2 % 1), abs=1e-6
    )


def test_query_meets_reference_sql_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(
        mix.select(["doc_id", "size", "source_size", "target"]),
        run_reference_sql(sample_dir, "source_targets"),
    )
    assert all(row["taken"] <= 3 * row["size"] for row in mix.to_pylist())
    for source_totals in (
        mix.group_by(["source", "target"]).aggregate([("taken", "sum")]).to_pylist()
    ):
        assert source_totals["taken_sum"] == pytest.approx(
            source_totals["target"], rel=0.005
        )
