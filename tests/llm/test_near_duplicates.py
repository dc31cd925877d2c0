"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import queries
from offblock.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicates,
)
from offblock.llm.shingles import CirculantMinHash, ShingleSets
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    run_reference_sql,
    replace_random_words,
)


def brute_force_near_duplicates(texts, rule):
    tokenized_docs = [(text or "").encode().lower().split() for text in texts]
    shingle_size = rule.shingle_words
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_docs
    ]
    group_ids = list(range(len(texts)))
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        if left_set and len(left_set & right_set) >= Fraction(
            str(rule.threshold)
        ) * len(left_set | right_set):
            min_id, max_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def test_groups_match_brute_force_near_threshold(spark):
    rng = random.Random(1)
    original = generate_text(rng, 120)
    cluster = [
        replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(120)
    ]
    variants = [
        replace_random_words(rng, text, rng.randint(1, 3)) for text in cluster[:60]
    ]
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 2))
    words = [f"w{i}" for i in range(22)]
    boundary_texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    short_texts = ["Two Words", "two\twords", "two words three", "É", "é"]
    texts = (
        cluster
        + variants
        + chain
        + boundary_texts
        + short_texts
        + 2 * EDGE_CASE_TEXTS
        + [cluster[0]] * 100
    )
    rng.shuffle(texts)
    rule = NearDuplicateRule(shingle_words=3, threshold=0.85, block_weight=20_000)
    groups_df = find_near_duplicates(
        add_conflicting_columns(
            make_documents_df(spark, texts), "bucket", "kept", "n_shingles"
        ),
        rule,
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(texts, rule))


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        run_reference_sql(sample_dir, "near_duplicate_groups"),
    )


def test_drop_preserves_columns_repeated_rows_and_null_ids(spark):
    rows = [
        (1, "a b", "p"),
        (1, "a b", "p"),
        (2, "A  B", "q"),
        (None, "a b", "r"),
        (3, None, None),
        (4, None, None),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert_same_rows(drop_near_duplicates(documents_df), rows[:2] + rows[3:])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signatures_are_minima_of_circularly_shifted_permutation():
    minhash = CirculantMinHash(coordinates=7, seed=3)
    shingle_sets = ShingleSets.of(pa.array([generate_text(random.Random(2), 3000)]), 3)
    elements = minhash.sigma[shingle_sets[0] >> np.uint64(44)]
    assert sorted(minhash.pi) == sorted(minhash.sigma) == list(range(1 << 20))
    assert minhash.signatures(shingle_sets)[0].tolist() == [
        np.roll(minhash.pi, shift)[elements].min() for shift in range(1, 8)
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    words = [str(i) for i in range(300)]
    shingle_sets = ShingleSets.of(
        pa.array([" ".join(words[:250]), " ".join(words[50:])]), 1
    )
    left_signature, right_signature = CirculantMinHash(
        coordinates=2000, seed=0
    ).signatures(shingle_sets)
    assert np.mean(left_signature == right_signature) == pytest.approx(2 / 3, abs=0.04)
