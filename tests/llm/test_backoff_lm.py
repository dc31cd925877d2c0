"""Test sharded scoring against an in-memory reference implementation of Stupid Backoff."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm.backoff_lm import score_documents
from offblock.llm.packing import pack_counts, pack_hashes, unpack_counts, unpack_hashes
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)


def reference_scores(texts, order, backoff=0.4):
    padded_docs = [[None] * (order - 1) + (text or "").split() for text in texts]
    doc_counts = [
        Counter(
            tuple(words[end - size : end])
            for end in range(order, len(words) + 1)
            for size in range(order + 1)
        )
        + Counter((None,) * size for size in range(1, order) if len(words) >= order)
        for words in padded_docs
    ]
    total_counts = sum(doc_counts, Counter())

    def score(ngram, counts):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else backoff * score(ngram[1:], counts)
        )

    for doc_id, words in enumerate(padded_docs):
        counts, ngrams = total_counts - doc_counts[doc_id], [
            tuple(words[end - order : end]) for end in range(order, len(words) + 1)
        ]
        log_score = math.fsum(math.log(score(ngram, counts)) for ngram in ngrams)
        yield doc_id, len(ngrams), log_score, sum(not counts[ngram] for ngram in ngrams)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_leave_one_out_reference(spark, order):
    rng = random.Random(order)
    texts = [
        generate_text(rng, rng.randint(1, 80), rng.choice([4, 30, 3000]))
        for _ in range(120)
    ]
    texts += [texts[0]] * 60 + [
        text for text in EDGE_CASE_TEXTS if text is None or text.isascii()
    ]
    scores_df = score_documents(
        make_documents_df(spark, texts), order, chunk_bytes=3000
    )
    assert_same_rows(scores_df.drop("perplexity"), reference_scores(texts, order))


def test_scores_with_external_corpus_match_reference(spark):
    rng = random.Random(7)
    corpus_texts = [
        generate_text(rng, rng.randint(1, 60), rng.choice([4, 30])) for _ in range(40)
    ] + [None, ""]
    texts = [generate_text(rng, 40, vocab_size) for vocab_size in (4, 30, 3000)] + [
        corpus_texts[0],
        corpus_texts[0],
        None,
        "",
    ]
    scores_df = score_documents(
        make_documents_df(spark, texts),
        corpus=make_documents_df(spark, corpus_texts).select("text"),
        chunk_bytes=3000,
    )
    expected = [
        (doc_id, *next(reference_scores([text, *corpus_texts], 3))[1:])
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scores_df.drop("perplexity"), expected)


def test_empty_corpus_treats_all_words_as_unseen(spark):
    scores_df = score_documents(
        make_documents_df(spark, ["a b", "a b"]),
        order=2,
        corpus=make_documents_df(spark, []),
    )
    assert_same_rows(
        scores_df.drop("perplexity"),
        [(doc_id, 2, 2 * math.log(0.4), 2) for doc_id in range(2)],
    )


def test_known_scores_with_duplicate_rows_and_nulls(spark):
    rows = [(1, "A b, c"), (1, "A b, c"), (None, "a b d"), (2, None)]
    scores_df = score_documents(
        add_conflicting_columns(
            spark.createDataFrame(rows, "doc_id long, text string"), "chunk", "n_words"
        )
    )
    scores_by_id = collect_by_doc_id(scores_df)
    assert scores_df.count() == 4
    assert scores_by_id[1]["perplexity"] == pytest.approx(2 ** (1 / 3))
    assert scores_by_id[None]["log_score"] == pytest.approx(math.log(0.4 * 0.4 / 7))
    assert scores_by_id[2][1:] == (0, 0.0, None, 0)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("pack", "unpack"), [(pack_counts, unpack_counts), (pack_hashes, unpack_hashes)]
)
def test_pack_unpack_round_trips_each_row(pack, unpack):
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**47 + 5, 3])
    packed = pa.chunked_array([pack(values, [0, 3, 3, 7])])
    for row_index, expected in enumerate(np.split(values, [3, 3, 7])):
        assert unpack(packed[row_index : row_index + 1]).tolist() == expected.tolist()
