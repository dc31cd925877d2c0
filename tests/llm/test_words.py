"""Check vectorized word operations against plain Python string handling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm.batches import add_text_columns, select_docs_with_id, slice_by_size
from offblock.llm.fitting import bounded_sample, minimize
from offblock.llm.words import Words, ngram_hashes

TEXTS = st.lists(st.none() | st.text("aAb \t\n\x00\x1cé東🙂", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_only_for_equal_ngrams(texts, ngram_size):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    tokenized = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    ngrams = [
        tuple(tokens[max(end - ngram_size, 0) : end])
        for tokens in tokenized
        for end in range(1, len(tokens) + 1)
    ]
    hashes = ngram_hashes(words.hashes(), words.counts, ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 41


def test_case_folding_preserves_character_offsets():
    text = "İİ 🙂, ẞ Wort"
    words = Words.folded(pa.array(["é", text]))
    start, end = words.code_points(1, np.array([words.starts[-1], words.ends[-1]]))
    assert text[start:end] == "Wort"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300), max_size=40))
def test_slice_by_size_covers_all_items_within_budget(sizes):
    batches = [
        sizes[batch_slice]
        for batch_slice in slice_by_size(np.array(sizes, np.int64), 100)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(batch and sum(batch[:-1]) <= 100 for batch in batches)


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert np.allclose(minimize(rosenbrock, np.zeros(2), 200), 1, atol=1e-3)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    first_sample, second_sample = (
        bounded_sample(ids_df.repartition(num_partitions), 40).collect()
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample
    assert len(first_sample) == 40


def test_invalid_utf8_reaches_operators_as_replacement_characters(spark):
    # The text is deliberately corrupted for the test.
    documents_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    output_type = pa.struct([("seen", pa.string())])
    result_df = add_text_columns(
        documents_df,
        lambda texts: pa.array([(text,) for text in texts.to_pylist()], output_type),
        output_type,
    )
    assert (
        result_df.first()["seen"]
        == select_docs_with_id(documents_df).toArrow()["text"][0].as_py()
        == "a\ufffdb"
    )
