"""Test detection of edited copies of benchmark items against brute-force pairwise alignment."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock.llm import queries
from offblock.llm.alignment import GAP, MATCH, MISMATCH, align
from offblock.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    replace_random_words,
)

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for column, passage_word in enumerate(passage):
            diagonal_score = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(
                max(0, diagonal_score, prev_row[column + 1] + GAP, row[-1] + GAP)
            )
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == reference_alignment(item, passage)
    assert (
        alignment is None
        or reference_alignment(item, passage[alignment.start : alignment.end])
        == alignment.score
    )


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(0)
    boilerplate = "which of the following is true"
    items = [
        f"{boilerplate} {generate_text(rng, length)}" for length in (20, 30, 45, 60)
    ]
    words = items[2].split()
    copies = [
        replace_random_words(rng, item, edits) for item in items for edits in (0, 2, 4)
    ]
    copies += [" ".join(words[:20] + ["a", "b", "c"] + words[20:30] + words[34:])]
    copies += [" ".join(words[9:22]), " ".join(words[9:21])]
    copies += (
        [items[0]] * 70
        + [boilerplate] * 70
        + [f"{items[1]} {items[3]}", " ".join(reversed(words))]
    )
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {copy} {generate_text(rng, rng.randint(0, 40))}"
        for copy in copies
    ]
    scores = (
        (
            doc_id,
            item_id,
            reference_alignment(item.split(), text.split()),
            len(item.split()),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, item_id, score, length in scores
        if score >= min(length, 26)
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    matches_df = find_contamination(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        benchmark_df,
        ContaminationRule(always_rare=5),
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_finds_excerpts_regardless_of_document_frequency(spark):
    # The items and documents, including the edited excerpt, are synthetic test data.
    rng = random.Random(1)
    items = [generate_text(rng, 60), generate_text(rng, 200)]
    short_item, long_item = (item.split() for item in items)
    excerpts = [
        short_item[20:33],
        [*long_item[50:60], "edited", *long_item[61:71]],
        long_item[100:112],
    ]
    texts = [
        f"intro {' '.join(excerpt)} outro" for excerpt in excerpts for _ in range(1000)
    ]
    matches_df = find_contamination(
        make_documents_df(spark, texts),
        spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA),
    )
    expected_verbatim = [(doc_id, 0, 13 * MATCH) for doc_id in range(1000)]
    expected_edited = [
        (doc_id, 1, 20 * MATCH + MISMATCH) for doc_id in range(1000, 2000)
    ]
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "score"),
        expected_verbatim + expected_edited,
    )


def test_shared_passage_matches_every_item_containing_it(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 13)
    benchmark_df = spark.createDataFrame(
        [(item_id, f"{passage} {generate_text(rng, 47)}") for item_id in range(600)],
        ITEMS_SCHEMA,
    )
    matches_df = find_contamination(
        make_documents_df(spark, [f"{passage} {'filler ' * 300}{passage}"]),
        benchmark_df,
    )
    assert_same_rows(
        matches_df.select("item_id", "score", "start"),
        [(item_id, 13 * MATCH, 0) for item_id in range(600)],
    )


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    text = "🙂 Intro. ÉTÉ, two; three\nfour FIVE! outro"
    rows = [(1, text), (1, text), (None, text), (2, "too short")]
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "seed",
        "passages",
        "item_id",
    )
    items = [(7, "été two three four five")] * 2 + [
        (8, "too short"),
        (9, None),
        (10, ""),
        (None, text),
    ]
    benchmark_df = add_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA), "doc_id", "words"
    )
    (match,) = find_contamination(documents_df, benchmark_df).collect()
    assert (match["doc_id"], match["item_id"], match["similarity"]) == (1, 7, 1.0)
    assert text[match["start"] : match["end"]] == "ÉTÉ, two; three\nfour FIVE"
    assert_same_rows(
        drop_contaminated(documents_df, benchmark_df).select("doc_id", "text"), rows[2:]
    )


def test_empty_inputs_return_no_matches(spark):
    benchmark_df = spark.createDataFrame([(1, "a b c d e")], ITEMS_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert (
        find_contamination(
            make_documents_df(spark, ["a b c d e"]), benchmark_df.limit(0)
        ).collect()
        == []
    )


def test_query_flags_all_verbatim_copies_and_few_other_documents(spark, sample_dir):
    items = [
        row["text"]
        for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    documents_by_id = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents")
    )
    verbatim_ids = {
        doc_id
        for doc_id, row in documents_by_id.items()
        if any(item in row["text"] for item in items)
    }
    flags_by_id = collect_by_doc_id(queries.benchmark_contamination(spark, sample_dir))
    flagged_ids = {doc_id for doc_id, row in flags_by_id.items() if row["contaminated"]}
    assert flags_by_id.keys() == documents_by_id.keys()
    assert verbatim_ids <= flagged_ids
    assert 0 < len(flagged_ids) < 2 * len(verbatim_ids)
