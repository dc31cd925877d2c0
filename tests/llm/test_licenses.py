"""Test exact and fuzzy matching of license notices within their edit distance limits."""

import random

import pytest

from offblock.llm import queries
from offblock.llm.licenses import LicenseNotice, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    run_reference_sql,
    add_typos,
)


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for row_index, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [row_index]
        for column, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (pattern_char != text_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_seeded_search_matches_brute_force(spark):
    rng = random.Random(0)
    notice = LicenseNotice("gpl", "gnu general public license", 3)
    noisy_phrases = (
        add_typos(rng, f" {notice.phrase} ", rng.randint(0, 5), "xé東 e")
        for _ in range(600)
    )
    texts = [
        generate_text(rng, rng.randint(0, 3))
        + phrase
        + generate_text(rng, rng.randint(0, 3))
        for phrase in noisy_phrases
    ]
    results_by_id = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts), [notice])
    )
    for doc_id, text in enumerate(texts):
        edits = min_substring_edit_distance(
            f" {notice.phrase} ", f" {' '.join(text.split())} "
        )
        assert [match["edits"] for match in results_by_id[doc_id]["notices"]] == [
            edits
        ] * (edits <= 3), text


CASES = {
    "é🙂 Released UNDER the\nMIT-License.": [("mit", 0, 2, "UNDER the\nMIT-License")],
    "under teh MIT license": [("mit", 2, 0, "under teh MIT license")],
    "cc by nc cc by nc": [
        ("cc-by-nc", 0, 0, "cc by nc"),
        ("cc-by-nc", 0, 3, "cc by nc"),
    ],
    "Apache Licence, Version 2.0": [("apache-2", 1, 0, "Apache Licence, Version 2")],
    "under the MPL license": [("mpl", 0, 0, "under the MPL license")],
    "Apache License, Version 1.1 or Apache License Version 21": [],
    "acc by nc, cc by ncé, cc by n": [],
} | {text: [] for text in EDGE_CASE_TEXTS}


def test_reports_label_edit_distance_word_offset_and_span(spark):
    results_by_id = collect_by_doc_id(
        scan_licenses(
            add_conflicting_columns(
                make_documents_df(spark, CASES), "notices", "n_words"
            )
        )
    )
    for doc_id, (text, expected) in enumerate(CASES.items()):
        notices = results_by_id[doc_id]["notices"]
        assert [
            (n["label"], n["edits"], n["word"], text[n["start"] : n["end"]])
            for n in notices
        ] == expected


def test_preserves_all_rows(spark):
    documents_df = spark.createDataFrame(
        [(None, "a-b"), (None, "a-b")], "doc_id long, text string"
    )
    assert scan_licenses(documents_df).collect() == [(None, "a-b", 2, [])] * 2
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("phrase", "edits"), [("Upper case", 0), ("two  spaces", 0), ("short", 2)]
)
def test_rejects_invalid_notices(phrase, edits):
    with pytest.raises(ValueError, match="lower-case words"):
        LicenseNotice("label", phrase, edits)


def test_query_exact_phrase_counts_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "exact_license_phrases")
    assert_same_rows(
        queries.license_labels(spark, sample_dir).select(*expected.column_names),
        expected,
    )
