"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql import functions as F

from offblock.llm.edit_distance import (
    banded_edit_distance,
    edit_profile,
    may_be_within_distance,
)
from offblock.llm.line_dedup import dedupe_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
    add_typos,
)


def brute_force_line_dedup(spark, texts, max_edits, min_length):
    distinct_lines = list(
        dict.fromkeys(
            line.strip(" ") for text in texts for line in (text or "").split("\n")
        )
    )
    long_lines_df = spark.createDataFrame(
        [row for row in enumerate(distinct_lines) if len(row[1]) >= min_length],
        "at int, line string",
    )
    join_condition = (F.col("earlier") < F.col("at")) & (
        F.levenshtein("line", "other", max_edits) >= 0
    )
    candidates_df = F.broadcast(long_lines_df.toDF("earlier", "other"))
    near_duplicates = {
        row["line"]
        for row in long_lines_df.join(
            candidates_df, join_condition, "left_semi"
        ).collect()
    }
    seen = set()
    for doc_id, text in enumerate(texts):
        kept_lines, statuses = [], []
        for line in (text or "").split("\n"):
            key = line.strip(" ")
            statuses.append(
                "blank"
                if not line.strip()
                else (
                    "exact"
                    if key in seen
                    else "near" if key in near_duplicates else "new"
                )
            )
            kept_lines += [line] * (statuses[-1] in ("blank", "new"))
            seen.add(key)
        counts = (
            len(statuses) - statuses.count("blank"),
            statuses.count("exact"),
            statuses.count("near"),
        )
        yield doc_id, text and "\n".join(kept_lines), *counts


@pytest.mark.parametrize(("max_edits", "min_length"), [(1, 8), (2, 30), (3, 16)])
def test_dedupe_lines_matches_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    originals = [generate_text(rng, 30)[:length] for length in range(6, 130)]
    lines = [
        add_typos(rng, line, rng.randint(0, max_edits))
        for line in originals
        for _ in range(4)
    ]
    cluster = [
        add_typos(rng, originals[60], rng.randint(1, max_edits + 2)) for _ in range(150)
    ]
    lines += (
        cluster
        + [add_typos(rng, line, max_edits) for line in cluster[:50]]
        + ["  menu ", "menu", "", "\t"] * 40
    )
    lines += [add_typos(rng, "ab" * 24, rng.randint(0, 6), "ab") for _ in range(60)]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ] + EDGE_CASE_TEXTS[:5]
    expected = list(brute_force_line_dedup(spark, texts, max_edits, min_length))
    assert sum(row[-1] for row in expected) > 100
    assert_same_rows(
        dedupe_lines(
            make_documents_df(spark, texts), max_edits, min_length, block_lines=16
        ),
        expected,
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_matches_levenshtein_and_prefilter_has_no_false_negatives(
    spark, limit
):
    rng = random.Random(limit)
    texts = ["".join(rng.choices("ab🙂 ", k=rng.randint(0, 24))) for _ in range(1500)]
    pairs = [
        (text, add_typos(rng, text, rng.randint(0, limit + 3), "ab🙂 "))
        for text in texts
    ]
    left, right = F.col("one"), F.col("other")
    distances_df = spark.createDataFrame(
        [*pairs, (None, "a")], "one string, other string"
    ).select(
        F.levenshtein(left, right),
        banded_edit_distance(left, right, limit),
        may_be_within_distance(edit_profile(left), edit_profile(right), limit),
    )
    for distance, banded_distance, is_candidate in distances_df.collect():
        assert banded_distance == (distance and min(distance, limit + 1))
        assert is_candidate or distance is None or distance > limit


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = "y" * 60_000
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "a\na"),
        (2, "b\n\nc"),
        (3, None),
        (4, long_line),
        (5, f"z{long_line}z"),
    ]
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "row",
        "lines",
        "verdict",
        "n_near",
    )
    result_df = dedupe_lines(documents_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "lines",
        "verdict",
        "n_near",
        "n_lines",
        "n_exact",
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_exact", "n_near"),
        [(1, "a\nb", 2, 0, 0)] * 2
        + [
            (None, "a\na", 2, 0, 0),
            (2, "\nc", 2, 1, 0),
            (3, None, 0, 0, 0),
            (4, long_line, 1, 0, 0),
            (5, "", 1, 0, 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(make_documents_df(spark, [])).collect() == []
