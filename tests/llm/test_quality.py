"""Test the quality grade model on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offblock.llm import queries
from offblock.llm.quality import fit_grade_model, grade_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = [1, 2, 4, 5]


def generate_rated_texts(seed, count):
    """Return synthetic texts and their grades, with more "SPAM" tokens at lower grades."""
    rng = random.Random(seed)
    grades = rng.choices(GRADES, k=count)
    return [
        generate_text(rng, 100) + " SPAM!!" * {1: 60, 2: 20, 4: 4, 5: 0}[grade]
        for grade in grades
    ], grades


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = generate_rated_texts(0, 400)
    edge_case_rows = [(0, 9), (None, 1), (1, None), (9999, 7)]
    ratings_df = add_conflicting_columns(
        spark.createDataFrame(list(enumerate(grades)) + edge_case_rows, RATINGS_SCHEMA),
        "text",
    )
    return fit_grade_model(
        add_conflicting_columns(make_documents_df(spark, texts), "grade"),
        ratings_df,
        max_rows=300,
    )


def test_predicts_held_out_grades(spark, model):
    texts, grades = generate_rated_texts(1, 200)
    predictions = collect_by_doc_id(
        grade_documents(make_documents_df(spark, texts), model, min_grade=4)
    )
    assert (
        np.mean(
            [
                abs(predictions[doc_id]["expected_grade"] - grade)
                for doc_id, grade in enumerate(grades)
            ]
        )
        < 0.1
    )
    assert [predictions[doc_id]["kept"] for doc_id in range(200)] == [
        grade >= 4 for grade in grades
    ]


def test_generalizes_from_few_ratings_to_unseen_toxic_word_variants(spark):
    rng = random.Random(3)

    # Synthetic test data: grade 0 is a table of numbers, and grade 1 has three random variants of an invented slur.
    def generate_text_for_grade(grade):
        if grade == 0:
            return " | ".join(str(rng.randrange(1000)) for _ in range(60))
        return generate_text(rng, 150) + "".join(
            f" zorg{generate_text(rng, 1)}" for _ in range(3 * (grade == 1))
        )

    grades = rng.choices([0, 1, 2], [2, 1, 7], k=600)
    documents_df = make_documents_df(spark, map(generate_text_for_grade, grades))
    fitted_model = fit_grade_model(
        documents_df,
        spark.createDataFrame(list(enumerate(grades[:200])), RATINGS_SCHEMA),
    )
    predictions = collect_by_doc_id(
        grade_documents(documents_df, fitted_model, min_grade=2)
    )
    assert [predictions[doc_id]["kept"] for doc_id in range(200, 600)] == [
        grade == 2 for grade in grades[200:]
    ]


def test_rejects_single_word_repetition_for_unseen_words(spark):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 100) if doc_id % 4 else f"{generate_text(rng, 1)} " * 100
        for doc_id in range(200)
    ]
    ratings_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)], RATINGS_SCHEMA
    )
    fitted_model = fit_grade_model(make_documents_df(spark, texts), ratings_df)
    tail_probs = fitted_model.tail_probabilities(
        pa.array(["Buy, " * 100, "Ç " * 3000, generate_text(rng, 100)])
    )
    assert (tail_probs[:, 1] > 0.5).tolist() == [False, False, True]


def test_parameters_are_finite_when_a_grade_has_only_empty_texts(spark):
    ratings_df = spark.createDataFrame([(0, 0), (1, 0), (2, 1)], RATINGS_SCHEMA)
    fitted_model = fit_grade_model(
        make_documents_df(spark, [None, "", "some words"]), ratings_df
    )
    assert np.isfinite(np.append(fitted_model.weights, fitted_model.thresholds)).all()


def test_thresholds_and_tail_probabilities_are_monotonic(model):
    tail_probs = model.tail_probabilities(
        pa.array(generate_rated_texts(2, 50)[0] + EDGE_CASE_TEXTS)
    )
    assert model.grades.tolist() == GRADES
    assert (np.diff(model.thresholds) > 0).all()
    assert (tail_probs[:, 0] == 1).all()
    assert (np.diff(tail_probs) <= 0).all()


def test_preserves_all_rows_and_marks_blank_texts_as_not_kept(spark, model):
    documents_df = spark.createDataFrame(
        [(None, None), (1, " "), (1, " ")], "doc_id long, text string"
    )
    assert [
        row["kept"]
        for row in grade_documents(
            add_conflicting_columns(documents_df, "kept"), model, 1
        ).collect()
    ] == [False] * 3
    assert grade_documents(make_documents_df(spark, []), model, 1).collect() == []


def test_handles_single_grade_and_empty_ratings(spark):
    documents_df = make_documents_df(spark, ["a", None])
    constant_model = fit_grade_model(
        documents_df, spark.createDataFrame([(0, 3), (1, 3)], RATINGS_SCHEMA)
    )
    assert collect_by_doc_id(grade_documents(documents_df, constant_model, 3))[0][
        2:
    ] == (3.0, 1.0, True)
    assert collect_by_doc_id(grade_documents(documents_df, constant_model, 4))[0][
        2:
    ] == (3.0, 0.0, False)
    empty_model = fit_grade_model(
        documents_df, spark.createDataFrame([], RATINGS_SCHEMA)
    )
    assert collect_by_doc_id(grade_documents(documents_df, empty_model, 3))[0][2:] == (
        None,
        None,
        True,
    )


def test_query_rejects_low_quality_and_keeps_clean_held_out_documents(
    spark, sample_dir, tmp_path
):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.filter(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    rows = (
        queries.quality_grades(spark, str(tmp_path))
        .join(labels_df.filter(is_held_out), "doc_id")
        .collect()
    )
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) < 0.1
    assert (
        np.mean([row["kept"] for row in rows if row["quality"] and not row["toxic"]])
        > 0.95
    )
