"""Test the conditional random field (CRF) against brute-force enumeration, and the scanner on held-out texts.

All credentials in this file are fake test data.
"""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from offblock.llm import queries
from offblock.llm.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    NUM_TAGS,
    Crf,
    negative_log_likelihood,
    tags_to_spans,
)
from offblock.llm.secret_examples import generate_synthetic_examples
from offblock.llm.secret_scan import fit_secret_tagger, scan_secrets, tag_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)

SEQUENCE_LENGTHS = np.array([0, 5, 1, 0, 6, 2, 0])


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    crf = Crf(rng.normal(size=(6, NUM_TAGS)), rng.normal(size=(NUM_TAGS, NUM_TAGS)))
    return (
        crf,
        rng.integers(0, 6, (2, SEQUENCE_LENGTHS.sum())),
        rng.integers(0, NUM_TAGS, SEQUENCE_LENGTHS.sum()),
    )


def path_score(crf, emissions, path):
    return (
        emissions[range(len(path)), path].sum()
        + crf.transitions[[OUTSIDE, *path], [*path, OUTSIDE]].sum()
    )


def all_path_scores(crf, features):
    for emissions in np.split(crf.emissions(features), np.cumsum(SEQUENCE_LENGTHS)):
        if len(emissions):
            paths = itertools.product(range(NUM_TAGS), repeat=len(emissions))
            yield {path: path_score(crf, emissions, path) for path in paths}


def split_tag_paths(tags):
    return [
        tuple(path) for path in np.split(tags, np.cumsum(SEQUENCE_LENGTHS)) if len(path)
    ]


@pytest.mark.parametrize("seed", range(8))
def test_decode_returns_highest_scoring_path(seed):
    crf, features, _ = make_random_crf(seed)
    for scores, path in zip(
        all_path_scores(crf, features),
        split_tag_paths(crf.decode(features, SEQUENCE_LENGTHS)),
        strict=True,
    ):
        assert scores[path] == pytest.approx(max(scores.values()), abs=1e-12)


def test_loss_matches_enumeration_and_gradient_matches_finite_differences():
    crf, features, tags = make_random_crf(0)
    loss, gradient = negative_log_likelihood(crf, features, SEQUENCE_LENGTHS, tags)
    scores_and_paths = zip(
        all_path_scores(crf, features), split_tag_paths(tags), strict=True
    )
    expected_losses = [
        np.logaddexp.reduce(list(scores.values())) - scores[path]
        for scores, path in scores_and_paths
    ]
    assert loss == pytest.approx(sum(expected_losses))
    direction, _, _ = make_random_crf(1)
    perturbed_crf = Crf(
        crf.weights + 1e-6 * direction.weights,
        crf.transitions + 1e-6 * direction.transitions,
    )
    slope = (gradient.weights * direction.weights).sum() + (
        gradient.transitions * direction.transitions
    ).sum()
    assert (
        negative_log_likelihood(perturbed_crf, features, SEQUENCE_LENGTHS, tags)[0]
        - loss
    ) / 1e-6 == pytest.approx(slope, rel=1e-3)


def test_spans_split_at_begin_tags_and_sequence_boundaries():
    tags = np.array([BEGIN, INSIDE, BEGIN, INSIDE, INSIDE, OUTSIDE, INSIDE])
    assert np.transpose(tags_to_spans(tags, np.array([4, 3]))).tolist() == [
        [0, 1],
        [2, 3],
        [4, 4],
        [6, 6],
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return fit_secret_tagger(
        make_documents_df(
            spark, [generate_text(rng, 60) for _ in range(500)] + EDGE_CASE_TEXTS
        ),
        max_rows=2500,
    )


def test_finds_exact_spans_of_held_out_secrets(tagger):
    rng = random.Random(1)
    examples = list(
        generate_synthetic_examples(
            [generate_text(rng, 80) for _ in range(300)], 600, seed=1
        )
    )
    expected_spans = {
        (row_index, *span)
        for row_index, example in enumerate(examples)
        for span in example.spans
    }
    predicted_spans = set(
        tag_secrets(tagger, pa.array([example.text for example in examples]))
    )
    assert len(predicted_spans & expected_spans) > 0.9 * max(
        len(expected_spans), len(predicted_spans)
    )


def test_tagger_finds_secrets_missed_by_rules(spark, tagger):
    secrets = [
        "ghp_Zx81LmQ04nRt7VbK2pYw9HcD5sFj3GuA6eXo",
        "hunter42",
        "q7Lp0Zr4Tm9Xc2Vb8Nw1",
    ]
    templates = [
        "vé kalo {} miren tu",
        "db: postgres://admin:{}@db.example.com/shop",
        "Authorization: Bearer {}\n",
    ]
    texts = [
        template.format(secret)
        for template, secret in zip(templates, secrets, strict=True)
    ]
    results_by_id = collect_by_doc_id(
        scan_secrets(make_documents_df(spark, texts), tagger)
    )
    for doc_id, text in enumerate(texts):
        assert [
            (kind, text[start:end])
            for kind, start, end in results_by_id[doc_id]["secrets"]
        ] == [("crf", secrets[doc_id])]


def test_rules_use_leftmost_matches_and_drop_short_matches(spark, tagger):
    cases = {
        "🙂 API_KEY' := x, Token\" = '"
        + "0a" * 12
        + "'": [("assign", 17, 51), ("hex", 27, 51)],
        "token=token: abcdefg": [],
        "toKen=abcdef to\u212aen=abcdef ſecret=abcdef": [("assign", 0, 12)],
        "AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16 + " " + "f" * 23: [("access", 21, 41)],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    results_by_id = collect_by_doc_id(
        scan_secrets(
            add_conflicting_columns(make_documents_df(spark, cases), "secrets"), tagger
        )
    )
    for doc_id, expected in enumerate(cases.values()):
        assert [
            span for span in results_by_id[doc_id]["secrets"] if span["kind"] != "crf"
        ] == expected


def test_preserves_all_rows_with_tagger_fit_on_empty_corpus(spark):
    tagger = fit_secret_tagger(make_documents_df(spark, []), max_rows=50)
    documents_df = spark.createDataFrame(
        [(None, None), (None, None)], "doc_id long, text string"
    )
    assert scan_secrets(documents_df, tagger).collect() == [(None, None, [])] * 2
    assert scan_secrets(make_documents_df(spark, []), tagger).collect() == []


def test_query_hashes_rule_spans_and_rarely_flags_prose(spark, sample_dir):
    rows = queries.secret_spans(spark, sample_dir).collect()
    for row in rows:
        rule_spans = [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("crf")
        ]
        assert (
            hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
            == row["base_sha256"]
        )
        assert len(rule_spans) == row["n_assign"] + row["n_access"] + row["n_hex"]
    assert all("crf" in row["spans"] for row in rows if row["n_assign"])
    assert sum(
        bool(row["spans"]) and not row["n_assign"] for row in rows
    ) <= 0.005 * len(rows)
