"""Test that piecewise token counts match the counts from encoding each full text."""

import random

import pytest
import sentencepiece
import tokenizers

from offblock.llm import queries
from offblock.llm.token_counts import count_tokens, tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_documents_df,
    generate_text,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counts(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name == SENTENCEPIECE_MODEL:
        return map(
            len,
            sentencepiece.SentencePieceProcessor(
                model_file=tokenizer_path(tokenizer_name)
            ).encode(texts),
        )
    return map(
        len,
        tokenizers.Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
            texts, add_special_tokens=False
        ),
    )


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_full_text_encoding(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "a",
        "the",
        "'s",
        "1",
        ".",
        "é",
        "東",
        "🙂",
        "▁",
        "\u00a0",
        "\u2003",
    ]
    fragments += ["\u0301", "\x00", "<s>", "<|endoftext|>", "\u0085", "\ufeff", "Σ"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 20_000)]
    counts_df = count_tokens(
        add_conflicting_columns(make_documents_df(spark, texts), "n_tokens"),
        tokenizer_path(name),
        batch_bytes=5000,
    )
    byte_lengths = [len((text or "").encode()) for text in texts]
    expected = zip(
        range(len(texts)),
        byte_lengths,
        reference_token_counts(name, texts),
        strict=True,
    )
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)


def test_preserves_all_rows(spark):
    documents_df = spark.createDataFrame(
        [(None, "a"), (None, "a")], "doc_id long, text string"
    )
    assert (
        count_tokens(documents_df, tokenizer_path(SENTENCEPIECE_MODEL)).collect()
        == [(None, "a", 1, 1)] * 2
    )
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(SENTENCEPIECE_MODEL)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")


def test_query_flags_documents_over_token_limit(spark, sample_dir):
    documents_df = queries.read_table(spark, sample_dir, "documents")
    doc_ids, texts = zip(*documents_df.select("doc_id", "text").collect(), strict=True)
    reference_rows = zip(
        doc_ids, texts, reference_token_counts(SENTENCEPIECE_MODEL, texts), strict=True
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in reference_rows
    ]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)
