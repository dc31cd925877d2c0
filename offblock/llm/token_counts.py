"""Exact token counts for a given tokenizer, without materializing the corpus's token ids.

Texts are split at spaces that no token can span. This bounds the tokenizer's CPU and memory use on very long
texts, and since most pieces repeat, they are deduplicated before encoding. Pieces are encoded in batches of
roughly equal byte size, and only their token counts are kept.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from offblock.llm.batches import add_text_columns, arrow_to_numpy, slice_texts_by_bytes
from offblock.llm.words import get_bytes_and_offsets

_OUTPUT_FIELDS = pa.struct([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])
_BYTES_PER_CALL = 1 << 18

# UTF-8 lead bytes of all non-ASCII Unicode spaces and of the SentencePiece whitespace marker.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3, 0xEF]

# Splitting is enabled only if these texts produce the same token counts with and without it.
_SPLIT_CHECK_TEXTS = [
    "It's a plain  sentence ,   isn't it ? 12 345 6.7 's",
    " leading and trailing ",
    "line \n break \t tab\n\n two \r\n",
    "naïve ça \u0301 Σίσυφος ΟΔΟΣ 東京 한국어 🙂 a\u00a0 b\u2003 c ▁ d▁ e",
    "<s> x </s> <unk> y <|endoftext|> z [SEP] <mask> w",
]


@dataclass(frozen=True)
class _Encoder:
    """Tokenizer adapter. ``cuts`` enables splitting; ``restores_space`` means the tokenizer adds a prefix space."""

    lengths: Callable[[list[str]], list[int]]
    cuts: bool
    restores_space: bool


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, batch_bytes: int = 1 << 24
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` columns, replacing any existing columns with those names.

    The count matches tokenizing the whole text without added special tokens, truncation or padding. Null text is
    treated as empty and has zero tokens. All rows are preserved, including duplicates and rows with a null id.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a Hugging Face tokenizers ``.json`` file, and only needs to
    exist on the driver. Duplicate pieces within a batch of ``batch_bytes`` are encoded once.
    """
    load_encoder = {".model": _load_sentencepiece, ".json": _load_tokenizers}.get(
        Path(tokenizer_file).suffix
    )
    if load_encoder is None:
        raise ValueError(f"{tokenizer_file} is neither a .model nor a .json tokenizer")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    encoder = None

    def count_batch(texts: pa.Array) -> pa.StructArray:
        nonlocal encoder
        encoder = encoder or _disable_unsafe_splitting(
            load_encoder(tokenizer_broadcast.value)
        )
        return pa.StructArray.from_arrays(
            [pc.binary_length(texts), _count_batch_tokens(encoder, texts)],
            _OUTPUT_FIELDS.names,
        )

    return add_text_columns(documents, count_batch, _OUTPUT_FIELDS, batch_bytes)


def _load_sentencepiece(definition: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    has_multiword_tokens = any(
        re.search("[^▁]▁", model.id_to_piece(token_id))
        for token_id in range(len(model))
    )
    return _Encoder(
        lambda texts: list(map(len, model.encode(texts, num_threads=1))),
        cuts=not has_multiword_tokens,
        restores_space=model.encode("a", out_type=str)[0].startswith("▁"),
    )


def _load_tokenizers(definition: bytes) -> _Encoder:
    model = tokenizers.Tokenizer.from_buffer(definition)
    model.no_truncation()
    model.no_padding()
    tokens = (
        model.decode([token_id], skip_special_tokens=False)
        for token_id in range(model.get_vocab_size())
    )
    has_multiword_tokens = any(re.search(r"\S ", token) for token in tokens)
    has_rstrip_tokens = any(
        token.rstrip for token in model.get_added_tokens_decoder().values()
    )
    return _Encoder(
        lambda texts: list(
            map(len, model.encode_batch_fast(texts, add_special_tokens=False))
        ),
        cuts=not (has_multiword_tokens or has_rstrip_tokens),
        restores_space=False,
    )


def _disable_unsafe_splitting(encoder: _Encoder) -> _Encoder:
    """Return a copy of the encoder, with splitting disabled if it changes the counts for ``_SPLIT_CHECK_TEXTS``."""
    counts_match = _count_batch_tokens(
        encoder, pa.array(_SPLIT_CHECK_TEXTS)
    ).tolist() == encoder.lengths(_SPLIT_CHECK_TEXTS)
    return _Encoder(
        encoder.lengths, encoder.cuts and counts_match, encoder.restores_space
    )


def _count_batch_tokens(encoder: _Encoder, texts: pa.Array) -> np.ndarray:
    pieces, first_piece_indices = (
        _split_at_spaces(texts, encoder.restores_space)
        if encoder.cuts
        else (texts, np.arange(len(texts)))
    )
    pieces = pieces.dictionary_encode()
    token_counts = np.zeros(len(pieces.dictionary), np.int64)
    for batch in slice_texts_by_bytes(pieces.dictionary, _BYTES_PER_CALL):
        token_counts[batch] = encoder.lengths(pieces.dictionary[batch].to_pylist())
    return np.add.reduceat(
        token_counts[arrow_to_numpy(pieces.indices)], first_piece_indices
    )


def _split_at_spaces(texts: pa.Array, drop_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Split before each interior space that follows a visible character.

    Return the pieces and the index of each text's first piece.
    """
    text_bytes, offsets = get_bytes_and_offsets(texts)
    data = np.frombuffer(text_bytes, np.uint8)
    is_split = np.append(data == ord(" "), False)
    is_split[offsets] = is_split[offsets - 1] = False
    splits = np.flatnonzero(is_split)

    lead_positions = splits - 1
    for _ in range(3):
        lead_positions -= data[lead_positions] >> 6 == 2
    splits = splits[
        (data[lead_positions] > ord(" "))
        & ~np.isin(data[lead_positions], _WHITESPACE_LEAD_BYTES)
    ]

    splits_before = np.searchsorted(splits, offsets)
    if drop_spaces:
        data = np.delete(data, splits)
        splits = splits - np.arange(len(splits))
        offsets = offsets - splits_before
    piece_offsets = np.insert(splits, splits_before, offsets)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, splits_before[:-1] + np.arange(len(texts))
