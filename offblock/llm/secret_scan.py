"""Credential detection in text using regex rules and a conditional random field (CRF).

The rules match three common formats deterministically. The CRF assigns each token a BIO (begin, inside, outside) tag
based on its shape, its neighbours and the file type. It detects secrets that the rules do not cover, such as other
vendors' API keys, JWTs and passwords in URLs. Scanning takes a single pass with no shuffle.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import add_text_columns, arrow_to_numpy
from offblock.llm.crf import (
    BEGIN,
    FEATURE_BITS,
    INSIDE,
    OUTSIDE,
    Crf,
    fit_crf,
    tags_to_spans,
)
from offblock.llm.fitting import bounded_sample
from offblock.llm.secret_examples import Example, generate_synthetic_examples
from offblock.llm.words import ALPHANUMERIC, Words

# Rule name -> (regex pattern, minimum length of its ``value`` capture group).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
CRF_KIND = "crf"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_OUTPUT_FIELDS = pa.struct([("secrets", _SPANS_TYPE)])
_PASSAGE_CHARS = 200

# Character class bit flags and token length buckets for the token shape feature.
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_HEX = 8
_FOREIGN = 16
_CHAR_CLASS_PATTERNS = {
    _LOWER: b"[a-z]",
    _UPPER: b"[A-Z]",
    _DIGIT: b"[0-9]",
    _BEYOND_HEX: b"[g-zG-Z]",
    _FOREIGN: b"[\x80-\xff]",
}
_CHAR_CLASS_TABLE = bytes(
    sum(
        bit
        for bit, pattern in _CHAR_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)
_LENGTH_BUCKETS = np.searchsorted(
    [3, 5, 8, 12, 16, 20, 24, 32], np.arange(33), side="right"
).astype(np.uint64)


def fit_secret_tagger(documents: DataFrame, max_rows: int = 4000, seed: int = 0) -> Crf:
    """Fit the tagger on ``max_rows`` synthetic examples, using a short passage from up to that many sampled documents.

    Passages that match a rule are excluded. If none remain, training uses only synthetic configuration files.
    """
    start = (
        F.pmod(
            F.xxhash64("doc_id"),
            F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1)),
        ).cast("int")
        + 1
    )
    passages = documents.select(
        "doc_id", F.substring("text", start, _PASSAGE_CHARS).alias("passage")
    )
    sampled = (
        row["passage"] for row in bounded_sample(passages, max_rows, seed).collect()
    )
    clean_passages = [
        passage
        for passage in sampled
        if passage and not any(any(_find_rule_matches(kind, passage)) for kind in RULES)
    ]
    return fit_on_examples(generate_synthetic_examples(clean_passages, max_rows, seed))


def fit_on_examples(examples: Iterable[Example], penalty: float = 0.3) -> Crf:
    """Fit the tagger on texts with labelled secret spans."""
    texts, spans = zip(*examples, strict=True)
    words = Words.of(pa.array(texts), ALPHANUMERIC)
    tags = np.full(len(words.starts), OUTSIDE)
    for row, first_token in enumerate(words.bounds[:-1]):
        starts = words.code_points(
            row, words.starts[first_token : words.bounds[row + 1]]
        )
        for span in spans[row]:
            span_tags = tags[slice(*first_token + np.searchsorted(starts, span))]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return fit_crf(_token_features(words), words.counts, tags, penalty)


def scan_secrets(documents: DataFrame, tagger: Crf) -> DataFrame:
    """Add a ``secrets`` column listing the secrets detected in each text, replacing any existing column of that name.

    Each entry has a ``kind`` (the rule name or ``crf``) and ``start`` and ``end`` character offsets. A rule reports
    the full span of its leftmost non-overlapping matches; spans of different kinds may overlap. Entries are sorted by
    start, then by kind in ``RULES`` order. Null or empty text yields an empty list. All rows are preserved, including
    duplicates and rows with a null id.
    """

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for kind, (pattern, _) in RULES.items():
            for row in np.flatnonzero(
                arrow_to_numpy(pc.match_substring_regex(texts, pattern))
            ):
                spans_by_row[row] += _find_rule_matches(kind, texts[row].as_py())
        for row, start, end in tag_secrets(tagger, texts):
            spans_by_row[row].append((CRF_KIND, start, end))
        sorted_spans = [
            sorted(spans, key=lambda span: span[1]) for spans in spans_by_row
        ]
        return pa.StructArray.from_arrays(
            [pa.array(sorted_spans, _SPANS_TYPE)], _OUTPUT_FIELDS.names
        )

    return add_text_columns(documents, scan_batch, _OUTPUT_FIELDS)


def tag_secrets(tagger: Crf, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Yield the row index and the start and end character offsets of each span predicted by the tagger."""
    words = Words.of(texts, ALPHANUMERIC)
    first_tokens, last_tokens = tags_to_spans(
        tagger.decode(_token_features(words), words.counts), words.counts
    )
    rows = np.searchsorted(words.bounds, first_tokens, side="right") - 1
    byte_spans = np.column_stack([words.starts[first_tokens], words.ends[last_tokens]])
    for row in np.unique(rows).tolist():
        for start, end in words.code_points(row, byte_spans[rows == row]).tolist():
            yield row, start, end


def _find_rule_matches(kind: str, text: str) -> Iterator[tuple[str, int, int]]:
    pattern, min_length = RULES[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return (
        (kind, *match.span()) for match in matches if len(match["value"]) >= min_length
    )


def _token_features(words: Words) -> np.ndarray:
    """Return hashed token features, one row per feature template. Features never cross text boundaries."""
    text_indices = words.owners()
    first_tokens = words.bounds[:-1][words.counts > 0]
    last_tokens = words.bounds[1:][words.counts > 0] - 1

    def shift(
        values: np.ndarray, step: int, fill_value: np.ndarray | int = 0
    ) -> np.ndarray:
        shifted = np.roll(values, -step)
        shifted[first_tokens if step < 0 else last_tokens] = fill_value
        return shifted

    gap_starts = np.maximum(
        shift(words.ends, -1, words.offsets[text_indices[first_tokens]]),
        words.starts - 4,
    )
    gap_ends = np.minimum(
        shift(words.starts, 1, words.offsets[text_indices[last_tokens] + 1]),
        words.ends + 2,
    )
    left_gap = words.read(gap_starts, words.starts - gap_starts)
    right_gap = words.read(words.ends, gap_ends - words.ends)
    shape = _token_shapes(words)
    word = words.prefixes(8) | np.uint64(0x2020202020202020)
    prev_word = shift(word, -1)
    prev_shape = shift(shape, -1)
    templates = [
        (shape,),
        (shape, left_gap, right_gap),
        (words.prefixes(4), right_gap),
        (prev_word, left_gap),
        (prev_word, shape),
        (shift(prev_word, -1), left_gap),
        (shift(word, 1), right_gap),
        (prev_shape, left_gap, shape),
        (shape, right_gap, shift(shape, 1)),
        (shift(left_gap, -1), left_gap, right_gap),
        (_file_type_features(words)[text_indices], shape),
    ]
    features = np.zeros((len(templates), len(text_indices)), np.uint64)
    for template_index, (hashes, parts) in enumerate(
        zip(features, templates, strict=True)
    ):
        hashes += np.uint64(template_index << 40)
        for part in parts:
            hashes ^= hashes >> np.uint64(29) ^ part
            hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes >>= np.uint64(64 - FEATURE_BITS)
    return features.view(np.int64)


def _token_shapes(words: Words) -> np.ndarray:
    """Encode each token's character classes, length bucket and rate of transitions between classes."""
    classes = np.frombuffer(words.data.translate(_CHAR_CLASS_TABLE), np.uint8)
    lengths = words.ends - words.starts
    alnum_classes = classes & (_LOWER | _UPPER | _DIGIT)
    transitions = np.append(
        (alnum_classes[1:] != alnum_classes[:-1])
        & (alnum_classes[1:] > 0)
        & (alnum_classes[:-1] > 0),
        False,
    )
    transition_bucket = np.minimum(
        5 * np.add.reduceat(transitions, words.starts, dtype=np.int32) // lengths, 2
    ).astype(np.uint64)
    length_bucket = _LENGTH_BUCKETS[np.minimum(lengths, len(_LENGTH_BUCKETS) - 1)]
    return (
        length_bucket << np.uint64(7)
        | transition_bucket << np.uint64(5)
        | np.bitwise_or.reduceat(classes, words.starts)
    )


def _file_type_features(words: Words) -> np.ndarray:
    """Flag whether each text has short lines and frequent assignments, both typical of code and config files."""
    data = np.frombuffer(words.data, np.uint8)
    masks = (data == ord("\n"), (data == ord("=")) | (data == ord(":")))
    line_counts, assignment_counts = (
        np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets)) for mask in masks
    )
    return (
        2 * (words.counts < 10 * line_counts) + (words.counts < 15 * assignment_counts)
    ).astype(np.uint64)
