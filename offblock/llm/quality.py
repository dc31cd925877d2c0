"""Grade documents using ordinal regression on hashed text features.

In the cumulative-link model (McCullagh, "Regression Models for Ordinal Data", 1980), all grades share one weight
vector, which maps a text to a score. Increasing thresholds divide the score range into grades:

    P(grade >= k) = sigmoid(score - threshold_k)

The tail probabilities are therefore monotonic, sum to the expected grade, and can each be used to filter documents.
The model is trained on a bounded sample of rated texts, and inference is a single pass with no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import (
    add_text_columns,
    select_docs_with_id,
    arrow_to_numpy,
    rebatch_by_bytes,
)
from offblock.llm.fitting import bounded_sample, minimize
from offblock.llm.words import ALPHANUMERIC, Words, run_starts, mix64

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_STEM_BYTES = range(4, 9)
_SAMPLE_BLOCKS = 32

# The first buckets are reserved for document-level features (traits), which all have the same fixed value.
_TRAIT_BUCKETS, _TRAIT_VALUE = 64, 0.25

# Additive smoothing for both sides of the log-count ratio, so that rare features don't appear predictive.
_PRIOR_PSEUDOCOUNT = 10

# Features with a prior scale (expected weight magnitude) below this are excluded from training.
_MIN_SCALE = 0.25

# Maps a word to its shape: letters become "A" or "a" by case, digits become "0", and punctuation is unchanged.
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode() + _LOWERCASE_BYTES,
    b"A" * 26 + b"0" * 10 + b"a" * len(_LOWERCASE_BYTES),
)

_OUTPUT_FIELDS = pa.struct(
    [
        ("expected_grade", pa.float64()),
        ("tail_probability", pa.float64()),
        ("kept", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class _Features:
    """A sparse feature matrix with one row per text."""

    sizes: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.append(weights.take(self.buckets) * self.values, 0.0)
        return np.add.reduceat(products, np.cumsum(self.sizes) - self.sizes) * (
            self.sizes > 0
        )

    def add_column_sums(self, row_weights: np.ndarray, sums: np.ndarray) -> None:
        np.add.at(sums, self.buckets, np.repeat(row_weights, self.sizes) * self.values)

    def renumbered(self, bucket_mapping: np.ndarray) -> "_Features":
        """Reindex the buckets using ``bucket_mapping``, dropping those that map to a negative index."""
        buckets = bucket_mapping[self.buckets]
        retained_indices = np.flatnonzero(buckets >= 0)
        sizes = np.diff(
            np.searchsorted(retained_indices, np.cumsum(self.sizes)), prepend=0
        )
        return _Features(
            sizes, buckets[retained_indices], self.values[retained_indices]
        )


@dataclass(frozen=True)
class _Sample:
    """The training feature matrix, stored in row blocks so that fitting never copies it all at once."""

    blocks: list[_Features]
    width: int = _NUM_BUCKETS

    def only(self, buckets: np.ndarray) -> "_Sample":
        """Select the given buckets and reindex them from 0."""
        bucket_mapping = np.full(self.width, -1, np.int32)
        bucket_mapping[buckets] = np.arange(len(buckets))
        return _Sample(
            [block.renumbered(bucket_mapping) for block in self.blocks], len(buckets)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([block.times(weights) for block in self.blocks])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.width)
        block_ends = np.cumsum([len(block.sizes) for block in self.blocks])
        for block, block_weights in zip(
            self.blocks, np.split(row_weights, block_ends[:-1]), strict=True
        ):
            block.add_column_sums(block_weights, sums)
        return sums


@dataclass(frozen=True)
class GradeModel:
    """An ordinal regression model: ascending ``grades``, the ``thresholds`` between them, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= k) for each text and each grade k."""
        scores = _featurize(texts).times(self.weights)
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_grade_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> GradeModel | None:
    """Fit a model on at most ``max_rows`` sampled ``ratings``, which have a ``doc_id`` and a numeric ``grade``.

    Ratings with a null id, a null grade or no matching document are dropped. If a document has several ratings, the
    lowest is used. Null text is treated as empty. Returns ``None`` if no ratings remain. If there is only one distinct
    grade, the model always predicts it. ``l2_penalty`` is the L2 regularization strength.
    """
    ratings_by_doc = (
        ratings.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
    )
    matched_ratings = ratings_by_doc.agg(F.min("grade").alias("grade")).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    examples = select_docs_with_id(documents).join(
        F.broadcast(bounded_sample(matched_ratings, max_rows, seed)), "doc_id"
    )
    encoded = examples.mapInArrow(
        _encode_features,
        "doc_id long, grade double, buckets array<int>, values array<float>",
    )
    # A deterministic row order makes the model independent of the input partitioning.
    deduplicated = encoded.repartition(_SAMPLE_BLOCKS, "doc_id").dropDuplicates(
        ["doc_id"]
    )
    sample = deduplicated.sortWithinPartitions("doc_id").toArrow()
    if not len(sample):
        return None
    return _fit_two_pass(
        _Sample([_decode_features(batch) for batch in sample.to_batches()]),
        arrow_to_numpy(sample["grade"]),
        l2_penalty,
    )


def grade_documents(
    documents: DataFrame,
    model: GradeModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and a ``kept`` flag.

    Existing columns with those names are replaced. All rows are preserved, including duplicates and null ids. Null
    text is treated as empty, and a text without words is graded from the thresholds alone and never marked ``kept``.
    Without a model there is no basis for rejection, so grades and probabilities are null and ``kept`` is always true.
    """
    if model is None:
        null_double = F.lit(None).cast("double")
        return documents.withColumns(
            {
                "expected_grade": null_double,
                "tail_probability": null_double,
                "kept": F.lit(True),
            }
        )
    min_grade_index = np.searchsorted(model.grades, min_grade)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        tail_probs = model.tail_probabilities(texts)
        expected_grades = tail_probs @ np.diff(model.grades, prepend=0)
        min_grade_probs = np.pad(tail_probs, ((0, 0), (0, 1)))[:, min_grade_index]
        has_words = (
            arrow_to_numpy(pc.binary_length(pc.ascii_trim_whitespace(texts))) > 0
        )
        return pa.StructArray.from_arrays(
            [
                expected_grades,
                min_grade_probs,
                (min_grade_probs >= min_probability) & has_words,
            ],
            _OUTPUT_FIELDS.names,
        )

    return add_text_columns(documents, predict_batch, _OUTPUT_FIELDS)


def _featurize(texts: pa.Array) -> _Features:
    """Hash words, stems of several lengths, and word shapes combined with a flag for repeating the previous word.

    Each value is the square root of the feature's relative frequency, which normalizes for text length. There are also
    two document-level features: the fraction of repeated words, binned in eighths, and the word count, binned by log2.
    """
    words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
    raw_tokens = Words.of(texts)
    char_shapes = np.frombuffer(raw_tokens.data.translate(_WORD_SHAPE_TABLE), np.uint8)
    prefixes = raw_tokens.prefixes(8)
    is_repeat = prefixes == np.roll(prefixes, 1)
    is_repeat[raw_tokens.bounds[:-1][raw_tokens.counts > 0]] = False
    shape_codes = is_repeat.astype(np.uint64)
    for position in (
        raw_tokens.starts,
        (raw_tokens.starts + raw_tokens.ends) // 2,
        raw_tokens.ends - 1,
    ):
        shape_codes = shape_codes << np.uint64(8) | char_shapes[position]

    feature_groups = [
        (words.owners(), words.hashes()),
        *_hash_stems(words),
        (raw_tokens.owners(), mix64(~shape_codes)),
    ]
    text_indices, hashes = map(np.concatenate, zip(*feature_groups, strict=True))
    buckets = np.maximum(
        (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64), _TRAIT_BUCKETS
    )

    word_counts = np.maximum(words.counts, raw_tokens.counts)
    nonempty_rows = np.flatnonzero(word_counts)
    repeat_counts = np.bincount(raw_tokens.owners()[is_repeat], minlength=len(texts))
    trait_buckets = np.stack(
        [
            8 * repeat_counts[nonempty_rows] // word_counts[nonempty_rows],
            8 + np.log2(word_counts[nonempty_rows]).astype(np.int64),
        ]
    )

    flat_indices = np.sort(
        np.append(
            text_indices << _BUCKET_BITS | buckets,
            nonempty_rows << _BUCKET_BITS | trait_buckets,
        )
    )
    group_starts = run_starts(flat_indices)
    (rows, buckets), counts = np.divmod(
        flat_indices[group_starts], _NUM_BUCKETS
    ), np.diff(group_starts, append=len(flat_indices))
    values = np.where(
        buckets < _TRAIT_BUCKETS, _TRAIT_VALUE, np.sqrt(counts / word_counts[rows])
    )
    return _Features(np.bincount(rows, minlength=len(texts)), buckets, values)


def _hash_stems(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the text indices and stem hashes of all words that are at least that long.

    Using several lengths lets the model generalize to unseen inflections, regardless of where the suffix starts.
    """
    text_indices = words.owners()
    word_lengths = words.ends - words.starts
    prefixes = words.prefixes(max(_STEM_BYTES))
    for stem_length in _STEM_BYTES:
        is_long_enough = word_lengths >= stem_length
        yield text_indices[is_long_enough], mix64(
            prefixes[is_long_enough] & np.uint64(256**stem_length - 1)
        )


def _encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        features = _featurize(batch["text"])
        offsets = np.append(0, np.cumsum(features.sizes)).astype(np.int32)
        buckets = pa.ListArray.from_arrays(offsets, features.buckets.astype(np.int32))
        values = pa.ListArray.from_arrays(offsets, features.values.astype(np.float32))
        yield batch.select(["doc_id", "grade"]).append_column(
            "buckets", buckets
        ).append_column("values", values)


def _decode_features(batch: pa.RecordBatch) -> _Features:
    sizes = arrow_to_numpy(pc.list_value_length(batch["buckets"])).astype(np.int64)
    return _Features(
        sizes,
        arrow_to_numpy(batch["buckets"].flatten()),
        arrow_to_numpy(batch["values"].flatten()),
    )


def _fit_two_pass(
    features: _Sample, ratings: np.ndarray, l2_penalty: float
) -> GradeModel:
    """Fit an initial model, then refit with stronger shrinkage on the features that received small weights."""
    grades, grade_indices = np.unique(ratings, return_inverse=True)
    if len(grades) == 1:
        return GradeModel(grades, np.zeros(0), np.zeros(_NUM_BUCKETS))
    scales = _prior_scales(features, grade_indices)
    initial_model = _fit_max_likelihood(
        features, grades, grade_indices, scales, l2_penalty
    )
    return _fit_max_likelihood(
        features,
        grades,
        grade_indices,
        np.sqrt(scales * np.abs(initial_model.weights)),
        l2_penalty,
    )


def _fit_max_likelihood(
    sample: _Sample,
    grades: np.ndarray,
    grade_indices: np.ndarray,
    all_scales: np.ndarray,
    l2_penalty: float,
) -> GradeModel:
    """Maximize the penalized likelihood. Gaps between thresholds are fitted in log space to preserve their order."""
    active_buckets = np.flatnonzero(all_scales >= _MIN_SCALE)
    features = sample.only(active_buckets)
    scales = all_scales[active_buckets]
    num_features = len(active_buckets)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.exp(params[num_features + 1 :])
        return (
            params[:num_features],
            gaps,
            np.cumsum(np.append(params[num_features], gaps)),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps, thresholds = unpack_params(params)
        scores = features.times(weights * scales)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        p_at_least = _sigmoid(scores - cutpoints[grade_indices])
        p_above = _sigmoid(scores - cutpoints[grade_indices + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -p_above * (1 - p_above) / likelihood
        grad_cutpoints = np.bincount(
            grade_indices, grad_lower, len(cutpoints)
        ) + np.bincount(grade_indices + 1, grad_upper, len(cutpoints))
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(1, gaps)
        grad_weights = (
            scales * features.column_sums(p_at_least + p_above - 1)
            + l2_penalty * weights
        )
        return l2_penalty * np.square(weights).sum() / 2 - np.log(
            likelihood
        ).sum(), np.append(grad_weights, grad_gaps)

    weights, _, thresholds = unpack_params(
        minimize(
            objective, np.zeros(num_features + len(grades) - 1), 60, tolerance=1e-4
        )
    )
    return GradeModel(
        grades, thresholds, np.bincount(active_buckets, weights * scales, _NUM_BUCKETS)
    )


def _prior_scales(features: _Sample, grade_indices: np.ndarray) -> np.ndarray:
    """Estimate each weight's magnitude from how well its feature separates any one grade from the higher grades.

    As in Wang and Manning, "Baselines and Bigrams" (2012), this emphasizes a few predictive words on small samples.
    Each grade is compared separately, since pooling it with lower grades would dilute its signal. Cubing the log odds
    prevents the many features that differ only by chance from outweighing the predictive ones.
    """
    binary_features = _Sample(
        [
            _Features(block.sizes, block.buckets, np.float32(1))
            for block in features.blocks
        ]
    )
    scales = np.zeros(_NUM_BUCKETS)
    for grade_index in range(grade_indices.max()):
        class_counts = [
            binary_features.column_sums(mask.astype(np.float64))
            for mask in (grade_indices == grade_index, grade_indices > grade_index)
        ]
        total = sum(counts.sum() for counts in class_counts)
        grade_counts, higher_counts = (
            counts * total / max(counts.sum(), 1) + _PRIOR_PSEUDOCOUNT
            for counts in class_counts
        )
        scales = np.maximum(scales, np.abs(np.log(grade_counts / higher_counts)))
    return scales**3


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
