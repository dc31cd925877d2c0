"""Document scoring with a stupid-backoff language model, using leave-one-out counts or a reference corpus.

A word's score is its relative frequency given the longest context it was seen with, times a fixed factor for each
backoff to a shorter context (Brants et al., "Large Language Models in Machine Translation", 2007). This requires
only counts, so the full model is never loaded into memory. For each n-gram order:

1. the n-grams of all documents are aggregated into a hash-partitioned count table,
2. the exploded n-grams are joined to that table, shard by shard.

The counts are then joined back to their documents, and the log scores are summed per document.

One row per word would shuffle many times the corpus size. Instead, documents are grouped into chunks, each chunk
emits only its distinct n-grams (which also avoids skew from frequent ones), and n-grams for the same shard are
packed into one row. Within a shard, an n-gram is keyed by 48 bits of its hash, giving a collision rate of about
one in a hundred million.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import arrow_to_numpy, rebatch_by_bytes, valid_utf8_text
from offblock.llm.packing import (
    HASH_BITS,
    pack_counts,
    pack_hashes,
    unpack_counts,
    unpack_hashes,
)
from offblock.llm.words import Words, ngram_hashes, run_starts
from offblock.session import materialize, workspace


@dataclass(frozen=True)
class _Sharding:
    """Assigns each n-gram to a shard by the leading ``bits`` of its hash."""

    bits: int

    def keys(self, chunk: dict, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word of a chunk, truncated to its shard and in-shard key bits."""
        vocabulary = np.frombuffer(chunk["vocabulary"], np.uint64)
        word_hashes = vocabulary[
            np.frombuffer(zstandard.decompress(chunk["words"]), np.int32)
        ]
        return ngram_hashes(
            word_hashes, np.array(chunk["lengths"], np.int64), order
        ) >> np.uint64(64 - self._key_bits)

    def shards(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(self._key_bits - self.bits)).view(np.int64)

    @property
    def _key_bits(self) -> int:
        return min(self.bits + HASH_BITS, 64)


@dataclass(frozen=True)
class _ModelParams:
    """Scoring parameters. ``includes_scored`` is true if the n-gram counts include the documents being scored."""

    order: int
    backoff: float
    sharding: _Sharding
    n_words: int
    n_texts: int
    includes_scored: bool


def score_documents(
    documents: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    corpus: DataFrame | None = None,
    chunk_bytes: int = 1 << 22,
    shard_words: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (natural log), ``perplexity`` and ``n_backed_off`` for each row.

    Counts cover all documents, but scoring is leave-one-out so that a document can't predict itself. Words are
    case-insensitive runs of letters and digits, and the start of a text counts as a context. The unigram score is
    smoothed as (count + 1) / (words + 1), so unseen words have a finite log score. Scores aren't probabilities; the
    perplexity, exp(-log_score / n_words), is intended for comparing documents.

    If ``corpus`` is given, counts come from its ``text`` column instead and nothing is held out, which measures how
    closely each document resembles known high-quality text. With an empty corpus, every word is unseen.

    A null or empty text has no words, a log score of 0 and a null perplexity. Every row is scored, including those
    with a null id. Duplicate rows are separate documents, so they predict each other. Other columns are ignored.
    ``chunk_bytes`` (text per chunk) and ``shard_words`` (corpus words per shard) control per-task memory use.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff must lie in (0, 1]")
    spark = documents.sparkSession
    with workspace(spark, "language-model") as checkpoint:
        chunks_df = checkpoint(_encode_chunks(documents, chunk_bytes))
        train_chunks_df = (
            chunks_df
            if corpus is None
            else checkpoint(
                _encode_chunks(corpus.withColumn("doc_id", F.lit(None)), chunk_bytes)
            )
        )
        n_words, n_texts = _count_words_and_docs(train_chunks_df)
        total_words = (
            n_words if corpus is None else n_words + _count_words_and_docs(chunks_df)[0]
        )
        min_shards = max(
            total_words / shard_words, 4 * spark.sparkContext.defaultParallelism
        )
        sharding = _Sharding(math.ceil(math.log2(min_shards)))
        params = _ModelParams(
            order, backoff, sharding, n_words, n_texts, includes_scored=corpus is None
        )

        # Process the highest order first because it needs the most temporary storage.
        count_dfs = []
        for ngram_order in range(order, 0, -1):
            with workspace(spark, "ngram-counts") as temp_checkpoint:
                count_table_df = temp_checkpoint(
                    _build_count_table(
                        _explode_ngrams(train_chunks_df, ngram_order, sharding), params
                    )
                )
                joined_df = _join_counts(
                    _explode_ngrams(chunks_df, ngram_order, sharding).drop("counts"),
                    count_table_df,
                )
                count_dfs.append(
                    checkpoint(joined_df.withColumn("order", F.lit(ngram_order)))
                )

        def score_group(chunk: pa.Table, ngram_counts: pa.Table) -> pa.Table:
            return _score_chunk(chunk.to_pylist()[0], ngram_counts, params)

        scores_df = (
            chunks_df.groupBy("chunk")
            .cogroup(reduce(lambda acc, df: acc.union(df), count_dfs).groupBy("chunk"))
            .applyInArrow(
                score_group,
                "doc_id long, n_words long, log_score double, n_backed_off long",
            )
        )
        perplexity = F.exp(F.try_divide(-F.col("log_score"), "n_words")).alias(
            "perplexity"
        )
        return materialize(
            scores_df.select(
                "doc_id", "n_words", "log_score", perplexity, "n_backed_off"
            ),
            "scores",
        )


def _encode_chunks(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per ``chunk`` of documents, with words dictionary-encoded against the chunk's word hashes."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, chunk_bytes):
            words = Words.folded(batch["text"])
            encoded_words = pa.array(words.hashes()).dictionary_encode()
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [words.counts],
                    "vocabulary": [arrow_to_numpy(encoded_words.dictionary).tobytes()],
                    "words": [
                        zstandard.compress(
                            arrow_to_numpy(encoded_words.indices).tobytes(), 1
                        )
                    ],
                }
            )

    schema = "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary"
    encoded_df = documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text()
    ).mapInArrow(encode_batches, schema)
    return encoded_df.withColumn("chunk", F.monotonically_increasing_id())


def _count_words_and_docs(chunks_df: DataFrame) -> tuple[int, int]:
    """Return the total word count and the number of documents with at least one word."""
    lengths_df = chunks_df.select(F.explode("lengths").alias("length"))
    return tuple(
        lengths_df.agg(
            F.zeroifnull(F.sum("length")), F.count_if(F.col("length") > 0)
        ).first()
    )


def _explode_ngrams(chunks_df: DataFrame, order: int, sharding: _Sharding) -> DataFrame:
    """Return one row per chunk and ``shard``, with the distinct ``ngrams`` in ascending order and their ``counts``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_idx : row_idx + 1].to_pylist()[0]
            for batch in batches
            for row_idx in range(len(batch))
        ):
            keys = np.sort(sharding.keys(chunk, order))
            ngram_starts = run_starts(keys)
            ngrams = keys[ngram_starts]
            counts = np.diff(ngram_starts, append=len(keys))
            shard_starts = run_starts(sharding.shards(ngrams))
            columns = {
                "chunk": np.full(len(shard_starts), chunk["chunk"]),
                "shard": sharding.shards(ngrams[shard_starts]),
            }
            yield pa.record_batch(
                columns
                | {
                    "ngrams": pack_hashes(ngrams, shard_starts),
                    "counts": pack_counts(counts, shard_starts),
                }
            )

    return chunks_df.drop("doc_ids").mapInArrow(
        explode_batches, "chunk long, shard long, ngrams binary, counts binary"
    )


def _build_count_table(ngrams_df: DataFrame, params: _ModelParams) -> DataFrame:
    """Sum n-gram counts per shard. Leave-one-out scoring prunes singletons, which can't affect another document."""
    min_count = 2 if params.includes_scored else 1

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        ngrams = unpack_hashes(shard["ngrams"])
        sort_idx = np.argsort(ngrams)
        ngram_starts = run_starts(ngrams[sort_idx])
        counts = np.add.reduceat(unpack_counts(shard["counts"])[sort_idx], ngram_starts)
        keep_mask = counts >= min_count
        ngrams = pack_hashes(ngrams[sort_idx[ngram_starts[keep_mask]]], [0])
        counts = pack_counts(counts[keep_mask], [0])
        return pa.table(
            {"shard": shard["shard"][:1], "ngrams": ngrams, "counts": counts}
        )

    return (
        ngrams_df.drop("chunk")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, "shard long, ngrams binary, counts binary")
    )


def _join_counts(ngrams_df: DataFrame, count_table_df: DataFrame) -> DataFrame:
    """Left join n-grams to the count table, replacing each with its count (0 if unmatched) in the same position."""

    def join_shard(probe_table: pa.Table, count_table: pa.Table) -> pa.Table:
        ngrams = unpack_hashes(probe_table["ngrams"])
        known_ngrams = np.append(unpack_hashes(count_table["ngrams"]), 1 << HASH_BITS)
        counts = np.append(unpack_counts(count_table["counts"]), 0)
        positions = np.searchsorted(known_ngrams, ngrams)
        ngrams_per_row = arrow_to_numpy(pc.binary_length(probe_table["ngrams"])) // (
            HASH_BITS // 8
        )
        packed_counts = pack_counts(
            counts[positions] * (known_ngrams[positions] == ngrams),
            np.cumsum(ngrams_per_row) - ngrams_per_row,
        )
        return probe_table.select(["chunk", "shard"]).append_column(
            "counts", packed_counts
        )

    cogrouped = ngrams_df.groupBy("shard").cogroup(count_table_df.groupBy("shard"))
    return cogrouped.applyInArrow(join_shard, "chunk long, shard long, counts binary")


def _score_chunk(chunk: dict, ngram_counts: pa.Table, params: _ModelParams) -> pa.Table:
    lengths = np.array(chunk["lengths"], np.int64)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)

    def get_counts_from_other_docs(order: int) -> np.ndarray:
        total_counts = unpack_counts(
            ngram_counts.filter(pc.field("order") == order).sort_by("shard")["counts"]
        )
        _, ngram_indices = np.unique(
            params.sharding.keys(chunk, order), return_inverse=True
        )
        if not params.includes_scored:
            return total_counts[ngram_indices]
        _, pair_indices, in_doc_counts = np.unique(
            ngram_indices * len(lengths) + doc_indices,
            return_inverse=True,
            return_counts=True,
        )
        return np.maximum(total_counts[ngram_indices] - in_doc_counts[pair_indices], 0)

    counts = get_counts_from_other_docs(1)
    scores = (counts + 1) / (params.n_words - params.includes_scored * lengths + 1)[
        doc_indices
    ]
    for ngram_order in range(2, params.order + 1):
        context_counts = np.roll(counts, 1)
        context_counts[run_starts(doc_indices)] = (
            params.n_texts - params.includes_scored
        )
        counts = get_counts_from_other_docs(ngram_order)
        scores = np.where(
            counts > 0, counts / np.maximum(context_counts, 1), params.backoff * scores
        )
    return pa.table(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "n_words": lengths,
            "log_score": np.bincount(doc_indices, np.log(scores), len(lengths)).astype(
                np.float64
            ),
            "n_backed_off": np.bincount(
                doc_indices[counts == 0], minlength=len(lengths)
            ),
        }
    )
