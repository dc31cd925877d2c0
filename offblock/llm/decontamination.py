"""Benchmark decontamination: find passages in training documents that match a benchmark item exactly or with edits.

A single scan of the corpus locates the items' word n-grams; a Bloom filter keeps all other n-grams out of the
shuffle. Every item n-gram, regardless of frequency, is used as a seed, the join key between corpus hits and items.
The passage around each seed is then aligned with its item, which tolerates word substitutions, insertions and
deletions. The benchmark is joined as a regular table, so it can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from offblock.functions.times import floor_div
from offblock.llm.alignment import MATCH, align
from offblock.llm.batches import select_docs_with_id, rebatch_by_bytes, valid_utf8_text
from offblock.llm.bloom import BloomFilter, anti_join_documents, semi_join_documents
from offblock.llm.words import Words, ngram_hashes
from offblock.operators.skew import skew_safe_join
from offblock.session import materialize, workspace

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "score", "start", "end")]
    + [("similarity", pa.float64())]
)

# A document with more candidate items than this is split across rows, so row size does not grow with the benchmark.
_ITEMS_PER_ROW = 256


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark items and for detecting skewed seeds (n-grams of ``seed_words`` words).

    A passage matches if its alignment score reaches ``min_similarity`` times the item's maximum score, or the score
    of ``min_run`` consecutive matching words. A seed is skewed if its number of item-hit pairs exceeds both
    ``always_rare`` and ``common_rate`` times the document count. Skewed seeds are salted to spread their pairs
    across tasks, which never changes the result.
    """

    seed_words: int = 4
    min_similarity: float = 0.5
    min_run: int = 13
    common_rate: float = 1e-4
    always_rare: int = 50

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and 0 < self.seed_words <= self.min_run):
            raise ValueError(
                "min_similarity must lie in (0, 1], and seed_words between 1 and min_run"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule | None = None
) -> DataFrame:
    """Return the best match per document and benchmark item. ``benchmark`` needs an integer ``item_id`` and ``text``.

    Each row has ``doc_id``, ``item_id``, the alignment ``score``, ``start`` and ``end`` character offsets in the
    document, and a ``similarity`` from 0 to 1. Ties go to the earliest match. Words are case-insensitive runs of
    letters and digits. A match is detected if it shares ``seed_words`` consecutive words with its item.

    Null or empty texts and items shorter than a seed never match. Rows with a null id are skipped, duplicate rows
    count once, and other columns are ignored. The result is empty if either input is empty.
    """
    rule = rule or ContaminationRule()
    documents = select_docs_with_id(documents)
    with workspace(documents.sparkSession, "contamination") as store:
        items = store(_hash_benchmark_items(benchmark, rule.seed_words))
        hits = store(
            _find_seed_hits(
                documents,
                BloomFilter.of(items.select(F.explode("seeds"))),
                rule.seed_words,
            )
        )
        skew_threshold = max(rule.common_rate * documents.count(), rule.always_rare)
        skewed_seeds = store(_find_skewed_seeds(items, hits, skew_threshold))
        passages = store(
            _build_candidate_passages(
                _join_hits_to_items(items, hits, skewed_seeds), items
            )
        )
        candidates = semi_join_documents(documents, passages.select("doc_id")).join(
            passages, "doc_id"
        )
        return materialize(
            _align_candidates(candidates, rule).distinct(), "contamination"
        )


def flag_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every ``doc_id`` with a ``contaminated`` flag, its match count ``n_items``, and its most similar match."""
    match_columns = ["item_id", "similarity", "score", "start", "end"]
    best_match = F.min_by(
        F.struct(*match_columns), F.struct(-F.col("similarity"), "item_id")
    )
    summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match.alias("closest")
    )
    flags = [
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
    ]
    return (
        documents.select("doc_id")
        .join(summary, "doc_id", "left")
        .select("doc_id", *flags, "closest.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule | None = None
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    return anti_join_documents(
        documents, find_contamination(documents, benchmark, rule)
    )


def _hash_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return each item's word hashes (``words``) and n-gram hashes (``seeds``), indexed by starting word."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words.folded(batch["text"])
            hashes, offsets = words.hashes(), words.bounds.astype(np.int32)
            arrays = (hashes, ngram_hashes(hashes, words.counts, seed_words))
            arrays = (
                pa.ListArray.from_arrays(offsets, values.view(np.int64))
                for values in arrays
            )
            yield pa.record_batch(
                [batch["item_id"], *arrays], ["item_id", "words", "seeds"]
            )

    items = (
        benchmark.select(F.col("item_id").cast("long"), valid_utf8_text())
        .dropna()
        .distinct()
    )
    hashed_items = items.mapInArrow(
        hash_batches, "item_id long, words array<long>, seeds array<long>"
    )
    return hashed_items.withColumn(
        "seeds", F.slice("seeds", seed_words, F.size("seeds"))
    )


def _find_seed_hits(
    documents: DataFrame, seed_filter: BloomFilter, seed_words: int
) -> DataFrame:
    """Return every document n-gram that passes the Bloom filter, with the ``position`` of its first word."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words.folded(batch["text"])
            ngrams = ngram_hashes(words.hashes(), words.counts, seed_words).view(
                np.int64
            )
            end_idx = np.flatnonzero(seed_filter.passes(ngrams))
            row_idx = np.searchsorted(words.bounds, end_idx, side="right") - 1
            positions = end_idx - words.bounds[row_idx] - seed_words + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "position": positions,
                    "seed": ngrams[end_idx],
                }
            )

    return documents.mapInArrow(scan_batches, "doc_id long, position long, seed long")


def _find_skewed_seeds(
    items: DataFrame, hits: DataFrame, skew_threshold: float
) -> DataFrame:
    """Return the seeds that produce more than ``skew_threshold`` pairs, with their salt bucket count in ``lanes``."""
    item_count = F.count_if("is_item")
    hit_count = F.count_if(~F.col("is_item"))
    return (
        items.select(F.explode("seeds").alias("seed"), F.lit(True).alias("is_item"))
        .union(hits.select("seed", F.lit(False)))
        .groupBy("seed")
        .agg(
            (item_count * hit_count).alias("pairs"),
            F.ceil(F.sqrt(hit_count)).alias("lanes"),
        )
        .where(F.col("pairs") > skew_threshold)
        .drop("pairs")
    )


def _join_hits_to_items(
    items: DataFrame, hits: DataFrame, skewed_seeds: DataFrame
) -> DataFrame:
    """Join each hit to every item ``offset`` of its seed. For skewed seeds, salt the hits and replicate the items."""
    seeds = items.select(
        "item_id",
        F.size("words").alias("length"),
        F.posexplode("seeds").alias("offset", "seed"),
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    salted = skew_safe_join(hits, skewed_seeds, ["seed"], "left").withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "position"), num_salts)
    )
    replicated = skew_safe_join(seeds, skewed_seeds, ["seed"], "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.drop("lanes").join(replicated.drop("lanes"), ["seed", "lane"])


def _build_candidate_passages(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Collect the word ranges of each document where seed hits suggest an item, padded to allow for insertions."""
    item_start = F.col("position") - F.col("offset")
    length = F.col("length")
    item_rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("item_id")) - 1
    return (
        pairs.groupBy("doc_id", "item_id", "length", F.floor(item_start / length))
        .agg(
            F.greatest(F.min(item_start) - length, F.lit(0)).alias("first"),
            (F.max(item_start) + 2 * length).alias("last"),
        )
        .join(items, "item_id")
        .withColumn("part", floor_div(item_rank, _ITEMS_PER_ROW))
        .groupBy("doc_id", "part")
        .agg(
            F.collect_list(F.struct("item_id", "words", "first", "last")).alias(
                "passages"
            )
        )
        .drop("part")
    )


def _align_candidates(candidates: DataFrame, rule: ContaminationRule) -> DataFrame:
    def align_passages(
        words: Words, hashes: np.ndarray, row: int, passages: list[dict]
    ) -> Iterator[dict]:
        for passage in passages:
            item = np.array(passage["words"], np.int64)
            word_start = words.bounds[row] + passage["first"]
            word_end = min(words.bounds[row] + passage["last"], words.bounds[row + 1])
            min_words = max(
                min(rule.min_similarity * len(item), rule.min_run), rule.seed_words
            )
            if alignment := align(item, hashes[word_start:word_end], MATCH * min_words):
                offsets = np.array(
                    [
                        words.starts[word_start + alignment.start],
                        words.ends[word_start + alignment.end - 1],
                    ]
                )
                start, end = words.code_points(row, offsets)
                scores = {
                    "score": alignment.score,
                    "similarity": alignment.score / (MATCH * len(item)),
                }
                yield {
                    "item_id": passage["item_id"],
                    "start": start,
                    "end": end,
                } | scores

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words = Words.folded(batch["text"])
            best_matches = {}
            hashes = words.hashes().view(np.int64)
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                matches = align_passages(
                    words, hashes, row, batch["passages"][row].as_py()
                )
                for match in sorted(
                    matches,
                    key=lambda match: (-match["score"], match["start"], match["end"]),
                ):
                    best_matches.setdefault(
                        (doc_id, match["item_id"]), {"doc_id": doc_id} | match
                    )
            yield pa.RecordBatch.from_pylist(list(best_matches.values()), _MATCH_SCHEMA)

    return candidates.mapInArrow(align_batches, from_arrow_schema(_MATCH_SCHEMA))
