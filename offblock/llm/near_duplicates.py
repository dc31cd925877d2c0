"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first. The remaining documents share an LSH bucket if their
signatures match on a band, and similar documents within a bucket are connected without materializing all its pairs:

1. Each member is compared with the bucket's leader, the member whose buckets have the highest total weight. In a
   cluster of near duplicates that is usually the original, so this connects most of the cluster in linear time.
2. Members that did not match the leader are compared with all other members in tiles of bounded size. Parity
   bitmaps prune most of these candidate pairs, with no false negatives.

In both steps, an edge is accepted only after verification on the full shingle sets, and each tile emits just enough
edges to connect its matches. Text is shuffled only for documents that share a bucket.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.batches import select_docs_with_id, arrow_to_numpy, rebatch_by_bytes
from offblock.llm.bloom import anti_join_documents, semi_join_documents
from offblock.llm.shingles import CirculantMinHash, ShingleSets, band_keys
from offblock.llm.tiles import explode_blocks, assign_block
from offblock.llm.words import run_starts
from offblock.operators.graph import connected_components
from offblock.operators.skew import skew_safe_join
from offblock.session import Materializer, materialize, workspace

# Added to a document's shingle count to get its weight, so that a weight limit bounds both memory and comparisons.
_BASE_WEIGHT = 512

# Columns of a tile row. Probe rows are compared with non-probe rows, except those in the same ``group``, which are
# already known to be connected. ``reach`` is the total weight of the document's buckets.
_TILE_COLUMNS = ["tile", "is_probe", "doc_id", "group", "reach"]


@dataclass(frozen=True)
class NearDuplicateRule:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    The number of bands, each with ``band_rows`` rows, is chosen so that the false negative rate for a pair exactly at
    the threshold is at most ``miss_rate``. ``block_weight`` is roughly the number of shingles on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6
    block_weight: int = 1 << 18
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and sizes must be positive"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at it aren't lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and only that document is kept. A text shorter
    than one shingle counts as a single shingle. A text that is null or has no words has no shingles and never matches.
    Rows with a null id are dropped, duplicate input rows produce duplicate results, and other columns are ignored.
    """
    rule = rule or NearDuplicateRule()
    with workspace(documents.sparkSession, "near-duplicates") as materializer:
        sketches = materializer(_compute_sketches(select_docs_with_id(documents), rule))
        row_num = F.row_number().over(
            Window.partitionBy("digest", "digest_2").orderBy("doc_id")
        )
        unique_sketches = materializer(
            sketches.filter(F.col("n_shingles") > 0)
            .withColumn("place", row_num)
            .filter("place = 1")
        )

        members = _get_bucket_members(unique_sketches, materializer)
        texts = materializer(
            semi_join_documents(
                select_docs_with_id(documents), members.select("doc_id").distinct()
            )
        )
        leader_edges = materializer(
            _verify_candidates(_build_leader_tiles(members, rule), texts, rule)
        )
        remaining_edges = _verify_candidates(
            _prefilter_candidates(
                _build_unmatched_tiles(members, leader_edges, unique_sketches, rule),
                rule,
            ),
            texts,
            rule,
        )
        components = connected_components(
            materializer(
                leader_edges.union(remaining_edges).select("doc_id", "partner")
            )
        ).toDF("original", "root")

        canonical_ids = unique_sketches.select(
            "digest", "digest_2", F.col("doc_id").alias("original")
        )
        docs_with_roots = skew_safe_join(
            sketches,
            canonical_ids.join(components, "original", "left"),
            ["digest", "digest_2"],
            "left",
        )
        component_id = F.coalesce("root", "original", "doc_id")
        labeled_docs = docs_with_roots.withColumns(
            {"component_id": component_id, "kept": component_id == F.col("doc_id")}
        )
        return materialize(
            labeled_docs.select("doc_id", "n_shingles", "component_id", "kept"),
            "components",
        )


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateRule | None = None
) -> DataFrame:
    """Drop the documents that ``find_near_duplicates`` does not mark as ``kept``, preserving all columns."""
    return anti_join_documents(
        documents, find_near_duplicates(documents, rule).filter(~F.col("kept"))
    )


def _compute_sketches(documents: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(rule.bands * rule.band_rows, rule.seed)
        for batch in rebatch_by_bytes(batches):
            shingle_sets = ShingleSets.of(batch["text"], rule.shingle_words)
            bucket_keys = band_keys(minhash.signatures(shingle_sets), rule.bands)
            buckets = pa.FixedSizeListArray.from_arrays(
                bucket_keys.ravel(), rule.bands
            ).cast(pa.list_(pa.int64()))
            columns = [
                batch["doc_id"],
                shingle_sets.sizes,
                *shingle_sets.digests(),
                buckets,
                shingle_sets.parity_bitmaps(),
            ]
            yield pa.record_batch(
                columns,
                ["doc_id", "n_shingles", "digest", "digest_2", "buckets", "parity"],
            )

    schema = "doc_id long, n_shingles long, digest long, digest_2 long, buckets array<long>, parity binary"
    return documents.mapInArrow(sketch_batches, schema)


def _get_bucket_members(
    unique_sketches: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the members of buckets with more than one document, along with the bucket's size, weight and leader."""
    weight = (F.col("n_shingles") + _BASE_WEIGHT).alias("weight")
    doc_buckets = unique_sketches.select(
        "doc_id", weight, F.explode("buckets").alias("bucket")
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("weight").alias("bucket_weight")
    )
    members = skew_safe_join(
        doc_buckets, bucket_stats.filter(F.col("size") > 1), ["bucket"]
    )
    members = materializer(
        members.withColumn(
            "reach", F.sum("bucket_weight").over(Window.partitionBy("doc_id"))
        )
    )

    leader = F.min_by("doc_id", F.struct(-F.col("reach"), "doc_id"))
    leaders = members.groupBy("bucket").agg(
        leader.alias("leader"), F.max("reach").alias("leader_reach")
    )
    return materializer(skew_safe_join(members, leaders, ["bucket"]))


def _build_leader_tiles(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Build tiles that pair one leader, as the probe, with a block of the other members of the buckets it leads."""
    block = assign_block("doc_id", F.ceil(F.col("leader_reach") / rule.block_weight))
    non_leaders = members.filter(F.col("doc_id") != F.col("leader")).withColumn(
        "tile", F.xxhash64("leader", block)
    )
    probes = non_leaders.select("tile", F.lit(True), "leader", "leader", "leader_reach")
    return (
        non_leaders.select("tile", F.lit(False), "doc_id", "doc_id", "reach")
        .union(probes)
        .toDF(*_TILE_COLUMNS)
    )


def _build_unmatched_tiles(
    members: DataFrame,
    leader_edges: DataFrame,
    unique_sketches: DataFrame,
    rule: NearDuplicateRule,
) -> DataFrame:
    """Build tiles, with parity bitmaps, in which members that didn't match their leader probe the other non-leaders."""
    groups = leader_edges.groupBy("doc_id").agg(
        F.min_by("partner", F.struct(-F.col("reach"), "partner")).alias("group"),
        F.collect_set("partner").alias("partners"),
    )
    non_leaders = (
        members.filter((F.col("size") > 2) & (F.col("doc_id") != F.col("leader")))
        .join(unique_sketches.select("doc_id", "n_shingles", "parity"), "doc_id")
        .join(groups, "doc_id", "left")
        .withColumn(
            "is_stray",
            ~F.coalesce(F.array_contains("partners", F.col("leader")), F.lit(False)),
        )
        .withColumn("group", F.coalesce("group", "doc_id"))
    )
    unmatched_by_bucket = non_leaders.filter("is_stray").groupBy("bucket")
    row_block_counts = unmatched_by_bucket.agg(
        F.ceil(F.sum("weight") / rule.block_weight).alias("rows")
    )
    num_column_blocks = F.ceil(F.col("bucket_weight") / rule.block_weight)

    is_probe = F.col("is_probe")
    own_block = assign_block(
        "doc_id", F.when(is_probe, F.col("rows")).otherwise(num_column_blocks)
    )
    other_block = F.col("other")
    tile_id = F.when(is_probe, F.xxhash64("bucket", own_block, other_block)).otherwise(
        F.xxhash64("bucket", other_block, own_block)
    )
    return (
        skew_safe_join(non_leaders, row_block_counts, ["bucket"])
        .withColumn(
            "is_probe", F.explode(F.array_distinct(F.array(F.lit(False), "is_stray")))
        )
        .withColumn(
            "other",
            explode_blocks(
                F.when(is_probe, num_column_blocks).otherwise(F.col("rows"))
            ),
        )
        .withColumn("tile", tile_id)
        .select(*_TILE_COLUMNS, "n_shingles", "parity")
    )


def _prefilter_candidates(tiles: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Keep the tile rows that belong to at least one pair passing the set size and parity bitmap filters."""
    numerator, denominator = rule.ratio

    def prefilter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_probe, groups, sizes = (
            arrow_to_numpy(tile[name]) for name in ("is_probe", "group", "n_shingles")
        )
        bitmaps = [
            np.frombuffer(bitmap, np.uint64) for bitmap in tile["parity"].to_pylist()
        ]
        widths = np.array([len(bitmap) for bitmap in bitmaps])
        folded_by_width = {}
        is_candidate = np.zeros(len(tile), np.bool_)
        for probe in np.flatnonzero(is_probe):
            max_distances = (
                (sizes + sizes[probe])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            candidates = np.flatnonzero(
                ~is_probe
                & (groups != groups[probe])
                & (np.abs(sizes - sizes[probe]) <= max_distances)
            )
            if not len(candidates):
                continue
            width = min(widths[candidates].min(), widths[probe])
            if width not in folded_by_width:
                folded_by_width[width] = np.array(
                    [_fold_bitmap(bitmap, width) for bitmap in bitmaps]
                )
            hamming_distances = np.bitwise_count(
                folded_by_width[width][candidates] ^ folded_by_width[width][probe]
            ).sum(axis=1)
            close_candidates = candidates[
                hamming_distances <= max_distances[candidates]
            ]
            is_candidate[close_candidates], is_candidate[probe] = (
                True,
                len(close_candidates) > 0,
            )
        return tile.select(_TILE_COLUMNS).filter(is_candidate)

    return _apply_per_tile(
        tiles,
        prefilter_tile,
        "tile long, is_probe boolean, doc_id long, group long, reach long",
    )


def _fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap to ``width`` 64-bit words. A narrower bitmap cannot be folded and yields zeros."""
    return np.bitwise_xor.reduce(
        bitmap[: len(bitmap) // width * width].reshape(-1, width)
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return edges from ``doc_id`` to a probe (``partner``) that connect all exact Jaccard matches in each tile."""
    numerator, denominator = rule.ratio

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(tile["text"], rule.shingle_words)
        is_probe = arrow_to_numpy(tile["is_probe"])
        groups = arrow_to_numpy(tile["group"]).copy()
        edges = []
        for probe in np.flatnonzero(is_probe):
            for candidate in np.flatnonzero(~is_probe & (groups != groups[probe])):
                if groups[candidate] == groups[probe]:
                    continue
                overlap = len(
                    np.intersect1d(
                        shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                    )
                )
                if denominator * overlap >= numerator * (
                    len(shingle_sets[probe]) + len(shingle_sets[candidate]) - overlap
                ):
                    groups[groups == groups[candidate]] = groups[probe]
                    edges.append((candidate, probe))
        matches, probes = np.array(edges, np.int64).reshape(-1, 2).T
        doc_ids = arrow_to_numpy(tile["doc_id"])
        total_bucket_weights = arrow_to_numpy(tile["reach"])
        return pa.record_batch(
            {
                "doc_id": doc_ids[matches],
                "partner": doc_ids[probes],
                "reach": total_bucket_weights[probes],
            }
        )

    tiles_with_text = tiles.distinct().join(texts, "doc_id")
    return _apply_per_tile(
        tiles_with_text, verify_tile, "doc_id long, partner long, reach long"
    )


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile. Most tiles are tiny, so they are sent to Python in batches, not individually."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile_starts = run_starts(arrow_to_numpy(batch["tile"])).tolist()
            if len(tile_starts) > 1:
                yield pa.concat_batches(
                    [
                        func(batch[start:end])
                        for start, end in itertools.pairwise(tile_starts)
                    ]
                )
            pending = [batch[start:] for start in tile_starts[-1:]]
        yield from map(func, pending)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
