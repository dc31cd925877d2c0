"""A size-bounded broadcast Bloom filter that prunes non-matching rows before a join's shuffle.

An exact join always follows, so false positives never affect the result; a saturated filter just prunes fewer rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import arrow_to_numpy

# Maximum number of 64-bit cells (32 MB). Each hash sets bits in one cell, chosen by its 6-bit fields at these shifts.
_MAX_CELLS = 1 << 22
_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. Lookups may return false positives but never false negatives."""

    cells: Broadcast

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of hashes."""
        cells = np.zeros(
            min(1 << hashes_df.count().bit_length() + 1, _MAX_CELLS), np.int64
        )
        hash_col = F.col("value")
        bit_index = F.explode(
            F.array(
                *[
                    F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
                    for shift in _HASH_SHIFTS
                ]
            )
        )
        cell_masks = (
            hashes_df.toDF("value")
            .select(
                hash_col.bitwiseAND(len(cells) - 1).alias("cell"),
                bit_index.alias("bit"),
            )
            .groupBy("cell")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
            .toArrow()
        )
        cells[arrow_to_numpy(cell_masks["cell"])] = arrow_to_numpy(cell_masks["bits"])
        return cls(hashes_df.sparkSession.sparkContext.broadcast(cells))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that may be in the set."""
        cells = self.cells.value
        cell_bits = cells[hashes & len(cells) - 1]
        all_bits_set = 1
        for shift in _HASH_SHIFTS:
            all_bits_set = all_bits_set & cell_bits >> (hashes >> shift & 63)
        return all_bits_set.astype(np.bool_)


def semi_join_documents(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``. Only Bloom filter hits are shuffled."""
    return documents.filter(_bloom_might_contain(ids_df)).join(
        ids_df, "doc_id", "left_semi"
    )


def anti_join_documents(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return all columns of the documents whose ``doc_id`` is not in ``ids_df``. Only Bloom filter hits are shuffled."""
    might_match = _bloom_might_contain(ids_df)
    false_positives_df = documents.filter(might_match).join(
        ids_df.select("doc_id"), "doc_id", "left_anti"
    )
    return documents.filter(~might_match).unionByName(false_positives_df)


def _bloom_might_contain(ids_df: DataFrame) -> Column:
    hashed_id = F.xxhash64(F.col("doc_id").cast("long"))
    bloom_filter = BloomFilter.of(ids_df.select(hashed_id))

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(arrow_to_numpy(hashes)))

    return F.arrow_udf(might_contain, "boolean")(hashed_id)
