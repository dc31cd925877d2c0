"""Helpers for running vectorized code in Spark tasks, in batches whose memory use is independent of input size."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than their input text; this batch size keeps them in the CPU cache.
DEFAULT_BATCH_BYTES = 1 << 19


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices of similar total size. A slice may exceed ``budget`` by less than its last item."""
    offsets = np.cumsum(sizes) - sizes
    total_size = int(sizes.sum())
    target_offsets = np.linspace(0, total_size, total_size // budget + 2)[:-1]
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    )
    return itertools.starmap(slice, itertools.pairwise(boundaries.tolist()))


def slice_texts_by_bytes(
    texts: pa.Array, budget: int = DEFAULT_BATCH_BYTES
) -> Iterator[slice]:
    """Split an array of texts into slices of about ``budget`` bytes."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), budget
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], budget: int = DEFAULT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches with about ``budget`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], budget):
            yield batch[row_slice]


def add_text_columns(
    documents: DataFrame,
    compute_fields: Callable[[pa.Array], pa.StructArray],
    fields: pa.StructType,
    budget: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Add ``fields`` as columns by applying ``compute_fields`` to batches of ``text``, treating nulls as empty strings.

    Preserves every row and requires no shuffle. Existing columns with the same name as a field are replaced.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = [
            compute_fields(texts[row_slice]).cast(fields)
            for row_slice in slice_texts_by_bytes(texts, budget)
        ]
        return pa.concat_arrays([pa.array([], fields), *results])

    struct_col = F.arrow_udf(process_batch, from_arrow_type(fields))(valid_utf8_text())
    return documents.withColumns({name: struct_col[name] for name in fields.names})


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes, which crawled text may contain, replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_docs_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the rows with a non-null id."""
    return documents.select(F.col("doc_id").cast("long"), valid_utf8_text()).where(
        F.col("doc_id").isNotNull()
    )


def arrow_to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. The column must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)
