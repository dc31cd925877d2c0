"""Corpus-wide deduplication of exact and near-duplicate lines.

Uses a partition-based similarity join (Li, Deng, Wang and Feng, "Pass-Join", 2011). For a threshold of k edits, each
line is split into k + 1 segments. Any line within the threshold contains some segment i unchanged, shifted by at most
i characters from the start and k - i from the end. Segments are therefore indexed by number and length, each line
probes the index with its few eligible substrings, and candidates are verified with banded bit-parallel edit distance.

Lines of similar length use the same segment length, which halves the number of probes. The index stores hashes; text
is fetched only for candidate lines. Pairs are never materialized: each line is compared with the earliest line under
each key and, only if that fails, with the rest in bounded-size tiles until one matches. No Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offblock.llm.batches import select_docs_with_id
from offblock.llm.edit_distance import (
    MAX_DISTANCE_LIMIT,
    banded_edit_distance,
    edit_profile,
    may_be_within_distance,
)
from offblock.llm.tiles import explode_blocks, assign_block
from offblock.operators.skew import skew_safe_join
from offblock.session import Materializer, materialize, workspace

# Lines in a key bucket larger than this get an edit profile, which cheaply prunes most of their candidates.
_LARGE_BUCKET_THRESHOLD = 8


def dedupe_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 30,
    block_lines: int = 1024,
) -> DataFrame:
    """Remove lines from each ``text`` that duplicate an earlier line, ordered by ``doc_id`` and then by position.

    Two lines are duplicates if they are equal after trimming spaces, or if both have at least ``min_length`` characters
    and differ by at most ``max_edits`` insertions, deletions and substitutions. The earlier line may itself be removed.
    Blank lines are always kept and aren't counted. ``block_lines`` is the tile side length and doesn't affect the result.

    All rows and columns are preserved. Adds ``n_lines`` and the counts of removed duplicates, ``n_exact`` and
    ``n_near``, overwriting existing columns with those names. Null text stays null. Rows with a null id are skipped and
    keep their text, and duplicate rows each get the same result.
    """
    if not 0 <= max_edits <= MAX_DISTANCE_LIMIT or min_length < 4 * (max_edits + 1):
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_DISTANCE_LIMIT}, with four characters for each segment"
        )
    with workspace(documents.sparkSession, "lines") as store:
        first_occurrences = store(
            _find_first_occurrences(
                select_docs_with_id(documents), max_edits, min_length
            )
        )
        candidates = store(
            _find_candidate_lines(
                first_occurrences, select_docs_with_id(documents), max_edits
            )
        )
        near_duplicates = _find_near_duplicate_lines(
            candidates, max_edits, block_lines, store
        )
        line_numbers = first_occurrences.select(
            "doc_id", F.col("number").alias("first")
        ).unionByName(
            near_duplicates.select("place.doc_id", F.col("place.number").alias("near")),
            allowMissingColumns=True,
        )
        line_lists = F.struct(
            F.collect_list("first").alias("firsts"), F.collect_set("near").alias("near")
        )
        dedup_results = materialize(
            line_numbers.groupBy("doc_id").agg(line_lists.alias("verdict")),
            "line-verdicts",
        )
    return _rebuild_texts(documents, dedup_results)


def _find_first_occurrences(
    documents: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the first occurrence of each distinct line with its join ``keys``: its segments, then its other probes."""
    line = F.col("line")
    length = F.col("length")
    width = F.col("width")
    min_width, max_width = (
        _segment_width(length + delta, max_edits) for delta in (-max_edits, max_edits)
    )
    shifts = [
        (segment_idx, shift)
        for segment_idx in range(max_edits + 1)
        for shift in _segment_shifts(segment_idx, max_edits)
    ]
    shifts.sort(key=lambda probe: probe[1] != 0)

    def build_probe_keys(width: Column) -> Column:
        def hash_segment(segment_idx: int, shift: int) -> Column:
            start = (
                segment_idx * width
                if 2 * segment_idx <= max_edits
                else length - (max_edits + 1 - segment_idx) * width
            )
            return F.xxhash64(
                F.lit(segment_idx), F.substring(line, start + shift + 1, width)
            )

        return F.array(*[hash_segment(*probe) for probe in shifts])

    # Widths are quantized coarsely enough that lengths within max_edits of this line have at most one other width.
    other_width_keys = F.when(
        F.col("other_width") != width, build_probe_keys(F.col("other_width"))
    ).otherwise(F.array())
    dedup_window = Window.partitionBy("digest", "digest_2").orderBy("doc_id", "number")
    return (
        documents.select(
            "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("number", "line")
        )
        .filter(~_is_blank(line))
        .withColumn("line", F.trim(line))
        .withColumn("length", F.length(line))
        .withColumn("width", _segment_width(length, max_edits))
        .withColumn("other_width", min_width + max_width - width)
        .select(
            "doc_id",
            "number",
            F.xxhash64(line).alias("digest"),
            F.xxhash64(length, line).alias("digest_2"),
            F.when(
                length >= min_length,
                F.concat(build_probe_keys(width), other_width_keys),
            ).alias("keys"),
        )
        # Spark also applies this window group limit before the shuffle, so very frequent lines don't become hot keys.
        .withColumn("occurrence", F.row_number().over(dedup_window))
        .filter(F.col("occurrence") == 1)
        .select("doc_id", "number", "keys")
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the length per segment, rounded down to at most three significant bits. The remainder lies between segments."""
    raw_width = (length / (max_edits + 1)).cast("int")
    dropped_bits = F.greatest(F.log2(raw_width + 0.5).cast("int") - 2, F.lit(1))
    return F.call_function(
        "shiftleft",
        F.call_function("shiftright", raw_width, dropped_bits),
        dropped_bits,
    )


def _segment_shifts(segment_idx: int, max_edits: int) -> range:
    """Return the allowed shifts of a segment, relative to the nearer end of the line."""
    max_shift = min(segment_idx, max_edits - segment_idx)
    return range(-max_shift, max_shift + 1)


def _find_candidate_lines(
    first_occurrences: DataFrame, documents: DataFrame, max_edits: int
) -> DataFrame:
    """Return lines that share an index key with another: their location (``place``), text, profile and shared ``entries``."""
    entries = first_occurrences.select(
        "doc_id", "number", F.posexplode("keys").alias("order", "key")
    )
    entries = entries.withColumn("is_segment", F.col("order") <= max_edits).drop(
        "order"
    )
    bucket_sizes = entries.groupBy("key").agg(
        F.count("*").alias("probes"), F.count_if("is_segment").alias("segments")
    )
    candidates_by_doc = (
        skew_safe_join(
            entries,
            bucket_sizes.filter((F.col("probes") > 1) & (F.col("segments") > 0)),
            ["key"],
        )
        .repartition("doc_id")
        .groupBy("doc_id", "number")
        .agg(
            F.collect_list(F.struct("key", "is_segment", "probes", "segments")).alias(
                "entries"
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("number", "entries")).alias("wanted"))
    )
    in_large_bucket = F.array_max(F.col("entries.probes")) > _LARGE_BUCKET_THRESHOLD
    return (
        documents.join(candidates_by_doc, "doc_id")
        .withColumn("lines", _split_lines(F.col("text")))
        .select("doc_id", "lines", F.inline("wanted"))
        .withColumn("line", F.trim(F.get("lines", "number")))
        .withColumn("profile", F.when(in_large_bucket, edit_profile(F.col("line"))))
        .select(
            F.struct("doc_id", "number").alias("place"), "line", "profile", "entries"
        )
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, block_lines: int, store: Materializer
) -> DataFrame:
    """Return the location (``place``) of each line within ``max_edits`` of an earlier one. May contain duplicate rows."""
    line = F.struct("place", "line", "profile")
    index = candidates.select(line.alias("earlier"), F.inline("entries")).filter(
        "is_segment"
    )

    def explode_probes(lines: DataFrame) -> DataFrame:
        return lines.select("place", "line", "profile", F.inline("entries"))

    passes_prefilter = F.coalesce(
        may_be_within_distance(F.col("profile"), F.col("earlier.profile"), max_edits),
        F.lit(True),
    )
    distance = banded_edit_distance(F.col("line"), F.col("earlier.line"), max_edits)
    is_duplicate = (
        passes_prefilter
        & (F.col("earlier.place") < F.col("place"))
        & (distance <= max_edits)
    )

    def find_duplicates(
        probes: DataFrame, earlier: DataFrame, *join_keys: str
    ) -> DataFrame:
        earlier = earlier.select("earlier", F.xxhash64(*join_keys).alias("cell"))
        return probes.join(
            earlier,
            (F.xxhash64(*join_keys) == F.col("cell")) & is_duplicate,
            "left_semi",
        ).select("place")

    rank = F.row_number().over(Window.partitionBy("key").orderBy("earlier.place"))
    first_pass_matches = store(
        find_duplicates(
            explode_probes(candidates),
            index.withColumn("rank", rank).filter("rank = 1"),
            "key",
        )
    )

    num_row_blocks, num_col_blocks = (
        F.ceil(F.col(count_col) / block_lines) for count_col in ("probes", "segments")
    )
    needs_second_pass = (F.col("segments") > 1) & (F.col("probes") > 2)
    probes = explode_probes(
        candidates.join(first_pass_matches, "place", "left_anti")
    ).filter(needs_second_pass)
    probes = probes.select(
        "*",
        assign_block("place", num_row_blocks).alias("row"),
        explode_blocks(num_col_blocks).alias("column"),
    )
    segments = index.filter(needs_second_pass)
    segments = segments.select(
        "*",
        explode_blocks(num_row_blocks).alias("row"),
        assign_block("earlier.place", num_col_blocks).alias("column"),
    )
    return first_pass_matches.union(
        find_duplicates(probes, segments, "key", "row", "column")
    )


def _rebuild_texts(documents: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the first occurrences that aren't near duplicates."""
    lines = F.col("lines")
    blanks = F.col("blanks")
    empty_array = F.array().cast("array<int>")
    first_occurrences = F.coalesce("verdict.firsts", empty_array)
    near_duplicates = F.coalesce("verdict.near", empty_array)
    retained_numbers = F.sort_array(
        F.concat(F.array_except(first_occurrences, near_duplicates), blanks)
    )
    n_lines = F.zeroifnull(F.array_size(lines) - F.array_size(blanks))
    n_exact = F.when(
        F.col("doc_id").isNotNull(), n_lines - F.size(first_occurrences)
    ).otherwise(0)
    deduped_text = F.array_join(
        F.transform(retained_numbers, lambda line_number: F.get(lines, line_number)),
        "\n",
    )
    updated_columns = {
        "text": F.when(n_exact + F.size(near_duplicates) > 0, deduped_text).otherwise(
            F.col("row.text")
        ),
        "n_lines": n_lines.cast("long"),
        "n_exact": n_exact.cast("long"),
        "n_near": F.size(near_duplicates).cast("long"),
    }
    columns = {name: F.col("row")[name] for name in documents.columns} | updated_columns
    blank_numbers = F.transform(
        lines, lambda line, line_number: F.when(_is_blank(line), line_number)
    )
    return (
        documents.select("doc_id", F.struct("*").alias("row"))
        .join(dedup_results, "doc_id", "left")
        .withColumn("lines", _split_lines(F.col("row.text")))
        .withColumn("blanks", F.array_compact(blank_numbers))
        .select(*[column.alias(name) for name, column in columns.items()])
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _is_blank(line: Column) -> Column:
    """Check whether a line is empty or all whitespace. The cheap comparison short-circuits the regex for most lines."""
    return (line < "!") & ~line.rlike(r"\S")
