"""Mix corpus sources to target weights, so that every contiguous range of the output follows those weights.

The mix is a sequence of slots that each hold one block of words. Slot i is assigned to the source whose subinterval
of [0, 1) contains the fractional part of i times the golden ratio. This low-discrepancy sequence gives each source
its share of any n consecutive slots to within about log n slots, whereas random sampling would be off by sqrt(n).
A source's documents are shuffled, concatenated and split into blocks, and its r-th slot takes its r-th block.
If a source's slots do not cover its target, extra slots for the remainder are appended to the end of the mix.

Planning shuffles only document sizes, not texts, and no step processes an entire source in a single task.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.functions.times import floor_div
from offblock.operators.skew import skew_safe_join, running_total
from offblock.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

# The fractional part of the golden ratio, in units of 2^-60.
_FIXED_POINT_BITS = 60
_GOLDEN_RATIO_FRACTION = (
    math.isqrt(5 << 2 * _FIXED_POINT_BITS) - (1 << _FIXED_POINT_BITS)
) // 2

_MAX_BLOCK_WORDS = 2048
_MIN_SLOTS = 1 << 16


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Rows with a null id are dropped, duplicate rows count once, and other columns are ignored.
    """
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    sizes = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "source", word_count.alias("size")
    )
    return materialize(sizes.distinct(), "sizes")


def source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    corpus_fraction: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and the ``target`` number of words to sample from it.

    A budget of ``corpus_fraction`` times the total word count is split by each source's ``weight`` in ``weights``.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight. A null source
    is treated like any other, and a source without a positive weight gets a target of 0. The allocation runs in a
    single task, with one row per source.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)

    # Water-filling: in the order sources hit their cap, compute words per unit weight assuming all earlier ones are
    # capped. This level rises until the first uncapped source, and its maximum applies to all uncapped sources.
    fill_order = Window.orderBy(F.try_divide(cap, weight), "source")
    remaining_words = corpus_fraction * F.sum("source_size").over(
        _full_frame(fill_order)
    ) - F.zeroifnull(F.sum(cap).over(_preceding_frame(fill_order)))
    remaining_weight = F.sum(weight).over(_full_frame(fill_order)) - F.zeroifnull(
        F.sum(weight).over(_preceding_frame(fill_order))
    )
    level = F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    target = F.least(cap, weight * F.max("level").over(_full_frame(fill_order)))
    source_levels = skew_safe_join(
        source_sizes, weights, ["source"], "left"
    ).withColumn("level", level)
    return materialize(
        source_levels.select("source", "source_size", target.alias("target")), "targets"
    )


def plan_mix(
    sizes: DataFrame, targets: DataFrame, block_words: int | None = None, seed: int = 0
) -> DataFrame:
    """Assign document segments to each ``slot``, given the outputs of ``document_sizes`` and ``source_targets``.

    A segment is ``n_words`` words of ``doc_id`` starting at ``first_word``, placed at ``position`` in its slot. Each
    source is reshuffled for every ``epoch`` and starts no more epochs than its target requires. It contributes its
    target rounded to whole words, with a minimum of one. A slot is partial or missing only if its source has reached
    that quota. Blocks default to 2,048 words, or fewer if that would leave under 65,536 slots for interleaving.

    Documents without words produce no segments, so a corpus without words has an empty plan. Plans are deterministic.
    """
    quota = F.greatest(F.round("target").cast("long"), F.lit(1))
    sources = materialize(
        _build_source_intervals(targets).withColumn("quota", quota), "sources"
    )
    num_sources, total_words = sources.agg(
        F.count("*"), F.zeroifnull(F.sum("target"))
    ).first()
    block_words = block_words or min(
        max(round(total_words) // _MIN_SLOTS, 1), _MAX_BLOCK_WORDS
    )
    slots = _schedule_slots(
        sources, num_sources, round(total_words / block_words), block_words
    )
    return slots.join(
        _split_into_blocks(sizes, sources, block_words, seed), ["stream", "block"]
    ).select("slot", "position", "source", "epoch", "doc_id", "first_word", "n_words")


def summarize_sampled_words(
    sizes: DataFrame, targets: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return each document with its source's size and target, its sampled word count (``taken``) and ``first_slot``."""
    sampled_words = segments.groupBy("doc_id").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    return (
        skew_safe_join(sizes, targets, ["source"])
        .join(sampled_words, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
            "first_slot",
        )
    )


def add_segment_text(documents: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``text`` to the segments from ``plan_mix``, preserving the whitespace after each word."""
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct(*segments.drop("doc_id").columns)).alias("cuts")
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN + _WHITESPACE_PATTERN), 0)

    def with_text(segment: Column) -> Column:
        return segment.withField(
            "text",
            F.array_join(
                F.slice("words", segment["first_word"] + 1, segment["n_words"]), ""
            ),
        )

    return (
        documents.select("doc_id", "text")
        .join(segments_by_doc, "doc_id")
        .withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
        # Wrapping the split in explode() stops the optimizer from re-evaluating it for every segment.
        .select("doc_id", "cuts", F.explode(F.array(words)).alias("words"))
        .select("doc_id", F.inline(F.transform("cuts", with_text)))
        .select(*segments.columns, "text")
    )


def golden_ratio_sequence(index: Column) -> Column:
    """Return the fractional part of ``index`` times the golden ratio, without losing precision on large indexes."""
    modulus = F.lit(1 << _FIXED_POINT_BITS)
    fraction = F.pmod(
        index.cast("decimal(18, 0)")
        * F.lit(_GOLDEN_RATIO_FRACTION).cast("decimal(18, 0)"),
        modulus,
    ).cast("long")
    return F.shiftright(fraction, 8) / float(1 << _FIXED_POINT_BITS - 8)


def _build_source_intervals(targets: DataFrame) -> DataFrame:
    """Give each source with a positive target a ``stream`` id and a subinterval [``low``, ``high``) of [0, 1)."""
    source_order = Window.orderBy(F.asc_nulls_last("source"))
    return (
        targets.filter(F.col("target") > 0)
        .withColumns(
            {
                "stream": F.row_number().over(source_order),
                "high": F.sum("target").over(source_order),
            }
        )
        .withColumn(
            "high", F.col("high") / F.max("high").over(_full_frame(source_order))
        )
        .withColumn("low", F.lag("high", default=0.0).over(source_order))
    )


def _schedule_slots(
    sources: DataFrame, num_sources: int, num_slots: int, block_words: int
) -> DataFrame:
    """Assign each ``slot`` a ``stream`` and a ``block``, which is the slot's zero-based rank within that stream."""
    num_bins = max(4 * num_sources, math.isqrt(num_slots), 1 << 14)
    overlapping_bins = F.explode(
        F.sequence(F.floor(F.col("low") * num_bins), F.floor(F.col("high") * num_bins))
    )
    point = F.col("point")
    assigned_slots = (
        sources.sparkSession.range(num_slots)
        .select(
            F.col("id").alias("slot"),
            golden_ratio_sequence(F.col("id") + 1).alias("point"),
        )
        .withColumn("cell", F.floor(point * num_bins))
        .join(
            sources.select("stream", "low", "high", overlapping_bins.alias("cell")),
            "cell",
        )
        .filter((point >= F.col("low")) & (point < F.col("high")))
        .select("slot", "stream")
    )
    ranked_slots = running_total(
        assigned_slots,
        ["stream"],
        ["slot"],
        floor_div(F.col("slot"), math.isqrt(num_slots) + 1),
        F.lit(1),
    )
    regular_slots = ranked_slots.select(
        "slot", "stream", (F.col("running_total") - 1).alias("block")
    )
    return regular_slots.unionByName(
        _allocate_extra_slots(sources, assigned_slots, num_slots, block_words)
    )


def _allocate_extra_slots(
    sources: DataFrame, assigned_slots: DataFrame, first_slot: int, block_words: int
) -> DataFrame:
    """Allocate slots from ``first_slot`` on for the blocks of each ``quota`` not covered by ``assigned_slots``."""
    num_assigned = F.zeroifnull("count")
    num_missing = floor_div(F.col("quota") - 1, block_words) + 1 - num_assigned
    return (
        sources.join(assigned_slots.groupBy("stream").count(), "stream", "left")
        .filter(num_missing > 0)
        .withColumn(
            "first",
            first_slot
            + F.zeroifnull(
                F.sum(num_missing).over(_preceding_frame(Window.orderBy("stream")))
            ),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), num_missing - 1)))
        .select(
            (F.col("first") + F.col("step")).alias("slot"),
            "stream",
            (num_assigned + F.col("step")).alias("block"),
        )
    )


def _split_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each stream's shuffled epochs up to its ``quota`` and split the documents at block boundaries."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    doc_epochs = (
        skew_safe_join(sizes.filter(F.col("size") > 0), sources, ["source"])
        .select(
            "stream",
            "source",
            "source_size",
            "quota",
            "doc_id",
            "size",
            F.explode(epochs).alias("epoch"),
        )
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(seed)), 11)
        )
    )
    # Offsets are summed within range buckets of the shuffled order. Larger sources get more and larger buckets.
    range_bucket = F.floor(
        F.col("draw") / float(1 << 53) * F.sqrt(F.col("source_size") / 64)
    )
    doc_offsets = running_total(
        doc_epochs,
        ["stream", "epoch"],
        ["draw", "doc_id", "size"],
        range_bucket,
        F.col("size"),
    )

    doc_start = (
        F.col("epoch") * F.col("source_size") + F.col("running_total") - F.col("size")
    )
    doc_end = F.least(doc_start + F.col("size"), "quota")
    block_start = F.col("block") * block_words
    segment_start = F.greatest(doc_start, block_start)
    overlapping_blocks = F.explode(
        F.sequence(
            floor_div(doc_start, block_words), floor_div(doc_end - 1, block_words)
        )
    )
    docs_within_quota = doc_offsets.filter(doc_start < F.col("quota"))
    return docs_within_quota.withColumn("block", overlapping_blocks).withColumns(
        {
            "position": segment_start - block_start,
            "first_word": segment_start - doc_start,
            "n_words": F.least(doc_end, block_start + block_words) - segment_start,
        }
    )


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
