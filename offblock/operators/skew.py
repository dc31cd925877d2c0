"""Joins and ordered scans that stay parallel under heavy key skew.

A plain window function processes a whole group in one task. These scans split each group into blocks along
its sort order, process the blocks in parallel, and combine only one or two rows per block. A ``block``
expression must be non-null and non-decreasing in the sort order, typically a timestamp truncated to the hour.
Keys must not be null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offblock.functions.times import floor_div
from offblock.session import materialize


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a lookup table with one row per key, allowing hot keys to be split.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which isn't
    the case for a table that was just aggregated by the join key. The null-safe comparison forces that shuffle.
    """
    key_aliases = {name: f"_key_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def first_per_key(
    df: DataFrame, keys: list[Column | str], order_by: list[str], **extra_aggs: Column
) -> DataFrame:
    """Return each group's first row by ``order_by``, plus any ``extra_aggs``. Partially aggregates before the shuffle."""
    return _select_row_per_key(df, keys, order_by, F.min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: list[Column | str], order_by: list[str], **extra_aggs: Column
) -> DataFrame:
    """Return each group's last row by ``order_by``, plus any ``extra_aggs``. Partially aggregates before the shuffle."""
    return _select_row_per_key(df, keys, order_by, F.max_by, extra_aggs)


def running_total(
    df: DataFrame, keys: list[str], order_by: list[str], block: Column, amount: Column
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount`` including the current row, and ``group_total``."""
    blocked_df = df.withColumn("_block", block)
    block_sums = blocked_df.groupBy(*keys, "_block").agg(F.sum(amount).alias("_sum"))
    block_offsets = block_sums.select(
        *keys,
        "_block",
        F.zeroifnull(
            F.sum("_sum").over(_preceding_rows_window(keys, ["_block"]))
        ).alias("_offset"),
        F.sum("_sum").over(Window.partitionBy(*keys)).alias("group_total"),
    )
    block_running_total = (
        F.zeroifnull(
            F.sum(amount).over(_preceding_rows_window([*keys, "_block"], order_by))
        )
        + amount
    )
    return (
        blocked_df.join(block_offsets, [*keys, "_block"])
        .withColumn("running_total", F.col("_offset") + block_running_total)
        .drop("_block", "_offset")
    )


def forward_fill(
    df: DataFrame, keys: list[str], order_by: list[str], block: Column, value: Column
) -> DataFrame:
    """Add ``previous``, the last non-null ``value`` among the group's preceding rows."""
    blocked_df = df.withColumn("_block", block)
    last_in_block = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    prior_block_values = (
        blocked_df.groupBy(*keys, "_block")
        .agg(last_in_block.alias("_closing"))
        .select(
            *keys,
            "_block",
            F.last("_closing", True)
            .over(_preceding_rows_window(keys, ["_block"]))
            .alias("_opening"),
        )
    )
    previous_in_block = F.last(value, True).over(
        _preceding_rows_window([*keys, "_block"], order_by)
    )
    return (
        blocked_df.join(prior_block_values, [*keys, "_block"])
        .withColumn("previous", F.coalesce(previous_in_block, "_opening"))
        .drop("_block", "_opening")
    )


def add_running_min_max(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    block: Column,
    low: Column,
    high: Column,
) -> DataFrame:
    """Add ``least`` (min of ``low``) and ``greatest`` (max of ``high``) over the group's rows with a smaller integer ``order_col``."""
    blocked_df = df.withColumn("_block", block)
    prior_blocks_window = _preceding_rows_window(keys, ["_block"])
    prior_block_bounds = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.min(low).alias("least"), F.max(high).alias("greatest"))
        .withColumns(
            {
                "least": F.min("least").over(prior_blocks_window),
                "greatest": F.max("greatest").over(prior_blocks_window),
            }
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_bounds = {
        "least": F.least("least", F.min(low).over(block_window)),
        "greatest": F.greatest("greatest", F.max(high).over(block_window)),
    }
    return (
        blocked_df.join(prior_block_bounds, [*keys, "_block"])
        .withColumns(running_bounds)
        .drop("_block")
    )


def aggregate_consecutive_runs(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    block: Column,
    value_col: str,
    **measures: Column,
) -> DataFrame:
    """Return one row per run of consecutive equal ``value_col`` values in each group (gaps and islands). Nulls compare equal.

    Each row has the keys, the value, the 1-based ``run`` number and the sum of each of ``measures``. It also has
    the first ``order_by`` column's value at the run's first row (``first_at``), its last row (``last_at``) and
    the following row (``next_at``, null for the group's last run).
    """
    order_value = F.col(order_by[0])
    initial_columns = {
        "run": F.lit(1),
        "first_at": order_value,
        "last_at": order_value,
        "next_at": F.lit(None),
        **measures,
    }

    # First, merge rows into segments: the portions of runs that fall within one block.
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    segments = _merge_adjacent_runs(
        df.withColumns({"_block": block, **initial_columns}),
        block_window,
        value_col,
        list(measures),
    )

    # Only a block's first and last segments can continue in another block, so only those share a group-wide partition.
    is_interior = (F.col("run") > 1) & F.col("next_at").isNotNull()
    segments = segments.withColumns(
        {"_piece": F.col("run"), "_apart": F.when(is_interior, F.col("_block"))}
    )
    runs = _merge_adjacent_runs(
        segments,
        Window.partitionBy(*keys, "_apart").orderBy(*order_by),
        value_col,
        list(measures),
    )

    # Number interior segments relative to their block's first run. Spark prunes this step if ``run`` isn't used.
    interior_run_number = F.first("run").over(block_window) + F.col("_piece") - 1
    run_number = F.when(F.col("_apart").isNull(), F.col("run")).otherwise(
        interior_run_number
    )
    return runs.select(
        *keys,
        run_number.alias("run"),
        value_col,
        "first_at",
        "last_at",
        "next_at",
        *measures,
    )


def explode_overlapping_blocks(
    position: Column, width: int, before: int, after: int
) -> Column:
    """Explode to the indices of the ``width``-sized blocks that overlap ``[position - before, position + after]``."""
    return F.explode(
        F.sequence(
            floor_div(position - before, width), floor_div(position + after, width)
        )
    )


def halves(
    df: DataFrame, keys: list[str], order_by: list[str], block: Column
) -> DataFrame:
    """Recursively bisect each group along ``order_by``, emitting a copy of each row at every level.

    Each copy has the ``cell`` being bisected and a flag for whether it is in the ``upper`` half. Any two rows
    of a group are in opposite halves of exactly one cell, with ties ordered arbitrarily. A running aggregate
    over the opposite half of each cell therefore covers all preceding or following rows using O(n log n)
    copies, instead of the O(n^2) pairs of a self-join. Single-row groups are dropped.

    The top-level cell is the whole group, so process cells block by block, like the other scans in this module.
    """
    numbered_df = running_total(
        materialize(df, "halves"), keys, order_by, block, F.lit(1)
    )
    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("group_total") - 1)) - 1)
    # A cell's ID is its midpoint index XORed with a hash of the group keys, which makes it fast to sort.
    midpoint = F.expr("shiftleft(shiftright(_place, _level) | 1, _level)")
    return (
        # Materialize the row numbers so that ties keep their order if a downstream stage is recomputed.
        materialize(numbered_df.filter(F.col("group_total") > 1), "halves")
        .withColumn("_place", F.col("running_total") - 1)
        .withColumn("_level", F.explode(levels))
        .withColumns(
            {
                "cell": F.xxhash64(*keys).bitwiseXOR(midpoint),
                "upper": F.bit_get("_place", "_level") == 1,
            }
        )
        .drop("_place", "_level", "running_total", "group_total")
    )


def _select_row_per_key(
    df: DataFrame,
    keys: list[Column | str],
    order_by: list[str],
    agg_func: Callable,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    key_names = [key for key in keys if isinstance(key, str)]
    selected_row = agg_func(
        F.struct(*[column for column in df.columns if column not in key_names]),
        F.struct(*order_by),
    )
    # Spark uses sort-based aggregation here, and sorting on a leading hash is much faster than sorting on strings.
    return (
        df.groupBy(F.xxhash64(*keys), *keys)
        .agg(
            selected_row.alias("_row"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
        .select(
            *[
                column if column in key_names else f"_row.{column}"
                for column in df.columns
            ],
            *extra_aggs,
        )
    )


def _merge_adjacent_runs(
    segments: DataFrame, window: WindowSpec, value_col: str, measure_cols: list[str]
) -> DataFrame:
    """Merge adjacent segments of the same run and number the resulting runs.

    A segment is known to start a run if its existing ``run`` number is greater than 1, and to end one if it
    already has a ``next_at``.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def is_boundary(offset_func: Callable[[str], Column]) -> Column:
        is_partition_edge = offset_func("first_at").over(window).isNull()
        return is_partition_edge | ~offset_func(value_col).over(window).eqNullSafe(
            F.col(value_col)
        )

    def value_at_run_start(column: Column) -> Column:
        return F.last(F.when(F.col("_starts"), column), ignorenulls=True).over(
            cumulative_window
        )

    running_totals = {name: F.col(f"_total_{name}") for name in measure_cols}
    segment_columns = {
        "_starts": (F.col("run") > 1) | is_boundary(F.lag),
        "_ends": F.col("next_at").isNotNull() | is_boundary(F.lead),
        "next_at": F.coalesce("next_at", F.lead("first_at").over(window)),
        **{
            f"_total_{name}": F.sum(name).over(cumulative_window)
            for name in measure_cols
        },
    }
    run_columns = {
        "run": F.sum(
            F.when(F.col("_starts"), F.greatest(F.col("run") - 1, F.lit(1)))
        ).over(cumulative_window),
        "first_at": value_at_run_start(F.col("first_at")),
        **{
            name: total - value_at_run_start(total - F.col(name))
            for name, total in running_totals.items()
        },
    }
    return (
        segments.withColumns(segment_columns).withColumns(run_columns).filter("_ends")
    )


def _preceding_rows_window(keys: list[str], order_by: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
