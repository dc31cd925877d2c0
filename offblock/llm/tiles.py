"""Helpers for splitting an all-pairs comparison within a group of any size into tiles that each fit in one task.

Each side is hash-partitioned into blocks. A row is replicated to every tile that pairs its block with a block from
the other side.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_block(key: Column | str, num_blocks: Column | int) -> Column:
    """Hash ``key`` to a block index in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")


def explode_blocks(num_blocks: Column | int) -> Column:
    """Return a generator column that emits one row per block index in ``[0, num_blocks)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks).cast("int") - 1))
