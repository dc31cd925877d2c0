"""Lock-free generation of surrogate IDs that are unique across concurrent writers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offblock.sources.table import PartitionedTable

_ID_RANGE_SIZE = 1 << 40
_MAX_ID_PARTITIONS = 1 << 14


def with_new_ids(
    df: DataFrame, key_columns: list[str], table: PartitionedTable
) -> DataFrame:
    """Assign IDs from an exclusively reserved range of ``table``. Rows must be unique on ``key_columns``.

    Rows are hash-bucketed by key and numbered within each bucket, with IDs interleaved across buckets. This
    avoids a global sort and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(_MAX_ID_PARTITIONS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*key_columns))
        .cast("bigint")
        - 1
    )
    new_id = (
        row_index * _MAX_ID_PARTITIONS
        + F.col("_lane")
        + _reserve_id_range(table) * _ID_RANGE_SIZE
    )
    return df.withColumn("_lane", bucket).withColumn("id", new_id).drop("_lane")


def _reserve_id_range(table: PartitionedTable) -> int:
    """Reserve the next ID range with a numbered marker directory. The first range starts above all imported IDs."""
    fs = table.files
    ranges_dir = f"{table.path}/_id_ranges"
    with fs.staging_folder(f"{ranges_dir}/range") as staging_dir:
        fs.write_text(f"{staging_dir}/claim/_claimed", "")
        last_range = max(fs.numbered(ranges_dir, "range="), default=None)
        if last_range is None:
            # Range 0 is never reserved, so its IDs can be filtered out and skipped using Parquet statistics.
            max_id = (
                table.read()
                .filter(F.col("id") >= _ID_RANGE_SIZE)
                .agg(F.max("id"))
                .first()[0]
            )
            last_range = (max_id or 0) // _ID_RANGE_SIZE
        while not fs.claim(
            f"{staging_dir}/claim", f"{ranges_dir}/range={last_range + 1}"
        ):
            last_range += 1
    return last_range + 1
