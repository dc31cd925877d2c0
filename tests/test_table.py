"""Test table storage: atomic writes, concurrent writers and pruning."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from offblock.sources.files import HadoopFileSystem
from offblock.sources.ids import with_new_ids
from offblock.sources.table import VersionedTable, PartitionedTable, WriteResult
from offblock.streaming.batches import publish_idempotently
from tests.comparing import to_sorted_tuples

SCHEMA = "id bigint, day date, name string"


def rows(spark, *ids, day=1, name=None):
    columns = [
        F.lit(date(2024, 1, day)).alias("day"),
        F.lit(name).cast("string").alias("name"),
    ]
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(ids))).alias("id"), *columns
    )


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, "day", ["id"]
    ).create()


def test_create_preserves_existing_rows(spark, table):
    table.append(rows(spark, 1))
    assert collect_sorted_ids(table.create().read()) == [1]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PartitionedTable(spark, str(tmp_path / "absent"), SCHEMA, "day").read()


def test_table_is_readable_as_partitioned_parquet(spark, table):
    table.append(rows(spark, 1))
    table.append(rows(spark, 2, day=2))
    assert collect_sorted_ids(
        spark.read.parquet(table.path).filter("period = '2024-01-02'")
    ) == [2]


def test_failed_write_leaves_no_partial_output(spark, table):
    table.append(rows(spark, 1))
    failing_df = rows(spark, 2, 3).withColumn(
        "name", F.when(F.col("id") == 3, F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.publish(failing_df, 1, replaced=table.read())
    assert collect_sorted_ids(table.read()) == [1]
    assert [path.name for path in Path(table.path).iterdir()] == ["batch=1"]


def test_write_evaluates_input_once_despite_repeated_commit_conflicts(
    spark, table, monkeypatch
):
    evaluated_rows = spark.sparkContext.accumulator(0)
    concurrent_ids = iter(range(30))
    original_claim = HadoopFileSystem.claim

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    def claim_after_concurrent_write(fs, staging_dir, target_dir):
        if (concurrent_id := next(concurrent_ids, None)) is not None:
            with monkeypatch.context() as patch:
                patch.setattr(HadoopFileSystem, "claim", original_claim)
                table.append(rows(spark, concurrent_id, name="rival"))
        return original_claim(fs, staging_dir, target_dir)

    slow_writer_df = rows(spark, 3, 29, 100, name="slow")
    monkeypatch.setattr(HadoopFileSystem, "claim", claim_after_concurrent_write)
    assert table.publish(
        slow_writer_df.mapInArrow(count_rows, slow_writer_df.schema), seen=0
    ) == WriteResult(batch=31, added=1, overtaken=2)
    assert evaluated_rows.value == 3
    assert dict(table.read().select("id", "name").collect()) == dict.fromkeys(
        range(30), "rival"
    ) | {100: "slow"}
    assert table.read().count() == 31


def test_claim_preserves_source_dir_after_losing_rename_race(
    spark, tmp_path, monkeypatch
):
    for name in ("ours", "target"):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.txt").touch()
    fs = HadoopFileSystem(spark, str(tmp_path))
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda self, path: not path.endswith("/target") and original_exists(self, path),
    )
    assert not fs.claim(f"{tmp_path}/ours", f"{tmp_path}/target")
    assert sorted(tmp_path.rglob("*.txt")) == [
        tmp_path / "ours/ours.txt",
        tmp_path / "target/target.txt",
    ]


def test_concurrent_writers_do_not_lose_or_duplicate_rows(spark, table):
    with ThreadPoolExecutor(4) as pool:
        added_counts = list(
            pool.map(
                lambda row_id: table.append_unseen(rows(spark, 0, row_id)).added,
                [1, 2, 3, 4],
            )
        )
    assert collect_sorted_ids(table.read()) == [0, 1, 2, 3, 4]
    assert sum(added_counts) == 5


def test_replayed_batch_is_skipped(spark, table):
    for batch_id in (0, 0, 1, 0):
        publish_idempotently(table, batch_id, rows(spark, batch_id))
    assert collect_sorted_ids(table.read()) == [0, 1]


def test_update_writes_only_changed_rows_and_preserves_snapshot_isolation(spark, table):
    table.append(rows(spark, 1, 2, 3, name="old"))
    before_df = table.read()
    assert table.publish(
        rows(spark, 2, name="new"), 1, replaced=rows(spark, 2, 3)
    ) == WriteResult(2, added=1, removed=2)
    assert to_sorted_tuples(table.read().select("id", "name")) == [
        (1, "old"),
        (2, "new"),
    ]
    assert (
        collect_sorted_ids(before_df)
        == collect_sorted_ids(table.read(through=1))
        == [1, 2, 3]
    )


def test_initial_rows_count_as_stored_without_being_copied(spark, table):
    table = replace(table, initial=rows(spark, 1, 9))
    assert table.append_unseen(rows(spark, 1, 2)).added == 1
    table.publish(rows(spark, 10), 1, replaced=rows(spark, 9))
    assert collect_sorted_ids(table.read()) == [1, 2, 10]
    assert collect_sorted_ids(table.read_batches(0, 2)) == [2, 10]


def test_versioned_table_reads_latest_version_even_if_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "day")
    for version_df in (rows(spark, 1), rows(spark, 2, day=2), rows(spark, 3).limit(0)):
        table.overwrite(version_df)
        assert collect_sorted_ids(table.read()) == collect_sorted_ids(version_df)


def test_new_ids_are_unique_unused_and_independent_of_partitioning(spark, table):
    table.append(rows(spark, 5 << 40))
    keys_df = spark.range(40_000).toDF("key")
    first_ids, second_ids = (
        dict(with_new_ids(df, ["key"], table).collect())
        for df in (keys_df, keys_df.repartition(3))
    )
    assert len({*first_ids.values(), *second_ids.values()}) == 80_000
    assert len({second_ids[key] - first_ids[key] for key in first_ids}) == 1
    assert min(first_ids.values()) > 5 << 40


@pytest.mark.parametrize(
    ("stored", "first_range"),
    [
        ([None], 1),
        ([-(3 << 40), 7, 7], 1),
        ([(1 << 40) - 1], 1),
        ([None, 1 << 40], 2),
        ([7, 5 << 40, 5 << 40], 6),
    ],
)
def test_first_id_range_lookup_pushes_down_min_id_filter(
    spark, table, executed, stored, first_range
):
    table.append(rows(spark, *stored))
    with_ids_df = with_new_ids(spark.range(1).toDF("key"), ["key"], table)
    assert f"GreaterThanOrEqual(id,{1 << 40})" in executed[-1]
    assert with_ids_df.first().id >> 40 == first_range
