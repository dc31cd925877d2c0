"""Partitioned Parquet tables with atomic writes.

Each write is staged in a hidden directory and committed by renaming it to the next batch number:

    flights/batch=7/change=add/period=2024-01-30/part-....parquet

Standard partition discovery and pruning apply. Committed files are immutable and never deleted, so readers
need no locks. A batch that corrects earlier rows writes tombstones under ``change=remove``, which are applied on read.

The file system must support atomic directory renames, as HDFS, POSIX and hierarchical cloud stores do.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offblock.functions.times import day_of
from offblock.session import cached
from offblock.sources.files import HadoopFileSystem

# Length of the ISO date prefix used as the ``period`` partition value.
DAY_PREFIX_LENGTH = len("yyyy-MM-dd")
MONTH_PREFIX_LENGTH = len("yyyy-MM")


@dataclass(frozen=True)
class WriteResult:
    """Row counts for a ``batch``. ``overtaken`` counts rows skipped because a concurrent writer committed their keys first."""

    batch: int = 0
    added: int = 0
    removed: int = 0
    overtaken: int = 0


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A table at ``path``, partitioned by the day or month of the ``dated_by`` column.

    ``key`` identifies rows for replacement and write conflict detection. ``more_dates`` defines extra partition columns.
    ``initial`` rows are treated as batch 0 without being copied, which allows dry runs on top of existing data.
    """

    spark: SparkSession
    path: str
    ddl: str
    dated_by: str
    key: Sequence[str] = ()
    unit: int = DAY_PREFIX_LENGTH
    more_dates: Mapping[str, Column] = field(default_factory=dict)
    initial: DataFrame | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.path)

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def create(self) -> Self:
        """Create the table if it does not exist."""
        self.files.make_folder(self.path)
        return self

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return max(self._batches(), default=0)

    def read(
        self, partition_predicate: Column | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the table as of batch ``through`` (default: latest), optionally filtering on partition columns."""
        through = self.last_batch() if through is None else through
        predicate = (F.col("batch") <= through) & (
            F.lit(True) if partition_predicate is None else partition_predicate
        )
        df = self._scan(self.path).filter(F.col("change") == "add")
        if self.initial is not None:
            df = df.unionByName(
                self._laid_out(self.initial, "add").withColumn("batch", F.lit(0))
            )
        df = df.filter(predicate)
        if self.files.matches(tombstone_glob := f"{self.path}/batch=*/change=remove"):
            tombstones_df = self._scan(tombstone_glob).filter(predicate)
            df = df.join(
                _add_other_prefix(tombstones_df),
                _null_safe_join_condition(self.key) & F.expr("batch < other_batch"),
                "left_anti",
            )
        return df.select(*self.schema.names)

    def read_batches(
        self, first_batch: int, last_batch: int, changes: Collection[str] = ("add",)
    ) -> DataFrame:
        """Read rows with the given change types from an inclusive batch range, without listing files in other batches."""
        return (
            self._scan(*self._folders(first_batch, last_batch))
            .filter(F.col("change").isin(*changes))
            .select(*self.schema.names)
        )

    def matching(
        self,
        df: DataFrame,
        periods: Collection[str],
        through: int,
        join_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return stored rows that match ``df`` on ``join_keys`` (default: the table key). ``periods`` must cover ``df``.

        Joining a batch to this result instead of the full table lets Spark broadcast the keys of a small
        batch, so the table is scanned but not shuffled. Key comparison is null-safe.
        """
        return self.read(partition_filter(periods), through).join(
            _add_other_prefix(df),
            _null_safe_join_condition(join_keys or self.key),
            "left_semi",
        )

    def unseen(
        self, df: DataFrame, periods: Collection[str], through: int
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. ``periods`` must cover ``df``."""
        return df.join(
            _add_other_prefix(self.matching(df, periods, through)),
            _null_safe_join_condition(self.key),
            "left_anti",
        )

    def period(self) -> Column:
        """Return the expression for the ``period`` partition column."""
        return F.substring(day_of(self.dated_by).cast("string"), 1, self.unit).alias(
            "period"
        )

    def period_at(self, ts: datetime) -> str:
        """Return the ``period`` partition value for the timestamp ``ts``."""
        return ts.isoformat()[: self.unit]

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct periods in ``df``. The result is small: at most one value per day or month."""
        return set(df.agg(F.collect_set(self.period())).first()[0])

    def progress(self, job: str) -> dict[str, Any] | None:
        """Return the latest progress metadata committed by ``job``, or None if there is none."""
        paths = (
            f"{self.path}/batch={batch}/_{job}.json"
            for batch in sorted(self._batches(), reverse=True)
        )
        return next(
            (
                json.loads(self.files.read_text(path))
                for path in paths
                if self.files.exists(path)
            ),
            None,
        )

    def publish(
        self,
        df: DataFrame,
        seen: int,
        replaced: DataFrame | None = None,
        progress: Mapping[str, dict] | None = None,
    ) -> WriteResult:
        """Atomically add ``df``, remove the stored rows in ``replaced`` and record each job's ``progress``.

        Uses optimistic concurrency control: ``seen`` is the batch both DataFrames were derived from, and each is
        evaluated only once. Only later batches are checked for conflicts, and changes to keys they added are dropped.
        """
        changes = self._laid_out(df, "add")
        if replaced is not None:
            changes = changes.union(self._laid_out(replaced, "remove"))
        with self.files.staging_folder(f"{self.path}/batch") as staging_dir:
            batch_dir = f"{staging_dir}/{seen}"
            initial_result = result = self._stage(changes, batch_dir, progress or {})
            while result.added or result.removed or progress:
                latest_batch = self.last_batch()
                if latest_batch == seen and self.files.claim(
                    batch_dir, f"{self.path}/batch={seen + 1}"
                ):
                    result = replace(result, batch=seen + 1)
                    break
                if self.key:
                    staged_df = self._scan(batch_dir, base=batch_dir).drop("batch")
                    committed_keys_df = _add_other_prefix(
                        self.read_batches(seen + 1, latest_batch)
                        .select(*self.key)
                        .distinct()
                    )
                    if not staged_df.join(
                        committed_keys_df,
                        _null_safe_join_condition(self.key),
                        "left_semi",
                    ).isEmpty():
                        batch_dir = f"{staging_dir}/{latest_batch}"
                        result = self._stage(
                            staged_df.join(
                                committed_keys_df,
                                _null_safe_join_condition(self.key),
                                "left_anti",
                            ),
                            batch_dir,
                            progress or {},
                        )
                seen = latest_batch
        return replace(result, overtaken=initial_result.added - result.added)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without deduplicating against existing rows, and return the rows as written."""
        batch = self.publish(df, self.last_batch()).batch
        return self.read_batches(batch, batch)

    def append_unseen(self, df: DataFrame) -> WriteResult:
        """Append the distinct rows of ``df`` whose key is not already in the table."""
        seen = self.last_batch()
        with cached(df.select(*self.schema.names).distinct()) as distinct_df:
            is_empty = not seen and self.initial is None
            return self.publish(
                (
                    distinct_df
                    if is_empty
                    else self.unseen(distinct_df, self.periods_of(distinct_df), seen)
                ),
                seen,
            )

    def _stage(
        self, changes: DataFrame, batch_dir: str, progress: Mapping[str, dict]
    ) -> WriteResult:
        """Write a batch to staging. Rebalancing splits a skewed period into many files and coalesces a small one into one."""
        observation = Observation()
        is_added = F.col("change") == "add"
        observed_df = changes.hint("rebalance", "period").observe(
            observation,
            F.count_if(is_added).alias("added"),
            F.count_if(~is_added).alias("removed"),
        )
        observed_df.write.partitionBy("change", "period", *self.more_dates).parquet(
            batch_dir
        )
        for job, job_progress in progress.items():
            self.files.write_text(f"{batch_dir}/_{job}.json", json.dumps(job_progress))
        return (
            WriteResult(**observation.get)
            if self.files.matches(f"{batch_dir}/change=*")
            else WriteResult()
        )

    def _laid_out(self, df: DataFrame, change_type: str) -> DataFrame:
        """Cast ``df`` to the table schema, fill missing columns with nulls and add the partition columns."""
        source_columns = {name: F.col(name) for name in df.columns}
        typed_df = df.select(
            *[
                F.lit(source_columns.get(f.name)).cast(f.dataType).alias(f.name)
                for f in self.schema
            ]
        )
        return typed_df.withColumns(
            {"change": F.lit(change_type), "period": self.period(), **self.more_dates}
        )

    def _scan(self, *paths: str, base: str | None = None) -> DataFrame:
        partition_fields = [
            "batch bigint",
            "change string",
            "period string",
            *[f"{name} date" for name in self.more_dates],
        ]
        reader = self.spark.read.schema(", ".join([self.ddl, *partition_fields]))
        return reader.option("basePath", base or self.path).parquet(*paths)

    def _folders(self, first_batch: int, last_batch: int) -> list[str]:
        return [
            f"{self.path}/batch={batch}"
            for batch in self._batches()
            if first_batch <= batch <= last_batch
        ]

    def _batches(self) -> list[int]:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return self.files.numbered(self.path, "batch=")


class VersionedTable(PartitionedTable):
    """A full-refresh table. Each batch is a complete snapshot, and reads use the latest one by default."""

    def read(
        self, partition_predicate: Column | None = None, through: int | None = None
    ) -> DataFrame:
        through = self.last_batch() if through is None else through
        snapshot_df = self._scan(*self._folders(through, through))
        return (
            snapshot_df
            if partition_predicate is None
            else snapshot_df.filter(partition_predicate)
        ).select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> WriteResult:
        """Replace the table's contents with ``df``, even if it is empty."""
        return self.publish(df, self.last_batch(), progress={"edition": {}})


def partition_filter(periods: Collection[str]) -> Column:
    """Return a predicate that selects the partitions for ``periods``."""
    return F.col("period").isin(*periods)


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _null_safe_join_condition(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} <=> other_{name}" for name in columns))
