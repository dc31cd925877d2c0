"""Spark session setup and scratch storage for intermediate results."""

import itertools
import math
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offblock.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# This many flat rows use about 100 MB in a task's hash table or sort buffer.
ROWS_PER_TASK = 250_000

# Writes a DataFrame to scratch storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]

# Static configs that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run the same few hundred stages in every micro-batch; these configs let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults, applied only where the cluster or caller has not set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of small cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Flight data is about 20 bytes per row, so partitions far below Spark's default minimum still justify a task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a few months of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``.

    These settings only affect performance; the library returns the same results in any session.
    """
    builder = SparkSession.builder.appName("offblock").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    root = _get_checkpoint_root(spark)
    return HadoopFileSystem(spark, root).make_temporary_folder(
        root, f"offblock-{label}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offblock-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream steps benefit from column
    pruning, and Spark has accurate size statistics when choosing between a broadcast and a shuffle join.
    """
    return _write_and_read(rows, f"{create_scratch_dir(rows.sparkSession, label)}/rows")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    scratch_dir = create_scratch_dir(spark, label)
    counter = itertools.count()
    try:
        yield lambda rows: _write_and_read(rows, f"{scratch_dir}/{next(counter)}")
    finally:
        HadoopFileSystem(spark, scratch_dir).remove_temporary_folder(scratch_dir)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Round-trip ``rows`` through Parquet. Shuffle files aren't needed after the write, so eager cleanup is the default."""
    spark = rows.sparkSession
    with setting(
        spark, _SHUFFLE_CLEANUP_KEY, spark.conf.get(_SHUFFLE_CLEANUP_KEY, "true")
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def ensure_parallelism(source_df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores if its partitions would use at most half of them.

    Feed data is highly compressible and expensive to parse, so one small file can take minutes to process.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        source_df.repartition(num_cores)
        if 2 * source_df.rdd.getNumPartitions() <= num_cores
        else source_df
    )


def repartition_by_row_count(
    source_df: DataFrame, key_columns: list[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition a freshly read DataFrame by a nearly unique key, with up to about ``rows_per_task`` rows per partition.

    Spark sizes partitions by compressed bytes, but rows can be twenty times larger in memory, so this uses the
    row count instead, with at least one partition per core. Grouping the result by columns that include
    ``key_columns`` needs no further shuffle.
    """
    num_cores = source_df.sparkSession.sparkContext.defaultParallelism
    return source_df.repartition(
        max(num_cores, math.ceil(source_df.count() / rows_per_task)), *key_columns
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
