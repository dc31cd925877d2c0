"""Batch and streaming readers that apply each input table's declared schema.

In a data directory, each table is stored as ``<name>.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from offblock import schemas

INPUT_SCHEMAS = {
    "flights": schemas.FLIGHTS_SCHEMA,
    "feed_records": schemas.FEED_RECORDS_SCHEMA,
    "feed_pages": schemas.FEED_PAGES_SCHEMA,
    "kpi_metrics": schemas.KPI_METRICS_SCHEMA,
    "search_requests": schemas.SEARCH_REQUESTS_SCHEMA,
    "aircraft_assignments": schemas.AIRCRAFT_ASSIGNMENTS_SCHEMA,
}

# By default, the file source ignores files a week older than the newest one, but polls can arrive later than that.
# This value exceeds any file's age, which effectively disables the limit.
_MAX_FILE_AGE = "365000d"


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table from ``data_dir``. The file source accepts a single file only as a glob, hence the braces."""
    return stream_path(
        spark, input_path(data_dir, "{" + table_name + "}"), table_name, files_per_batch
    )


def read_path(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet at ``path`` with the schema of ``table_name``. Raises on missing columns instead of reading nulls."""
    df = spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)
    actual_columns = spark.read.parquet(path).columns
    missing_columns = [column for column in df.columns if column not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{path} is no {table_name} table: it lacks {', '.join(missing_columns)}"
        )
    return df


def stream_path(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with the schema of ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
