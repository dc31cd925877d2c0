"""Write and read the leaderboard as a CSV file."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offblock.config import DEFAULT_HUB, DEFAULT_WINDOW
from offblock.operators.base import enrich_flights
from offblock.operators.reports import (
    LEADERBOARD_COLUMNS,
    build_wide_kpis,
    get_leaderboard,
)
from offblock.sources.files import HadoopFileSystem

LEADERBOARD_SCHEMA = """
    rank int, airline_iata string, flight_count bigint, airline_composite_score double,
    on_time_arrival_pct double, on_time_departure_pct double,
    avg_arrival_delay_min double, avg_departure_delay_min double
"""

# Standard RFC 4180 quoting, which preserves spaces, quotes and line breaks in airline codes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_leaderboard(
    flights: DataFrame,
    path: str,
    as_of: datetime,
    window: str = DEFAULT_WINDOW,
    hub: str = DEFAULT_HUB,
) -> None:
    """Write a window's full leaderboard to a single CSV file at ``path``, ordered by rank.

    There is only one row per airline, so a single task can write the file. It is staged next to ``path`` and
    then moved into place, so a failed export leaves the previous file intact.
    """
    leaderboard = get_leaderboard(
        build_wide_kpis(enrich_flights(flights, hub), as_of), window
    ).select(*LEADERBOARD_COLUMNS)
    fs = HadoopFileSystem(flights.sparkSession, path)
    with fs.staging_folder(beside=path) as staging_dir:
        leaderboard.coalesce(1).sortWithinPartitions("rank").write.options(
            **_CSV_OPTIONS
        ).csv(f"{staging_dir}/rows")
        (part_file,) = [
            name for name in fs.names(f"{staging_dir}/rows") if name.startswith("part-")
        ]
        fs.publish_file(f"{staging_dir}/rows/{part_file}", path)


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported leaderboard. The explicit schema keeps all-digit airline codes as strings."""
    leaderboard = (
        spark.read.schema(LEADERBOARD_SCHEMA)
        .options(**_CSV_OPTIONS)
        .csv(path, mode="FAILFAST")
    )
    return leaderboard.fillna("", "airline_iata")
