"""Colour bands and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def scorecard_band(ota_pct: Column) -> Column:
    """Return green above 85%, yellow from 70% to 85%, red below 70%, or null for a null rate."""
    return (
        F.when(ota_pct > 85, "green")
        .when(ota_pct >= 70, "yellow")
        .when(ota_pct < 70, "red")
    )


def overview_ota_band(ota_pct: Column) -> Column:
    """Return green above 85%, amber from 75% to 85%, red below 75%, or grey for a null rate."""
    return _rag_status(ota_pct, good=ota_pct > 85, bad=ota_pct < 75)


def overview_delay_band(delay_min: Column) -> Column:
    """Return green for 15 minutes or less, red for 30 or more, amber in between, or grey for a null delay."""
    return _rag_status(delay_min, good=delay_min <= 15, bad=delay_min >= 30)


def _rag_status(value: Column, good: Column, bad: Column) -> Column:
    return (
        F.when(value.isNull(), "grey")
        .when(good, "green")
        .when(bad, "red")
        .otherwise("amber")
    )


def peak_label(hour: Column, delay_min: Column) -> Column:
    """Text like ``07:00–07:59 (12.3 min avg)``, or ``N/A`` without an hour."""
    padded_hour = F.lpad(hour.cast("string"), 2, "0")
    minutes = delay_min.cast("decimal(20,1)").cast("string")
    label = F.format_string(
        "%s:00–%s:59 (%s min avg)", padded_hour, padded_hour, minutes
    )
    return F.when(hour.isNull(), "N/A").otherwise(label)


def airline_label(airline: Column, flight_count: Column) -> Column:
    """Format a label like ``ZQ (816 flts)``."""
    return F.format_string(
        "%s (%s flts)", airline, F.zeroifnull(flight_count).cast("string")
    )
