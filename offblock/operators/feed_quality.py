"""Data quality profiling and schema drift detection for the raw feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.text import strip
from offblock.functions.times import day_of, parse_utc
from offblock.operators.records import flatten_records
from offblock.schemas import FEED_FIELD_PATHS, MAX_TEXT_LENGTHS
from offblock.session import materialize, setting

# Bit flags for the data quality issues that cleaning can detect in a value.
_QUALITY_FLAGS = {
    "missing": 1,
    "blank": 2,
    "padded": 4,
    "too_long": 8,
    "unparseable": 16,
}


def profile_field_quality(records: DataFrame) -> DataFrame:
    """Count missing, blank, padded, overlong and unparseable values per day and feed field.

    Each record is reduced to its quality flags first, so deduplication does not shuffle the raw text.
    """
    stripped_columns = {
        f"stripped_{column}": strip(F.col(column)) for column in FEED_FIELD_PATHS
    }
    # Inside a generator, codegen puts the flag expressions in a separate method small enough for the JVM to compile.
    flags = F.struct(*map(_quality_flags, FEED_FIELD_PATHS))
    flag_counts = (
        flatten_records(records)
        .withColumns(stripped_columns)
        .select("record_id", day_of("polled_at").alias("day"), F.inline(F.array(flags)))
        .distinct()
        .groupBy("day", *FEED_FIELD_PATHS)
        .count()
    )
    fields = [
        F.struct(F.lit(path).alias("field"), F.col(column).alias("found"))
        for column, path in FEED_FIELD_PATHS.items()
    ]

    def count_flagged(flag: str) -> Column:
        has_flag = F.col("found").bitwiseAND(_QUALITY_FLAGS[flag]) > 0
        return F.sum(F.when(has_flag, F.col("count")).otherwise(0)).alias(flag)

    return (
        flag_counts.select("day", "count", F.inline(F.array(*fields)))
        .groupBy("day", "field")
        .agg(F.sum("count").alias("records"), *map(count_flagged, _QUALITY_FLAGS))
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times of each field path and JSON type in validated responses.

    Records are first grouped by inferred schema (keys and types). One sample per schema is then flattened,
    one nesting level at a time, to any depth. Arrays are not traversed. If an object has duplicate keys,
    the last value is used.
    """
    with setting(
        responses.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return _count_json_fields(responses)


def _count_json_fields(responses: DataFrame) -> DataFrame:
    schema_samples = (
        responses.select("polled_at", F.explode("records").alias("text"))
        .dropna(subset="text")
        .groupBy(
            F.sha2(F.schema_of_variant(F.try_parse_json("text")), 256).alias("shape")
        )
        .agg(
            F.try_parse_json(F.any_value("text")).alias("value"),
            F.count("*").alias("records"),
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
        )
    )
    levels = []
    objects = schema_samples.withColumn("path", F.lit(None).cast("string"))
    while not levels or not objects.isEmpty():
        levels.append(materialize(_explode_json_fields(objects), "feed-members"))
        objects = levels[-1].filter(F.col("json_type") == "object").drop("json_type")

    return (
        reduce(DataFrame.unionByName, levels)
        .drop("value")
        # A key containing a dot can produce duplicate paths within a record.
        .distinct()
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _quality_flags(column: str) -> Column:
    raw = F.col(column)
    stripped = F.col(f"stripped_{column}")
    if column in MAX_TEXT_LENGTHS:
        flag = "too_long"
        is_invalid = F.length(stripped) > MAX_TEXT_LENGTHS[column]
    else:
        flag = "unparseable"
        is_invalid = parse_utc(stripped).isNull()
    return (
        F.when(raw.isNull(), _QUALITY_FLAGS["missing"])
        .when(stripped == "", _QUALITY_FLAGS["blank"])
        .when(
            is_invalid,
            F.when(stripped == raw, _QUALITY_FLAGS[flag]).otherwise(
                _QUALITY_FLAGS[flag] | _QUALITY_FLAGS["padded"]
            ),
        )
        .when(stripped != raw, _QUALITY_FLAGS["padded"])
        .alias(column)
    )


def _explode_json_fields(objects: DataFrame) -> DataFrame:
    fields = F.explode(F.col("value").cast("map<string, variant>")).alias(
        "key", "member"
    )
    return (
        objects.select("*", fields)
        .withColumns(
            {
                "path": F.concat_ws(".", "path", "key"),
                "json_type": _json_type(F.col("member")),
                "value": F.col("member"),
            }
        )
        .drop("key", "member")
    )


def _json_type(value: Column) -> Column:
    sql_type = F.schema_of_variant(value)
    return (
        F.when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .otherwise("number")
    )
