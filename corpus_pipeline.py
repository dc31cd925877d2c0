"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
input table directory. All stages except the last preserve the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.decontamination import drop_contaminated
from offblock.llm.line_dedup import dedupe_lines
from offblock.llm.mixing import (
    document_sizes,
    add_segment_text,
    plan_mix,
    source_targets,
)
from offblock.llm.near_duplicates import drop_near_duplicates
from offblock.llm.queries import grade_by_labels, read_table, rotating_weights
from offblock.session import materialize, workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic by a model trained on the labels in ``sf_dir``."""
    return _unpack_rows(grade_by_labels(spark, _pack_rows(docs), sf_dir).filter("kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents that lose all of their lines."""
    removed_count = F.col("n_exact") + F.col("n_near")
    deduped_df = _unpack_rows(
        dedupe_lines(_pack_rows(docs)).filter(
            (removed_count == 0) | (removed_count < F.col("n_lines"))
        )
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares at least 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: document segments with their text, to be read in ``slot``, ``position`` order."""
    sizes = document_sizes(docs)
    return add_segment_text(
        docs, plan_mix(sizes, source_targets(sizes, rotating_weights(sizes)))
    )


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark, "corpus") as checkpoint:
        for stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "mix")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct next to the id and text, so operators can't overwrite them."""
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
