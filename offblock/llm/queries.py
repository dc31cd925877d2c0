"""Predefined queries that run each operator on a directory of input tables. Each takes ``(spark, data_dir)``.

The directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``. The ``.sql``
files next to this module are independent DuckDB reference queries, covering the columns that SQL can express.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offblock.llm import (
    backoff_lm,
    decontamination,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    token_counts,
    vector_search,
)
from offblock.sources.inputs import input_path

# Quality grades derived from the labels: junk, fluent but toxic, and suitable for training.
JUNK, TOXIC, CLEAN = 0, 1, 2

# Phrases whose exact matches are reported separately from the fuzzy matches.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def statement(name: str) -> str:
    """Return the contents of ``<name>.sql``."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard threshold of 0.85 on three-word shingles."""
    rule = near_duplicates.NearDuplicateRule(shingle_words=3, threshold=0.85)
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), rule
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and count the removed lines per document."""
    return line_dedup.dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th one, in fixed point (8 fractional bits)."""

    def to_fixed_point(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", to_fixed_point)
    )
    return vector_search.nearest_neighbours(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document under ``rotating_weights``, with its source's size and target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.source_targets(sizes, rotating_weights(sizes))
    return mixing.summarize_sampled_words(
        sizes, targets, mixing.plan_mix(sizes, targets)
    )


def rotating_weights(sizes: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3 round-robin to the sources, ordered by name with nulls last."""
    row_num = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return sizes.select("source").distinct().withColumn("weight", (row_num - 1) % 3 + 1)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag those exceeding a 4,096-token context window."""
    tokenizer_path = token_counts.tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    docs_with_counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return docs_with_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the location of the closest match."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contamination(documents, matches)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return backoff_lm.score_documents(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and best notice similarity, plus exact ``BASE_PHRASES`` match columns."""
    scanned_docs = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    all_notices = F.col("notices")
    base_notices = F.filter(
        all_notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return scanned_docs.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(all_notices).alias("labels"),
        F.zeroifnull(F.array_max(all_notices["similarity"])).alias("score"),
        _format_spans(all_notices, "label").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of only the rule-based matches."""
    documents = read_table(spark, data_dir, "documents")
    scanned_docs = secret_scan.scan_secrets(
        documents, secret_scan.fit_secret_tagger(documents)
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scanned_docs.select(
        "doc_id",
        *[
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ],
        F.sha2(_format_spans(filter_secrets(*secret_scan.RULES), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the filter."""
    graded_docs = grade_by_labels(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    return graded_docs.select("doc_id", "expected_grade", "tail_probability", "kept")


def grade_by_labels(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Grade ``documents`` with a model trained on the ``labels`` table, ignoring labels that don't map to a grade."""
    is_fluent = F.col("quality") == 1
    toxic = F.col("toxic")
    grade = (
        F.when(~is_fluent, JUNK)
        .when(is_fluent & (toxic == 1), TOXIC)
        .when(is_fluent & (toxic == 0), CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    model = quality.fit_grade_model(read_table(spark, data_dir, "documents"), ratings)
    return quality.grade_documents(documents, model, min_grade=CLEAN)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries, reading the label from ``label_field``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
