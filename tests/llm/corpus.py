"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.queries import statement
from offblock.sources.inputs import input_path

# Inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünïcödé 東京 🙂 İ \x00 ▁",
    "y" * 100_000,
    "la " * 50_000,
    "\n" * 1000,
]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names})


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text from random synthetic words of two or more syllables."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "or", "ble", "din"]
    word_ids = (str(10 + rng.randrange(vocab_size)) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def add_typos(
    rng: random.Random, text: str, count: int, alphabet: str = "abé東🙂"
) -> str:
    for _ in range(count):
        index = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:index]
            + rng.choice(alphabet) * num_inserted
            + text[index + num_deleted :]
        )
    return text


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the package's named SQL statement in DuckDB."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.read_parquet(input_path(data_dir, table_name)).create_view(table_name)
        return conn.sql(statement(name)).to_arrow_table()


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
