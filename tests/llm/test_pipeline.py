"""Test that each pipeline stage removes exactly the test documents it targets."""

import random

import corpus_pipeline
from offblock.session import materialize
from tests.llm.corpus import collect_by_doc_id, generate_text, replace_random_words

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string"


def write_tables(spark, data_dir, texts, labels, items):
    rows = [
        (doc_id, text, f"s{doc_id % 2}", text and len(text), "extra")
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            list(enumerate(items)), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, 200) for _ in range(40)]
    # The low-quality and toxic texts are synthetic test data.
    low_quality = [
        generate_text(rng, 200).upper().replace(" ", "!! ") for _ in range(10)
    ]
    toxic = [generate_text(rng, 200) + " nitwit" * 6 for _ in range(10)]
    benchmark_item = generate_text(rng, 30)
    unique_line = generate_text(rng, 200)
    injected = [
        clean[0],
        replace_random_words(rng, clean[1], 2),
        f"{generate_text(rng, 200)} {benchmark_item}",
    ]
    injected.append(f"{clean[2]}x\n{unique_line}")
    labels = [
        (doc_id, int(not 40 <= doc_id < 50), int(doc_id >= 50)) for doc_id in range(60)
    ]
    documents_df = write_tables(
        spark,
        tmp_path,
        [*clean, *low_quality, *toxic, *injected, None],
        labels,
        [benchmark_item],
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = documents_df
        documents_df = materialize(stage(spark, documents_df, str(tmp_path)), "stage")
        assert documents_df.dtypes == input_df.dtypes
        removed_ids.append(
            collect_by_doc_id(input_df).keys() - collect_by_doc_id(documents_df).keys()
        )
    assert removed_ids == [{*range(40, 60), 64}, {60}, {61}, {62}]
    assert collect_by_doc_id(documents_df)[63] == (
        63,
        unique_line,
        "s1",
        len(unique_line),
        "extra",
    )

    segments = corpus_pipeline.mix_sources(spark, documents_df, str(tmp_path)).collect()
    words_by_source = {
        name: sum(
            len(segment["text"].split())
            for segment in segments
            if segment["source"] == name
        )
        for name in ("s0", "s1")
    }
    assert abs(words_by_source["s0"] - 41 * 200 / 3) < 5
    assert abs(words_by_source["s1"] - 41 * 400 / 3) < 5


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
