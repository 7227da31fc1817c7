"""End-to-end tests for the corpus pipeline."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from fleettally.llm.frames import materialize_to_storage
from fleettally.llm.inputs import BENCHMARK, DOCUMENTS
from tests.compare import rows
from tests.llm.corpus import table


def random_text(seed, num_words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(num_words))


def write_input_tables(spark, data_dir, texts, benchmark_rows):
    data = [(n, text, "en", None, None) for n, text in enumerate(texts)]
    table(spark, DOCUMENTS.schema, data).write.parquet(DOCUMENTS.path(data_dir))
    table(spark, BENCHMARK.schema, benchmark_rows).write.parquet(
        BENCHMARK.path(data_dir)
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    texts = [
        random_text(0),
        random_text(1),
        None,
        "1234 !!",
        random_text(0),
        f"{random_text(5)}\n{random_text(1)}",
    ]
    texts += [f"{random_text(1)} indeed", f"{random_text(7)} {random_text('item', 20)}"]
    data_dir = write_input_tables(
        spark, tmp_path, texts, [(1, random_text("item", 20))]
    )
    docs_df, ids_by_stage = spark.read.parquet(DOCUMENTS.path(data_dir)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize_to_storage(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(doc_id for (doc_id,) in rows(docs_df, "doc_id")))
    assert ids_by_stage == [
        [0, 1, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 5, 7],
        [0, 1, 5],
    ]
    assert rows(docs_df.filter(F.col("doc_id") == 5), "text", "n_chars") == [
        (random_text(5), 719)
    ]
    encoded_df = corpus_pipeline.encode_pieces(spark, docs_df, data_dir)
    assert sorted(rows(encoded_df, "doc_id", "round_trip")) == [
        (0, True),
        (1, True),
        (5, True),
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
