"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed to shared storage as Parquet
and read back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.llm.decontamination import drop_contaminated
from fleettally.llm.frames import materialize_to_storage
from fleettally.llm.inputs import BENCHMARK, DOCUMENTS, PIECE_MODEL, tokenizer_file
from fleettally.llm.jaccard import SimilarityConfig, drop_near_duplicates
from fleettally.llm.language import fit_language_model, filter_by_language
from fleettally.llm.line_dedup import drop_repeated_lines
from fleettally.llm.pieces import load_vocabulary
from fleettally.llm.segmentation import encode_documents


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and keep those in a known language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, with alternative segmentations, and verify the decode round trip."""
    return encode_documents(docs, load_vocabulary(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
