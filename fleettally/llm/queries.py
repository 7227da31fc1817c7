"""Queries that run the corpus operators on a data directory's tables with standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettally.llm.decontamination import find_contamination
from fleettally.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    PIECE_MODEL,
    tokenizer_file,
)
from fleettally.llm.jaccard import SimilarityConfig, find_similarity_groups
from fleettally.llm.language import fit_language_model, predict_language
from fleettally.llm.likelihood import score_documents
from fleettally.llm.line_dedup import dedup_lines
from fleettally.llm.pieces import load_vocabulary
from fleettally.llm.segmentation import encode_documents
from fleettally.llm.top_k import is_finite, top_k
from fleettally.llm.urls import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules

LISTED_RULES = (
    ListedRule(BLOCK, "net"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th vector, with embeddings quantized to 1/64 steps."""
    vectors = (
        EMBEDDINGS.load(spark, data_dir)
        .filter(is_finite(F.col("embedding")))
        .withColumn(
            "embedding",
            F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)),
        )
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked. Pages labelled low-quality or toxic are unwanted."""
    pages = PAGES.load(spark, data_dir)
    labels = LABELS.load(spark, data_dir).select(
        F.col("doc_id").alias("page_id"),
        ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"),
    )
    classified = classify_urls(
        pages, LISTED_RULES, mine_rules(pages.join(labels, "page_id"))
    )
    return classified.withColumn("mined_tokens", F.array_join("mined_tokens", " "))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = _is_held_out(folds=4)
    model = fit_language_model(docs.filter(~held_out))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_language(F.col("text"), model).alias("language"),
    ).select("doc_id", "held_out", "language.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report the removed ranges."""
    return dedup_lines(DOCUMENTS.load(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return find_similarity_groups(
        DOCUMENTS.load(spark, data_dir), SimilarityConfig(words=3, threshold=0.9)
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    vocabulary = load_vocabulary(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return encode_documents(DOCUMENTS.load(spark, data_dir), vocabulary)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, with the edit distance of each pair."""
    return find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score subword and word likelihoods, holding out 1/7 of the documents from both models."""
    vocabulary = load_vocabulary(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return score_documents(
        DOCUMENTS.load(spark, data_dir), vocabulary, _is_held_out(folds=7)
    )


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def _filter_findings(field: str, *values: str) -> Column:
    return F.filter("findings", lambda finding: finding[field].isin(*values))


def _format_spans(findings: Column) -> Column:
    spans = F.transform(
        findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return F.array_join(spans, ",")
