"""Tests for document likelihoods against enumeration- and count-based reference models."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleettally.llm.likelihood import select_most_frequent, score_documents
from fleettally.llm.pieces import load_vocabulary
from fleettally.llm.queries import document_likelihoods
from tests.compare import assert_rows_equal, get_physical_plan, rows, fetch_sql_rows
from tests.llm.corpus import TOY_VOCAB, documents, enumerate_segmentations


def reference_word_scores(data, is_held_out):
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), "end"])
        for doc_id, text in data
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def train_reference_subword_model(training_texts):
    """Train by enumerating all segmentations and return a function from text to log10 probability."""

    def tokenize(text):
        return [*text.lower().split(), None]

    def score_segmentations(word):
        segmentations = enumerate_segmentations(f"▁{word}") if word else [[None]]
        return [(pieces, math.prod(map(probs.get, pieces))) for pieces in segmentations]

    def marginal_prob(word):
        return sum(prob for _, prob in score_segmentations(word))

    counts = Counter(token for text in training_texts for token in tokenize(text))
    probs = prior = {
        piece: math.exp(log_prob)
        for piece, log_prob in (TOY_VOCAB | {None: -6.1}).items()
    }
    for _ in range(3):
        expected_counts = Counter()
        for word in filter(None, counts):
            for pieces, prob in score_segmentations(word):
                expected_counts.update(
                    {
                        piece: pieces.count(piece) * prob / marginal_prob(word)
                        for piece in pieces
                    }
                )
        probs = {
            piece: (expected_counts[piece] + 100 * prior[piece])
            / (expected_counts.total() + 100)
            for piece in prior
        }
    smoothing_weight = len(counts) + 1
    return lambda text: sum(
        math.log10(
            (counts[token] + smoothing_weight * marginal_prob(token))
            / (counts.total() + smoothing_weight)
        )
        for token in tokenize(text)
    )


@pytest.mark.parametrize("common_words", [0, 5, 1000])
def test_score_marginalizes_over_all_segmentations(spark, toy_model, common_words):
    rng = random.Random(4)
    data = [
        (doc_id, "".join(rng.choices("aAabbé \n", k=rng.randint(0, 14))))
        for doc_id in range(60)
    ]
    held_out = F.col("doc_id") % 3 == 0
    vocabulary = load_vocabulary(toy_model)
    actual = rows(
        score_documents(documents(spark, data), vocabulary, held_out, common_words)
    )
    assert_rows_equal(
        [row[:-1] for row in actual],
        reference_word_scores(data, lambda doc_id: doc_id % 3 == 0),
    )
    reference_model = train_reference_subword_model(
        [text for doc_id, text in data if doc_id % 3]
    )
    for doc_id, *_, score in actual:
        assert score == pytest.approx(reference_model(data[doc_id][1]), abs=1e-5)


def test_held_out_scores_are_close_to_word_model(spark, vocabulary):
    # Use synthetic words, which the pretrained vocabulary alone models poorly.
    rng = random.Random(5)
    words = [
        "".join(rng.choices(["zu", "qo", "xi", "vä", "kh"], k=4)) for _ in range(300)
    ]
    data = [(doc_id, " ".join(rng.choices(words, k=40))) for doc_id in range(70)]
    scored_df = score_documents(
        documents(spark, data), vocabulary, F.col("doc_id") % 7 == 2
    )
    scores = rows(scored_df.filter("held_out"), "base_score", "score")
    assert len(scores) == 10 and all(
        1.2 * base_score < score < 0 for base_score, score in scores
    )


@pytest.mark.parametrize(
    "limit, kept", [(0, 0), (1, 1), (2, 1), (3, 3), (4, 4), (9, 5)]
)
def test_select_most_frequent_respects_limit_and_avoids_single_partition(
    spark, limit, kept
):
    data = [("a", 2**62), ("b", 7), ("c", 7), ("d", 2), ("e", 1)]
    top_words_df = select_most_frequent(
        spark.createDataFrame(data, "word string, count bigint"), limit
    )
    assert_rows_equal(top_words_df, data[:kept])
    assert "TakeOrdered" not in get_physical_plan(
        top_words_df
    ) and "SinglePartition" not in get_physical_plan(top_words_df)


def test_handles_edge_case_rows(spark, vocabulary):
    data = [(1, None), (2, "É é 😀"), (2, "É é 😀"), (None, "é")]
    data.append((3, "x" * 3000 + " y" * 600_000))
    actual = rows(
        score_documents(documents(spark, data), vocabulary, F.col("doc_id") == 9)
    )
    assert_rows_equal(
        [row[:-1] for row in actual],
        reference_word_scores(data, lambda doc_id: doc_id is None),
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)
    assert score_documents(documents(spark, []), vocabulary, F.lit(False)).isEmpty()


def test_prose_scores_higher_than_noise_without_training_rows(spark, vocabulary):
    docs_df = documents(
        spark, [(1, "the house of the people"), (2, "eht esuoh fo eht elpoep")]
    )
    prose, noise = sorted(rows(score_documents(docs_df, vocabulary, F.lit(True))))
    assert prose[:-1] == (1, True, 6, 0, 0, 0.0) and prose[-1] > noise[-1] + 5


def test_query_matches_reference_word_scores(spark, sample_dir):
    data = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = reference_word_scores(
        data, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows_equal(document_likelihoods(spark, sample_dir).drop("score"), expected)
