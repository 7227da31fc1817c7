"""Tests for n-best segmentation (against brute force and SentencePiece) and round-trip decoding."""

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleettally.llm.inputs import PIECE_MODEL, tokenizer_file
from fleettally.llm.pieces import load_vocabulary
from fleettally.llm.queries import piece_encodings
from fleettally.llm.segmentation import apply_edits, decode, encode, encode_documents
from tests.compare import assert_rows_equal, rows, fetch_sql_rows
from tests.llm.corpus import TOY_VOCAB, documents, enumerate_segmentations


def paths(encoded_df):
    """Return each document ID with the token IDs and scores of its segmentations, best first."""
    alternative_ids = F.transform(
        "alternatives", lambda alt: apply_edits(F.col("ids"), alt["edits"])
    )
    scores = F.concat(F.array("score"), "alternatives.score")
    return encoded_df.select(
        "doc_id", F.concat(F.array("ids"), alternative_ids).alias("paths"), scores
    )


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_matches_exhaustive_enumeration(spark, toy_model, n_best):
    rng = random.Random(n_best)
    texts = ["".join(rng.choices("aaabbé ", k=rng.randint(1, 16))) for _ in range(80)]
    texts += ["a" * 12, "ab ab ab ab ab"]
    processor = sentencepiece.SentencePieceProcessor(model_file=toy_model)
    docs_df = documents(spark, list(enumerate(texts)))
    for n, segmentations, scores in rows(
        paths(encode_documents(docs_df, load_vocabulary(toy_model), n_best))
    ):
        all_scores = {
            tuple(processor.piece_to_id(pieces)): sum(map(TOY_VOCAB.get, pieces))
            for pieces in enumerate_segmentations(f" {texts[n]}".replace(" ", "▁"))
        }
        assert scores == pytest.approx(
            sorted(all_scores.values(), reverse=True)[:n_best], abs=1e-4
        )
        assert scores == pytest.approx(
            [all_scores[tuple(ids)] for ids in segmentations], abs=1e-4
        )
        assert len(set(map(tuple, segmentations))) == len(segmentations)
        assert scores[0] == pytest.approx(
            all_scores[tuple(processor.encode(texts[n]))], abs=1e-4
        )


def test_all_segmentations_round_trip_for_edge_case_texts(spark, vocabulary):
    texts = [
        "",
        " ",
        "  two  spaces ",
        "▁ <s> <0x41>",
        "\0\r\n\t",
        "ﬁ😀𒀀猫é",
        "a" * 5000,
    ]
    data = [*enumerate(texts), (None, "word " * 250_000), (1, " ")]
    paths_df = paths(encode_documents(documents(spark, data), vocabulary, 3))
    exploded_df = paths_df.select("doc_id", F.explode("paths").alias("ids"))
    assert set(
        rows(exploded_df.select("doc_id", decode(F.col("ids"), vocabulary)))
    ) == set(data)


def test_handles_nulls_invalid_ids_and_empty_input(spark, vocabulary):
    docs_df = documents(spark, [(1, None), (1, None)])
    assert rows(docs_df.select(encode(docs_df.text, vocabulary))) == [(None,)] * 2
    assert_rows_equal(
        encode_documents(docs_df, vocabulary), [(1, 0, [], 0.0, True, [])] * 2
    )
    assert encode_documents(docs_df.limit(0), vocabulary).isEmpty()
    invalid_utf8_id = int(vocabulary.byte_ids[0xFF])
    ids_df = spark.createDataFrame(
        [(None,), ([1, None, -5, 10**6, invalid_utf8_id],)], "ids array<int>"
    )
    assert rows(ids_df.select(decode(ids_df.ids, vocabulary))) == [(None,), ("\ufffd",)]


def test_sentencepiece_decodes_piece_encodings_to_original_text(spark, sample_dir):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    encoded_rows = rows(
        piece_encodings(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    decoded = [
        (doc_id, processor.decode(ids), round_trip)
        for doc_id, ids, round_trip in encoded_rows
    ]
    assert_rows_equal(
        decoded, fetch_sql_rows(sample_dir, "SELECT doc_id, text, true FROM documents")
    )
