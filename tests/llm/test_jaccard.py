"""Tests for the Jaccard similarity join against a brute-force reference implementation."""

import random
from itertools import combinations

import pytest

from fleettally.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from fleettally.llm.queries import similar_documents
from fleettally.llm.queries_sql import SIMILAR_DOCUMENTS_SQL
from tests.compare import assert_matches_sql, assert_rows_equal, rows
from tests.llm.corpus import documents


def make_near_duplicates(seed):
    """Generate documents that are mostly small edits of earlier ones, a third of them of the first."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(40)]
    texts = [rng.choices(words, k=length) for length in (90, 60, 30, 9, 4, 2, 1)]
    for n in range(230):
        text = list(texts[0] if n % 3 == 0 else rng.choice(texts))
        pos = rng.randrange(len(text))
        text[pos : pos + rng.randint(0, 1)] = [
            rng.choice([text[pos], f"own{n}", *words[:2]])
        ]
        texts.append(text)
    return list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))


def brute_force_clusters(data, similarity):
    shingles = {}
    for doc_id, text in data:
        words = text.split()
        starts = range(max(1, len(words) - similarity.words + 1))
        shingles[doc_id] = {
            tuple(words[start : start + similarity.words]) for start in starts
        }
    edges = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(sorted(shingles), 2)
        if len(shingles[a] & shingles[b])
        >= similarity.ratio * len(shingles[a] | shingles[b])
    }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    groups = [
        (
            doc_id,
            len(shingles[doc_id]),
            roots[doc_id],
            sum(doc_id in pair for pair in edges),
        )
        for doc_id in shingles
    ]
    return groups, edges


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, chunk_bytes=5000, shard_tokens=600),
        SimilarityConfig(),
        SimilarityConfig(1, 0.5),
    ],
)
def test_components_and_edge_counts_match_brute_force(spark, similarity):
    data = make_near_duplicates(similarity.words)
    groups, _ = brute_force_clusters(data, similarity)
    assert_rows_equal(
        find_similarity_groups(documents(spark, data), similarity), groups
    )


def test_class_pairs_expand_to_all_similar_document_pairs(spark):
    data = make_near_duplicates(7)
    similarity = SimilarityConfig(2, 0.85, shard_tokens=500)
    _, expected = brute_force_clusters(data, similarity)
    members_df, edges_df = find_similar_pairs(documents(spark, data), similarity)
    class_by_doc = dict(rows(members_df))
    edges = rows(edges_df)
    class_ids = set(class_by_doc.values())
    assert_rows_equal(
        edges,
        [
            (*pair, jaccard)
            for pair, jaccard in expected.items()
            if class_ids.issuperset(pair)
        ],
    )
    class_pairs = {frozenset(edge[:2]) for edge in edges} | {
        frozenset([class_id]) for class_id in class_ids
    }
    doc_pairs = combinations(sorted(class_by_doc), 2)
    expanded_pairs = [
        pair
        for pair in doc_pairs
        if frozenset(map(class_by_doc.get, pair)) in class_pairs
    ]
    assert expanded_pairs == list(expected) and len(class_ids) < len(class_by_doc)


def test_keeps_one_document_per_component(spark):
    data = make_near_duplicates(8)
    similarity = SimilarityConfig(shard_tokens=400)
    groups, _ = brute_force_clusters(data, similarity)
    deduped_df = drop_near_duplicates(documents(spark, data), similarity)
    assert_rows_equal(
        deduped_df.select("doc_id"), {(root,) for _, _, root, _ in groups}
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    expected = [
        (1, "A\tb"),
        (3, "a b c"),
        (4, "É"),
        (5, "é"),
        (6, None),
        (7, " \n"),
        (8, long_text),
    ]
    expected += [(7, " \n"), (3, "the same id"), (None, "no id")]
    duplicates = [
        (1, "A\tb"),
        (2, " a  B\n"),
        (9, f"{long_text} more"),
        (None, "a b c"),
    ]
    deduped_df = drop_near_duplicates(documents(spark, expected + duplicates))
    assert_rows_equal(deduped_df, documents(spark, expected))


@pytest.mark.parametrize("data", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, data):
    assert_rows_equal(
        find_similarity_groups(documents(spark, data)),
        [(doc_id, 0, doc_id, 0) for doc_id, _ in data],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        similar_documents(spark, sample_dir), sample_dir, SIMILAR_DOCUMENTS_SQL
    )
