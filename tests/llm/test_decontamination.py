"""Tests for decontamination against a dynamic programming reference implementation."""

import random

from fleettally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    substring_distance,
)
from fleettally.llm.queries import contaminated_documents
from tests.compare import assert_rows_equal, rows, fetch_sql_rows
from tests.llm.corpus import documents, table


def benchmark(spark, data):
    return table(spark, "item_id bigint, text string", data)


def reference_edit_distance(pattern, text):
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        curr_row = [i]
        for j, text_char in enumerate(text):
            curr_row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row)


def random_string(rng, min_length, max_length):
    return "".join(rng.choices("abé", k=rng.randint(min_length, max_length)))


def test_bit_parallel_distance_matches_reference_edit_distance():
    rng = random.Random(5)
    for _ in range(300):
        pattern = random_string(rng, 1, 80)
        text = random_string(rng, 0, 100)
        assert substring_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_finds_all_items_within_edit_distance_threshold(spark):
    rng, data = random.Random(6), []
    items = [(item_id, random_string(rng, 20, 70)) for item_id in range(8)]
    # Each document contains a deliberately corrupted copy of a benchmark item.
    for doc_id in range(150):
        chars = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 12)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = random_string(rng, 0, 1)
        data.append(
            (
                doc_id,
                random_string(rng, 0, 30) + "".join(chars) + random_string(rng, 0, 30),
            )
        )
    distances = [
        (doc_id, item_id, reference_edit_distance(item, text))
        for doc_id, text in data
        for item_id, item in items
    ]
    expected = [row for row in distances if row[2] <= len(items[row[1]][1]) // 10]
    assert 50 < len(expected) < len(data)
    matches_df = find_contamination(
        documents(spark, data), benchmark(spark, items), block_chars=150
    )
    assert_rows_equal(matches_df, expected)


def test_handles_edge_case_rows_and_short_items(spark):
    question = "What is the capital of the moon?"
    items_df = benchmark(
        spark, [(1, question), (1, question), (None, "Yes"), (2, None), (3, "?!")]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes, it is"),
        (3, "yes, it is"),
        (None, "?!"),
        (5, "moon"),
    ]
    contaminated_rows = [
        (4, " YES. "),
        (5, "WHAT is\nthe capitol -- of the moon"),
        (None, question),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, *contaminated_rows, (6, "what is it " * 100_000 + question)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, items_df), documents(spark, clean_rows)
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == docs_df.count()
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()


def test_query_finds_all_exact_matches_and_few_others(spark, sample_dir):
    sql = "SELECT doc_id, item_id, 0 FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_matches = set(fetch_sql_rows(sample_dir, sql))
    actual = set(rows(contaminated_documents(spark, sample_dir)))
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 1.2 * len(exact_matches)
    )
