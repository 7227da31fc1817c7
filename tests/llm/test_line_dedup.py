"""Tests for the suffix array and line deduplication, using brute-force reference results."""

import os
import random
from collections import Counter

import pytest

from fleettally.llm import suffix_array as module
from fleettally.llm.line_dedup import MIN_SHARING_DOCS, dedup_lines, drop_repeated_lines
from fleettally.llm.suffix_array import build_suffix_array
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents

PASSAGE = "a passage that is long enough to count on its own " * 3


def iter_line_spans(text):
    lines = [line.strip(" \t\r") + "\n" for line in text.split("\n")]
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            yield range(start, end), "".join(lines[start:end])


def brute_force_line_dedup(data, min_chars, min_docs):
    doc_counts = Counter(
        run for _, text in data for run in {run for _, run in iter_line_spans(text)}
    )
    seen_runs, seen_docs = set(), set()
    for doc_id, text in sorted(data):
        lines, removed = text.split("\n"), set()
        for span, run in iter_line_spans(text):
            if run in seen_runs and len(run) >= min_chars:
                removed.update(span)
            if run in seen_runs and doc_counts[run] >= min_docs:
                removed.update(n for n in span if any(map(str.isalnum, lines[n])))
            if len(span) == len(lines) and run.strip():
                removed.update(span if run in seen_docs else ())
                seen_docs.add(run)
            seen_runs.add(run)
        remaining_lines = [line for n, line in enumerate(lines) if n not in removed]
        yield doc_id, "\n".join(remaining_lines), len(removed)


def test_suffix_array_sorts_suffixes_and_computes_lcp(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK_BITS", 2)
    rng = random.Random(3)
    sequences = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(12)] + [
        [1] * 14
    ] * 2
    data = [
        (n, pos, symbol)
        for n, row in enumerate(sequences)
        for pos, symbol in enumerate(row)
    ]
    symbols_df = spark.createDataFrame(data, "name int, position int, symbol bigint")
    suffixes_df, lcp_df = build_suffix_array(symbols_df, ["name"], 14)

    suffix_rows = rows(suffixes_df, "name", "position", "rank")
    ranked = {(rank, tuple(sequences[n][pos:])) for n, pos, rank in suffix_rows}
    ranks, ordered = zip(*sorted(ranked))
    assert list(ordered) == sorted(set(ordered)) and len(set(ranks)) == len(ranks)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([(), *ordered], ordered)
    ]
    assert_rows_equal(lcp_df, zip(ranks, expected_lcp))


@pytest.mark.parametrize(
    "min_chars, min_docs", [(1, 1000), (9, 1000), (9, MIN_SHARING_DOCS)]
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, min_chars, min_docs):
    monkeypatch.setattr(module, "_BLOCK_BITS", 2)
    rng = random.Random(min_chars)
    line_pool = ["", "a", " a\r", "bé", "cccc", "a longer line"]
    data = [
        (
            n,
            "\n".join(
                rng.choice([*line_pool, f"{n}.{pos}"])
                for pos in range(rng.randint(1, 25))
            ),
        )
        for n in range(60)
    ]
    data += [(100 + n, data[7][1]) for n in range(30)] + [(-1, "a\n" * 40)]
    deduped_df = dedup_lines(documents(spark, data), min_chars, min_docs).drop(
        "removed_runs"
    )
    assert_rows_equal(deduped_df, brute_force_line_dedup(data, min_chars, min_docs))


def test_removes_boilerplate_and_duplicate_docs_but_keeps_rare_repeats_and_formatting(
    spark,
):
    # The footer and document texts are synthetic test data.
    footer = "Subscribe to our newsletter for all of the updates"
    assert len(footer) == 50
    with_footer = [(n, f"top {n}\n{footer}\nbody {n}\n\n}}") for n in range(30)]
    rare_repeats = [
        (40 + n, f"Thanks\nnote {n}\nThanks") for n in range(MIN_SHARING_DOCS - 1)
    ] * 2
    unchanged = [
        with_footer[0],
        *rare_repeats,
        (50, "Hi\nyou"),
        (51, "you\nHi"),
        (52, "Hi"),
        (53, ""),
        (54, ""),
    ]
    deduped_df = dedup_lines(
        documents(spark, [*unchanged, *with_footer[1:], (60, "Hi \nyou")])
    )
    expected = [(*row, 0) for row in unchanged] + [(60, "", 2)]
    expected += [(n, f"top {n}\nbody {n}\n\n}}", 1) for n in range(1, 30)]
    assert_rows_equal(deduped_df.drop("removed_runs"), expected)


def test_drop_repeated_lines_preserves_columns_and_drops_emptied_docs(spark):
    numbered_lines = "\n".join(map(str, range(30_000)))
    first = f"Hello\n{PASSAGE}\nBye"
    second = f"new\n{PASSAGE}\nBye\nend"
    unchanged = [(1, first), (1, first), (4, None), (5, ""), (6, "Hello\nthere")]
    with_repeats = [
        (2, second),
        (2, second),
        (None, f"{PASSAGE}\nlast"),
        (7, f"{numbered_lines}\n{PASSAGE}"),
    ]
    expected = unchanged + [
        (2, "new\nend"),
        (2, "new\nend"),
        (None, "last"),
        (7, numbered_lines),
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, [*unchanged, *with_repeats, (3, first)])
    )
    assert_rows_equal(
        deduped_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected],
    )


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
