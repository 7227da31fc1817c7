"""Line-level deduplication, using a suffix array over line ids to find repeated runs of lines.

A repeated run of consecutive lines qualifies for removal if it has at least ``min_chars``
characters, including newlines. Lines shared by at least ``min_docs`` documents and whole-document
duplicates qualify regardless of length. Short, rare repeats are kept, as they may be coincidental.
Formatting lines with no letter or digit, such as blank lines or closing braces, are exempt from the
``min_docs`` rule. Lines are trimmed before comparison. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.llm.frames import document_key, materialize_to_storage
from fleettally.llm.suffix_array import with_lcp_intervals, build_suffix_array
from fleettally.operators.joins import join_summary
from fleettally.session import materialize

MIN_RUN_CHARS = 100
MIN_SHARING_DOCS = 5


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_docs: int = MIN_SHARING_DOCS
) -> DataFrame:
    """Return the maximal ranges of duplicate lines per document, as ``doc`` and sorted ``runs``.

    A line is a duplicate if it belongs to a qualifying run that also starts earlier, either in a
    document with a smaller ``doc_id`` or in the same document. Ranges are zero-based and half-open,
    from ``start`` to ``end``. ``doc`` is the document key. Documents with no ranges are omitted.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    lines = materialize_to_storage(
        _split_at_unique_lines(_find_repeated_lines(docs), min_chars)
    )
    is_long = F.col("total") >= min_chars
    return _merge_ranges(
        _find_long_run_ranges(lines.filter(is_long))
        .union(_find_common_line_ranges(lines, min_docs))
        .union(_find_duplicate_document_ranges(lines.filter(~is_long)))
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_docs: int = MIN_SHARING_DOCS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_lines`` and ``removed_runs`` per row.

    The first occurrence of every distinct line is kept, and kept lines are unchanged. Null text
    stays null, and text with all lines removed becomes empty. Documents with a null id sort last,
    and ties on id are broken by text hash. Duplicate rows are treated as a single document and all
    receive the same result.
    """
    deduped = _remove_duplicate_runs(docs.select("doc_id", "text"), min_chars, min_docs)
    n_removed = F.aggregate(
        "runs", F.lit(0), lambda acc, run: acc + run["end"] - run["start"]
    )
    return deduped.select(
        "row.doc_id",
        "text",
        n_removed.alias("removed_lines"),
        F.col("runs").alias("removed_runs"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_docs: int = MIN_SHARING_DOCS
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines`` and drop rows that become blank as a result."""
    deduped = _remove_duplicate_runs(docs, min_chars, min_docs)
    result = deduped.filter((F.size("runs") == 0) | F.col("text").rlike(r"\S"))
    return result.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``doc``, ``position``, ``chars`` and line id ``symbol`` for each non-unique line.

    ``doc_lines`` is the document's line count, and ``has_words`` is false for formatting lines.
    """
    trimmed_line = F.btrim("line", F.lit(" \t\r"))
    lines = materialize_to_storage(
        docs.select(
            document_key(docs).alias("doc"), F.split("text", "\n").alias("lines")
        )
        .withColumn("doc_lines", F.size("lines"))
        .select(
            "doc", "doc_lines", F.posexplode_outer("lines").alias("position", "line")
        )
        .select(
            "doc",
            "doc_lines",
            "position",
            F.col("line").rlike(r"[\p{L}\p{N}]").alias("has_words"),
            (F.length(trimmed_line) + 1).alias("chars"),
            F.unhex(F.md5(trimmed_line)).alias("digest"),
        )
    )
    line_ids = materialize_to_storage(
        lines.groupBy("digest")
        .count()
        .filter(F.col("count") > 1)
        .select("digest", (F.monotonically_increasing_id() + 1).alias("symbol"))
    )
    return lines.join(line_ids, "digest").drop("digest").distinct()


def _split_at_unique_lines(lines: DataFrame, min_chars: int) -> DataFrame:
    """Split documents into segments (``stretch``) at unique lines, which no repeat can span.

    At each position, only runs of ``shortest`` to ``longest`` lines need a lookup. Shorter runs
    don't qualify, and the rest of a longer run is covered by a qualifying run at the next position.
    Every line includes a newline character, so a lookup never exceeds ``min_chars`` lines.
    """
    segment = Window.partitionBy("doc", "stretch")

    def count_lines_in_range(offset: str) -> Column:
        return (
            F.count("*")
            .over(segment.orderBy(offset).rangeBetween(0, min_chars - 1))
            .cast("int")
        )

    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("position"))
    qualifies = F.col("total") - F.col("before") >= min_chars
    return (
        lines.withColumn("stretch", F.col("position") - row_number)
        .withColumn("through", F.sum("chars").over(segment.orderBy("position")))
        .withColumn("total", F.sum("chars").over(segment))
        .withColumn("is_whole", F.count("*").over(segment) == F.col("doc_lines"))
        .withColumn("before", F.col("through") - F.col("chars"))
        .withColumn("shortest", F.when(qualifies, count_lines_in_range("before")))
        .withColumn(
            "longest",
            F.when(qualifies, F.greatest("shortest", count_lines_in_range("through"))),
        )
        .drop("chars", "through", "before")
    )


def _find_long_run_ranges(lines: DataFrame) -> DataFrame:
    """Return the ranges of duplicate runs that meet the minimum length."""
    symbols = lines.select(
        "doc", "stretch", "position", "symbol", "shortest", "longest"
    )
    max_depth = symbols.agg(F.max("longest")).first()[0] or 1
    suffixes, lcp = build_suffix_array(symbols, ["doc", "stretch"], max_depth)

    location = F.struct("doc", "position")
    occurrences = suffixes.withColumn(
        "depth", F.explode(F.sequence("shortest", "longest"))
    )
    first_by_rank = occurrences.groupBy("depth", "rank").agg(
        F.min(location).alias("first")
    )
    intervals = materialize(with_lcp_intervals(first_by_rank, lcp))
    originals = intervals.groupBy("depth", "interval").agg(
        F.min("first").alias("original")
    )
    duplicates = occurrences.join(
        join_summary(intervals, originals, ["depth", "interval"]), ["depth", "rank"]
    ).filter(location > F.col("original"))
    return _to_line_ranges(duplicates, F.col("depth"))


def _find_common_line_ranges(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the ranges of duplicate lines shared by at least ``min_docs`` documents.

    Each line of a run is at least as frequent as the run, so checking single lines is sufficient.
    """
    text_lines = lines.filter("has_words")
    location = F.struct("doc", "position")
    originals = (
        text_lines.groupBy("symbol")
        .agg(F.count_distinct("doc").alias("docs"), F.min(location).alias("original"))
        .filter(F.col("docs") >= min_docs)
    )
    duplicates = join_summary(text_lines, originals, ["symbol"]).filter(
        location > F.col("original")
    )
    return _to_line_ranges(duplicates, F.lit(1))


def _find_duplicate_document_ranges(lines: DataFrame) -> DataFrame:
    """Return the ranges of non-blank documents whose lines exactly match an earlier document's."""
    ordered_symbols = F.sort_array(F.collect_list(F.struct("position", "symbol")))[
        "symbol"
    ]
    candidates = (
        lines.filter(F.col("is_whole") & (F.col("total") > F.col("doc_lines")))
        .groupBy("doc")
        .agg(ordered_symbols.alias("symbols"), F.min("position").alias("position"))
    )
    originals = candidates.groupBy("symbols").agg(F.min("doc").alias("original"))
    duplicates = join_summary(candidates, originals, ["symbols"]).filter(
        F.col("doc") > F.col("original")
    )
    return _to_line_ranges(duplicates, F.size("symbols"))


def _to_line_ranges(duplicates: DataFrame, length: Column) -> DataFrame:
    start = F.col("position")
    return duplicates.select("doc", start.alias("start"), (start + length).alias("end"))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges within each document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("is_new", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("is_new").over(window))
        .groupBy("doc", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("range")).alias("runs"))
    )


def _remove_duplicate_runs(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Return each input ``row`` as a struct, with its removed ``runs`` and remaining ``text``."""
    rows = docs.select(document_key(docs).alias("doc"), F.struct("*").alias("row"))
    runs, lines = F.col("runs"), F.col("lines")
    retained_slices = F.zip_with(
        F.concat(F.array(F.lit(0)), runs["end"]),
        F.concat(runs["start"], F.array(F.size(lines))),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    deduped_text = F.when(
        runs.isNotNull(), F.array_join(F.flatten(retained_slices), "\n")
    )
    repeated_runs = materialize_to_storage(
        find_repeated_runs(docs, min_chars, min_docs)
    )
    # The runs grow with the corpus, so don't broadcast them. A hash join avoids sorting the texts.
    return (
        rows.join(repeated_runs.hint("shuffle_hash"), "doc", "left")
        .withColumn("lines", F.when(runs.isNotNull(), F.split("row.text", "\n")))
        .select(
            "row",
            F.coalesce(deduped_text, "row.text").alias("text"),
            F.coalesce(runs, F.array()).alias("runs"),
        )
    )
