"""Document likelihood scoring with a subword model trained on the corpus.

A text's probability is marginalized over all its segmentations using the forward algorithm in log
space. Pieces never cross word boundaries, so it is the product of the probabilities of the words
and the end token. Piece probabilities are fitted to the training words by expectation maximization
(EM), and the subword probability is interpolated with the whole-word training count. A word
unigram model with add-one smoothing provides a baseline score.

A bounded set of the most frequent words is sent to every task with their counts and probabilities.
Only the remaining words are looked up with a join, which avoids skew from hot shuffle keys.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettally.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    split_words,
    text_slices,
)
from fleettally.llm.frames import materialize_to_storage
from fleettally.llm.pieces import Lattice, Vocabulary

_MAX_COMMON_WORD_BYTES = 64
_BINS_PER_DOUBLING = 8
_TEXT_SLICE_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 18
_FITTING_PASSES = 3
# Total pseudo-count given to the vocabulary's original probabilities, which act as the prior.
_PRIOR_PIECES = 100
# Words are never empty, so the empty string can serve as the end-of-document token in the counts.
_END_TOKEN = ""


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    max_common_words: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one end token. Rows
    that aren't ``held_out`` form the training set, where N is the total token count, V the number
    of distinct tokens and c a given token's count. ``score`` sums
    ``log10((c + (V + 1) * p) / (N + V + 1))``, where p is the token's marginal probability under
    the fitted subword model. ``base_score`` sums ``log10((c + 1) / (N + V + 1))``, and ``n_known``
    counts the tokens with c > 0.

    A null or empty text has only the end token. A null ``held_out`` is treated as true. Duplicate
    rows are each counted and scored. ``max_common_words`` doesn't affect the result.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    counts = materialize_to_storage(
        docs.filter(~F.col("held_out"))
        .select("text")
        .mapInArrow(_count_tokens, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == _END_TOKEN
    summary = counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    )
    train_tokens, distinct_tokens, end_count = (value or 0 for value in summary.first())
    fitted_vocab = fit_piece_probabilities(counts.filter(~is_end), vocabulary)
    log_scale = math.log(distinct_tokens + 1)

    def compute_subword_log_weights(words: pa.Array) -> np.ndarray:
        return word_log_probs(words, fitted_vocab) + log_scale

    subword_log_weight = map_texts(
        lambda words: pa.array(compute_subword_log_weights(words)),
        "double",
        F.col("word"),
    )
    short_words = counts.filter(
        F.octet_length("word").between(1, _MAX_COMMON_WORD_BYTES)
    )
    common = select_most_frequent(short_words, max_common_words).withColumn(
        "log_spelled", subword_log_weight
    )
    common = common.toArrow().combine_chunks()

    partial_scores = materialize_to_storage(
        docs.mapInArrow(
            partial(
                _score_words, log_spelled=compute_subword_log_weights, common=common
            ),
            "doc_id bigint, held_out boolean, words bigint, known bigint, "
            "log_counts double, log_weights double, rare array<string>, log_spelled array<double>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    # The count's contribution to a word's log weight, computed as a softplus that can't overflow.
    log_ratio = F.log("count") - F.col("log_spelled")
    log_weight_gain = F.greatest(log_ratio, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(log_ratio))
    )
    rare_word_stats = (
        partial_scores.select("row", F.inline(F.arrays_zip("rare", "log_spelled")))
        .withColumnRenamed("rare", "word")
        .join(counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            F.sum(log_weight_gain).alias("rare_gains"),
        )
    )
    n_tokens = F.col("words") + 1
    n_known = F.col("known") + F.zeroifnull("rare_known") + int(end_count > 0)
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(end_count + 1)
    )
    end_weight = end_count + math.exp(
        fitted_vocab.log_probs[fitted_vocab.end_id] + log_scale
    )
    log_weights = (
        F.col("log_weights") + F.zeroifnull("rare_gains") + math.log(end_weight)
    )
    log_normalizer = n_tokens * math.log10(train_tokens + distinct_tokens + 1)
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - log_normalizer).alias("base_score"),
        (log_weights / math.log(10) - log_normalizer).alias("score"),
    )


def fit_piece_probabilities(words: DataFrame, vocabulary: Vocabulary) -> Vocabulary:
    """Return the vocabulary with probabilities fitted to the distinct, non-empty ``word`` values.

    Each word is counted once regardless of frequency, because the pieces are meant to model
    out-of-vocabulary words, which resemble rare ones.
    """
    fitted_vocab = vocabulary
    for _ in range(_FITTING_PASSES):
        piece_counts = (
            words.select("word")
            .mapInArrow(
                partial(_count_pieces, vocabulary=fitted_vocab),
                "piece bigint, uses double",
            )
            .groupBy("piece")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        piece_ids = piece_counts["piece"].to_numpy()
        expected_counts = piece_counts["uses"].to_numpy()
        log_counts = vocabulary.log_probs + math.log(_PRIOR_PIECES)
        log_counts[piece_ids] = np.logaddexp(
            log_counts[piece_ids], np.log(expected_counts)
        )
        fitted_vocab = vocabulary._replace(
            log_probs=log_counts - math.log(expected_counts.sum() + _PRIOR_PIECES)
        )
    return fitted_vocab


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest positive ``count``, in whole histogram bins.

    The cutoff comes from a log-scale histogram of at most 505 bins. A sort with a limit would
    instead send ``limit`` rows from every partition to a single task.
    """
    count_bin = F.floor(F.log2("count") * _BINS_PER_DOUBLING)
    for bin_index, bin_size in sorted(
        counts.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        limit -= bin_size
        if limit < 0:
            return counts.filter(count_bin > bin_index)
    return counts


def word_log_probs(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the natural log of each word's probability, marginalized over its segmentations."""
    log_probs = np.zeros(len(words))
    for row_slice in text_slices(words, _LATTICE_BYTES):
        lattice = _build_word_lattice(words[row_slice], vocabulary)
        forward = np.zeros(lattice.edges.shape[1])
        for positions, incoming_scores in lattice.sweep(vocabulary.log_probs, forward):
            forward[positions] = np.logaddexp.reduce(incoming_scores, axis=0)
        first_units = np.searchsorted(lattice.cuts, lattice.word_offsets[:-1])
        log_probs[row_slice] = np.add.reduceat(forward[lattice.cuts[1:]], first_units)
    return log_probs


def _build_word_lattice(words: pa.Array, vocabulary: Vocabulary) -> Lattice:
    return Lattice(
        pc.binary_join_element_wise("", words.cast(pa.string()), " "), vocabulary
    )


def _expected_piece_counts(lattice: Lattice, log_probs: np.ndarray) -> np.ndarray:
    """Return each piece's expected count under the posterior over segmentations (the E-step)."""
    forward = np.zeros(lattice.edges.shape[1])
    steps = []
    for positions, incoming_scores in lattice.sweep(log_probs, forward):
        forward[positions] = np.logaddexp.reduce(incoming_scores, axis=0)
        steps.append(
            (
                positions,
                np.exp(incoming_scores - np.nan_to_num(forward[positions], neginf=0)),
            )
        )
    expected_counts = np.zeros(len(log_probs) + 1)
    node_posteriors = np.zeros(len(forward))
    node_posteriors[lattice.cuts] = 1
    while steps:
        positions, edge_probs = steps.pop()
        edge_probs *= node_posteriors[positions]
        np.add.at(
            expected_counts,
            lattice.edges[: len(edge_probs), positions].ravel(),
            edge_probs.ravel(),
        )
        for length, edge_prob in enumerate(edge_probs[: len(steps)], 1):
            node_posteriors[positions - length] += edge_prob
    return expected_counts[:-1]


def _count_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    expected_counts = np.zeros(len(vocabulary.log_probs))
    for batch in batches:
        words = batch["word"]
        for row_slice in text_slices(words, _LATTICE_BYTES):
            expected_counts += _expected_piece_counts(
                _build_word_lattice(words[row_slice], vocabulary), vocabulary.log_probs
            )
    piece_ids = np.flatnonzero(expected_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": expected_counts[piece_ids]})


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        for row_slice in text_slices(texts, _TEXT_SLICE_BYTES):
            offsets, codes, words = split_words(texts[row_slice])
            tokens = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
            counts = np.append(np.bincount(codes), len(offsets) - 1)
            yield pa.record_batch({"word": tokens, "count": counts})


def _score_words(
    batches: Iterator[pa.RecordBatch],
    log_spelled: Callable[[pa.Array], np.ndarray],
    common: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Yield partial score sums per document. Counts for its ``rare`` words are joined in later.

    A word's weight is its count plus its subword weight, whose log ``log_spelled`` returns.
    """
    common_counts = np.append(common["count"].to_numpy(), 0)
    common_log_weights = np.logaddexp(
        np.log(common_counts[:-1]), common["log_spelled"].to_numpy()
    )
    common_log_weights = np.append(common_log_weights, 0)
    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_SLICE_BYTES):
            docs = batch[row_slice]
            offsets, codes, words = split_words(docs["text"])
            indices = pc.index_in(words, common["word"]).fill_null(-1).to_numpy()
            counts = common_counts[indices]
            log_weights = common_log_weights[indices]
            is_rare = indices < 0
            log_weights[is_rare] = log_spelled(words.filter(is_rare))
            rare_codes = codes[is_rare[codes]]
            rare_offsets = lengths_to_offsets(is_rare[codes])[offsets]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "held_out": docs["held_out"],
                    "words": np.diff(offsets),
                    "known": np.diff(offsets - rare_offsets),
                    "log_counts": _sum_by_offsets(np.log10(counts + 1)[codes], offsets),
                    "log_weights": _sum_by_offsets(log_weights[codes], offsets),
                    "rare": to_list_array(words.take(rare_codes), rare_offsets),
                    "log_spelled": to_list_array(log_weights[rare_codes], rare_offsets),
                }
            )


def _sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals
