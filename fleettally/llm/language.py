"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to ``MAX_NGRAM_LENGTH`` long,
that two strings share, normalized so that a string's similarity to itself is 1. A one-vs-rest
kernel ridge regression is fitted for each language. The Nystrom approximation restricts the
solutions to the span of a few landmark strings, so fitting solves a single small linear system.

Texts are scored in windows. A long text contains nearly every n-gram somewhere, so scoring it as
one string would make it resemble every language it quotes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettally.llm.batches import map_texts, lengths_to_offsets, text_slices
from fleettally.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
WINDOW_CHARS = 2048
# Number of bits used for n-gram feature hashing.
NGRAM_HASH_BITS = 15

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 32
_FITTING_TASKS = 8


class LanguageModel(NamedTuple):
    """A fitted classifier. ``weights`` has a row per hashed n-gram and a column per language.

    The kernel is an inner product of presence vectors, so the product of the landmark vectors and
    their dual coefficients is precomputed, and scoring a batch takes one matrix multiplication.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 8000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` of at most ``max_examples`` distinct rows.

    Examples and landmarks are sampled by text hash and stratified equally by language, with at
    least one per language. Rows with a null label or no letters are ignored. If no rows remain,
    the model has no languages and always predicts ``und``.
    """
    valid_df = labelled_df.select(
        "lang", "text", F.xxhash64("text").alias("draw")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_examples + 1)
    )
    if len(lang_counts) > max_examples:
        raise ValueError(
            f"there are more languages than the {max_examples} examples allowed"
        )
    languages = tuple(sorted(language for language, _ in lang_counts))
    if not languages:
        return LanguageModel((), np.zeros((1 << NGRAM_HASH_BITS, 0), np.float32))

    examples = _sample_examples(
        valid_df, dict(lang_counts), max_examples // len(languages)
    )
    window_start = F.greatest(
        F.lit(1), ((F.length("text") - WINDOW_CHARS) / 2).cast("int")
    )
    landmark_df = examples.filter(F.col("place") <= max(1, landmarks // len(languages)))
    landmark_texts = sorted(
        f" {row[0].lower()} "
        for row in landmark_df.select(
            F.substring("text", window_start, WINDOW_CHARS)
        ).collect()
    )
    partial_moments = examples.mapInArrow(
        partial(
            _accumulate_normal_equations, landmarks=landmark_texts, languages=languages
        ),
        "moments binary",
    )
    total_moments = sum(np.frombuffer(row.moments) for row in partial_moments.collect())
    gram, targets = np.hsplit(
        total_moments.reshape(len(landmark_texts), -1), [len(landmark_texts)]
    )
    basis = spectrum_features(landmark_texts)
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(len(basis)))
    coefficients = np.linalg.solve(gram + penalty, targets)
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the predicted language, ``lang_pred``, and its confidence, ``score``.

    ``score`` is the top class score divided by the sum of all positive class scores. The full text
    is used, without truncation. Ties resolve to the language that sorts first. Null texts and
    texts without letters get ``und`` with a score of 0.
    """
    return map_texts(
        partial(_predict, model=model), "lang_pred string, score double", text
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Each row's ``text`` is classified independently, so duplicate rows are all kept or all dropped.
    """
    allowed_languages = model.languages if languages is None else languages

    def passes_filter(texts: pa.Array) -> pa.Array:
        language, score = _predict(texts, model).flatten()
        is_allowed = pc.is_in(language, pa.array(allowed_languages, pa.string()))
        return pc.and_(is_allowed, pc.greater_equal(score, min_score))

    return docs.filter(map_texts(passes_filter, "boolean", docs["text"]))


def spectrum_features(strings: Sequence[str]) -> np.ndarray:
    """Return L2-normalized n-gram presence vectors for non-empty strings.

    The inner product of two vectors is their kernel value.
    """
    matrix = _build_presence_matrix(strings)
    matrix /= np.sqrt(matrix.sum(axis=1, keepdims=True))
    return matrix


def _build_presence_matrix(strings: Sequence[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(string) for string in strings])
    row_starts = np.repeat(np.arange(len(strings)) << NGRAM_HASH_BITS, np.diff(offsets))
    # N-grams that cross a string boundary are written to an extra row, which is discarded.
    matrix = np.zeros((len(strings) + 1, 1 << NGRAM_HASH_BITS), np.float32)
    hashes = np.ones(len(code_points), np.uint32)
    for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = hashes[: len(code_points) - shift]
        hashes = (hashes ^ (hashes >> 15) ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        matrix.ravel()[
            row_starts[: len(hashes)] + (hashes >> (32 - NGRAM_HASH_BITS))
        ] = 1
        row_starts[np.maximum(offsets[1:] - shift - 1, offsets[:-1])] = (
            len(strings) << NGRAM_HASH_BITS
        )
    return matrix[:-1]


def _iter_text_windows(texts: pa.Array) -> Iterator[tuple[int, float, str]]:
    """Split each text containing a letter into equal windows and yield (row, weight, window)."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN)
    ).to_pylist():
        text = f" {texts[row].as_py().lower()} "
        num_windows = math.ceil(len(text) / WINDOW_CHARS)
        for index in range(num_windows):
            start = len(text) * index // num_windows
            end = len(text) * (index + 1) // num_windows
            yield row, 1 / num_windows, text[start : end + MAX_NGRAM_LENGTH - 1]


def _project_windows(
    texts: pa.Array, projection: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, weights and features times ``projection`` for each batch of windows."""
    for batch in batched(_iter_text_windows(texts), _WINDOWS_PER_BATCH):
        rows, window_weights, windows = zip(*batch)
        matrix = _build_presence_matrix(windows)
        norms = np.sqrt(matrix @ np.ones((matrix.shape[1], 1), np.float32))
        yield np.array(rows), np.array(window_weights)[:, None], (
            matrix @ projection / norms
        ).astype(float)


def _sample_examples(
    df: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the ``quota`` distinct texts with the lowest hashes per language, ranked in ``place``.

    A hash prefilter passes about twice that many texts, so only those are shuffled.
    """
    hash_thresholds = F.map_from_arrays(
        F.lit(list(lang_counts)),
        F.lit([((2 * quota + 20) / n - 0.5) * 2.0**64 for n in lang_counts.values()]),
    )
    candidates = df.filter(F.col("draw") <= hash_thresholds[F.col("lang")]).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = candidates.withColumn("place", rank).filter(F.col("place") <= quota)
    return materialize(
        sample.repartition(_FITTING_TASKS).sortWithinPartitions("draw", "lang")
    )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    landmarks: Sequence[str],
    languages: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's sum of ``K'[K | Y]``, where K is the example-landmark kernel matrix."""
    basis = spectrum_features(landmarks).T
    moments = np.zeros((len(landmarks), len(landmarks) + len(languages)))
    for batch in batches:
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        for row_slice in text_slices(batch["text"]):
            for rows, window_weights, kernels in _project_windows(
                batch["text"][row_slice], basis
            ):
                one_hot_labels = labels[row_slice][rows, None] == np.arange(
                    len(languages)
                )
                moments += (kernels * window_weights).T @ np.hstack(
                    [kernels, one_hot_labels]
                )
    yield pa.record_batch({"moments": [moments.tobytes()]})


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    class_scores = np.zeros((len(texts), len(model.languages)))
    is_scored = np.zeros(len(texts), bool)
    for rows, window_weights, window_scores in _project_windows(texts, model.weights):
        np.add.at(class_scores, rows, window_weights * window_scores)
        is_scored[rows] = True
    predictions = np.full(len(texts), UNDETERMINED, object)
    if model.languages:
        predictions[is_scored] = np.array(model.languages, object)[
            class_scores[is_scored].argmax(axis=1)
        ]
    positive_scores = class_scores.clip(min=0)
    scores = positive_scores.max(axis=1, initial=0) / positive_scores.sum(axis=1).clip(
        min=1e-12
    )
    fields = [pa.array(predictions, pa.string()), scores]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])
