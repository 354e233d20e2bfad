"""Language identification by kernel ridge regression on a string kernel.

Uses the blended spectrum presence kernel: the number of distinct character n-grams of length one to four that two
passages share, normalised so that self-similarity is 1. The Nystroem method approximates the kernel matrix from its
columns at a few landmark passages, and a one-vs-rest ridge regression is fitted for each language.

Presence features are less informative for long texts, so each text is split into passages. All passages are scored,
and their scores are averaged, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from orderloom.llm.documents import text_bytes, with_struct_fields
from orderloom.llm.runtime import batch_udf, prepare_session

UNDETERMINED = "und"
MAX_PASSAGES = 8000
N_LANDMARKS = 512
MAX_LANGUAGES = 500
MIN_FAMILIARITY = 0.25
PASSAGE_CHARS = 1000

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_PASSAGE_BATCH_SIZE = 32
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, familiarity: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier whose size is independent of the corpus size.

    The kernel is an inner product of presence vectors, so the product of the landmarks and their coefficients is
    precomputed as ``weights``, with one column per language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: Sequence[bytes]) -> Iterator[tuple[str, float, float]]:
        score_sums = np.zeros((len(texts), len(self.languages)))
        n_chars = np.zeros(len(texts))
        indexed_passages = (
            (index, passage)
            for index, text in enumerate(texts)
            for passage in _split_passages(text)
        )
        for batch in batched(indexed_passages, _PASSAGE_BATCH_SIZE):
            text_indices, passages = map(list, zip(*batch, strict=True))
            lengths = np.array([len(passage) for passage in passages])
            np.add.at(
                score_sums,
                text_indices,
                vectorize_passages(passages) @ self.weights * lengths[:, None],
            )
            np.add.at(n_chars, text_indices, lengths)
        for scores, length in zip(score_sums, n_chars, strict=True):
            if length and self.languages:
                yield self.languages[scores.argmax()], *(
                    np.array([scores.max(), scores.sum()]) / length
                ).clip(0, 1)
            else:
                yield UNDETERMINED, 0.0, 0.0


def fit_language_model(
    train_df: DataFrame,
    max_passages: int = MAX_PASSAGES,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Training uses at most ``max_passages`` passages, one per distinct text, sampled by hash. Both the passages and the
    landmarks are balanced across languages, as far as each language's row count allows.
    """
    passages, labels = _sample_passages(train_df, max_passages)
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((2**_FEATURE_BITS, 0), np.float32))
    landmarks = vectorize_passages(passages[:n_landmarks])
    eigenvalues, eigenvectors = np.linalg.eigh(
        (landmarks @ landmarks.T).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    gram = ridge * np.eye(whitening.shape[1])
    moments = 0
    for batch, batch_labels in zip(
        batched(passages, 128), batched(labels, 128), strict=True
    ):
        features = vectorize_passages(batch) @ landmarks.T @ whitening
        gram += features.T @ features
        moments += features.T @ np.equal.outer(batch_labels, languages)
    coefficients = np.linalg.solve(gram, moments)
    return LanguageModel(
        languages, landmarks.T @ (whitening @ coefficients).astype(np.float32)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the highest regression estimate clipped to [0, 1]. Only ``text`` is read.

    Also adds ``familiarity``, the clipped sum over all trained languages, which stays high for text that mixes them.
    Null texts and texts without letters are labelled "und" with scores of 0, as are all texts if the model is empty.
    Ties are broken by language sort order. Each row is scored in full, independently of other rows.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)
    predict = batch_udf(
        lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )
    return with_struct_fields(docs, predict(text_bytes()))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.0,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return the rows, unchanged, that are predicted as one of ``languages`` and meet both thresholds.

    ``languages`` defaults to all trained languages. An empty model cannot classify text, so it only drops rows whose
    text is null or has no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    scored = identify_language(docs.select("text", struct("*").alias("row")), model)
    meets_thresholds = (col("score") >= min_score) & (
        col("familiarity") >= min_familiarity
    )
    return scored.filter(
        col("lang_pred").isin(allowed_languages) & meets_thresholds
    ).select("row.*")


def vectorize_passages(passages: Sequence[str]) -> np.ndarray:
    """Return L2-normalised presence vectors of each passage's hashed n-grams. Their inner products are the kernel."""
    padded = [
        f" {passage.lower()}{' ' * (_MAX_NGRAM_LENGTH - 1)}" for passage in passages
    ]
    code_points = np.frombuffer(
        ("".join(padded) + " " * _MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    lengths = np.array([len(passage) for passage in padded])
    rows = np.repeat(np.arange(len(padded)), lengths)
    # N-grams that would cross into the next passage go to an extra row, which is dropped below.
    rows[(lengths.cumsum()[:, None] - np.arange(1, _MAX_NGRAM_LENGTH)).ravel()] = len(
        padded
    )
    rows <<= _FEATURE_BITS
    presence = np.zeros((len(padded) + 1) << _FEATURE_BITS, np.float32)
    hashes = np.ones(len(rows), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[shift : shift + len(rows)]
        ) * np.uint32(0x9E3779B1)
        presence[rows + (hashes >> (32 - _FEATURE_BITS))] = 1
    vectors = presence.reshape(len(padded) + 1, -1)[:-1]
    vectors *= 1 / np.sqrt(vectors.sum(axis=1, keepdims=True))
    return vectors


def _split_passages(text: bytes) -> list[str]:
    """Split the text into passages of roughly equal length, dropping those without letters."""
    decoded = text.decode(errors="replace")
    length = ceil(len(decoded) / ceil(len(decoded) / PASSAGE_CHARS)) if decoded else 1
    passages = (
        decoded[start : start + length] for start in range(0, len(decoded), length)
    )
    return [passage for passage in passages if any(map(str.isalpha, passage))]


def _sample_passages(
    train_df: DataFrame, max_passages: int
) -> tuple[list[str], list[str]]:
    train_df = train_df.select("text", col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    counts = dict(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not counts:
        return [], []
    text_hash = pmod(xxhash64("text"), lit(2**31))
    # Approximate rank by hash within each language, so taking the lowest ranks gives a balanced stratified sample.
    rank = (
        text_hash
        / 2**31
        * map_from_arrays(lit(list(counts)), lit(list(counts.values())))[col("lang")]
    )
    start = 1 + text_hash % greatest(F.length("text") - PASSAGE_CHARS + 1, lit(1))
    passage = make_valid_utf8(col("text").substr(start.cast("int"), lit(PASSAGE_CHARS)))
    ranked = train_df.select(rank.alias("turn"), passage.alias("passage"), "lang")
    # Choose a rank cutoff that oversamples by 2x, allowing for duplicates and for languages with too few rows.
    sorted_counts = sorted(counts.values())
    rank_cutoff = max(
        (2 * max_passages - sum(sorted_counts[:n])) / (len(sorted_counts) - n)
        for n in range(len(sorted_counts))
    )
    candidates = (
        ranked.filter(col("turn") < rank_cutoff)
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    sample = candidates.orderBy("turn", "passage", "lang").limit(max_passages).toArrow()
    return sample["passage"].to_pylist(), sample["lang"].to_pylist()
