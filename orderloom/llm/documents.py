"""Helpers for building document keys, processing text and joining operator results to input rows."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from orderloom.operators.frames import unused_column_name
from orderloom.operators.joins import hot_keys, salted_join

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def text_key() -> Column:
    """Return a 128-bit content hash that identifies a text even when ids are null or duplicated."""
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def row_key() -> Column:
    """Return a composite key of text hash and id. Unlike ``text_key``, it avoids skew from duplicate texts."""
    return concat(
        text_key(), coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    )


def assign_fold(n_folds: int) -> Column:
    """Return a deterministic fold index below ``n_folds`` for holdout splits. Null ids hash as the empty string."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % n_folds
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing columns of the same name."""
    temp_col = unused_column_name(df, "_record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_results(
    df: DataFrame, key: Column, results: DataFrame, often_small: bool = False
) -> tuple[DataFrame, str]:
    """Left join materialised ``results`` to ``df``, matching ``key`` to their first column, which must be unique.

    Returns the joined DataFrame and the name of a new struct column holding the remaining result columns, null for
    unmatched rows. Hot keys are salted. Per-document results grow with the corpus, so a shuffle hash join is used
    instead of a broadcast, which also avoids sorting the texts. With ``often_small``, Spark picks the strategy by size.
    """
    key_col = unused_column_name(df, "_key")
    result_col = unused_column_name(df, "_found")
    keyed_df = df.withColumn(key_col, key)
    lookup_df = results.select(
        col(results.columns[0]).alias(key_col),
        struct(*results.columns[1:]).alias(result_col),
    )
    lookup_df = lookup_df if often_small else lookup_df.hint("shuffle_hash")
    return (
        salted_join(
            keyed_df, lookup_df, key_col, hot_keys(keyed_df, key_col), "left"
        ).drop(key_col),
        result_col,
    )


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove ``spans`` from ``text``. The spans must be sorted and non-overlapping."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
