"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Benchmark items and documents share the same normalisation: A-Z is lowercased, and each run of non-alphanumeric ASCII
characters becomes one space. Every word n-gram of an item is a pattern, and one scan of a text matches all patterns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderloom.llm.documents import (
    merge_spans,
    tokenize_words,
    text_bytes,
    with_struct_fields,
)
from orderloom.llm.runtime import Steps, map_rows, row_udf
from orderloom.operators.frames import unused_column_name

WINDOW_WORDS = 10
# An automaton uses about 40 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 4 * 2**20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " hit_spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (matched word count), the sorted matching ``item_ids``, and ``hit_spans``.

    Each span is a maximal run of matched words, given as half-open word indices and character offsets into the
    original text. ``text_columns`` lists the benchmark columns to match, such as question and answer. A value shorter
    than the window yields one pattern, and a null value or one without words yields none. Items with a null
    ``item_id`` still match but are omitted from ``item_ids``, and duplicate items are listed once. Null text has zero
    words. Each row is scanned in full, independently of other rows.

    The corpus is not shuffled. Patterns exceeding ``max_pattern_bytes`` in total are split across several automata of
    about that size, which scan the corpus in sequential passes and produce the same result.
    """
    with Steps(docs.sparkSession) as steps:
        items = benchmark.select(
            col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
        )
        items = items.select("item_id", text_bytes().alias("text"))
        extract_patterns = partial(_iter_window_patterns, window_words=window_words)
        patterns = steps.store(
            map_rows(
                items, extract_patterns, "pattern string, item_id string"
            ).distinct()
        )
        n_bytes = (
            patterns.agg(F.sum(length(concat_ws("", "pattern", "item_id")))).first()[0]
            or 1
        )
        n_passes = ceil(n_bytes / max_pattern_bytes)

        result_col = unused_column_name(docs, "_found")
        df = docs.withColumn(result_col, lit(None).cast(_CONTAMINATION_SCHEMA))
        stored_df = docs
        for pass_index in range(n_passes):
            pattern_shard = patterns.filter(
                pmod(xxhash64("pattern", "item_id"), lit(n_passes)) == pass_index
            )
            automaton = steps.spark.sparkContext.broadcast(
                _build_automaton(pattern_shard)
            )
            df = df.withColumn(
                result_col,
                row_udf(partial(_scan_text, automaton), _CONTAMINATION_SCHEMA)(
                    text_bytes(), result_col
                ),
            )
            if n_passes > 1:
                previous_df, stored_df = stored_df, steps.store(df)
                steps.release(previous_df)
                automaton.destroy()
                df = steps.keep(stored_df) if pass_index == n_passes - 1 else stored_df
    return with_struct_fields(df, col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Drop rows matched by ``find_contamination`` and return the rest unchanged."""
    scanned_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return scanned_df.filter("n_hit = 0").select("row.*")


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so patterns match whole words only. Each byte decodes to one character."""
    return (b" %s " % b" ".join(words)).decode("latin-1")


def _iter_window_patterns(items: Iterator[tuple], window_words: int) -> Iterator[tuple]:
    for item_id, text in items:
        if words := tokenize_words(text):
            for start in range(max(1, len(words) - window_words + 1)):
                yield _join_padded_words(words[start : start + window_words]), item_id


def _build_automaton(patterns: DataFrame) -> ahocorasick.Automaton | None:
    ids_by_pattern = defaultdict(list)
    for pattern, item_id in patterns.collect():
        ids_by_pattern[pattern].append(item_id)
    automaton = ahocorasick.Automaton()
    for pattern_id, (pattern, item_ids) in enumerate(ids_by_pattern.items()):
        automaton.add_word(pattern, (pattern_id, pattern.count(" ") - 1, item_ids))
    automaton.make_automaton()
    return automaton if ids_by_pattern else None


def _scan_text(automaton: Broadcast, text: bytes, earlier: dict | None) -> tuple:
    """Scan one text and merge its matches with the results of earlier passes."""
    words = tokenize_words(text)
    normalized = _join_padded_words(words)
    hits = (
        [(span["first_word"], span["end_word"]) for span in earlier["hit_spans"]]
        if earlier
        else []
    )
    ids_by_pattern = {-1: earlier["item_ids"]} if earlier else {}
    position = words_scanned = 0
    for end, (pattern_id, n_words, item_ids) in (
        automaton.value.iter(normalized) if automaton.value else ()
    ):
        words_scanned += normalized.count(" ", position, end)
        position = end
        hits.append((words_scanned - n_words, words_scanned))
        ids_by_pattern[pattern_id] = item_ids
    word_spans = merge_spans(hits)
    boundary_indices = {
        index for first, end in word_spans for index in (first, end - 1)
    }
    word_matches = (
        enumerate(_WORD.finditer(text.decode(errors="replace"))) if word_spans else ()
    )
    offsets = {
        index: match.span()
        for index, match in word_matches
        if index in boundary_indices
    }
    spans = [
        (first, end, offsets[first][0], offsets[end - 1][1])
        for first, end in word_spans
    ]
    return (
        len(words),
        sum(end - first for first, end in word_spans),
        sorted(set().union(*ids_by_pattern.values()) - {None}),
        spans,
    )
