"""Deduplicate line sequences that repeat across a corpus, such as menus, footers and quoted emails.

Texts are split by content-defined chunking: a chunk ends at a local maximum of a rolling hash over the line hashes.
Boundaries depend only on a few neighbouring lines, so a repeated passage is chunked the same way wherever it appears.
Chunk matching covers most of each long repeat. Short repeats and the ends of long ones are found by matching line pairs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from orderloom.llm.documents import (
    join_results,
    merge_spans,
    row_key,
    text_bytes,
    with_struct_fields,
    remove_spans,
)
from orderloom.llm.runtime import Steps, map_rows, row_udf
from orderloom.operators.joins import lookup_join

WINDOW_LINES = 2
MAX_CHUNK_LINES = 16

_MIN_CHUNK_LINES = 2
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 2**64
_SEGMENT_SCHEMA = "doc_id long, key binary, start long, end long, piece binary"
_CLEANED_SCHEMA = "struct<text: string, n_removed_chunks: long, removed_spans: array<struct<start: long, end: long>>>"


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    max_chunk_lines: int = MAX_CHUNK_LINES,
) -> DataFrame:
    """Remove repeated sequences of two or more lines from ``text``, keeping the first occurrence of each.

    Adds ``n_removed_chunks``, the number of fully or partially removed chunks, and ``removed_spans``, as half-open
    UTF-8 offsets into the original text. Occurrences are ordered by id (nulls last), then by position; those that
    overlap the first do not count as duplicates. Lines are compared byte for byte. Blank lines are attached to the
    preceding line and are not counted, so null, empty and single-line texts of any length are unchanged. Rows with the
    same id and text are one document and get the same result. A duplicate with a larger id ends up with empty text.
    """
    chunker = partial(
        chunk_spans, window_lines=window_lines, max_chunk_lines=max_chunk_lines
    )
    with Steps(docs.sparkSession) as steps:
        texts = docs.select(
            "doc_id", row_key().alias("key"), text_bytes().alias("text")
        )
        segment_hash = xxhash64("piece").alias("hash")
        chunks = map_rows(
            texts, partial(_iter_chunks, cut=chunker), _SEGMENT_SCHEMA
        ).select("*", segment_hash)
        duplicate_chunks = steps.store(
            _find_later_occurrences(steps.store(_filter_duplicate_hashes(chunks)))
        )

        # Line pairs contain each line twice, so shuffle only their hashes and fetch the bytes for duplicate hashes.
        pair_hashes = steps.store(
            map_rows(texts, _iter_document_line_pairs, _SEGMENT_SCHEMA).select(
                "key", "start", "end", segment_hash
            )
        )
        candidates = _collect_spans_by_key(
            _filter_duplicate_hashes(pair_hashes), "suspects"
        )
        candidates = candidates.join(
            _collect_spans_by_key(duplicate_chunks, "settled").hint("shuffle_hash"),
            "key",
            "left",
        )
        df, result_col = join_results(texts, col("key"), steps.store(candidates))
        df = df.select(
            "doc_id",
            "key",
            when(isnotnull(result_col), col("text")).alias("text"),
            f"{result_col}.*",
        )
        duplicate_pairs = _find_later_occurrences(
            steps.store(map_rows(df, _iter_candidate_line_pairs, _SEGMENT_SCHEMA))
        )
        spans = steps.result(
            _collect_spans_by_key(
                duplicate_chunks.unionByName(duplicate_pairs), "spans"
            )
        )
    df, result_col = join_results(docs, row_key(), spans)
    cleaned = row_udf(partial(_remove_duplicate_spans, cut=chunker), _CLEANED_SCHEMA)(
        col("text").cast("binary"), col(result_col)["spans"]
    )
    return with_struct_fields(df, cleaned).drop(result_col)


def chunk_spans(
    text: bytes,
    window_lines: int = WINDOW_LINES,
    max_chunk_lines: int = MAX_CHUNK_LINES,
) -> list[tuple[int, int]]:
    """Return the spans of chunks of at least two lines. A single trailing line is merged into the previous chunk."""
    lines = text.split(b"\n")
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    nonblank_lines = [
        (offset, xxh3_64_intdigest(line))
        for offset, line in zip(offsets, lines, strict=False)
        if line.strip()
    ]
    if len(nonblank_lines) < _MIN_CHUNK_LINES:
        return []
    rolling_hashes = []
    window_hash = 0
    outgoing_weight = pow(_HASH_BASE, window_lines, _HASH_MODULUS)
    for index, (_, line_hash) in enumerate(nonblank_lines):
        outgoing_hash = (
            nonblank_lines[index - window_lines][1] if index >= window_lines else 0
        )
        window_hash = (
            window_hash * _HASH_BASE + line_hash - outgoing_hash * outgoing_weight
        ) % _HASH_MODULUS
        rolling_hashes.append(window_hash)
    boundaries, first = [0], 0
    for last in range(1, len(nonblank_lines) - _MIN_CHUNK_LINES):
        n_lines = last + 1 - first
        is_local_max = (
            rolling_hashes[last - 1] < rolling_hashes[last] >= rolling_hashes[last + 1]
        )
        if n_lines >= _MIN_CHUNK_LINES and (is_local_max or n_lines >= max_chunk_lines):
            first = last + 1
            boundaries.append(nonblank_lines[first][0])
    return list(pairwise([*boundaries, len(text)]))


def _filter_duplicate_hashes(segments: DataFrame) -> DataFrame:
    return lookup_join(
        segments, segments.groupBy("hash").count().filter("count > 1"), "hash", "semi"
    )


def _find_later_occurrences(segments: DataFrame) -> DataFrame:
    """Return the spans of exact duplicate segments that start at or after the end of their first occurrence."""
    start, end = (
        struct(
            isnull("doc_id").alias("no_id"),
            "doc_id",
            "key",
            col(offset_col).alias("offset"),
        )
        for offset_col in ("start", "end")
    )
    first_occurrences = segments.groupBy("piece").agg(F.min(end).alias("first_end"))
    return (
        lookup_join(segments, first_occurrences, "piece")
        .filter(start >= col("first_end"))
        .select("key", "start", "end")
    )


def _collect_spans_by_key(segments: DataFrame, output_col: str) -> DataFrame:
    return segments.groupBy("key").agg(
        collect_set(array("start", "end")).alias(output_col)
    )


def _iter_chunks(docs: Iterator[tuple], cut: Callable) -> Iterator[tuple]:
    for doc_id, key, text in docs:
        for start, end in cut(text):
            yield doc_id, key, start, end, text[start:end].strip(b"\r\n")


def _iter_line_pairs(text: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, bytes) for consecutive non-blank line pairs. Only the span includes attached blank lines."""
    lines = text.split(b"\n")
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    nonblank_lines = [
        (offset, line.strip(b"\r"))
        for offset, line in zip(offsets, lines, strict=False)
        if line.strip()
    ]
    boundaries = [0, *(offset for offset, _ in nonblank_lines[1:]), len(text)]
    for index, ((_, line), (_, next_line)) in enumerate(pairwise(nonblank_lines)):
        yield boundaries[index], boundaries[index + 2], line + b"\n" + next_line


def _iter_document_line_pairs(docs: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, key, text in docs:
        for pair in _iter_line_pairs(text):
            yield doc_id, key, *pair


def _iter_candidate_line_pairs(docs: Iterator[tuple]) -> Iterator[tuple]:
    """Yield candidate duplicate line pairs.

    Pairs inside a duplicate chunk are skipped, as they are removed with it and cannot be the first occurrence.
    """
    for doc_id, key, text, candidates, duplicate_chunks in docs:
        if not candidates:
            continue
        candidate_starts = {start for start, _ in candidates}
        chunks = sorted(duplicate_chunks or ())
        for start, end, pair in _iter_line_pairs(text):
            next_chunk_index = bisect_left(chunks, [start + 1])
            if start in candidate_starts and not (
                next_chunk_index and end <= chunks[next_chunk_index - 1][1]
            ):
                yield doc_id, key, start, end, pair


def _remove_duplicate_spans(
    text: bytes | None, spans: list | None, cut: Callable
) -> tuple:
    if text is None:
        return None, 0, []
    merged_spans = merge_spans(spans or ())
    cleaned = remove_spans(text, merged_spans)
    if merged_spans and merged_spans[-1][1] == len(text) and not text.endswith(b"\n"):
        cleaned = cleaned.rstrip(b"\r\n")
    starts = [start for start, _ in cut(text)] if merged_spans else []
    affected_chunks = {
        i
        for start, end in merged_spans
        for i in range(bisect_right(starts, start) - 1, bisect_left(starts, end))
    }
    return cleaned.decode(errors="replace"), len(affected_chunks), merged_spans
