"""Find long repeated substrings using a content-partitioned suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *core* is a substring selected by a minimizer, which
depends only on the window's content, so identical windows have identical cores. Consecutive windows with the same
core form an *excerpt*, and excerpts are bucketed by the hash of their core. All suffixes that share a window therefore
land in the same bucket, and each bucket's part of the suffix array can be built and scanned independently.

Only hashes are shuffled at first. Bytes are then fetched once per distinct excerpt, for buckets with more than one
occurrence. Buckets too large for one task are recursively repartitioned by longer cores, up to the full window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import filterfalse, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    first,
    flatten,
    inline,
    lit,
    md5,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh3_128_digest

from orderloom.llm.documents import (
    join_results,
    merge_spans,
    text_bytes,
    text_key,
    with_struct_fields,
    remove_spans,
)
from orderloom.llm.interval_tree import find_maximal_repeats
from orderloom.llm.runtime import Steps, map_rows, row_udf
from orderloom.llm.suffix_array import maximal_repeats, window_hashes
from orderloom.operators.joins import hot_keys, lookup_join, salted_join

MIN_LENGTH = 400
MAX_BUCKET_EXCERPTS = 256

_MINIMIZER_BYTES = 8
_BLOCK_BYTES = 2**18
_EXCERPTS_SCHEMA = "array<struct<start: long, length: int, bucket: long, n_cores: int, excerpt: binary>>"
_SPANS_SCHEMA = "array<struct<start: long, end: long, piece: binary>>"
_REMOVAL_SCHEMA = (
    "struct<kept_bytes: binary, removed_spans: array<struct<start: long, end: long>>>"
)

SpanExtractor = Callable[[Sequence[bytes], Iterator], dict[int, list[tuple]]]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_excerpts: int = MAX_BUCKET_EXCERPTS,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that is repeated within or across documents.

    Adds ``removed_spans``, the merged removed ranges as half-open UTF-8 byte offsets, and ``kept_bytes``, which is
    binary because a span can end inside a multi-byte character. All occurrences are removed, including the first, so
    duplicate texts and rows are emptied if they are long enough. Null text is treated as empty, ids are ignored, and
    texts are never truncated. ``bucket_excerpts`` only limits the work per task and does not affect the result.
    """
    with Steps(docs.sparkSession) as steps:
        spans = steps.result(
            _find_repeat_spans(
                steps,
                _texts(docs),
                _core_lengths(min_length),
                bucket_excerpts,
                _coverage_spans,
            )
        )
    joined_df, result_col = join_results(docs, text_key(), spans)
    return with_struct_fields(
        joined_df,
        row_udf(_remove_spans, _REMOVAL_SCHEMA)(text_bytes(), col(result_col)["spans"]),
    ).drop(result_col)


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_excerpts: int = MAX_BUCKET_EXCERPTS,
) -> DataFrame:
    """Return a (group_id, doc_id, start, end) row per occurrence of each maximal repeat of ``min_length`` or more bytes.

    A repeat is maximal if it cannot be extended in either direction without losing an occurrence. Spans are half-open
    UTF-8 byte offsets. Duplicate rows and rows with null ids are included, null and empty texts have no repeats, other
    columns are ignored, and repeats are never split or truncated. ``bucket_excerpts`` does not affect the groups found.

    Maximal repeats nest, so output rows can far outnumber input bytes: a pattern repeated n times in a row yields about
    n * n / 2 rows, and large near-duplicate clusters behave similarly. Use ``repeat_parts`` for compact output.
    """
    with Steps(docs.sparkSession) as steps:
        by_text = _texts(docs).filter(F.length("bytes") >= min_length).groupBy("key")
        texts = steps.store(
            by_text.agg(first("bytes").alias("bytes"), count("*").alias("copies"))
        )
        extract_spans = partial(_first_window_spans, min_length=min_length)
        windows = _find_repeat_spans(
            steps, texts, _core_lengths(min_length), bucket_excerpts, extract_spans
        )
        spans = windows.select("key", inline("spans"))
        starts = spans.selectExpr(
            "key", "start", "piece AS branch", "end - start AS depth"
        )
        occurrences = steps.result(
            find_maximal_repeats(steps, starts, texts, bucket_excerpts)
        )
    doc_keys = docs.select("doc_id", text_key().alias("key"))
    return salted_join(doc_keys, occurrences, "key", hot_keys(doc_keys, "key")).select(
        "group_id", "doc_id", "start", "end"
    )


def repeat_parts(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_excerpts: int = MAX_BUCKET_EXCERPTS,
) -> DataFrame:
    """Return groups of identical substrings that cover everything ``remove_repeats`` removes.

    The schema matches ``repeat_groups``. Each bucket finds only the fragment of a repeat within its excerpts, and
    fragments that occur at the same locations are merged. If a long substring of a repeat also occurs elsewhere, it
    gets its own group and the repeat is split into parts, so near-duplicates do not yield a group per pair of edits.
    """
    with Steps(docs.sparkSession) as steps:
        spans = _find_repeat_spans(
            steps,
            _texts(docs),
            _core_lengths(min_length),
            bucket_excerpts,
            _occurrence_spans,
        )
        pieces = steps.store(spans.select("key", inline("spans")))
        origins = pieces.groupBy("piece").agg(F.min("start").alias("origin"))
        shifted = lookup_join(pieces, origins, "piece").withColumn(
            "shift", col("start") - col("origin")
        )
        layouts = shifted.groupBy("piece").agg(
            struct(F.min("key"), bit_xor(xxhash64("key", "shift"))).alias("layout")
        )
        window_spec = Window.partitionBy("layout", "key", "shift").orderBy(
            "start", "end"
        )
        prev_max_end = F.max("end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_spans = (
            lookup_join(shifted, layouts, "piece")
            .withColumn("after_gap", col("start") > prev_max_end)
            .withColumn("run", count_if("after_gap").over(window_spec))
            .groupBy("layout", "key", "shift", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        group_id = md5(to_json(struct("layout", "run"))).alias("group_id")
        occurrence = struct(group_id, "start", "end")
        occurrences_by_text = steps.result(
            merged_spans.groupBy("key").agg(collect_list(occurrence).alias("at"))
        )
    joined_df, result_col = join_results(
        docs.select("doc_id", "text"), text_key(), occurrences_by_text
    )
    return joined_df.select("doc_id", inline(col(result_col)["at"])).select(
        "group_id", "doc_id", "start", "end"
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        text_key().alias("key"), text_bytes().alias("bytes"), lit(1).alias("copies")
    )


def _core_lengths(min_length: int) -> list[int]:
    """Return ascending core lengths. Short cores give fewer, longer excerpts; the last buckets by the full window."""
    if min_length < _MINIMIZER_BYTES:
        raise ValueError(f"min_length must be at least {_MINIMIZER_BYTES}.")
    return sorted(
        {
            max(_MINIMIZER_BYTES, int(min_length * fraction))
            for fraction in (0.25, 0.9, 1)
        }
    )


def _find_repeat_spans(
    steps: Steps,
    texts: DataFrame,
    core_lengths: Sequence[int],
    bucket_excerpts: int,
    report: SpanExtractor,
) -> DataFrame:
    """Find repeats in ``texts`` (key, bytes, copies) and return (key, spans) per text, as extracted by ``report``."""
    min_length = core_lengths[-1]
    can_rebucket = len(core_lengths) > 1
    texts = texts.filter(F.length("bytes") >= min_length)
    split_udf = row_udf(
        partial(_split_into_excerpts, min_length=min_length, core=core_lengths[0]),
        _EXCERPTS_SCHEMA,
    )
    all_locations = steps.store(
        texts.select("key", "copies", split_udf("bytes").alias("cuts"))
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"), first("cuts").alias("cuts"))
        .select("key", "copies", inline("cuts"))
    )
    candidate_buckets = (
        all_locations.groupBy("bucket")
        .agg(F.sum(col("copies") * col("n_cores")).alias("n"))
        .filter("n > 1")
    )
    candidate_locations = steps.store(
        lookup_join(all_locations, candidate_buckets, "bucket", "left_semi")
    )
    steps.release(all_locations)

    excerpts = steps.store(_distinct_excerpts(candidate_locations, texts))
    is_oversized = lit(can_rebucket) & (col("bucket_size") > bucket_excerpts)
    shards = (
        excerpts.filter(~is_oversized)
        .drop("bucket_size")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    excerpt_spans = map_rows(
        shards,
        partial(_scan_excerpts, min_length=min_length, report=report),
        f"excerpt binary, spans {_SPANS_SCHEMA}",
    )
    if not excerpts.filter(is_oversized).isEmpty():
        rebucketed_spans = _find_repeat_spans(
            steps,
            excerpts.filter(is_oversized),
            core_lengths[1:],
            bucket_excerpts,
            report,
        )
        excerpt_spans = excerpt_spans.union(
            rebucketed_spans.select(
                "key", row_udf(_merge_coverage_spans, _SPANS_SCHEMA)("spans")
            )
        )

    def to_text_offsets(span: Column) -> Column:
        return struct(
            *((col("start") + span[bound]).alias(bound) for bound in ("start", "end")),
            span["piece"],
        )

    spans = flatten(collect_list(transform("spans", to_text_offsets))).cast(
        _SPANS_SCHEMA
    )
    return (
        candidate_locations.join(excerpt_spans, "excerpt")
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def _distinct_excerpts(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate excerpts and fetch the bytes of each from its first occurrence only."""
    first_occurrences = locations.groupBy("excerpt", "bucket", "length").agg(
        F.sum("copies").alias("copies"), F.min(struct("key", "start")).alias("place")
    )
    with_bucket_size = lookup_join(
        first_occurrences, first_occurrences.groupBy("bucket").count(), "bucket"
    )
    request = struct("place.start", "length", "bucket", "excerpt", "copies", "count")
    requests = with_bucket_size.groupBy("place.key").agg(
        collect_list(request).alias("requests")
    )
    sources = (
        texts.select("key", "bytes")
        .dropDuplicates(["key"])
        .join(requests, "key")
        .drop("key")
    )
    return map_rows(
        sources,
        _fetch_excerpts,
        "bucket long, key binary, bytes binary, copies long, bucket_size long",
    )


def _fetch_excerpts(sources: Iterator[tuple]) -> Iterator[tuple]:
    for text, requests in sources:
        for start, length, bucket, excerpt_hash, copies, bucket_size in map(
            dict.values, requests
        ):
            yield bucket, excerpt_hash, text[
                start : start + length
            ], copies, bucket_size


def _split_into_excerpts(text: bytes, min_length: int, core: int) -> list[tuple]:
    """Split a text into excerpts so that each window belongs to exactly one."""
    n_core_positions = min_length - core + 1
    excerpts = []
    for block_start in range(0, len(text) - min_length + 1, _BLOCK_BYTES):
        block = text[block_start : block_start + _BLOCK_BYTES + min_length - 1]
        n_windows = len(block) - min_length + 1
        core_starts = _minimizers(block, n_core_positions)[:n_windows]
        core_changes = np.flatnonzero(np.diff(core_starts, prepend=-1))
        buckets = window_hashes(block, core_starts[core_changes], core)
        bucket_changes = [
            0,
            *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(),
            len(core_changes),
        ]
        boundaries = [*core_changes.tolist(), n_windows]
        buckets = buckets.tolist()
        for run_start, run_end in pairwise(bucket_changes):
            end = boundaries[run_end]
            # Cap the excerpt length: in periodic text the core never changes, so it would be unbounded.
            for start in range(boundaries[run_start], end, n_core_positions):
                excerpt = block[
                    start : min(start + n_core_positions, end) + min_length - 1
                ]
                excerpts.append(
                    (
                        block_start + start,
                        len(excerpt),
                        buckets[run_start],
                        run_end - run_start,
                        xxh3_128_digest(excerpt),
                    )
                )
    return excerpts


def _minimizers(block: bytes, n_positions: int) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash 8-byte n-gram in each sliding range of ``n_positions`` offsets."""
    position_mask = np.uint64(2**32 - 1)
    ngrams = np.ndarray(len(block) - _MINIMIZER_BYTES + 1, "<u8", block, strides=(1,))
    ranks = (ngrams * np.uint64(0xD6E8FEB86659FD93) & ~position_mask) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < n_positions:
        step = min(covered, n_positions - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    return (ranks & position_mask).view(np.int64)


def _scan_excerpts(
    excerpts: Iterator[tuple], min_length: int, report: SpanExtractor
) -> Iterator[tuple]:
    for batch in _batch_buckets(excerpts):
        _, keys, texts, copies = zip(*batch, strict=True)
        for text_idx, spans in report(
            texts, maximal_repeats(texts, copies, min_length)
        ).items():
            yield keys[text_idx], spans


def _batch_buckets(excerpts: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Batch whole buckets together to share one suffix array, since most buckets are tiny."""
    batch, n_bytes = [], 0
    for _, bucket in groupby(excerpts, itemgetter(0)):
        for excerpt in bucket:
            batch.append(excerpt)
            n_bytes += len(excerpt[2])
        if n_bytes >= _BLOCK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _first_window_spans(
    texts: Sequence[bytes], repeats: Iterator, min_length: int
) -> dict[int, list[tuple]]:
    """Return the first window of each repeat occurrence by text index, with the window's hash as ``piece``."""
    spans = defaultdict(list)
    for text_idx, start in {
        location for _, locations in repeats for location in locations
    }:
        spans[text_idx].append(
            (
                start,
                start + min_length,
                xxh3_128_digest(texts[text_idx][start : start + min_length]),
            )
        )
    return spans


def _occurrence_spans(
    texts: Sequence[bytes], repeats: Iterator
) -> dict[int, list[tuple]]:
    """Return the span of each repeat occurrence by text index, with the repeat's hash as ``piece``."""
    spans = defaultdict(list)
    for length, locations in repeats:
        text_idx, start = locations[0]
        repeat_hash = xxh3_128_digest(texts[text_idx][start : start + length])
        for text_idx, start in set(locations):
            spans[text_idx].append((start, start + length, repeat_hash))
    return spans


def _coverage_spans(_: Sequence[bytes], repeats: Iterator) -> dict[int, list[tuple]]:
    """Merge each text's occurrence spans before the shuffle, since near-duplicates produce many nested repeats."""
    max_lengths = {}
    for length, locations in repeats:
        # The scan yields inner intervals first, so the first repeat seen at a location is the longest.
        max_lengths.update(
            dict.fromkeys(filterfalse(max_lengths.__contains__, locations), length)
        )
    spans = defaultdict(list)
    for (text_idx, start), length in max_lengths.items():
        spans[text_idx].append((start, start + length))
    return {
        text_idx: [(*span, None) for span in merge_spans(text_spans)]
        for text_idx, text_spans in spans.items()
    }


def _merge_coverage_spans(spans: list[dict]) -> list[tuple]:
    """Merge coverage-only spans, leaving spans that have a ``piece`` hash unchanged."""
    merged_spans = merge_spans(
        (span["start"], span["end"]) for span in spans if not span["piece"]
    )
    return [(*bounds, None) for bounds in merged_spans] + [
        tuple(span.values()) for span in spans if span["piece"]
    ]


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple:
    merged_spans = merge_spans((span["start"], span["end"]) for span in spans or ())
    return remove_spans(text, merged_spans), merged_spans
