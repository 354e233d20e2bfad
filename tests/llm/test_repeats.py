"""Tests for repeated substring detection and removal, checked against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.documents import merge_spans
from orderloom.llm.repeats import remove_repeats, repeat_groups, repeat_parts
from orderloom.llm.suffix_array import maximal_repeats
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_values,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def compute_expected_removal(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_removed in zip(text, mask, strict=True) if not is_removed
        ), spans


def compute_expected_groups(rows, min_length):
    """Find maximal repeats by extending repeated windows byte by byte. Each text boundary is a unique sentinel."""
    texts = [(text or "").encode() for _, text in rows]
    windows = defaultdict(list)
    for doc_idx, text in enumerate(texts):
        for start in range(len(text) - min_length + 1):
            windows[text[start : start + min_length]].append((doc_idx, start))
    stack = [(min_length, occurrences) for occurrences in windows.values()]
    while stack:
        length, occurrences = stack.pop()
        if (
            len(
                {
                    texts[doc_idx][start - 1 : start] or doc_idx
                    for doc_idx, start in occurrences
                }
            )
            > 1
        ):
            by_next_byte = defaultdict(list)
            for doc_idx, start in occurrences:
                by_next_byte[
                    texts[doc_idx][start + length : start + length + 1] or doc_idx
                ].append((doc_idx, start))
            if len(by_next_byte) > 1:
                yield in_order(
                    (rows[doc_idx][0], start, start + length)
                    for doc_idx, start in occurrences
                )
            stack += [(length + 1, extended) for extended in by_next_byte.values()]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=3, max_size=14), st.integers(1, 3)),
        min_size=1,
        max_size=4,
    )
)
def test_maximal_repeats_and_occurrences_match_brute_force(text_counts):
    texts = [text.encode() for text, _ in text_counts]
    copies = [count for _, count in text_counts]
    occurrences = defaultdict(set)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    for doc_idx, text in enumerate(texts):
        for start, end in (
            (start, end) for end in range(len(text) + 1) for start in range(end - 2)
        ):
            for copy_idx in range(copies[doc_idx]):
                occurrences[text[start:end]].add((doc_idx, start))
                left_contexts[text[start:end]].add(
                    text[start - 1] if start else (doc_idx, copy_idx)
                )
                right_contexts[text[start:end]].add(
                    text[end] if end < len(text) else (doc_idx, copy_idx)
                )
    expected = [
        (len(substr), sorted(occurrences[substr]))
        for substr in occurrences
        if len(left_contexts[substr]) > 1 < len(right_contexts[substr])
    ]
    actual = [
        (length, sorted(set(positions)))
        for length, positions in maximal_repeats(texts, copies, 3)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("length", "bucket_excerpts"), [(400, 256), (60, 3)])
def test_removal_matches_brute_force_even_when_buckets_are_split(
    spark, length, bucket_excerpts
):
    passage = generate_text("passage", 120)
    original = generate_text("original", 300)
    texts = [
        f"{generate_text(n, n)}|{passage[n % 3 :]}|{generate_text(-n, 40 - n)}"
        for n in range(40)
    ]
    texts += [apply_random_edits(original, n, 2) for n in range(20)]
    texts += [generate_text("exact", 200)[:length]] * 2 + [
        generate_text("one short", 200)[: length - 1]
    ] * 2
    texts += [
        "a" * length,
        "b" * (length + 1),
        "xyz" * 900,
        "é" + generate_text("inside", 99),
        "©" + generate_text("inside", 99),
    ]
    texts += [generate_text("long", 60_000)[2**18 - 300 : 2**18 + 300]]
    text_to_split = generate_text("halves", 200)[:length]
    rows = [
        *enumerate([*texts, text_to_split, text_to_split[:30], text_to_split[30:]]),
        *make_edge_case_rows(),
    ]
    result = remove_repeats(
        with_clashing_columns(make_documents_df(spark, rows)), length, bucket_excerpts
    )
    assert collect_values(result, "doc_id", "kept_bytes", "removed_spans") == in_order(
        compute_expected_removal(rows, length)
    )


@pytest.mark.parametrize("listing", [repeat_groups, repeat_parts])
def test_group_lists_every_occurrence_of_full_passage(spark, listing):
    first = generate_text("first", 300)
    second = generate_text("second", 40)
    rows = [
        (1, f"A{first}B{second}C"),
        (2, f"DD{first}E"),
        (3, f"{first}F{first}"),
        (4, f"G{second}"),
        (5, None),
    ]
    groups = defaultdict(set)
    for group_id, doc_id, start, end in collect_rows(
        listing(make_documents_df(spark, rows), 50)
    ):
        groups[group_id, dict(rows)[doc_id][start:end]].add((doc_id, start))
    assert len(groups) == 2
    assert {text: occurrences for (_, text), occurrences in groups.items()} == {
        first: {(1, 1), (2, 2), (3, 0), (3, len(first) + 1)},
        second: {(1, len(first) + 2), (4, 1)},
    }


@pytest.mark.parametrize("bucket_excerpts", [256, 3])
def test_groups_match_maximal_repeats_including_nested_repeats(spark, bucket_excerpts):
    outer = generate_text("outer", 300)
    original = generate_text("original", 60)
    texts = [
        f"A{outer}B",
        f"C{outer}D",
        f"E{outer[500:900]}F",
        outer[:700],
        outer[-200:],
        outer[:320],
        outer[:320],
    ]
    texts += [apply_random_edits(original, n, 2) for n in range(12)]
    texts += [
        "xyz" * 30,
        "a" * 45,
        "é" + generate_text("inside", 20),
        "©" + generate_text("inside", 20),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    groups = defaultdict(list)
    for group_id, *occurrence in collect_rows(
        repeat_groups(
            with_clashing_columns(make_documents_df(spark, rows)), 40, bucket_excerpts
        )
    ):
        groups[group_id].append(tuple(occurrence))
    assert in_order(map(in_order, groups.values())) == in_order(
        compute_expected_groups(rows, 40)
    )


def test_parts_from_oversized_buckets_match_within_group_and_cover_all_repeats(spark):
    original = generate_text("original", 120)
    rows = [(n, apply_random_edits(original, n, 2)) for n in range(25)]
    texts_by_group = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for group_id, doc_id, start, end in collect_rows(
        repeat_parts(make_documents_df(spark, rows), 60, bucket_excerpts=3)
    ):
        texts_by_group[group_id].append(dict(rows)[doc_id][start:end])
        spans_by_doc[doc_id].append((start, end))
    assert all(len(texts) > 1 == len(set(texts)) for texts in texts_by_group.values())
    for doc_id, _, removed_spans in compute_expected_removal(rows, 60):
        assert merge_spans(spans_by_doc[doc_id]) == [
            tuple(span.values()) for span in removed_spans
        ]


@pytest.mark.parametrize("operator", [remove_repeats, repeat_groups])
def test_empty_input(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_query_returns_removal_stats_and_hash_of_remaining_bytes(spark, sample):
    rows = collect_rows(
        queries.read_table(spark, sample, "documents").select("doc_id", "text")
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in compute_expected_removal(rows, 400)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample), expected)
