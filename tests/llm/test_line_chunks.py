"""Tests for content-defined line chunking and chunk deduplication."""

from __future__ import annotations

import re
from random import Random
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom.llm import queries
from orderloom.llm.line_chunks import chunk_spans, remove_repeated_chunks
from tests.llm.corpus import (
    make_documents_df,
    in_order,
    generate_lines,
    make_edge_case_rows,
    collect_records,
    collect_values,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def split_into_chunks(text):
    return [
        text.encode()[start:end].decode() for start, end in chunk_spans(text.encode())
    ]


def compute_expected_chunk_removal(rows):
    """Yield (ID, affected chunks, removed bytes, cleaned text) per document by checking every 2- to 5-line window."""
    first_occurrence_ends = {}
    for doc_id, text in sorted(rows):
        raw_lines = re.findall(r"\s*\S[^\n]*(?:\s*\Z|\s*\n)", text, re.ASCII)
        lines, removed_indices = [
            line.strip("\r") for line in text.split("\n") if line.encode().strip()
        ], set()
        for size in range(2, 6):
            for start in range(len(lines) - size + 1):
                if first_occurrence_ends.setdefault(
                    tuple(lines[start : start + size]), (doc_id, start + size)
                ) <= (doc_id, start):
                    removed_indices.update(range(start, start + size))
        cleaned = (
            "".join(
                line for i, line in enumerate(raw_lines) if i not in removed_indices
            )
            if removed_indices
            else text
        )
        if len(raw_lines) - 1 in removed_indices and not text.endswith("\n"):
            cleaned = cleaned.rstrip("\r\n")
        line_to_chunk = [
            n
            for n, chunk in enumerate(split_into_chunks(text))
            for line in chunk.encode().split(b"\n")
            if line.strip()
        ]
        yield doc_id, len({line_to_chunk[i] for i in removed_indices}), len(
            text.encode()
        ) - len(cleaned.encode()), cleaned


def test_chunks_span_multiple_lines_and_reconstruct_text():
    for text in (
        generate_lines(1, 200),
        "\n\n" + generate_lines(2, 30).replace("\n", "\r\n\r\n") + "\n",
        "same\n" * 100,
    ):
        assert "".join(split_into_chunks(text)) == text
        assert all(
            2 <= sum(map(bool, chunk.splitlines())) <= 17
            for chunk in split_into_chunks(text)
        )


def test_inserted_line_shifts_only_nearby_chunk_boundaries():
    lines = generate_lines(1, 300).split("\n")
    original_chunks = set(split_into_chunks("\n".join(lines)))
    for index in range(0, 300, 7):
        assert (
            len(
                original_chunks
                - set(
                    split_into_chunks(
                        "\n".join([*lines[:index], "new", *lines[index:]])
                    )
                )
            )
            <= 3
        )


def test_shifted_passage_is_kept_only_in_first_document(spark):
    passage = generate_lines("passage", 60)
    rows = [
        (n, f"{generate_lines(n, n)}\n{passage}\n{generate_lines(-n, 3)}")
        for n in range(1, 30)
    ]
    for record in collect_records(
        remove_repeated_chunks(
            with_clashing_columns(make_documents_df(spark, rows[::-1]))
        )
    ):
        original, retained_lines = dict(rows)[record["doc_id"]], record["text"].split(
            "\n"
        )
        removed_lines = [
            line
            for span in record["removed_spans"]
            for line in original[span["start"] : span["end"]].splitlines()
        ]
        assert sorted(retained_lines + removed_lines) == sorted(
            original.split("\n")
        ) and set(removed_lines) <= set(passage.split("\n"))
        assert (
            len(removed_lines) == 0
            if record["doc_id"] == 1
            else len(removed_lines) >= 48
        )


def test_removes_short_duplicate_blocks_regardless_of_surrounding_lines(spark):
    rows, expected = [], []
    for size in range(2, 6):
        for copy_index in range(12):
            doc_id = 100 * size + copy_index
            before = generate_lines(doc_id, 1 + copy_index % 4)
            after = generate_lines(-doc_id, 1 + copy_index % 3)
            rows.append((doc_id, f"{before}\n{generate_lines(size, size)}\n{after}"))
            expected.append((doc_id, f"{before}\n{after}") if copy_index else rows[-1])
    assert_same_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_overlapping_duplicates_and_blank_lines_match_brute_force(spark):
    rng = Random(1)
    line_breaks = ["\n", "\n", "\r\n", "\n \n"]
    texts = [
        "".join(f"{rng.randrange(25)}{rng.choice(line_breaks)}" for _ in range(n % 12))
        for n in range(120)
    ]
    rows = list(enumerate(["same\n" * 9, *texts, "\n" + texts[5].strip()]))
    cleaned = remove_repeated_chunks(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed_chunks", "text"
    )
    assert_same_rows(
        cleaned,
        [
            (doc_id, n_chunks, text)
            for doc_id, n_chunks, _, text in compute_expected_chunk_removal(rows)
        ],
    )


def test_edge_case_rows_and_duplicate_documents(spark):
    text = generate_lines("copied", 9)
    unchanged_rows = [
        *make_edge_case_rows(),
        (1, text),
        (3, "one line"),
        (4, "one line"),
        (5, "a\nb"),
        (6, "a\nB"),
    ]
    cleaned = remove_repeated_chunks(
        with_clashing_columns(
            make_documents_df(spark, [(2, text), (None, text), *unchanged_rows])
        )
    )
    assert collect_values(cleaned, "doc_id", "text") == in_order(
        [(2, ""), (None, ""), *unchanged_rows]
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    with patch.object(F, "xxhash64", lambda _: lit(0)):
        cleaned = remove_repeated_chunks(make_documents_df(spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text"), [*rows[:2], (3, "")])


def test_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_query_matches_sequential_reference(spark, sample):
    rows = collect_rows(
        queries.read_table(spark, sample, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.repeated_line_chunks(spark, sample),
        list(compute_expected_chunk_removal(rows)),
    )
