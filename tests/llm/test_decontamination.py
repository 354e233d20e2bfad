"""Tests for benchmark contamination: parity with the reference SQL and match offsets in the original text."""

from __future__ import annotations

import pytest

from orderloom.llm import plain_sql, queries
from orderloom.llm.decontamination import (
    MAX_PATTERN_BYTES,
    drop_contaminated,
    find_contamination,
)
from orderloom.sources.inputs import create_local_df
from tests.llm.corpus import (
    query_duckdb,
    make_documents_df,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_values,
    with_clashing_columns,
)
from tests.support import assert_same_rows

QUESTION = generate_text("question", 25)


def items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("max_pattern_bytes", [MAX_PATTERN_BYTES, 700])
def test_contamination_matches_sql_with_one_or_multiple_automata(
    spark, max_pattern_bytes
):
    words = QUESTION.split()
    short_items = [
        (3, "la la"),
        (3, "la la"),
        (4, "Çafé 42"),
        (None, "nameless item"),
        (5, None),
        (6, "?!"),
        (7, "côde"),
    ]
    benchmark = items(spark, [(10, QUESTION), (9, QUESTION), *short_items])
    texts = [
        f"intro {QUESTION.upper()} outro",
        "--".join(words[3:13]),
        " ".join(words[3:12]),
        "x" + " ".join(words[:10]),
        "la la la, gala lab; LA_LA",
        "ÇAFé (42) çafé 42",
        "a nameless item",
        f"{generate_text('long', 60_000)} {QUESTION}",
    ]
    docs = make_documents_df(
        spark,
        [
            *enumerate(texts),
            *(row for row in make_edge_case_rows() if row[0] in (900, 901, 902, 903)),
        ],
    )
    result = find_contamination(
        with_clashing_columns(docs), benchmark, max_pattern_bytes=max_pattern_bytes
    )
    rows = collect_values(result, "doc_id", "n_words", "n_hit", "item_ids")
    expected = query_duckdb(
        plain_sql.BENCHMARK_OVERLAP, documents=docs, benchmark=benchmark
    )
    assert [(*row[:3], len(row[3])) for row in rows] == in_order(
        row[:4] for row in expected
    )
    assert rows[0] == (0, 27, 25, ["10", "9"])


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = "item_id string, question string, answer string"
    benchmark = create_local_df(spark, [("q1", "What is 6 x 7?", "Forty-two")], schema)
    text = "😀 Schön!  WHAT\tis  6 (x) 7 ... wohl: forty   TWO."
    (row,) = find_contamination(
        make_documents_df(spark, [(1, text)]), benchmark, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHAT\tis  6 (x) 7",
        "forty   TWO",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (10, 7, ["q1"])


def test_drops_only_contaminated_rows(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [(1, QUESTION), (1, QUESTION), (None, QUESTION), *make_edge_case_rows()],
        )
    )
    assert collect_values(
        drop_contaminated(docs, items(spark, [(1, QUESTION)])), "doc_id", "text"
    ) == in_order(make_edge_case_rows())


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), items(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert (
        find_contamination(make_documents_df(spark, [(1, QUESTION)]), items(spark, []))
        .first()
        .n_hit
        == 0
    )


def test_query_matches_sql(spark, sample):
    tables = {
        name: queries.read_table(spark, sample, name)
        for name in ("documents", "benchmark")
    }
    assert_same_rows(
        queries.benchmark_overlap(spark, sample),
        query_duckdb(plain_sql.BENCHMARK_OVERLAP, **tables),
    )
