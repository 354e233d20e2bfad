"""Tests that each corpus pipeline stage removes only the test cases it targets."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from orderloom.sources.inputs import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_lines,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_clashing_columns,
)

QUESTION = generate_text("question", 20)


def write_data_dir(spark, data_dir, rows):
    with_clashing_columns(make_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_expected_changes(spark, tmp_path):
    footer = generate_lines("footer", 30)
    article = generate_text("article", 300)
    injected_texts = {
        50: "1234 5678",
        51: f"{generate_lines(51, 20)}\n{footer}",
        52: f"{generate_lines(52, 20)}\n{footer}",
        53: generate_lines(1, 10),
        54: article,
        55: apply_random_edits(article, 1, 2),
        56: f"{generate_text(56, 50)} {QUESTION}",
    }
    texts = {n: generate_lines(n, 10) for n in range(40)} | injected_texts
    rows = [
        (n, text, "xx", f"source {n % 4}") for n, text in texts.items()
    ] + make_edge_case_rows()
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = {}
    records = {}
    schema = docs.dtypes
    id_counts = Counter(row[0] for row in rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        records[name] = collect_records(docs)
        previous_counts = id_counts
        id_counts = Counter(record["doc_id"] for record in records[name])
        removed_ids[name] = set(previous_counts - id_counts)

    assert removed_ids["language_id"] == {50, 900, 901, 902, 903, None}
    assert (
        removed_ids["line_dedup"],
        removed_ids["near_dedup"],
        removed_ids["decontamination"],
    ) == ({53}, {55, 904}, {56})
    changed = [
        row
        for row in records["decontamination"]
        if row["text"] != texts.get(row["doc_id"], row["text"])
    ]
    assert [(row["doc_id"], row["n_chars"]) for row in changed] == [
        (52, len(changed[0]["text"]))
    ]
    assert max(id_counts.values()) == 2 and {
        record["epoch"] for record in records["source_mixing"]
    } == {1, 2}


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_dir(spark, tmp_path, [])
        ).collect()
        == []
    )
