"""What the operators share: attaching findings to rows, cleaning up, and the command line."""

from __future__ import annotations

from unittest.mock import patch

from pyspark.sql.functions import col, lit

from orderloom.llm.__main__ import main
from orderloom.llm.documents import join_results, text_key, with_struct_fields
from orderloom.llm.repeats import remove_repeats
from orderloom.operators import joins
from tests.llm.corpus import (
    make_documents_df,
    in_order,
    make_edge_case_rows,
    collect_values,
    with_clashing_columns,
)


def test_findings_reach_every_row_when_a_text_is_so_frequent_that_it_is_salted(spark):
    rows = [*((n, "copied") for n in range(50)), *make_edge_case_rows()]
    findings = make_documents_df(spark, [(1, "copied"), (2, None)]).select(
        text_key(), col("doc_id").alias("verdict")
    )
    with patch.multiple(joins, HOT_KEY_ROWS=3, SAMPLED_SHARE=1.0, MIN_KEY_BYTES=0):
        joined, found = join_results(
            with_clashing_columns(make_documents_df(spark, rows)), text_key(), findings
        )
    verdicts = collect_values(
        with_struct_fields(joined, col(found)).drop(found), "doc_id", "verdict"
    )
    assert verdicts == in_order(
        (doc_id, {"copied": 1, "": 2}.get(text or "")) for doc_id, text in rows
    )


def test_an_added_column_replaces_one_of_the_same_name(spark):
    docs = make_documents_df(spark, [(1, "text")]).withColumn(
        "kept_bytes", lit("stale")
    )
    assert remove_repeats(docs).select("kept_bytes").collect() == [(b"text",)]


def test_only_the_result_of_an_operator_stays_in_the_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert remove_repeats(
        make_documents_df(session, make_edge_case_rows())
    ).count() == len(make_edge_case_rows())
    assert len(list(tmp_path.glob("*-step-*"))) == 1


def test_a_query_is_run_from_the_command_line(spark, sample, tmp_path):
    main(["benchmark_overlap", sample, str(tmp_path / "overlap")])
    assert (
        spark.read.parquet(str(tmp_path / "overlap")).filter("contaminated").count() > 0
    )
