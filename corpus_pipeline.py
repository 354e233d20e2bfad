"""Build a training mix from raw documents in five stages, each processing the full output of the previous one.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and ``benchmark.parquet`` (item_id,
text). Every stage preserves extra columns, processes texts without truncation, and returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.language import fit_language_model, filter_by_language
from orderloom.llm.line_chunks import remove_repeated_chunks
from orderloom.llm.mixing import assign_cyclic_weights, mix_sources
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.queries import MIXTURE_SETTINGS, SOURCE_WEIGHTS, read_table
from orderloom.llm.runtime import Steps
from orderloom.session import get_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages in the ``lang`` column.

    Filtering is based on the text, regardless of the document's own ``lang`` label, which may be null.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence. Update ``n_chars`` and drop newly empty documents."""
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("n_removed_chunks") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.filter(is_unchanged | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share and add ``epoch``. Null counts as its own source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIXTURE_SETTINGS
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix, writing each stage's output to the shared directory as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    with Steps(spark) as step_store:
        for _, stage in STAGES:
            previous_docs, docs = docs, step_store.store(stage(spark, docs, sf_dir))
            step_store.release(previous_docs)
        return step_store.keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="must not exist yet")
    arguments = parser.parse_args()
    run_pipeline(get_session(), arguments.data_dir).write.parquet(arguments.output_dir)
