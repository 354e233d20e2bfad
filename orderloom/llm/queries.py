"""Queries that run each corpus operator on the tables in a data directory, using the pipeline's settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    floor,
    forall,
    length,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from orderloom.llm.context_mixing import fit_mixing_model, score_texts
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.documents import assign_fold, row_key, text_bytes
from orderloom.llm.language import fit_language_model, identify_language
from orderloom.llm.line_chunks import remove_repeated_chunks
from orderloom.llm.minhash import SimilarityConfig
from orderloom.llm.mixing import assign_cyclic_weights, plan_mix
from orderloom.llm.near_duplicates import cluster_near_duplicates
from orderloom.llm.repeats import remove_repeats
from orderloom.llm.search import top_k
from orderloom.llm.toxicity import fit_toxicity, score_toxicity
from orderloom.llm.unigrams import score_unigrams
from orderloom.operators.joins import lookup_join
from orderloom.session import apply_defaults, scale_shuffle_partitions
from orderloom.sources.inputs import input_path

SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_SETTINGS = {"budget_share": 1.5, "max_epochs": 2}
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return scale_shuffle_partitions(
        apply_defaults(spark).read.parquet(input_path(data_dir, table))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the top ``k`` inner-product neighbors of every 50th vector, after flooring values to multiples of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    quantized = when(is_finite, transform("embedding", _quantize))
    vectors = embeddings.filter(is_finite).select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k)


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Return substring deduplication statistics for each document and a SHA-256 digest of the remaining bytes."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents"), min_length).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's canonical document."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under context-mixing and unigram models, with 10% held out of training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (assign_fold(10) == 0).alias("held_out")
    )
    train_docs = docs.filter("not held_out")
    model = fit_mixing_model(train_docs)
    # Score independently so only keys and scores are shuffled. Chaining the scorers would send text through each join.
    # Make the join key non-nullable; otherwise Spark hashes every text three more times just for null checks.
    keyed = docs.withColumn("row", coalesce(row_key(), lit(b"")))
    unigram_scores = (
        score_unigrams(keyed, train_docs).drop(*docs.columns).dropDuplicates(["row"])
    )
    scored = lookup_join(
        score_texts(keyed, model), unigram_scores.hint("shuffle_hash"), "row"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with 25% of the labels held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(4) == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", length(text_bytes()).alias("n_bytes")
    )
    n_removed = (col("n_bytes") - length(text_bytes())).cast("long")
    return remove_repeated_chunks(docs).select(
        "doc_id", "n_removed_chunks", n_removed.alias("n_removed_bytes"), "text"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items and a digest of the matched item ids."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of the documents held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold(4) == 2
    )
    model = fit_language_model(docs.filter("not held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    planned = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIXTURE_SETTINGS
    )
    return planned.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _quantize(component: Column) -> Column:
    """Scale by 256 and floor to a long. Raise on overflow, since ``floor`` would silently clamp the value."""
    scaled = 256 * component.cast("double")
    overflows = (scaled >= 2.0**63) | (scaled < -(2.0**63))
    return when(
        overflows, raise_error(lit("A component does not fit a long."))
    ).otherwise(floor(scaled))
