"""An exact unigram model with additive smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so it stays distributed. A bounded number of the most frequent words are broadcast
for a map-side lookup, which removes the hot keys and most of the rows from the join that resolves the remaining words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    rint,
    when,
)

from orderloom.llm.documents import join_results, text_key, with_struct_fields
from orderloom.llm.runtime import Steps
from orderloom.operators.joins import lookup_join

SMOOTHING = 0.1
MAX_BROADCAST_WORDS = 2**18
_BROADCAST_WORD_BYTES = 32
# Each lookup rehashes all broadcast words, so amortize that cost over this many batches.
_BATCHES_PER_LOOKUP = 4
_PARTIAL_SCORE_SCHEMA = "key binary, n_words long, n_known long, log_counts double, rare_words array<string>"


def score_unigrams(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = SMOOTHING,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null or empty text has
    only the end token. The score is the sum of log10((c + s) / (N + s * (V + 1))) over all tokens, where c is the
    token's training count, s is ``smoothing``, N is the number of training tokens and V is the vocabulary size.
    Training rows are not deduplicated, ids are ignored, and an empty training set gives every text a score of 0.
    ``broadcast_words`` has no effect on the result.
    """
    text = coalesce(col("text"), lit("")).alias("text")
    with Steps(docs.sparkSession) as steps:
        # The end token is represented by the empty string.
        partial_counts = train_docs.select(text).mapInArrow(
            _count_words, "word string, n long"
        )
        counts = steps.store(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        totals = counts.agg(
            F.sum("n"), count("*"), F.max(when(col("word") == "", col("n")))
        ).first()
        n_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals)

        short_words = counts.filter(octet_length("word") <= _BROADCAST_WORD_BYTES)
        frequent = steps.spark.sparkContext.broadcast(
            _most_frequent_words(short_words, broadcast_words)
        )
        score_batches = partial(
            _score_frequent_words, frequent=frequent, smoothing=smoothing
        )
        scored = (
            docs.select(text_key().alias("key"), text)
            .mapInArrow(score_batches, _PARTIAL_SCORE_SCHEMA)
            .dropDuplicates(["key"])
        )
        partial_scores = steps.store(
            scored.withColumn("number", monotonically_increasing_id())
        )
        frequent.destroy()

        # Use a shuffle hash join to avoid sorting both sides by word.
        rare_words = partial_scores.select(
            "number", explode("rare_words").alias("word")
        )
        rare_words = lookup_join(rare_words, counts.hint("shuffle_hash"), "word")
        # Sum as fixed-point integers, because floating-point sums depend on row order.
        scale = 2.0**36
        rare_words = rare_words.groupBy("number").agg(
            count("*").alias("n_rare"),
            (
                F.sum(rint(F.log10(1 + col("n") / smoothing) * scale).cast("long"))
                / scale
            ).alias("log_rare"),
        )
        doc_length = col("n_words") + 1
        log_counts = (
            col("log_counts")
            + coalesce("log_rare", lit(0.0))
            + log10(1 + n_end_tokens / smoothing)
        )
        scores = steps.result(
            partial_scores.join(rare_words, "number", "left").select(
                "key",
                doc_length.alias("n_tokens"),
                (
                    col("n_known") + coalesce("n_rare", lit(0)) + int(n_end_tokens > 0)
                ).alias("n_known"),
                lit(n_tokens).cast("long").alias("train_tokens"),
                (
                    log_counts
                    - doc_length * log10(n_tokens / smoothing + vocab_size + 1)
                ).alias("base_score"),
            )
        )
    joined, result_col = join_results(docs, text_key(), scores)
    return with_struct_fields(joined, col(result_col)).drop(result_col)


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words, using a count histogram to avoid sorting the vocabulary."""
    bucket = floor(log2("n") * 8)
    n_words, cutoff_bucket = 0, -1
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        n_words += bucket_size
        if n_words > limit:
            cutoff_bucket = bucket_id
            break
    return counts.filter(bucket > cutoff_bucket).toArrow().combine_chunks()


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, or null if it has none. Trimming first prevents empty tokens."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(_tokenize(batch["text"]).flatten()).flatten(), ["word", "n"]
        )
        yield pa.record_batch({"word": [""], "n": [len(batch)]})


def _look_up_words(
    batches: Iterator[pa.RecordBatch], vocab: pa.ChunkedArray
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray, np.ndarray]]:
    """Yield each batch without its text column, its word lists, and each word's index in ``vocab`` (-1 if absent)."""

    def look_up_group(
        batch_group: tuple[tuple[pa.RecordBatch, pa.ListArray], ...],
    ) -> Iterator[tuple]:
        words = [word_lists.flatten() for _, word_lists in batch_group]
        indices = pc.index_in(pa.chunked_array(words), vocab)
        for (batch, word_lists), batch_words in zip(batch_group, words, strict=True):
            yield batch, word_lists, indices[: len(batch_words)].fill_null(
                -1
            ).to_numpy()
            indices = indices[len(batch_words) :]

    tokenized = (
        (batch.drop_columns("text"), _tokenize(batch["text"])) for batch in batches
    )
    for results in map(look_up_group, batched(tokenized, _BATCHES_PER_LOOKUP)):
        yield from results
    # The worker is reused, so release Arrow's pooled memory to make it available to later tasks.
    pa.default_memory_pool().release_unused()


def _score_frequent_words(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, smoothing: float
) -> Iterator[pa.RecordBatch]:
    log_counts = np.append(np.log10(1 + frequent.value["n"].to_numpy() / smoothing), 0)
    for batch, word_lists, vocab_indices in _look_up_words(
        batches, frequent.value["word"]
    ):
        words = word_lists.flatten()
        n_words = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        row_indices = np.arange(len(batch)).repeat(n_words)
        n_rare = np.bincount(row_indices[vocab_indices < 0], minlength=len(batch))
        sums = np.bincount(
            row_indices, log_counts[vocab_indices], minlength=len(batch)
        ).astype(np.float64)
        rare_words = pa.ListArray.from_arrays(
            np.append(0, n_rare.cumsum()), words.filter(vocab_indices < 0)
        )
        columns = [batch["key"], n_words, n_words - n_rare, sums, rare_words]
        yield pa.record_batch(
            columns, ["key", "n_words", "n_known", "log_counts", "rare_words"]
        )
