"""Tests for the context-mixing probability model, and for the unigram baseline against the reference SQL."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from math import log10
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, median

from orderloom.llm import context_mixing, plain_sql, queries, unigrams
from orderloom.llm.context_mixing import fit_mixing_model, score_texts
from orderloom.llm.context_tables import ContextTable, compute_prefix_counts
from orderloom.llm.context_windows import FrequentContexts
from orderloom.llm.unigrams import score_unigrams
from tests.llm.corpus import (
    query_duckdb,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    collect_values,
    with_clashing_columns,
)
from tests.support import assert_same_rows, recorded_stages

UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
TRAINING_ROWS = [(n, generate_text(n, 80, "abcdefgh")) for n in range(100)] + [
    (None, None),
    (100, ""),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(
        with_clashing_columns(make_documents_df(spark, TRAINING_ROWS)), slot_bits=16
    )


@pytest.mark.parametrize("length", [0, 63, 64, 200])
def test_next_byte_probabilities_sum_to_one(model, monkeypatch, length):
    monkeypatch.setattr(context_mixing, "_END", b"")
    prefix = generate_text("start", 99, "abcdefgh").encode()[:length]
    (prefix_score, _), *continuations = model.score(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    )
    assert sum(
        10 ** (score - prefix_score) for score, _ in continuations
    ) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("block_bytes", [3, 50, 2**19])
def test_blockwise_counts_match_bytewise_counts(monkeypatch, block_bytes):
    monkeypatch.setattr(context_mixing, "_COUNTED_BYTES", block_bytes)
    texts = [
        b"",
        generate_text("short", 40, "ab").encode(),
        "\0\0 unüberwindbarkeiten\n\0".encode(),
        b"",
        b"a" * 70,
    ]
    expected = Counter()
    for text in texts:
        padded = bytes(8) + text + b"\xff"
        for pos in range(8, len(padded)):
            word_prefix_len = next(
                (n for n in range(7) if padded[pos - 1 - n] <= ord(" ")), 7
            )
            for predictor, n in enumerate((1, 2, 4, word_prefix_len)):
                expected[
                    predictor << 56 | int.from_bytes(padded[pos - n : pos], "little"),
                    padded[pos],
                ] += 1
    assert sorted(context_mixing._count_pairs(texts).tolist()) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_scores_are_independent_of_broadcast_size(spark, model):
    small_model = fit_mixing_model(
        make_documents_df(spark, TRAINING_ROWS), slot_bits=10
    )
    texts = [
        generate_text("new", 300, "abcdefgh"),
        generate_text("foreign", 50),
        TRAINING_ROWS[0][1],
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    actual, expected = (
        collect_values(score_texts(docs, m), "doc_id", "score")
        for m in (small_model, model)
    )
    assert actual == [
        (doc_id, pytest.approx(score, rel=1e-6)) for doc_id, score in expected
    ]
    assert np.allclose(
        small_model.score([texts[0].encode()]),
        model.score([texts[0].encode()]),
        rtol=1e-6,
    )


def test_rare_contexts_are_shuffled_in_batches(spark):
    texts = [generate_text(n, 500) for n in range(40)]
    docs = make_documents_df(spark, list(enumerate(texts)))
    with recorded_stages(spark) as stages:
        assert len(
            score_texts(docs, fit_mixing_model(docs, slot_bits=8)).collect()
        ) == len(texts)
    n_counts = len(context_mixing._count_pairs([text.encode() for text in texts]))
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < n_counts / 10


def test_frequent_contexts_skip_count_table_search(model, monkeypatch):
    texts = [text.encode() for _, text in TRAINING_ROWS[:20]]
    search_sizes = []
    original_nearest = ContextTable._nearest

    def spy_nearest(table, pairs):
        search_sizes.append(len(pairs))
        return original_nearest(table, pairs)

    monkeypatch.setattr(ContextTable, "_nearest", spy_nearest)
    assert len(model.score(texts)) == len(texts)
    assert sum(search_sizes) < 0.5 * len(context_mixing._count_pairs(texts))


def test_texts_are_not_materialized_during_rare_context_lookup(spark):
    small_model = fit_mixing_model(make_documents_df(spark, TRAINING_ROWS), slot_bits=8)
    texts = [generate_text(n, 2000) for n in range(20)]
    with recorded_stages(spark) as stages:
        assert len(
            score_texts(
                make_documents_df(spark, list(enumerate(texts))), small_model
            ).collect()
        ) == len(texts)
    assert 0 < sum(stage.outputBytes() for stage in stages) < sum(map(len, texts)) / 10


def test_short_text_scores_match_bitwise_reference(spark):
    def iter_bit_contexts(text):
        padded = bytes(8) + text.encode() + b"\xff"
        for pos in range(8, len(padded)):
            word_prefix_len = next(
                (n for n in range(7) if padded[pos - 1 - n] <= ord(" ")), 7
            )
            contexts, bits = [
                padded[pos - n : pos] for n in (1, 2, 4, word_prefix_len)
            ], f"{padded[pos]:08b}"
            for bit_index, bit in enumerate(bits):
                yield [
                    (*context, bits[:bit_index]) for context in enumerate(contexts)
                ], int(bit)

    # The texts with control characters are synthetic test data.
    train_texts = [generate_text(n, 6, "abé") for n in range(30)] + [
        "\0\0 abcdefghij\0\0",
        "\3abcd\1abcd",
        "a" * 60,
        "",
    ]
    bit_counts = Counter(
        (node, bit)
        for text in train_texts
        for nodes, bit in iter_bit_contexts(text)
        for node in nodes
    )
    texts = [*train_texts[-6:], generate_text("new", 5, "abé"), "abcdefgz \0xyz"]
    expected = []
    for text in texts:
        counts = np.array(
            [
                [(bit_counts[node, bit], bit_counts[node, 1 - bit]) for node in nodes]
                for nodes, bit in iter_bit_contexts(text)
            ]
        )
        log_odds = (
            np.rint(np.log((counts[..., 0] + 0.1) / (counts[..., 1] + 0.1)) * 127 / 12)
            * 12
            / 127
        )
        expected.append(-np.log10(1 + np.exp(-log_odds.mean(axis=1))).sum())
    for slot_bits in (0, 8, 16):
        fitted_model = fit_mixing_model(
            make_documents_df(spark, list(enumerate(train_texts))), slot_bits
        )
        uniform_model = replace(
            fitted_model, weights=np.full_like(fitted_model.weights, 1 / 4)
        )
        assert [
            score for score, _ in uniform_model.score([text.encode() for text in texts])
        ] == pytest.approx(expected, 1e-5)


def test_counts_are_independent_of_flush_frequency(monkeypatch):
    monkeypatch.setattr(context_mixing, "_TALLY_COUNTS", 500)
    texts = [generate_text(n, 60, "abcdefgh").encode() for n in range(11)]
    batches = list(
        context_mixing._compute_partial_counts(
            (pa.record_batch({"text": [text]}) for text in texts), n_shards=3
        )
    )
    merged = ContextTable.unpacked(
        counts for batch in batches for counts in batch["counts"].to_pylist()
    )
    assert (
        len(batches) > 1
        and merged.counts().tolist() == context_mixing._count_pairs(texts).tolist()
    )


def test_initial_weights_are_learned_from_long_texts(spark):
    fitted_model = fit_mixing_model(
        make_documents_df(
            spark, [(n, generate_text(n, 1000, "abcdefgh")) for n in range(16)]
        )
    )
    uniform_model = replace(
        fitted_model, weights=np.full_like(fitted_model.weights, 1 / 4)
    )
    texts = [generate_text("new", 30, "abcdefgh").encode()]
    assert fitted_model.score(texts)[0][1] < 0.99 * uniform_model.score(texts)[0][1]


def test_bits_per_byte_is_near_entropy_in_domain_and_higher_out_of_domain(model):
    texts = [
        generate_text("new", 500, alphabet).encode()
        for alphabet in ("abcdefgh", "stuvwxyz")
    ]
    (_, in_domain_bpb), (_, out_of_domain_bpb) = model.score(texts)
    entropy = (4.5 * 3 + 2.585) / 5.5
    assert (
        entropy - 0.05 < in_domain_bpb < entropy + 0.2
        and out_of_domain_bpb > 1.5 * in_domain_bpb
    )


def test_model_adapts_online_during_scoring(model):
    (_, short_bpb), (_, long_bpb) = model.score(
        [b"hgfe dcba " * 5, b"hgfe dcba " * 2000]
    )
    assert long_bpb < 0.8 * short_bpb


def test_scores_are_independent_of_partitioning_and_batching(spark, model):
    texts = [generate_text(n, 10 * n, "abcdefgh").encode() for n in range(70)]
    refitted_model = fit_mixing_model(
        make_documents_df(spark, TRAINING_ROWS[::-1]).repartition(5), slot_bits=16
    )
    unbatched_scores = [refitted_model.score([text])[0][0] for text in texts]
    assert [score for score, _ in model.score(texts)] == pytest.approx(
        unbatched_scores, rel=1e-6
    )


def test_edge_case_rows_are_scored_in_full(spark, model):
    records = collect_records(
        score_texts(
            with_clashing_columns(make_documents_df(spark, make_edge_case_rows())),
            model,
        )
    )
    assert len(records) == len(make_edge_case_rows())
    for record in records:
        n_bits = record["bits_per_byte"] * (len((record["text"] or "").encode()) + 1)
        assert record["bits_per_byte"] > 1 and record["score"] == pytest.approx(
            -n_bits * log10(2)
        )


@pytest.mark.parametrize("broadcast_words", [0, 10, 10**6])
def test_unigram_scores_match_sql_for_any_broadcast_size(spark, broadcast_words):
    texts = [generate_text(n, 3 * n, "aAbé") for n in range(40)]
    unique_id_rows = [
        *enumerate(texts),
        *(row for row in make_edge_case_rows() if row[0] not in (None, 904, 905)),
    ]
    docs = make_documents_df(spark, unique_id_rows).withColumn(
        "held_out", col("doc_id") % 3 == 0
    )
    scored = score_unigrams(
        docs, docs.filter("not held_out"), broadcast_words=broadcast_words
    )
    assert_same_rows(
        scored.select(*UNIGRAM_COLUMNS),
        query_duckdb(plain_sql.UNIGRAM_SCORES, documents=docs),
    )


def test_unigrams_count_duplicate_rows_and_ignore_ids(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (1, "A"), (None, None)])
    )
    actual = collect_values(score_unigrams(docs, docs), *UNIGRAM_COLUMNS)
    logp_a, logp_b, logp_end = (log10((count + 0.1) / 9.4) for count in (3, 2, 4))
    expected = [
        (1, 2, 2, 9, logp_a + logp_end),
        *[(1, 3, 3, 9, logp_a + logp_b + logp_end)] * 2,
        (None, 1, 1, 9, logp_end),
    ]
    assert actual == [pytest.approx(row) for row in expected]


def test_empty_training_set(spark):
    empty_docs = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, "two words")])
    assert score_texts(
        docs, fit_mixing_model(empty_docs, slot_bits=12)
    ).first().bits_per_byte == pytest.approx(8)
    assert_same_rows(
        score_unigrams(docs, empty_docs).select(*UNIGRAM_COLUMNS), [(1, 3, 0, 0, 0.0)]
    )
    assert score_unigrams(empty_docs, empty_docs).collect() == []


def test_query_scores_generalize_to_held_out_documents(spark, sample):
    scored = spark.createDataFrame(
        queries.language_model_scores(spark, sample).toArrow()
    )
    docs = queries.read_table(spark, sample, "documents").join(
        scored.select("doc_id", "held_out"), "doc_id"
    )
    assert_same_rows(
        scored.select(*UNIGRAM_COLUMNS),
        query_duckdb(plain_sql.UNIGRAM_SCORES, documents=docs),
    )
    median_bpb = dict(scored.groupBy("held_out").agg(median("bits_per_byte")).collect())
    assert median_bpb[False] < median_bpb[True] < 2.6


def test_query_plan_does_not_hash_text_for_null_checks(spark, tmp_path, capsys):
    make_documents_df(spark, TRAINING_ROWS[:10]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    queries.language_model_scores(spark, str(tmp_path)).explain("formatted")
    conditions = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Condition")
    ]
    assert conditions and not any("sha2" in line for line in conditions)


def test_partial_counts_are_not_reaggregated_for_each_batch(monkeypatch):
    texts = [generate_text(n, 60).encode() for n in range(40)]
    part_sizes = []
    original_summed = ContextTable.summed
    n_counts = len(context_mixing._count_pairs(texts))

    def spy_summed(parts):
        parts = list(parts)
        part_sizes.extend(len(n) for _, n in parts)
        return original_summed(parts)

    monkeypatch.setattr(ContextTable, "summed", spy_summed)
    assert list(
        context_mixing._compute_partial_counts(
            (pa.record_batch({"text": [text]}) for text in texts), n_shards=3
        )
    )
    assert sum(part_sizes) < 2 * n_counts


def test_batches_share_broadcast_vocabulary_lookup(monkeypatch):
    monkeypatch.setattr(pc, "index_in", Mock(wraps=pc.index_in))
    broadcast_vocab = Mock(value=pa.table({"word": ["a", "b"], "n": [9, 99]}))
    batches = [
        pa.record_batch({"key": [b""], "text": [text]})
        for text in ("a B c", "", "d", "b b", " ")
    ]
    scored = pa.Table.from_batches(
        unigrams._score_frequent_words(iter(batches), broadcast_vocab, smoothing=1)
    )
    assert scored["log_counts"].to_pylist() == pytest.approx([3, 0, 0, 4, 0])
    assert scored["rare_words"].to_pylist() == [["c"], [], ["d"], [], []]
    assert pc.index_in.call_count < len(batches)


@pytest.mark.parametrize("n_texts", [0, 1, 100])
def test_window_index_has_no_false_positives(n_texts):
    counts = context_mixing._count_pairs(
        [text.encode() for _, text in TRAINING_ROWS[:n_texts]]
    )
    frequent_contexts = FrequentContexts.unpacked([counts.tobytes()])
    texts = [
        *(bytes([byte]) for byte in range(256)),
        TRAINING_ROWS[0][1].encode(),
        generate_text("new", 999, "abcdefghi").encode(),
    ]
    windows = np.concatenate(list(context_mixing._iter_window_blocks(texts, 999)))
    indices, is_missing = frequent_contexts.find(windows)
    assert (
        frequent_contexts.windows[indices[~is_missing]].tolist()
        == windows[~is_missing].tolist()
    )
    assert (~is_missing).sum() >= 0.75 * np.isin(
        windows, frequent_contexts.windows
    ).sum()


def test_prefix_counts_sum_pairs_with_same_prefix():
    rng = np.random.default_rng(0)
    pair_arrays = [
        np.unique(rng.integers(0, 1024, size, np.uint64)) for size in (1, 20, 3000)
    ]
    counts = [rng.integers(0, 2**34, len(pairs)) for pairs in pair_arrays]
    expected = [
        [n[pairs >> shift == pair >> shift].sum() for shift in range(9)]
        for pairs, n in zip(pair_arrays, counts, strict=True)
        for pair in pairs
    ]
    actual = compute_prefix_counts(
        np.concatenate(pair_arrays),
        np.concatenate(counts),
        np.cumsum([0, *map(len, pair_arrays)]),
    )
    assert actual.T.tolist() == expected
