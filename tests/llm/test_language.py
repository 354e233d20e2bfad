"""Tests for language identification: the n-gram kernel, held-out accuracy and edge cases."""

from __future__ import annotations

import pytest

from orderloom.llm import queries
from orderloom.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    vectorize_passages,
)
from tests.llm.corpus import (
    make_documents_df,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_records,
    collect_values,
    with_clashing_columns,
)

ALPHABETS = {"low": "abcdefghijklm", "high": "hijklmnopqrstuvwxyz", "greek": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"low": 900, "high": 60, "greek": 4}
    rows = [
        (n, generate_text(n, 40, ALPHABETS[lang]), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    unusable_rows = [(1, None, "none"), (2, "123", "digits"), *make_edge_case_rows()]
    return fit_language_model(
        with_clashing_columns(make_documents_df(spark, rows + unusable_rows)),
        max_passages=100,
        n_landmarks=30,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text}   "
        return {
            padded[start : start + length]
            for start in range(len(text) + 1)
            for length in (1, 2, 3, 4)
        }

    text_a = "the theme of the day"
    text_b = "the day of a thesis"
    vector_a, vector_b = vectorize_passages([text_a.upper(), text_b])
    expected = (
        len(extract_ngrams(text_a) & extract_ngrams(text_b))
        / (len(extract_ngrams(text_a)) * len(extract_ngrams(text_b))) ** 0.5
    )
    assert (vector_a @ vector_a, vector_a @ vector_b) == pytest.approx(
        (1, expected), abs=0.02
    )


def test_learns_rare_language_and_classifies_long_text_in_full(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 12, alphabet), lang)
        for n, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    rows.append(
        (
            9,
            f"{generate_text(1, 5000, ALPHABETS['low'])} {generate_text(2, 20_000, ALPHABETS['high'])}",
            "high",
        )
    )
    assert model.languages == ("greek", "high", "low")
    assert all(
        row.lang_pred == row.lang
        for row in identify_language(make_documents_df(spark, rows), model).collect()
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 34 ... 😀"),
        (2, "7 " * 3000 + "x"),
        (3, "漢字"),
    ]
    records = collect_records(
        identify_language(with_clashing_columns(make_documents_df(spark, rows)), model)
    )
    assert len(records) == len(rows)
    for record in records:
        has_letter = any(map(str.isalpha, record["text"] or ""))
        assert record["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 0 <= record["score"] <= has_letter


def test_filter_drops_texts_matching_no_target_language(spark, model):
    texts = [
        generate_text(1, 50, ALPHABETS["low"]),
        generate_text(2, 50, ALPHABETS["high"]),
        generate_text(3, 50, "бгджзклф"),
        "42",
        None,
    ]
    docs = with_clashing_columns(make_documents_df(spark, enumerate(texts)))
    assert collect_values(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert collect_values(filter_by_language(docs, model, ["high"]), "doc_id") == [(1,)]


def test_filter_keeps_mixed_language_text_unless_below_min_score(spark, model):
    docs = make_documents_df(
        spark,
        [
            (
                1,
                " ".join(
                    generate_text(1, 600, alphabet) for alphabet in ALPHABETS.values()
                ),
            )
        ],
    )
    assert filter_by_language(docs, model, min_familiarity=0.8).count() == 1
    assert filter_by_language(docs, model, min_score=0.6).count() == 0


def test_empty_training_set(spark):
    untrained = fit_language_model(make_documents_df(spark, []))
    docs = with_clashing_columns(make_documents_df(spark, [(1, "a"), (2, "1")]))
    assert (
        collect_values(identify_language(docs, untrained), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_values(filter_by_language(docs, untrained), "doc_id") == in_order(
        [(1,)]
    )
    assert identify_language(make_documents_df(spark, []), untrained).collect() == []


def test_held_out_accuracy(spark, sample):
    labels = queries.read_table(spark, sample, "documents").select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, sample)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert len(held_out) > 200 and (held_out.lang == held_out.lang_pred).mean() >= 0.98
