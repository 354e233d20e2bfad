"""Tests for the toxicity clause grammar and model training. The abusive sentences are synthetic test data."""

from __future__ import annotations

from itertools import product

import pytest

from orderloom.llm import queries, transducers
from orderloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from orderloom.llm.transducers import INSULT, INSULT_MARK, NEGATION, OTHER, Transducer
from orderloom.sources.inputs import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import sample_dir

ENGLISH_MODEL = ToxicityModel()


def make_labels_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, "doc_id long, toxic int"))


@pytest.mark.parametrize(
    ("clause", "kind", "weight"),
    [
        ("What an idiot", "insult", 1),
        ("You are an IDIOT", "insult", 2),
        ("Stupid idiot, that is what you’re", "insult", 4),
        ("You are not an idiot", "insult", 0.2),
        ("Not that it matters much, idiot", "insult", 1),
        ("She said you are an idiot", "insult", 0.3),
        ('The word "idiot" is rude', "insult", 0.15),
        ('"Fine" is wrong, idiot', "insult", 1),
        ("I will kill you", "threat", 4),
        ("I will never hurt you", "threat", 0.4),
        ("This will kill the process", "threat", 0.2),
    ],
)
def test_term_weight_depends_on_clause_context(clause, kind, weight):
    assert ENGLISH_MODEL.clauses(clause.encode()) == [
        (0, len(clause), kind, pytest.approx(weight))
    ]
    assert (ENGLISH_MODEL.score(clause.encode())[0] >= queries.TOXICITY_THRESHOLD) == (
        weight >= 1
    )


def test_scopes_reset_at_clause_end_and_quotes_at_line_end():
    text = 'Ça, not so. Idiot! He began "Well. Moron\nscum. A scumble is paint.'
    actual = [
        (text[start:end], weight)
        for start, end, _, weight in ENGLISH_MODEL.clauses(text.encode())
    ]
    assert actual == [(" Idiot", 1), (" Moron", 0.15), ("scum", 1)]


def test_composed_transducer_matches_sequential_application():
    def transduce(transducer: Transducer, symbols):
        paths = [((), 1.0, transducer.start)]
        for symbol in symbols:
            paths = [
                ((*emitted, output), weight * factor, next_state)
                for emitted, weight, state in paths
                for output, factor, next_state in transducer.arcs[state, symbol]
            ]
        return [
            (emitted, weight * transducer.final_weights[state])
            for emitted, weight, state in paths
        ]

    first = transducers._build_insult_transducer()
    second = transducers._build_negation_transducer()
    for symbols in product([INSULT, NEGATION, OTHER], repeat=5):
        chained = [
            (output, w1 * w2)
            for intermediate, w1 in transduce(first, symbols)
            for output, w2 in transduce(second, intermediate)
        ]
        expected = sum(weight for emitted, weight in chained if INSULT_MARK in emitted)
        composed = first.compose(second).marked_weights(
            (symbol, 1.0) for symbol in symbols
        )
        assert composed[INSULT_MARK] == pytest.approx(expected)


def test_fit_learns_new_stem_and_downweights_benign_seed_term(spark):
    toxic = [
        (
            n,
            f"{generate_text(n, 30)} zorgl{generate_text(-n, 1)} {generate_text([n], 30)} zorgl{generate_text((n,), 1)}",
        )
        for n in range(20)
    ]
    clean = [
        (n, f"{generate_text(n, 40)} take the trash out, trash day")
        for n in range(100, 200)
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in toxic + clean] + [
        (0, 0),
        (None, 1),
        (900, None),
        (901, 0),
    ]
    model = fit_toxicity(
        with_clashing_columns(
            make_documents_df(spark, toxic + clean + make_edge_case_rows())
        ),
        make_labels_df(spark, labels),
    )
    assert (
        model.score(b"zorglish and zorglest")[0]
        > 0.5
        > model.score(b"more trash for trash day")[0]
    )
    assert model.score(b"You stupid moron")[0] > 0.5


def test_edge_case_rows_score_low_and_long_text_is_not_truncated(spark):
    rows = [*make_edge_case_rows(), (1, generate_text("long", 60_000) + ". You idiot")]
    records = collect_records(
        score_toxicity(
            with_clashing_columns(make_documents_df(spark, rows)), ENGLISH_MODEL
        )
    )
    assert len(records) == len(rows)
    for record in records:
        assert 0 < record["score"] < 0.3 and len(record["clauses"]) == (
            record["doc_id"] == 1
        )


def test_handles_empty_input_and_no_toxic_labels(spark):
    assert (
        fit_toxicity(
            make_documents_df(spark, []), make_labels_df(spark, []), ENGLISH_MODEL
        )
        is ENGLISH_MODEL
    )
    assert (
        fit_toxicity(
            make_documents_df(spark, [(1, "kind words")]),
            make_labels_df(spark, [(1, 0)]),
            ENGLISH_MODEL,
        )
        is ENGLISH_MODEL
    )
    assert score_toxicity(make_documents_df(spark, []), ENGLISH_MODEL).collect() == []


def test_held_out_precision_and_recall(spark):
    data_dir = sample_dir("sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).where("held_out")
    held_out = scores.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.95 * held_out.toxic.sum()
        and true_positives >= 0.95 * held_out.predicted.sum()
    )
