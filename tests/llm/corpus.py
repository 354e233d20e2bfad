"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.sources.inputs import create_local_df
from tests.support import collect_rows

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for temporary columns, plus one that needs quoting.
CLASHING_NAMES = "key row node bucket hash spans draw count others _key _found _record _own _lane _KEY_ a.b".split()


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def generate_lines(seed: object, n_lines: int) -> str:
    return "\n".join(generate_text((seed, line_no), 6) for line_no in range(n_lines))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (904, generate_lines("twice", 20))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "Ünï côde İ \x00 😀 ß"),
        duplicate_row,
        duplicate_row,
        (905, generate_text("one id", 30)),
        (905, generate_text("two texts", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
        (906, generate_text("long", 60_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from rows of ID, text, and optional language and source."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_local_df(spark, padded_rows, DOCUMENT_COLUMNS).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, dropping the ``with_clashing_columns`` columns after asserting they were preserved."""
    records = df.toArrow().to_pylist()
    assert len(df.columns) == len(set(df.columns))
    assert all(
        record.pop(name) == "mine" for record in records for name in CLASHING_NAMES
    )
    return records


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order(
        tuple(record[name] for name in columns) for record in collect_records(df)
    )


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def query_duckdb(query: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return collect_rows(connection.sql(query).to_arrow_table())
