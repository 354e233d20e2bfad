"""Run one corpus query and write its result: ``python -m orderloom.llm NAME DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from orderloom.llm import queries
from orderloom.session import get_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.nearest_embeddings,
        queries.repeated_substrings,
        queries.near_duplicates,
        queries.language_model_scores,
        queries.toxicity_scores,
        queries.repeated_line_chunks,
        queries.benchmark_overlap,
        queries.document_languages,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="orderloom.llm",
        description="Run one corpus query and write its result as Parquet.",
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and what else the query reads"
    )
    parser.add_argument("output_dir", help="must not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
