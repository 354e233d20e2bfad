"""Read CSV records in parallel, even when quoted fields contain line breaks.

Files are read as text, which Spark can split at any line. A line continues a record if and only if an odd number of
quotes precedes it in its file. A first pass computes quote parity per split to find which splits start inside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from orderloom.functions.csv_text import split_record
from orderloom.sources.scratch import Scratch


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first line of a file, or an empty list if all files are empty."""
    header_row = (
        _read_lines(spark, path)
        .filter("split = 0")
        .select(split_record(_strip_trailing_cr("text")))
        .first()
    )
    return [name.replace('""', '"') for name in header_row[0]] if header_row else []


def read_records(scratch: Scratch, path: str, header: list[str]) -> DataFrame:
    """Return the ``text`` and source ``file`` of each CSV record, skipping empty lines.

    Records end at an LF or CRLF outside quotes. Every non-empty file must start with ``header``.
    """
    unquoted_text = replace("text", lit('"'))
    lines_df = _read_lines(scratch.spark, path).withColumns(
        {
            "is_odd": (octet_length("text") - octet_length(unquoted_text)) % 2 == 1,
            "is_like_header": unquoted_text.isin(
                [",".join(header).replace('"', "") + suffix for suffix in ("", "\r")]
            ),
        }
    )
    split_stats_df = scratch.store(
        lines_df.groupBy("file", "split").agg(
            count_if("is_odd").alias("n_odd"),
            count_if("is_like_header").alias("n_like_header"),
            min_by("is_like_header", "line").alias("begins_like_header"),
        )
    )
    file_stats_df = split_stats_df.groupBy("file").agg(
        bool_or((col("split") == 0) & col("begins_like_header")).alias("has_header"),
        F.sum("n_odd").alias("n_odd"),
        F.sum("n_like_header").alias("n_like_header"),
    )
    missing_header_file, unclosed_quote_file, needs_line_ordering = (
        file_stats_df.selectExpr(
            "min(if(has_header, NULL, file))",
            "min(if(n_odd % 2 = 1, file, NULL))",
            "any(n_odd > 0 OR n_like_header > 1)",
        ).first()
    )
    if missing_header_file:
        raise ValueError(
            f"{missing_header_file} does not begin with the header {','.join(header)}."
        )
    if unclosed_quote_file:
        raise ValueError(f"{unclosed_quote_file} has a quote that is never closed.")
    records_df = (
        _merge_multiline_records(scratch, lines_df, split_stats_df)
        if needs_line_ordering
        else lines_df.filter("NOT is_like_header")
    )
    return records_df.select("file", _strip_trailing_cr("text").alias("text")).filter(
        col("text") != ""
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )


def _merge_multiline_records(
    scratch: Scratch, lines_df: DataFrame, split_stats_df: DataFrame
) -> DataFrame:
    """Reassemble multiline records and drop each file's header line. Requires a shuffle.

    Within a file, lines with an odd number of quotes alternately start and end a multiline record.
    """
    n_odd_before_split = F.sum("n_odd").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("n_odd")
    split_window = Window.partitionBy("file", "split").orderBy("line")
    n_odd_before_line = (
        col("before_split")
        + count_if("is_odd").over(split_window)
        - col("is_odd").cast("long")
    )
    multiline_record_id = when(
        col("is_odd") | (n_odd_before_line % 2 == 1), shiftright(n_odd_before_line, 1)
    )
    tagged_lines_df = scratch.store(
        lines_df.join(
            split_stats_df.select(
                "file", "split", n_odd_before_split.alias("before_split")
            ),
            ["file", "split"],
        )
        .withColumns(
            {
                "long_record": multiline_record_id,
                "line": row_number().over(split_window),
            }
        )
        .filter("split > 0 OR line > 1")
        .select("file", "split", "line", "long_record", "text")
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    multiline_df = (
        tagged_lines_df.dropna()
        .groupBy("file", "long_record")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    return (
        tagged_lines_df.filter("long_record IS NULL")
        .select("file", "text")
        .union(multiline_df.select("file", "text"))
    )


def _strip_trailing_cr(column: str) -> Column:
    return when(col(column).endswith("\r"), left(column, length(column) - 1)).otherwise(
        col(column)
    )
