"""Column profiling for whole tables: a fast profile with approximate distinct counts, and an exact one for audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, grouping, inline, lit, when
from pyspark.sql.types import StringType, StructField

from orderloom.functions.sketches import HLL_LG_CONFIG_K
from orderloom.operators.frames import union_all

# Metrics for each profile, as SQL aggregate templates where ``{0}`` is the column.
_APPROX_METRICS = {
    "n_rows": "count(*)",
    "n_null": "count(*) - count({0})",
    "n_padded": "count_if(startswith({0}, ' ') OR endswith({0}, ' '))",
    "n_empty": "count_if({0} = '')",
    "max_length": "max(length({0}))",
    "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {HLL_LG_CONFIG_K}))",
}
_EXACT_METRICS = {
    "n_rows": "coalesce(sum(_n_rows), 0)",
    "n_null": "coalesce(sum(_n_rows - nvl2({0}, _n_equal, 0)), 0)",
    "n_distinct": "count({0})",
    "n_chars": "coalesce(sum(length({0}) * _n_equal), 0)",
}
_STRING_ONLY_METRICS = {"n_padded", "n_empty", "max_length", "n_chars"}


def compute_approx_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's nulls, blanks, maximum length and approximate distinct count in one scan per table."""
    return union_all(
        _profile_table(name, df, list(df.schema), _APPROX_METRICS)
        for name, df in tables.items()
    )


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column, to verify that a load changed nothing."""
    return union_all(
        _profile_table(name, _count_values(df), list(df.schema), _EXACT_METRICS)
        for name, df in tables.items()
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Return one row per column and distinct value, with its frequency in ``_n_equal`` and the other columns null.

    ``_n_rows`` repeats that frequency for the first column only, so that it sums to the table's row count.
    """
    is_first_column = grouping(df.columns[0]) == 0
    return df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_n_equal"),
        when(is_first_column, count("*")).otherwise(0).alias("_n_rows"),
    )


def _profile_table(
    table_name: str,
    df: DataFrame,
    columns: list[StructField],
    metrics: Mapping[str, str],
) -> DataFrame:
    """Compute one row of metrics per column in a single aggregation, even if the table is empty."""

    def build_metrics_struct(column: StructField) -> str:
        fields = [f"'{column.name}' AS column_name"]
        for name, template in metrics.items():
            is_applicable = name not in _STRING_ONLY_METRICS or isinstance(
                column.dataType, StringType
            )
            fields.append(
                f"bigint({template.format(f'`{column.name}`') if is_applicable else 'NULL'}) AS {name}"
            )
        return f"struct({', '.join(fields)})"

    summary = df.selectExpr(
        f"array({', '.join(map(build_metrics_struct, columns))}) AS columns"
    )
    return summary.select(lit(table_name).alias("table_name"), inline("columns"))
