"""Diff two versions of a table to review the impact of a load or model change before downstream use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def compare_tables(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-key column with counts of added, removed, changed and unchanged rows.

    A change from null counts as ``n_filled`` and a change to null as ``n_emptied``. ``key_columns`` must uniquely
    identify a row in each DataFrame.
    """
    value_columns = [name for name in before_df.columns if name not in key_columns]
    old, new = col("old"), col("new")

    def count_changes(name: str) -> Column:
        in_both = old.isNotNull() & new.isNotNull()
        return struct(
            lit(name).alias("column_name"),
            count_if(old.isNull()).alias("n_added"),
            count_if(new.isNull()).alias("n_removed"),
            count_if(in_both & old[name].isNull() & new[name].isNotNull()).alias(
                "n_filled"
            ),
            count_if(in_both & old[name].isNotNull() & new[name].isNull()).alias(
                "n_emptied"
            ),
            count_if(old[name] != new[name]).alias("n_changed"),
            count_if(in_both & old[name].eqNullSafe(new[name])).alias("n_same"),
        )

    def to_key_value(df: DataFrame, value_alias: str) -> DataFrame:
        return df.select(
            struct(*key_columns).alias("key"), struct(*value_columns).alias(value_alias)
        )

    joined_df = to_key_value(before_df, "old").join(
        to_key_value(after_df, "new"), "key", "full"
    )
    return joined_df.agg(
        array(*map(count_changes, value_columns)).alias("columns")
    ).select(inline("columns"))
