"""Upserts and deletes that rewrite only affected partitions and shuffle only the rows that may change."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from orderloom.operators.frames import union_all
from orderloom.operators.joins import null_safe_join
from orderloom.operators.sieve import split_by_possible_match
from orderloom.sources.tables import Table, collect_partition_values


def merge_into(
    table: Table,
    source_df: DataFrame,
    key_cols: Sequence[str],
    partition_by: str | None = None,
    remove: DataFrame | None = None,
    within: Collection[str] | None = None,
    **metadata: object,
) -> Table:
    """Delete the table rows whose key is in ``remove`` and insert ``source_df``, in a single commit.

    ``remove`` defaults to the keys of ``source_df``, which makes this an upsert. Keys may be non-unique, contain
    nulls or move between partitions. Both DataFrames are evaluated more than once, so materialize them if they
    are expensive to compute. The table is created if it does not exist. ``within`` enables partition pruning
    and must list every partition that could contain the keys.
    """
    if not table.exists():
        return table.replace(source_df, partition_by, **metadata)
    delete_keys_df = (source_df if remove is None else remove).select(*key_cols)
    if partition_by is None:
        candidates_df, unchanged_df = split_by_possible_match(
            table.read(), delete_keys_df, key_cols
        )
        return table.replace(
            union_all(
                [
                    unchanged_df,
                    _replace_rows_by_key(candidates_df, delete_keys_df, source_df),
                ]
            ),
            **metadata,
        )
    to_delete_df = delete_keys_df
    if partition_by not in key_cols:
        to_delete_df = null_safe_join(
            split_by_possible_match(table.read(within), delete_keys_df, key_cols)[0],
            delete_keys_df,
            key_cols,
            "left_semi",
        )
    affected_partitions = collect_partition_values(
        to_delete_df.select(partition_by).union(source_df.select(partition_by)),
        partition_by,
    )
    candidates_df, unchanged_df = split_by_possible_match(
        table.read(affected_partitions), delete_keys_df, key_cols
    )
    return table.replace_partitions(
        _replace_rows_by_key(candidates_df, delete_keys_df, source_df),
        affected_partitions,
        unchanged_df,
        **metadata,
    )


def _replace_rows_by_key(
    target_df: DataFrame, delete_keys_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    return union_all(
        [
            null_safe_join(
                target_df, delete_keys_df, delete_keys_df.columns, "left_anti"
            ),
            source_df,
        ]
    )
