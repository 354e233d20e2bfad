"""Mix sources to target weights using capped water-filling. Only DataFrame functions are used, and no text is shuffled
as long as the per-source table is small enough for Spark to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderloom.llm.documents import WORD_PATTERN, join_results, with_struct_fields
from orderloom.operators.ordered import (
    magnitude_block,
    running_totals,
    with_range_block,
)
from orderloom.sources.scratch import Scratch


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies for a budget of ``budget_share`` times the corpus word count.

    ``weights`` has the columns ``source`` and ``weight``. The budget is allocated by weight, with each source capped
    at ``max_epochs`` times its size. Any excess is redistributed by weight, or left unused if every source is capped.
    Each document gets one copy per full epoch of its source. For the fractional epoch, documents are sampled in a
    seeded order until the total is as close to the target as that order allows, which is within half a document.

    Adds ``size`` in words, ``source_size``, the source's ``target``, ``copies`` and ``taken`` (words sampled). Null is
    treated as a separate source, and sources without a positive weight get no budget. Null or wordless texts have size
    0 and no copies. Duplicate rows all count and share a sampling hash. The result is independent of partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = docs.select(
            _source_key().alias("key"),
            sample_hash.alias("draw"),
            word_count.alias("size"),
        )
        draws = scratch.store(
            doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
        )
        weighted = (
            weights.filter("weight > 0")
            .groupBy(_source_key().alias("key"))
            .agg(F.sum("weight").alias("weight"))
        )
        source_sizes = draws.groupBy("key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_draws")
        )
        sources = scratch.store(source_sizes.join(weighted, "key", "left"))
        targets = scratch.store(
            _allocate_source_budgets(sources, budget_share, max_epochs)
        )
        plan = scratch.keep(
            scratch.store(
                targets.join(
                    _compute_sampling_cutoffs(scratch, draws, targets), "key", "left"
                )
            )
        )

    joined, result_col = join_results(docs, _source_key(), plan, often_small=True)
    source_plan = col(result_col)
    extra_copy = coalesce(sample_hash <= source_plan["last_draw"], lit(False)).cast(
        "long"
    )
    copies = when(col("size") > 0, source_plan["epochs"] + extra_copy).otherwise(0)
    plan_fields = struct(
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )
    return with_struct_fields(joined.withColumn("size", word_count), plan_fields).drop(
        result_col
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding an ``epoch`` column that numbers the copies from 1."""
    planned = plan_mix(
        docs.select("doc_id", "text", "source", struct("*").alias("row")),
        weights,
        **options,
    )
    columns = (
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    )
    epochs = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return planned.select(*columns, explode(epochs).alias("epoch"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign the values of ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    order = [col("source").asc_nulls_last()]
    sources = with_range_block(docs.select("source").distinct(), order, "range")
    numbered = running_totals(sources, {"sources": lit(1)}, order, col("range"))
    weight = lit([float(value) for value in weight_cycle])[
        (col("sources_before") % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Build a non-null join key from the ``source`` column."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _allocate_source_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` word count and number of full ``epochs``.

    Sources saturate in order of their cap-to-weight ratio. Capping a prefix of them and splitting the remaining budget
    among the rest gives a water level in words per unit of weight. The level rises while the next source exceeds its
    cap and then falls, so its maximum is the fixed point of iterative redistribution, however many steps that takes.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    budget = float(budget_share) * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Use reverse saturation order so the uncapped weight is a running sum; subtraction could lose small weights.
    sort_key = -cap / weight
    totals = running_totals(
        sources.filter(weight > 0),
        {"cap": cap, "weight": weight},
        [sort_key, col("key")],
        magnitude_block(sort_key),
    )
    capped_words = col("cap_overall") - col("cap_before") - cap
    water_level = (
        totals.agg(
            F.max((budget - capped_words) / (col("weight_before") + weight))
        ).first()[0]
        or 0.0
    )
    target = least(cap, coalesce(weight, lit(0.0)) * water_level)
    epochs = floor(coalesce(try_divide(target, col("source_size")), lit(0)))
    return sources.select(
        "key", "source_size", "n_draws", target.alias("target"), epochs.alias("epochs")
    )


def _compute_sampling_cutoffs(
    scratch: Scratch, draws: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find each source's largest sampling hash for which at least half the document fits in the fractional epoch.

    A source's n hashes are sorted in about sqrt(n) ranges, so no single task has to hold all of a large source.
    """
    remainder = (col("target") - col("epochs") * col("source_size")).alias("remainder")
    partial_epochs = targets.select(
        "key", remainder, sqrt("n_draws").alias("n_ranges")
    ).filter("remainder > 0")
    block = floor(col("draw") / 2.0**64 * col("n_ranges"))
    candidates = scratch.store(draws.filter("size > 0").join(partial_epochs, "key"))
    totals = running_totals(
        candidates, {"size": col("size")}, [col("draw")], block, ["key"]
    )
    sampled = totals.filter(col("size_before") + col("size") / 2 <= col("remainder"))
    return sampled.groupBy("key").agg(F.max("draw").alias("last_draw"))
