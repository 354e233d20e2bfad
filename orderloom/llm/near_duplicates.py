"""Near-duplicate clustering: MinHash LSH, sequential Bayesian pruning, exact verification and connected components.

Candidate pairs are never materialized as rows, since a skewed bucket can hold a large part of the corpus. Instead,
texts are partitioned into *tiles* of bounded size, and each task returns only the edges that merge components.

1. Deduplicate identical texts. Assign each text that shares an LSH bucket to a *hub*: the member of its buckets with
   the largest total bucket size. In a cluster of edited copies, this is usually the original.
2. Compare each text with its hub and with the other texts in its tile. This resolves most buckets at a cost that is
   linear in their size.
3. In buckets that still span several components and tiles, prune texts with too many unique shingles to reach the
   threshold with any other text. This prevents common boilerplate from generating pairs.
4. Cover all remaining pairs with tiles of two blocks. Texts already linked to the same hub are not compared again.
   The number of candidates is never capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from orderloom.llm.documents import (
    WORD_PATTERN,
    join_results,
    row_key,
    text_bytes,
    text_key,
)
from orderloom.llm.minhash import HASH_BYTES, SimilarityConfig, ComparisonTile
from orderloom.llm.runtime import Steps, map_rows, row_udf
from orderloom.operators.components import connected_components
from orderloom.operators.frames import shuffle_partition_count
from orderloom.operators.joins import lookup_join

BLOCK_SHINGLES = 400_000
# Fixed cost per text, added to its shingle count when sizing blocks. Bounds the number of very short texts in a tile.
_TEXT_OVERHEAD = 400
_MIN_PARTITION_SIZE = 64 * _TEXT_OVERHEAD


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` (whether the row has that id).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Null or wordless texts match
    nothing. Duplicate rows get identical results. Rows with a null id are linked like any other, and a cluster's id
    is null only if all its members' ids are null. ``block_shingles`` only controls the amount of work per task.
    """
    joined, result_col = join_results(
        docs, text_key(), _cluster_distinct_texts(docs, similarity, block_shingles)
    )
    component_id = coalesce(col(result_col)["component_id"], col("doc_id"))
    new_columns = {
        "n_shingles": coalesce(col(result_col)["n_shingles"], lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    return joined.withColumns(new_columns).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, nulls last. Each wordless document is its own cluster.

    Ties between rows with the same id and text are broken by the smallest string representation of the other columns.
    """
    canonical = _cluster_distinct_texts(docs, similarity, block_shingles).filter(
        col("first_row").isNotNull()
    )
    tiebreaker = struct(
        *(
            col("`" + name.replace("`", "``") + "`")
            for name in docs.columns
            if name != "text"
        )
    )
    keyed = docs.select(
        row_key().alias("key"),
        struct("*").alias("row"),
        tiebreaker.cast("string").alias("others"),
    )
    deduplicated = keyed.groupBy("key").agg(min_by("row", "others").alias("row"))
    joined = deduplicated.join(
        canonical.select("first_row"), col("key") == col("first_row"), "left"
    )
    has_words = coalesce(col("row.text").rlike(WORD_PATTERN), lit(False))
    return joined.filter(col("first_row").isNotNull() | ~has_words).select("row.*")


def _cluster_distinct_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Cluster the distinct texts that contain words. ``first_row`` is set only for each cluster's canonical text."""
    with Steps(docs.sparkSession) as steps:
        sketch = row_udf(
            similarity.sketch, "struct<n_shingles: long, signature: binary>"
        )(text_bytes())
        sort_key = struct(
            isnull("doc_id").alias("no_id"), "doc_id", row_key().alias("key")
        )
        texts = steps.store(
            docs.select(
                text_key().alias("node"), sort_key.alias("row"), sketch.alias("sketch")
            )
            .groupBy("node")
            .agg(F.min("row").alias("row"), first("sketch").alias("sketch"))
            .select("node", "row", "sketch.*")
            .filter("n_shingles > 0")
        )
        buckets = steps.store(_find_candidate_buckets(texts, similarity))
        contents = docs.select(
            text_key().alias("node"), text_bytes().alias("text")
        ).dropDuplicates(["node"])
        members = steps.store(
            _assign_hubs(buckets).join(texts.drop("row"), "node").join(contents, "node")
        )

        # Limit blocks to the average cost per task so that a large cluster is spread across all tasks.
        task_cost = (
            members.agg(_total_shingle_cost(block_shingles)).first()[0] or 0
        ) // shuffle_partition_count(members)
        block_shingles = min(block_shingles, max(task_cost, _MIN_PARTITION_SIZE))
        hub_labels = steps.store(
            _compare(_hub_tiles(members, block_shingles), similarity)
        )
        unresolved = steps.store(_unresolved_buckets(buckets, hub_labels))
        pending_nodes = unresolved.groupBy("node").agg(
            F.min("smallest_set").alias("smallest_set")
        )
        candidates = _filter_by_similarity_bound(
            steps, members.join(pending_nodes, "node"), similarity
        )
        groups = steps.store(
            _partition_by_hub_link(
                steps.store(candidates.join(hub_labels, "node")), block_shingles
            )
        )
        cross_labels = _compare(
            _remaining_tiles(members, unresolved.join(groups, "node")), similarity
        )
        edges = steps.store(
            hub_labels.unionByName(cross_labels)
            .filter("node != label")
            .select("node", "label")
            .distinct()
        )

        components = connected_components(edges, "node", "label")
        linked = texts.select("node", "row").join(components, "node")
        canonical = lookup_join(
            components,
            linked.groupBy("component").agg(F.min("row").alias("first")),
            "component",
        )
        canonical_row = coalesce("first", "row")
        return steps.result(
            texts.join(canonical, "node", "left").select(
                "node",
                "n_shingles",
                canonical_row["doc_id"].alias("component_id"),
                when(
                    canonical_row["key"] == col("row.key"), canonical_row["key"]
                ).alias("first_row"),
            )
        )


def _find_candidate_buckets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (bucket, node) rows for LSH buckets with multiple texts, along with ``size`` and ``smallest_set``."""
    n_bytes = similarity.band_width * HASH_BYTES
    starts = range(1, similarity.n_bands * n_bytes, n_bytes)
    bands = (
        xxhash64(lit(start), substring("signature", start, n_bytes)) for start in starts
    )
    entries = texts.select("node", "n_shingles", explode(array(*bands)).alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("n_shingles").alias("smallest_set")
    )
    return lookup_join(
        entries.drop("n_shingles"), bucket_stats.filter("size > 1"), "bucket"
    )


def _assign_hubs(buckets: DataFrame) -> DataFrame:
    weights = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    bucket_hubs = (
        buckets.join(weights, "node")
        .groupBy("bucket")
        .agg(F.max(struct("weight", "node")).alias("mate"))
    )
    return (
        lookup_join(buckets, bucket_hubs, "bucket")
        .groupBy("node")
        .agg(F.max("mate")["node"].alias("hub"))
    )


def _total_shingle_cost(block_shingles: int) -> Column:
    return F.sum(least(col("n_shingles") + _TEXT_OVERHEAD, lit(block_shingles)))


def _salt_counts(members: DataFrame, group_col: str, block_shingles: int) -> DataFrame:
    """Compute the number of salts (``n_lanes``) that splits each group into blocks of about ``block_shingles``."""
    return members.groupBy(group_col).agg(
        ceil(_total_shingle_cost(block_shingles) / block_shingles).alias("n_lanes")
    )


def _with_salt(members: DataFrame, group_col: str, block_shingles: int) -> DataFrame:
    with_salt_counts = lookup_join(
        members, _salt_counts(members, group_col, block_shingles), group_col
    )
    return with_salt_counts.withColumn("lane", pmod(xxhash64("node"), col("n_lanes")))


def _explode_salts(n_lanes: str) -> Column:
    return explode(sequence(lit(0), col(n_lanes) - 1))


def _hub_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build one tile per salted block of a hub's texts, replicating the hub into each tile."""
    salted = _with_salt(members, "hub", block_shingles)
    hubs = _salt_counts(members, "hub", block_shingles)
    replicas = hubs.join(members.drop("hub"), col("hub") == col("node")).withColumn(
        "lane", _explode_salts("n_lanes")
    )
    tile = struct("hub", "lane")
    return _assign_to_tiles(replicas, tile, lit(-1), "node").unionByName(
        _assign_to_tiles(salted, tile, lit(0), "node")
    )


def _unresolved_buckets(buckets: DataFrame, hub_labels: DataFrame) -> DataFrame:
    """Return (bucket, node) rows for buckets with pairs that have been neither compared nor linked."""
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("tile") != F.max("tile")
    )
    unresolved = (
        buckets.join(hub_labels, "node")
        .groupBy("bucket")
        .agg(is_unresolved.alias("differ"))
        .filter("differ")
    )
    return lookup_join(buckets.drop("size"), unresolved, "bucket", "left_semi")


def _filter_by_similarity_bound(
    steps: Steps, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep texts whose Jaccard upper bound meets the threshold. Hash collisions can only retain extra texts.

    The bound assumes a match that has all the text's non-unique shingles and is as small as its buckets' smallest set.
    """
    hashes = row_udf(similarity.shingle_hashes, "array<long>")("text").alias("hashes")
    row_id = monotonically_increasing_id().alias("n")
    texts = steps.store(
        members.select("node", "hub", "n_shingles", "smallest_set", hashes, row_id)
    )
    id_ranges = (
        texts.select("n", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.min("n"), F.max("n"))
    )
    unique_counts = (
        id_ranges.toDF("hash", "n", "last").filter("n = last").groupBy("n").count()
    )
    numerator, denominator = similarity.ratio
    n_shared = col("n_shingles") - coalesce("count", lit(0))
    min_union_size = col("n_shingles") + greatest(
        col("smallest_set") - n_shared, lit(0)
    )
    candidates = texts.join(unique_counts, "n", "left").filter(
        n_shared * denominator >= min_union_size * numerator
    )
    return candidates.select("node", "hub", "n_shingles")


def _partition_by_hub_link(labelled: DataFrame, block_shingles: int) -> DataFrame:
    """Split each hub's texts into two groups (``camp``) by whether they are linked to the hub, and salt each group."""
    group_key = struct("hub", (col("label") == col("hub")).alias("linked"))
    return _with_salt(labelled.withColumn("camp", group_key), "camp", block_shingles)


def _remaining_tiles(members: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Pair each text with every block of each group in its unresolved buckets, skipping its own group if hub-linked."""
    groups = unresolved.select(
        "bucket", col("camp").alias("host"), col("n_lanes").alias("host_lanes")
    ).distinct()
    replicas = (
        unresolved.join(groups, "bucket")
        .filter((col("camp") != col("host")) | ~col("camp.linked"))
        .select("node", "label", "camp", "lane", "host", "host_lanes")
        .distinct()
        .join(members, "node")
        .withColumn("host_lane", _explode_salts("host_lanes"))
    )
    src = struct("camp", "lane")
    dst = struct(col("host").alias("camp"), col("host_lane").alias("lane"))
    return _assign_to_tiles(
        replicas,
        array(least(src, dst), greatest(src, dst)),
        (src > dst).cast("int"),
        "label",
    )


def _assign_to_tiles(
    members: DataFrame, tile: Column, side: Column, label_col: str
) -> DataFrame:
    """Assign texts to tiles. Side 0 is compared with side 1 if present, else with itself. Hub replicas use side -1."""
    tile_id = unhex(md5(to_json(tile))).alias("tile")
    return members.select(
        tile_id,
        side.alias("side"),
        "node",
        col(label_col).alias("label"),
        "signature",
        "text",
    )


def _compare(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare texts per tile and return each with the ``label`` of its component's first text. Omits hub replicas."""
    tiles = seats.repartition(
        shuffle_partition_count(seats), "tile"
    ).sortWithinPartitions("tile", "side", "node")
    return map_rows(
        tiles,
        partial(_link_tiles, similarity=similarity),
        "tile binary, node binary, label binary",
    )


def _link_tiles(
    seats: Iterator[tuple], similarity: SimilarityConfig
) -> Iterator[tuple]:
    for tile_id, tile_rows in groupby(seats, itemgetter(0)):
        _, sides, nodes, labels, signatures, texts = zip(*tile_rows, strict=True)
        tile = ComparisonTile(similarity, labels, signatures, texts)
        small_side, large_side = sorted(
            np.split(np.arange(len(nodes)), [len(nodes) - sides.count(1)]), key=len
        )
        for text_index in small_side if len(small_side) else large_side[:-1]:
            tile.link(
                int(text_index),
                large_side if len(small_side) else large_side[text_index + 1 :],
            )
        for side, node, root_index in zip(sides, nodes, tile.component, strict=True):
            if side >= 0:
                yield tile_id, node, labels[root_index]
