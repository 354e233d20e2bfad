"""Exact top-k vector search with one KD-tree per shard.

Each query first searches a single shard. The kth best score from that shard is then used as a lower bound to prune
all other shards, starting at the root. Queries are shuffled to the shards and streamed, so neither side is ever
broadcast or collected. Bounding boxes prune well on low-dimensional or clustered vectors; otherwise the search is
still exact but scans most leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil, inf
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from orderloom.llm.runtime import Steps, map_rows

SHARD_VALUES = 2**21
LEAF_SIZE = 256

_LONG_LIMIT = 2**63
_OVERFLOW_MESSAGE = (
    "A score does not fit a long. Scale the vectors down, or give them as doubles."
)


class InnerProduct:
    """Metric that scores by inner product."""

    @staticmethod
    def scores(points: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (
            (points * query).sum(axis=-1)
            if points.dtype.kind == "f"
            else points @ query
        )

    @staticmethod
    def best_corner(low: np.ndarray, high: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.where(query > 0, high, low)

    @staticmethod
    def largest_term(point: int, query: int) -> int:
        return point * query


class Euclidean:
    """Metric that scores by negative squared Euclidean distance."""

    @staticmethod
    def scores(points: np.ndarray, query: np.ndarray) -> np.ndarray:
        return -np.square(points - query).sum(axis=-1)

    @staticmethod
    def best_corner(low: np.ndarray, high: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.clip(query, low, high)

    @staticmethod
    def largest_term(point: int, query: int) -> int:
        return (point + query) ** 2


Metric = type[InnerProduct] | type[Euclidean]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: Metric = InnerProduct,
    skip_own_id: bool = True,
    shard_values: int = SHARD_VALUES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Ties go to the smaller id. Scores
    are exact longs if both inputs have integer embeddings, and doubles otherwise. Shorter vectors are zero-padded and
    rows are deduplicated. Different queries with the same id share one ranking. Rows with a null id, a null embedding,
    or a null or non-finite component are dropped. Raises an error if a top-k integer score does not fit in a long, or
    on floating-point overflow. The result is empty if either input is. Each shard holds about ``shard_values`` vector
    components.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    numeric_type = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    with Steps(vectors.sparkSession) as steps:
        vectors, queries = steps.store(
            _valid_vectors(vectors, numeric_type)
        ), steps.store(_valid_vectors(queries, numeric_type))
        n_vectors, width = vectors.agg(count("*"), F.max(size("embedding"))).first()
        width = max(width or 1, queries.agg(F.max(size("embedding"))).first()[0] or 1)
        parallelism = min(
            steps.spark.sparkContext.defaultParallelism, n_vectors // leaf_size
        )
        n_shards = max(1, parallelism, ceil(n_vectors * width / shard_values))
        assigned_shard = pmod(xxhash64("vec_id", "embedding"), lit(n_shards)).cast(
            "int"
        )
        search_partition = partial(
            _search_shards,
            k=k,
            metric=metric,
            skip_own_id=skip_own_id,
            width=width,
            leaf_size=leaf_size,
            number=numeric_type,
        )

        def search(routed_queries: DataFrame) -> DataFrame:
            combined_df = vectors.select(
                assigned_shard.alias("shard"), lit(False).alias("is_query"), "*"
            )
            combined_df = combined_df.unionByName(
                routed_queries.withColumn("is_query", lit(True)),
                allowMissingColumns=True,
            )
            shards = combined_df.repartitionById(
                n_shards, "shard"
            ).sortWithinPartitions("shard", "is_query", "vec_id")
            return map_rows(
                shards,
                search_partition,
                f"query_id long, vec_id long, score {numeric_type}",
            )

        first_pass_matches = steps.store(
            search(
                queries.withColumns(
                    {"shard": assigned_shard, "floor": lit(None).cast(numeric_type)}
                )
            )
        )
        lower_bounds = first_pass_matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("score") >= k, F.min("score")).alias("floor")
        )
        all_shards = explode(sequence(lit(0), lit(n_shards - 1)))
        second_pass_queries = (
            queries.join(lower_bounds, "vec_id", "left")
            .withColumn("shard", all_shards)
            .filter(col("shard") != assigned_shard)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = first_pass_matches.unionByName(search(second_pass_queries)).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        score = coalesce("score", raise_error(lit(_OVERFLOW_MESSAGE)))
        return steps.result(ranked.filter(col("rank") <= k).withColumn("score", score))


class KdTree:
    """KD-tree node that splits at the median of its widest dimension, with a tight bounding box for each child."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.smallest_id = int(ids.min())
        self.halves: list[KdTree] = []
        if len(ids) <= leaf_size:
            self.ids, self.points = ids, points
            return
        middle = len(ids) // 2
        order = np.argpartition(points[:, np.argmax(self.high - self.low)], middle)
        self.halves = [
            KdTree(ids[indices], points[indices], leaf_size)
            for indices in (order[:middle], order[middle:])
        ]
        self.boxes = np.stack([child.low for child in self.halves]), np.stack(
            [child.high for child in self.halves]
        )

    def search(
        self,
        query: np.ndarray,
        k: int,
        metric: Metric,
        floor: float = -inf,
        skip: int | None = None,
    ) -> list:
        """Return the top-k (id, score) pairs scoring at least ``floor``, visiting nodes best-first by upper bound."""
        # Entries are (-score, id), so that smaller is better and ties go to the smaller id.
        best, kth_best = [], (-floor, inf)
        frontier = [(-inf, self.smallest_id, id(self), self)]
        while frontier and frontier[0][:2] < kth_best:
            node = heapq.heappop(frontier)[-1]
            if node.halves:
                bounds = metric.scores(
                    metric.best_corner(*node.boxes, query), query
                ).tolist()
                for child, bound in zip(node.halves, bounds, strict=True):
                    heapq.heappush(
                        frontier, (-bound, child.smallest_id, id(child), child)
                    )
                continue
            scores = metric.scores(node.points, query)
            if len(candidates := (scores >= -kth_best[0]).nonzero()[0]):
                entries = zip(
                    (-scores[candidates]).tolist(),
                    node.ids[candidates].tolist(),
                    strict=True,
                )
                best = sorted(
                    [*best, *(entry for entry in entries if entry[1] != skip)]
                )[:k]
                kth_best = best[-1] if len(best) == k else kth_best
        return [(vec_id, -neg_score) for neg_score, vec_id in best]


def _valid_vectors(rows: DataFrame, number: str) -> DataFrame:
    vector = col("embedding")
    # Spark orders NaN above every number, and a null component makes the predicate null, so both are filtered out.
    is_finite = forall(vector, lambda component: F.abs(component.cast("double")) < inf)
    valid_df = rows.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("long"), vector.cast(f"array<{number}>")
    ).distinct()


def _search_shards(
    rows: Iterator[tuple],
    k: int,
    metric: Metric,
    skip_own_id: bool,
    width: int,
    leaf_size: int,
    number: str,
) -> Iterator[tuple]:
    """Build a KD-tree per shard and run its queries. Rows must be sorted by shard, with vectors before queries."""
    dtype, search = (
        (np.int64, _search_longs) if number == "long" else (np.float64, _search_doubles)
    )
    for _, shard in groupby(rows, itemgetter(0)):
        ids, points, tree = [], [], None
        for _, is_query, vec_id, components, floor in shard:
            point = np.array(components + [0] * (width - len(components)), dtype)
            if not is_query:
                ids.append(vec_id)
                points.append(point)
            elif ids:
                tree = tree or KdTree(np.array(ids), np.stack(points), leaf_size)
                skip_id = vec_id if skip_own_id else None
                matches = search(
                    tree, point, k, metric, -inf if floor is None else floor, skip_id
                )
                yield from ((vec_id, *match) for match in matches)


def _search_longs(
    tree: KdTree,
    query: np.ndarray,
    k: int,
    metric: Metric,
    floor: float,
    skip: int | None,
) -> list:
    """Search integer vectors, falling back to Python ints if this query and shard could overflow int64.

    A score below the int64 range becomes null and ranks last, since matches from other shards may still displace it.
    """
    magnitudes = (
        max(-int(low.min()), int(high.max()))
        for low, high in ((tree.low, tree.high), (query, query))
    )
    if len(query) * metric.largest_term(*magnitudes) >= _LONG_LIMIT:
        query = query.astype(object)
    matches = tree.search(query, k, metric, floor, skip)
    if any(score >= _LONG_LIMIT for _, score in matches):
        raise OverflowError(_OVERFLOW_MESSAGE)
    return [
        (vec_id, score if score >= -_LONG_LIMIT else None) for vec_id, score in matches
    ]


def _search_doubles(
    tree: KdTree,
    query: np.ndarray,
    k: int,
    metric: Metric,
    floor: float,
    skip: int | None,
) -> list:
    with np.errstate(over="raise"):
        return tree.search(query, k, metric, floor, skip)
