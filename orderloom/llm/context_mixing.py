"""A bit-level language model with online context mixing, based on Mahoney, "Adaptive Weighing of Context Models
for Lossless Data Compression" (2005).

Four predictors estimate the odds of the next bit, conditioned on the previous one, two and four bytes and on the
current word prefix. Counts are aggregated over all training texts, separately for each context. A logistic mixer
combines the predictors' log odds, with one weight set per bit position and word depth (offset within the word), and an
adaptive probability map (APM) corrects its output. Both are updated online, a few bytes at a time and only from bytes
already scored. Their state is reset for each text, so scores do not depend on partitioning.

The counts grow with the corpus, so they stay in a DataFrame sharded by context. A bounded number of counts for the most
frequent contexts is broadcast, which resolves most bytes with a single lookup. For the rest, each group of texts sends
deduplicated lookup requests to the shards. Counts, requests and responses are shuffled as packed binary rows, one per
sender and receiver.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from math import ceil, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orderloom.llm.context_tables import (
    COUNT_DTYPE,
    LOG_ODDS_UNIT,
    MAX_LOG_ODDS,
    ContextTable,
    compute_prefix_counts,
)
from orderloom.llm.context_windows import (
    HASH_MULTIPLIER,
    HISTORY,
    N_PREDICTORS,
    FrequentContexts,
    allocate_aligned,
    count_values,
    count_window_pairs,
    factorize_window_pairs,
    extract_windows,
)
from orderloom.llm.documents import (
    join_results,
    text_bytes,
    text_key,
    with_struct_fields,
)
from orderloom.llm.runtime import Steps, map_rows, batch_udf, prepare_session
from orderloom.operators.frames import shuffle_partition_count, union_all
from orderloom.sources.inputs import create_local_df

SLOT_BITS = 20

# End-of-text marker, which never occurs in UTF-8. Predicting it makes the scores a distribution over all texts.
_END = b"\xff"
# Maps word depth to the index of the mixer's weight set.
_WEIGHT_SET_BY_DEPTH = bytes.maketrans(
    bytes(range(HISTORY)), bytes([0, 1, 1, 2, 2, 3, 3, 3])
)
_GATES = np.eye(4, dtype=np.float32)
_UNIFORM_WEIGHTS = np.full(
    (_GATES.shape[1], N_PREDICTORS * 8), 1 / N_PREDICTORS, np.float32
)
_MIXER_LEARNING_RATE = 0.002
_MAP_LEARNING_RATE = 0.02
_MAP_LEVELS = 2 * MAX_LOG_ODDS + 1
_STEP_BYTES = 64
# Number of parallel lanes, sized so that one step fits in the CPU cache. Does not affect scores.
_LANES = 24
_COUNTED_BYTES = 2**21
# Rows (one step of one lane) per window lookup batch, sized to fit in the CPU cache.
_ROW_BATCH_SIZE = 2**9
# Target sizes of a group of texts, which batches rare-context lookups, and of each of its training lanes.
_GROUP_BYTES = 2**21
_LANE_BYTES = 2**16
_MIN_GROUPS = 8
# Bytes of training text per shard, and count records per stored row.
_SHARD_BYTES = 2**24
_COUNTS_PER_ROW = 256
# Weights are summed in fixed point because floating-point sums depend on the order of addition.
_WEIGHT_SCALE = 2**24
# A task flushes its partial counts once this many entries remain after merging.
_TALLY_COUNTS = 2**20
# A shard buffers requests until it has this many pairs to look up.
_LOOKUP_BATCH_PAIRS = 2**16
# All log odds for one byte as a single element, so they can be copied in one operation.
_ODDS_DTYPE = np.dtype((np.void, N_PREDICTORS * 8))
_REQUEST_DTYPE = np.dtype([("left_out", "<u4"), ("pair", "<u8")])
_REQUEST_SCHEMA = "shard int, group int, questions binary"
_RESPONSE_SCHEMA = "group int, shard int, answers binary"
# The bits of each byte value, encoded as -1 and 1.
_SIGNS = (
    2
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    - 1
)
# Multiplying by this matrix dequantizes the log odds and sums them across predictors for each bit.
_SUM_PER_BIT = np.tile(np.eye(8, dtype=np.float32), (N_PREDICTORS, 1)) * LOG_ODDS_UNIT
# 0-d arrays avoid converting scalars on every step.
_ONE = np.array(1, np.float32)
_UNIT = np.array(LOG_ODDS_UNIT)


@dataclass(frozen=True)
class ShardedCounts:
    """Materialized (shard, counts) rows. All counts for a context are in the same shard."""

    rows: DataFrame
    n_shards: int


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: frequent-context counts, sharded counts for any rare contexts, and initial mixer weights."""

    frequent: FrequentContexts
    rare: ShardedCounts | None
    weights: np.ndarray

    def score(self, texts: Sequence[bytes]) -> list[tuple[float, float]]:
        """Return each text's log10 probability and bits per byte. For more than a few texts, use ``score_texts``."""
        return _score_batch(
            texts,
            _fetch_responses(texts, self.frequent, self.rare),
            self.frequent,
            self.weights,
        )


@dataclass(frozen=True)
class _LookupResponses:
    """Packed log odds for a group's lookup requests, ordered by shard and then by request."""

    odds: bytes = b""
    n_shards: int = 0

    @classmethod
    def gathered(cls, rows: pa.Table, n_shards: int) -> _LookupResponses:
        """Concatenate response rows in shard order, regardless of arrival order."""
        return cls(b"".join(rows.sort_by("shard")["answers"].to_pylist()), n_shards)


class _MixerStep:
    """Vectorized mixing of one step of bytes across lanes. Updates ``weights`` in place.

    A few aliased buffers are reused across steps so that they stay in the CPU cache.
    """

    def __init__(self, weights: np.ndarray) -> None:
        n_lanes, n_sets, n_inputs = weights.shape
        n_bytes = n_lanes * _STEP_BYTES
        self._weights = weights
        self._sets = weights.reshape(-1, n_inputs)
        self._first_sets = np.arange(0, n_lanes * n_sets, n_sets).repeat(_STEP_BYTES)
        self._gate_of_set = np.tile(_GATES, (n_lanes, 1))
        self._per_predictor = np.arange(n_bytes).repeat(N_PREDICTORS)
        apm_centers = (
            np.arange(n_lanes * 8, dtype=np.float32) * _MAP_LEVELS + MAX_LOG_ODDS
        )
        self._even_odds = apm_centers.reshape(-1, 8).repeat(_STEP_BYTES, axis=0)

        # One row per byte, with a column per bit of each predictor or of the mixed output.
        self._inputs, self._factors = allocate_aligned(
            (2, n_bytes, n_inputs), np.float32
        )
        self._mixed, self._errors, self._lowest, self._highest = allocate_aligned(
            (4, n_bytes, 8), np.float32
        )
        self._lowest[:], self._highest[:] = -MAX_LOG_ODDS, MAX_LOG_ODDS
        self._by_predictor = self._factors.reshape(-1, 8)
        self._by_lane = self._factors.reshape(n_lanes, _STEP_BYTES, n_inputs)
        self.odds = np.ndarray(n_bytes, _ODDS_DTYPE, self._factors)
        self._packed = np.ndarray((n_bytes, n_inputs), np.int8, self._factors)
        self._gates = np.ndarray((n_bytes, n_sets), np.float32, self._errors)
        self._gates_by_lane = self._gates.reshape(n_lanes, _STEP_BYTES, n_sets).mT
        self._signs = self._by_predictor[-n_bytes:]
        self._levels = np.ndarray(8 * n_bytes, np.intp, self._factors)

    def mix(self, set_ids: np.ndarray) -> None:
        """Mix the current ``odds`` using each byte's weight set, then update the weights. Overwrites ``odds``."""
        inputs = self._inputs
        factors = self._factors
        mixed = self._mixed
        errors = self._errors
        set_ids = self._first_sets + set_ids.ravel()
        inputs[:] = self._packed
        self._sets.take(set_ids, axis=0, mode="clip", out=factors)
        factors *= inputs
        np.matmul(factors, _SUM_PER_BIT, out=mixed)
        np.minimum(np.maximum(mixed, self._lowest, out=mixed), self._highest, out=mixed)
        np.exp(mixed, out=errors)
        errors += _ONE
        np.reciprocal(errors, out=errors)
        errors *= _UNIT
        errors.take(self._per_predictor, axis=0, mode="clip", out=self._by_predictor)
        factors *= inputs
        self._gate_of_set.take(set_ids, axis=0, mode="clip", out=self._gates)
        self._weights += _MIXER_LEARNING_RATE * (self._gates_by_lane @ self._by_lane)

    def costs(self, byte_values: np.ndarray, corrections: np.ndarray) -> np.ndarray:
        """Return each lane's per-bit loss in nats after ``mix``. Updates ``corrections`` (bias toward 0) in place."""
        mixed = self._mixed
        scratch = self._errors
        buckets = self._levels
        signs = _SIGNS.take(byte_values.ravel(), axis=0, mode="clip", out=self._signs)
        np.floor(np.multiply(signs, mixed, out=scratch), out=scratch)
        scratch += self._even_odds
        buckets[:] = scratch.ravel()
        corrections.take(buckets, mode="wrap", out=scratch.ravel())
        scratch *= signs
        scratch -= mixed
        errors = np.exp(scratch, out=scratch)
        inverse_probs = np.add(errors, _ONE, out=mixed)
        errors /= inverse_probs
        errors *= signs
        errors *= -_MAP_LEARNING_RATE
        np.add.at(corrections.ravel(), buckets, errors.ravel())
        return np.log(inverse_probs, out=inverse_probs).reshape(-1, 8 * _STEP_BYTES)


class _TextBatch:
    """A batch of texts packed into parallel lanes, with the predictors' log odds for every byte.

    With ``leave_out``, the batch's own counts are excluded from the log odds.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        n_lanes: int,
        frequent: FrequentContexts,
        answers: _LookupResponses,
        leave_out: bool,
    ) -> None:
        tracks = _assign_tracks(texts, n_lanes)
        self._n_texts = len(texts)
        self._lengths = [track[-1][0] + 1 for track in tracks]
        self._endings = defaultdict(list)
        for lane, track in enumerate(tracks):
            for step, text_idx, n_bytes in track:
                self._endings[step].append((lane, text_idx, n_bytes))
        rows, n_bytes, self._starts = _build_step_rows(texts, tracks)
        self._values = rows[:, HISTORY:].copy()
        depth, self._numbers = (
            np.empty(self._values.shape, dtype) for dtype in (np.uint8, np.int32)
        )

        missed_windows = [np.uint64([])]
        missed_positions = [np.intp([])]
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            block = slice(start, start + _ROW_BATCH_SIZE)
            windows, depth[block] = extract_windows(rows[block])
            is_text = (
                np.arange(_STEP_BYTES, dtype=np.uint8) < n_bytes[block, None]
            ).ravel()
            window_ids, is_missing = frequent.find(windows)
            is_missing &= is_text
            self._numbers[block] = window_ids.reshape(-1, _STEP_BYTES)
            # Trailing padding gets window ID 0, whose zero log odds leave the mixer weights unchanged.
            self._numbers[block] *= (is_text ^ is_missing).reshape(-1, _STEP_BYTES)
            positions = np.flatnonzero(is_missing)
            missed_windows.append(windows.take(positions))
            missed_positions.append(positions + start * _STEP_BYTES)
        self._sets = np.frombuffer(
            depth.tobytes().translate(_WEIGHT_SET_BY_DEPTH), np.uint8
        ).reshape(depth.shape)
        self._indexed_odds, self._other_odds = self._odds(
            np.concatenate(missed_windows), frequent, answers, leave_out
        )
        # For each step, record its range in `_other_odds` and the byte positions those odds apply to.
        positions = np.concatenate(missed_positions)
        step_offsets = np.intp(self._starts) * _STEP_BYTES
        self._other_starts = positions.searchsorted(step_offsets).tolist()
        self._other_places = positions - step_offsets[:-1].repeat(
            np.diff(self._other_starts)
        )

    def costs(self, initial_weights: np.ndarray) -> np.ndarray:
        """Return each text's log loss in nats. A lane's state is reset between texts."""
        n_lanes = len(self._lengths)
        text_losses = np.zeros(self._n_texts)
        lane_losses = np.zeros(n_lanes)
        weights = np.repeat(initial_weights[None], n_lanes, axis=0)
        corrections = np.zeros((n_lanes, 8, _MAP_LEVELS), np.float32)
        for step, (rows, mixer) in enumerate(self._mix(weights)):
            bit_losses = mixer.costs(self._values[rows], corrections)
            for lane, text_idx, n_bytes in self._endings[step]:
                text_losses[text_idx] = (
                    lane_losses[lane] + bit_losses[lane, : 8 * n_bytes].sum()
                )
                if self._lengths[lane] > step + 1:
                    (
                        corrections[lane],
                        lane_losses[lane],
                        bit_losses[lane],
                        weights[lane],
                    ) = (0, 0, 0, initial_weights)
            lane_losses[: len(bit_losses)] += bit_losses.sum(axis=1)
        return text_losses

    def learned_weights(self) -> np.ndarray:
        """Train the mixer without resetting between texts, and return each lane's final weights."""
        weights = np.repeat(_UNIFORM_WEIGHTS[None], len(self._lengths), axis=0)
        for _ in self._mix(weights):
            pass
        return weights

    def _odds(
        self,
        missed_windows: np.ndarray,
        frequent: FrequentContexts,
        answers: _LookupResponses,
        leave_out: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds of the indexed windows and of the index misses, as ``_ODDS_DTYPE`` arrays."""
        pairs, pair_ids = factorize_window_pairs(missed_windows)
        is_rare = frequent.lacks_context(pairs)
        odds = np.zeros(len(pairs), np.int64)
        rare_ids = np.flatnonzero(is_rare)
        frequent_ids = np.flatnonzero(~is_rare)
        if answers.odds:
            odds[
                rare_ids.take(
                    _stable_argsort(_assign_shards(pairs[rare_ids], answers.n_shards))
                )
            ] = np.frombuffer(answers.odds, np.int64)
        if leave_out:
            hit_counts = np.zeros(
                len(frequent.windows), np.min_scalar_type(self._numbers.size)
            )
            np.add.at(hit_counts, self._numbers.ravel(), hit_counts.dtype.type(1))
            hit_ids = np.flatnonzero(hit_counts[1:] > 0) + 1
            pair_counts = np.bincount(pair_ids.ravel())[frequent_ids]
            hit_odds, odds[frequent_ids] = frequent.odds_without(
                hit_ids, hit_counts.take(hit_ids), pairs[frequent_ids], pair_counts
            )
            indexed_odds = allocate_aligned((len(hit_counts), N_PREDICTORS), np.int64)
            indexed_odds[0] = 0
            indexed_odds.view(_ODDS_DTYPE).put(hit_ids, hit_odds.view(_ODDS_DTYPE))
        else:
            indexed_odds, odds[frequent_ids] = frequent.window_odds, frequent.odds(
                pairs[frequent_ids]
            )
        return (
            indexed_odds.view(_ODDS_DTYPE).ravel(),
            odds.take(pair_ids).view(_ODDS_DTYPE).ravel(),
        )

    def _mix(self, weights: np.ndarray) -> Iterator[tuple[slice, _MixerStep]]:
        """Mix each step, then yield its row slice and the mixer. Updates each lane's ``weights`` in place."""
        steps = zip(
            *(
                map(slice, offsets, offsets[1:])
                for offsets in (self._starts, self._other_starts)
            ),
            strict=True,
        )
        for n_lanes, same_width_steps in groupby(
            steps, lambda slices: slices[0].stop - slices[0].start
        ):
            mixer = _MixerStep(weights[:n_lanes])
            for rows, misses in same_width_steps:
                self._indexed_odds.take(
                    self._numbers[rows].ravel(), mode="clip", out=mixer.odds
                )
                mixer.odds.put(self._other_places[misses], self._other_odds[misses])
                mixer.mix(self._sets[rows])
                yield rows, mixer


def fit_mixing_model(train_df: DataFrame, slot_bits: int = SLOT_BITS) -> MixingModel:
    """Compute exact context counts over all training texts and fit the mixer's initial weights.

    At most ``2 ** slot_bits`` counts are broadcast; this limit does not affect the result. Null texts are treated as
    empty, and duplicate rows are counted each time. With no input rows, all bits start out equally likely.

    The weights are trained on every distinct text in full, in groups assigned by content hash, and then averaged.
    Each group's own counts are excluded during training; otherwise the mixer would overfit to contexts memorized from
    those same texts.
    """
    n_bytes = _estimate_text_bytes(train_df)
    n_shards = max(_MIN_GROUPS, ceil(n_bytes / _SHARD_BYTES))
    with Steps(train_df.sparkSession) as steps:
        texts_df = train_df.select(text_bytes().alias("text"))
        partial_counts_df = texts_df.mapInArrow(
            partial(_compute_partial_counts, n_shards=n_shards),
            "shard int, counts binary",
        )
        counts_df = steps.store(
            map_rows(
                _repartition_evenly(partial_counts_df, n_shards),
                _merge_shard_counts,
                "shard int, level int, counts binary",
            )
        )
        cutoff = _find_broadcast_cutoff(counts_df, 2**slot_bits)
        frequent_counts = (
            counts_df.filter(col("level") > cutoff).select("counts").toArrow()
        )
        frequent, rare = (
            FrequentContexts.unpacked(frequent_counts["counts"].to_pylist()),
            None,
        )
        if cutoff >= 0:
            rare = ShardedCounts(
                steps.keep(counts_df).filter(col("level") <= cutoff).drop("level"),
                n_shards,
            )
    return MixingModel(
        frequent, rare, _fit_initial_weights(train_df, n_bytes, frequent, rare)
    )


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``score`` (the text's log10 probability) and ``bits_per_byte``. Both include the end-of-text marker.

    Null texts are treated as empty. Rows are scored independently, so identical texts get identical scores.
    """
    frequent_bc = _broadcast(docs, model.frequent)
    weights = model.weights
    fields = "score double, bits_per_byte double"
    if model.rare is None:
        score_fn = batch_udf(
            lambda texts: _score_batch(
                texts, _LookupResponses(), frequent_bc.value, weights
            ),
            fields,
        )
        return with_struct_fields(docs, score_fn(text_bytes()))
    with Steps(docs.sparkSession) as steps:
        score_fn, schema = (
            partial(_score_group, frequent=frequent_bc, weights=weights),
            f"key binary, {fields}",
        )
        scores_df = steps.result(
            _apply_per_group(
                docs,
                _estimate_text_bytes(docs),
                score_fn,
                schema,
                frequent_bc,
                model.rare,
                leave_out=False,
            )
        )
    frequent_bc.destroy()
    joined_df, result_col = join_results(docs, text_key(), scores_df)
    return with_struct_fields(joined_df, col(result_col)).drop(result_col)


def _estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total size of the texts in bytes, including lane padding."""
    return docs.agg(F.sum(F.length(text_bytes()) + _STEP_BYTES)).first()[0] or 0


def _broadcast(docs: DataFrame, table: FrequentContexts) -> Broadcast:
    """Broadcast the table without its cached properties."""
    return prepare_session(docs.sparkSession).sparkContext.broadcast(
        FrequentContexts(table.pairs, table.n)
    )


def _fit_initial_weights(
    train_df: DataFrame,
    n_bytes: int,
    frequent: FrequentContexts,
    rare: ShardedCounts | None,
) -> np.ndarray:
    if not n_bytes:
        return _UNIFORM_WEIGHTS.copy()
    frequent_bc = _broadcast(train_df, frequent)
    with Steps(train_df.sparkSession) as steps:
        train_fn = partial(_train_group, frequent=frequent_bc)
        schema = "place long, total long, n_lanes long"
        weight_sums_df = _apply_per_group(
            train_df, n_bytes, train_fn, schema, frequent_bc, rare, leave_out=True
        )
        means = weight_sums_df.groupBy("place").agg(
            F.sum("total") / F.sum("n_lanes") / _WEIGHT_SCALE
        )
        means = steps.store(means.toDF("place", "mean")).collect()
    frequent_bc.destroy()
    return np.float32([mean for _, mean in sorted(means)]).reshape(
        _UNIFORM_WEIGHTS.shape
    )


def _train_group(
    group: pa.Table, answers: _LookupResponses, frequent: Broadcast
) -> pa.Table:
    """Train on one group and sum each final weight across its lanes. The result is independent of row order."""
    texts = sorted(group["text"].to_pylist())
    n_lanes = ceil(sum(len(text) + len(_END) for text in texts) / _LANE_BYTES)
    weights = _TextBatch(
        texts, n_lanes, frequent.value, answers, leave_out=True
    ).learned_weights()
    totals = np.rint(weights * _WEIGHT_SCALE).astype(np.int64).sum(axis=0).ravel()
    return pa.table(
        {
            "place": np.arange(len(totals)),
            "total": totals,
            "n_lanes": np.full_like(totals, len(weights)),
        }
    )


def _score_batch(
    texts: Sequence[bytes],
    answers: _LookupResponses,
    frequent: FrequentContexts,
    weights: np.ndarray,
) -> list[tuple]:
    losses = _TextBatch(texts, _LANES, frequent, answers, leave_out=False).costs(
        weights
    )
    return [
        (-loss / log(10), loss / log(2) / (len(text) + 1))
        for loss, text in zip(losses, texts, strict=True)
    ]


def _score_group(
    group: pa.Table, answers: _LookupResponses, frequent: Broadcast, weights: np.ndarray
) -> pa.Table:
    scores, bits_per_byte = np.transpose(
        _score_batch(group["text"].to_pylist(), answers, frequent.value, weights)
    )
    return pa.table(
        {"key": group["key"], "score": scores, "bits_per_byte": bits_per_byte}
    )


def _apply_per_group(
    docs: DataFrame,
    n_bytes: int,
    func: Callable[[pa.Table, _LookupResponses], pa.Table],
    schema: str,
    frequent: Broadcast,
    rare: ShardedCounts | None,
    leave_out: bool,
) -> DataFrame:
    """Hash distinct texts into groups and apply ``func`` to each group's (key, text) rows and rare-context odds."""
    n_groups = max(_MIN_GROUPS, ceil(n_bytes / _GROUP_BYTES))
    texts_df = (
        docs.select(text_bytes().alias("text")).distinct().withColumn("key", text_key())
    )
    texts_df = texts_df.select(
        pmod(xxhash64("key"), lit(n_groups)).cast("int").alias("group"), "key", "text"
    )
    texts_df = _repartition_evenly(texts_df, n_groups)
    if rare is None:
        return texts_df.groupBy("group").applyInArrow(
            lambda group: func(group, _LookupResponses()), schema
        )
    n_shards = rare.n_shards
    build_requests = partial(
        _build_partition_requests,
        frequent=frequent,
        n_shards=n_shards,
        leave_out=leave_out,
    )
    # Building requests reads all columns, so Spark reuses the exchange and only the responses are shuffled to the texts.
    responses_df = _repartition_evenly(
        _lookup_rare_odds(
            map_rows(texts_df, build_requests, _REQUEST_SCHEMA, at_once=n_shards), rare
        ),
        n_groups,
    )
    cogrouped = texts_df.groupBy("group").cogroup(responses_df.groupBy("group"))
    return cogrouped.applyInArrow(
        lambda group, responses: func(
            group, _LookupResponses.gathered(responses, n_shards)
        ),
        schema,
    )


def _repartition_evenly(rows: DataFrame, n_keys: int, *sort_cols: str) -> DataFrame:
    """Spread the first column's integer keys evenly over partitions, sorting each by key and ``sort_cols``."""
    key_col = rows.columns[0]
    return rows.repartitionById(
        min(n_keys, shuffle_partition_count(rows)), key_col
    ).sortWithinPartitions(key_col, *sort_cols)


def _build_partition_requests(
    rows: Iterator[tuple], frequent: Broadcast, n_shards: int, leave_out: bool
) -> Iterator[tuple]:
    for group, group_rows in groupby(rows, itemgetter(0)):
        yield from _build_group_requests(
            group,
            [text for *_, text in group_rows],
            frequent.value,
            n_shards,
            leave_out,
        )


def _build_group_requests(
    group: int,
    texts: Sequence[bytes],
    frequent: FrequentContexts,
    n_shards: int,
    leave_out: bool,
) -> list[tuple]:
    """Build one request row per shard for a group's rare-context pairs, sorted within each predictor."""
    blocks = _iter_window_blocks(texts, _ROW_BATCH_SIZE * _STEP_BYTES)
    missed_windows = np.concatenate(
        [
            np.uint64([]),
            *(windows.compress(frequent.find(windows)[1]) for windows in blocks),
        ]
    )
    pairs, counts = map(
        np.concatenate, zip(*count_window_pairs(missed_windows), strict=True)
    )
    rare_ids = np.flatnonzero(frequent.lacks_context(pairs))
    requests = np.empty(len(rare_ids), _REQUEST_DTYPE)
    requests["pair"], requests["left_out"] = (
        pairs[rare_ids],
        counts[rare_ids] * leave_out,
    )
    requests_by_shard = _split_by_key(
        requests, _assign_shards(requests["pair"], n_shards)
    )
    return [
        (shard, group, shard_requests.tobytes())
        for shard, shard_requests in requests_by_shard
    ]


def _lookup_rare_odds(requests_df: DataFrame, rare: ShardedCounts) -> DataFrame:
    """Return (group, shard, answers) rows. Count rows have a null group, so they sort before a shard's requests."""
    combined_df = _repartition_evenly(
        union_all([requests_df, rare.rows]), rare.n_shards, "group"
    )
    return map_rows(
        combined_df, _serve_requests, _RESPONSE_SCHEMA, at_once=rare.n_shards
    )


def _serve_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        table = ContextTable()
        for is_count_run, run in groupby(shard_rows, lambda row: row[1] is None):
            if is_count_run:
                table = ContextTable.unpacked(counts for *_, counts in run)
                continue
            while batch := _next_request_batch(run):
                groups, payloads = zip(*batch, strict=True)
                requests = np.frombuffer(b"".join(payloads), _REQUEST_DTYPE)
                pairs = requests["pair"].copy()
                held_out_counts = requests["left_out"].astype(np.int64)
                offsets = np.cumsum([0, *map(len, payloads)]) // _REQUEST_DTYPE.itemsize
                odds = table.odds(
                    pairs,
                    (
                        compute_prefix_counts(pairs, held_out_counts, offsets)
                        if held_out_counts.any()
                        else None
                    ),
                )
                for group, (start, end) in zip(
                    groups, pairwise(offsets.tolist()), strict=True
                ):
                    yield group, shard, odds[start:end].tobytes()


def _next_request_batch(rows: Iterator[tuple]) -> list[tuple[int, bytes]]:
    """Read (group, packed requests) tuples until the batch is full or ``rows`` is exhausted."""
    batch, n_bytes = [], 0
    for _, group, payload, _ in rows:
        batch.append((group, payload))
        n_bytes += len(payload)
        if n_bytes >= _LOOKUP_BATCH_PAIRS * _REQUEST_DTYPE.itemsize:
            break
    return batch


def _fetch_responses(
    texts: Sequence[bytes], frequent: FrequentContexts, rare: ShardedCounts | None
) -> _LookupResponses:
    """Look up the rare-context odds for a few texts and collect them to the driver."""
    if rare is None or not (
        requests := _build_group_requests(
            0, texts, frequent, rare.n_shards, leave_out=False
        )
    ):
        return _LookupResponses()
    responses_df = _lookup_rare_odds(
        create_local_df(rare.rows.sparkSession, requests, _REQUEST_SCHEMA), rare
    )
    return _LookupResponses.gathered(responses_df.toArrow(), rare.n_shards)


def _assign_shards(pairs: np.ndarray, n_shards: int) -> np.ndarray:
    return (((pairs >> 8) * HASH_MULTIPLIER >> 32) * n_shards >> 32).view(np.int64)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of small integer keys, downcasting first because narrow dtypes sort much faster."""
    return keys.astype(np.min_scalar_type(int(keys.max(initial=0)))).argsort(
        kind="stable"
    )


def _split_by_key(
    records: np.ndarray, keys: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Return (key, records) for each distinct key, preserving record order within a key."""
    records = records.take(_stable_argsort(keys))
    offsets = [0, *np.bincount(keys).cumsum().tolist()]
    return [
        (key, records[start:end])
        for key, (start, end) in enumerate(pairwise(offsets))
        if start < end
    ]


def _find_broadcast_cutoff(counts: DataFrame, limit: int) -> int:
    """Find the frequency level with at most ``limit`` count records above it, using a histogram to avoid a sort."""
    n_bytes = 0
    for level, size in sorted(
        counts.groupBy("level").agg(F.sum(F.length("counts"))).collect(), reverse=True
    ):
        n_bytes += size
        if n_bytes > limit * COUNT_DTYPE.itemsize:
            return level
    return -1


def _assign_tracks(
    texts: Sequence[bytes], n_lanes: int
) -> list[list[tuple[int, int, int]]]:
    """Balance texts across lanes by length, longest first, and return one track per lane.

    A track lists (last step, text index, bytes in the last step) for each text in its lane.
    """
    heap = [(0, []) for _ in range(min(n_lanes, len(texts)))]
    for text_idx in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        first_step, track = heapq.heappop(heap)
        length = len(texts[text_idx]) + len(_END)
        n_full_steps = max(length - 1, 0) // _STEP_BYTES
        track.append(
            (first_step + n_full_steps, text_idx, length - n_full_steps * _STEP_BYTES)
        )
        heapq.heappush(heap, (first_step + n_full_steps + 1, track))
    return [track for _, track in sorted(heap, reverse=True)]


def _build_step_rows(
    texts: Sequence[bytes], tracks: list[list[tuple]]
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Build one row of bytes, prefixed with their history, per step and active lane.

    Returns the rows in step order, the number of non-padding bytes in each, and each step's row offset.
    """
    last_steps = np.intp([track[-1][0] for track in tracks])
    offsets = np.append(0, np.bincount(last_steps)[::-1].cumsum()[::-1].cumsum())
    rows = np.empty((offsets[-1], HISTORY + _STEP_BYTES), np.uint8)
    n_bytes = np.full(len(rows), _STEP_BYTES, np.uint8)
    for lane, track in enumerate(tracks):
        first_step = 0
        for last_step, text_idx, n_tail_bytes in track:
            row_ids = offsets[first_step : last_step + 1] + lane
            padded = b"".join(
                [bytes(HISTORY), texts[text_idx], _END, bytes(_STEP_BYTES)]
            )
            rows[row_ids] = np.ndarray(
                (len(row_ids), rows.shape[1]), np.uint8, padded, 0, (_STEP_BYTES, 1)
            )
            n_bytes[row_ids[-1]], first_step = n_tail_bytes, last_step + 1
    return rows, n_bytes, offsets.tolist()


def _iter_window_blocks(
    texts: Sequence[bytes], block_bytes: int
) -> Iterator[np.ndarray]:
    """Yield blocks of windows, with one window per text byte and end-of-text marker."""
    padded = np.frombuffer(
        b"".join(bytes(HISTORY) + text + _END for text in texts), np.uint8
    )
    lengths = np.intp(
        [length for text in texts for length in (HISTORY, len(text) + len(_END))]
    )
    is_text = np.tile([False, True], len(texts)).repeat(lengths)
    for start in range(HISTORY, len(padded), block_bytes):
        windows, _ = extract_windows(
            padded[None, start - HISTORY : start + block_bytes]
        )
        yield windows[is_text[start : start + block_bytes]]


def _count_windows(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct windows and their counts for each block of the texts."""
    block_bytes = min(_COUNTED_BYTES, _ROW_BATCH_SIZE * _STEP_BYTES)
    for blocks in batched(
        _iter_window_blocks(texts, block_bytes), _COUNTED_BYTES // block_bytes
    ):
        yield count_values(np.concatenate(blocks))


def _count_pairs(texts: Sequence[bytes]) -> np.ndarray:
    """Count the (context, byte) pairs in the texts and return ``COUNT_DTYPE`` records."""
    return _build_context_table(*_merge_counts(_count_windows(texts))).counts()


def _merge_counts(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    merged = ContextTable.summed(blocks)
    return merged.pairs, merged.n


def _build_context_table(windows: np.ndarray, n: np.ndarray) -> ContextTable:
    return ContextTable.summed(count_window_pairs(windows, n))


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    def to_sharded_batch(table: ContextTable) -> pa.RecordBatch:
        shards, shard_counts = zip(
            *_split_by_key(table.counts(), _assign_shards(table.pairs, n_shards)),
            strict=True,
        )
        return pa.record_batch(
            {
                "shard": np.int32(shards),
                "counts": [counts.tobytes() for counts in shard_counts],
            }
        )

    # Buffer blocks and merge them in bulk. Merging each into a running total would rescan that total every time.
    buffer = []
    for batch in filter(len, batches):
        for block in _count_windows(batch["text"].to_pylist()):
            buffer.append(block)
            if sum(len(n) for _, n in buffer) >= 2 * _TALLY_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) >= _TALLY_COUNTS:
                    yield to_sharded_batch(_build_context_table(*buffer.pop()))
    if buffer:
        yield to_sharded_batch(_build_context_table(*_merge_counts(buffer)))


def _merge_shard_counts(tallies: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each shard's partial counts into packed ``COUNT_DTYPE`` rows, bucketed by context frequency level."""
    for shard, shard_rows in groupby(tallies, itemgetter(0)):
        buffer, n_pending, n_merged = [], 0, 0
        for _, counts in shard_rows:
            buffer.append(counts)
            n_pending += len(counts) // COUNT_DTYPE.itemsize
            if n_pending >= max(_TALLY_COUNTS, n_merged):
                buffer = [ContextTable.unpacked(buffer).counts()]
                n_pending, n_merged = 0, len(buffer[0])
        table = ContextTable.unpacked(buffer)
        levels = (np.log2(table.paths[-1].astype(np.float64)) * 8).astype(np.int64)
        for level, level_counts in _split_by_key(table.counts(), levels):
            for start in range(0, len(level_counts), _COUNTS_PER_ROW):
                yield shard, level, level_counts[
                    start : start + _COUNTS_PER_ROW
                ].tobytes()
