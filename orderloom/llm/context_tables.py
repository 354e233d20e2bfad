"""Task-local tables of exact next-byte counts per context, and the per-bit log odds derived from them.

A pair packs a context and its next byte into one integer, with that byte in the low bits. Sorting makes pairs with the
same context contiguous, as well as those whose bytes share a bit prefix, so any bit's counts are sums over a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

MAX_LOG_ODDS = 12
LOG_ODDS_UNIT = np.float32(MAX_LOG_ODDS / 127)
ORDERS = (1, 2, 4)
# How often a byte followed a context. Contexts include their predictor's ID, so they are unique across predictors.
COUNT_DTYPE = np.dtype([("context", "<u8"), ("value", "u1"), ("n", "<i8")])

# A context's top byte (mark) is its predictor ID. A pair's top byte (tag) is that ID + 1, or 0 for the last predictor.
_MARK_OF_TAG, _TAG_OF_MARK = (
    np.roll(np.arange(len(ORDERS) + 1, dtype=np.uint64) << 56, shift)
    for shift in (1, -1)
)
# Pairs per batch when computing log odds, sized to fit in the CPU cache.
_PAIR_BATCH_SIZE = 2**12
_N_MASKED_BITS = np.arange(9, dtype=np.uint16)[:, None]


class ContextTable:
    """Distinct ``pairs`` in ascending order, with their occurrence counts ``n``."""

    def __init__(self, pairs: Sequence[int] = (), n: Sequence[int] = ()) -> None:
        self.pairs = np.asarray(pairs, np.uint64)
        self.n = np.asarray(n, np.int64)

    @classmethod
    def summed(cls, chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> ContextTable:
        """Merge (pairs, counts) chunks, summing counts by pair. Fastest when each chunk is already sorted."""
        chunks = [chunk for chunk in chunks if len(chunk[0])]
        if not chunks:
            return cls()
        pairs, counts = map(np.concatenate, zip(*chunks, strict=True))
        order = pairs.argsort(kind="stable")
        pairs = pairs.take(order)
        counts = counts.take(order)
        del order
        run_ends = np.flatnonzero(np.append(pairs[1:] != pairs[:-1], True))
        return cls(
            pairs.take(run_ends),
            np.diff(counts.cumsum(out=counts).take(run_ends), prepend=0),
        )

    @classmethod
    def unpacked(cls, packed: Iterable[bytes]) -> ContextTable:
        """Deserialize packed ``COUNT_DTYPE`` records, summing counts by pair."""
        records = np.frombuffer(b"".join(packed), COUNT_DTYPE)
        return cls.summed([(pack_pairs(records), records["n"])])

    def counts(self) -> np.ndarray:
        """Return the table as ``COUNT_DTYPE`` records."""
        tags = self.pairs >> 56
        tags *= tags <= len(ORDERS)
        records = np.empty(len(self.pairs), COUNT_DTYPE)
        records["context"] = (
            _MARK_OF_TAG.take(tags.view(np.int64)) | (self.pairs ^ tags << 56) >> 8
        )
        records["value"], records["n"] = self.pairs & 255, self.n
        return records

    def lacks_context(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose context is not in the table."""
        return self._nearest(pairs)[1] > 255

    def odds(
        self, pairs: np.ndarray, held_out_counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each pair's ``log_odds``, first subtracting any ``held_out_counts`` from its prefix counts."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64)
        nearest, diff_bits = self._nearest(pairs)
        if held_out_counts is not None:
            return log_odds(
                pairs, self._shared_paths(nearest, diff_bits) - held_out_counts
            )
        odds = self.own_odds.take(nearest)
        unseen = np.flatnonzero(diff_bits > 0)
        odds[unseen] = log_odds(
            pairs[unseen], self._shared_paths(nearest[unseen], diff_bits[unseen])
        )
        return odds

    @cached_property
    def own_odds(self) -> np.ndarray:
        """The ``log_odds`` of every pair in the table."""
        return log_odds(self.pairs, self.paths)

    @cached_property
    def paths(self) -> np.ndarray:
        """The prefix counts of every pair in the table. See ``compute_prefix_counts``."""
        return compute_prefix_counts(self.pairs, self.n)

    def _shared_paths(self, nearest: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
        """Return the nearest entries' prefix counts, zeroed for prefixes that the queried pairs do not share."""
        return self.paths.take(nearest, axis=1) * (diff_bits < 1 << _N_MASKED_BITS)

    def _nearest(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each pair's longest-prefix match and the XOR of the two (256 if the contexts differ)."""
        insert_idx = self.pairs.searchsorted(pairs)
        if not len(self.pairs):
            return insert_idx, np.full(len(pairs), 256)
        left_diff, right_diff = (
            self.pairs.take(idx, mode="clip") ^ pairs
            for idx in (insert_idx - 1, insert_idx)
        )
        nearest = np.minimum(insert_idx - (left_diff < right_diff), len(self.pairs) - 1)
        return nearest, np.minimum(np.minimum(left_diff, right_diff), 256).astype(
            np.uint16
        )


def pack_pairs(records: np.ndarray) -> np.ndarray:
    """Pack the context and byte of each ``COUNT_DTYPE`` record into a pair."""
    contexts = records["context"].copy()
    return (
        _TAG_OF_MARK.take((contexts >> 56).view(np.int64))
        | contexts << 8
        | records["value"]
    )


def log_odds(pairs: np.ndarray, prefix_counts: np.ndarray) -> np.ndarray:
    """Return the log odds of each pair's eight observed bits, packed as int64. Smoothing pulls low counts toward 0."""
    odds = np.empty((len(pairs), 8), np.int8)
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        n_total = prefix_counts[1:, batch].copy()
        n_matching = prefix_counts[:-1, batch].copy()
        n_opposite = n_total - n_matching
        is_one = pairs[batch].astype(np.uint16) & 1 << _N_MASKED_BITS[:-1] > 0
        n_ones = n_opposite ^ (n_opposite ^ n_matching) * is_one
        ratio = (n_ones.astype(np.float32) + 0.1) / (
            (n_total - n_ones).astype(np.float32) + 0.1
        )
        logits = (
            np.rint(np.log(ratio) / LOG_ODDS_UNIT)
            .astype(np.int16)
            .clip(-127, 127)
            .astype(np.int8)
        )
        for bit, row in enumerate(logits * (2 * is_one.view(np.int8) - 1), 1):
            odds[batch, -bit] = row
    return odds.view(np.int64).ravel()


def compute_prefix_counts(
    pairs: np.ndarray, n: np.ndarray, offsets: Sequence[int] = (0,)
) -> np.ndarray:
    """Count how often each pair's context was followed by its byte, ignoring the low 0 to 8 bits (nine rows).

    ``pairs`` consists of sorted, deduplicated segments that start at ``offsets`` and are counted independently.
    """
    diff_bits = np.full(len(pairs) + 1, 256, np.uint16)
    diff_bits[1:-1] = np.minimum(pairs[1:] ^ pairs[:-1], 256)
    diff_bits.put(offsets, 256)
    cum_counts = np.append(0, n.cumsum(dtype=np.int64))
    cum_counts = cum_counts.astype(np.min_scalar_type(cum_counts[-1]))
    prefix_counts = np.empty((9, len(pairs)), cum_counts.dtype)
    prefix_counts[0] = n
    # Masking another bit merges some adjacent runs pairwise and leaves most unchanged. Run boundaries are doubly linked.
    prev_boundary = np.arange(-1, len(pairs))
    next_boundary = np.arange(1, len(pairs) + 2)
    for bit, (prev_row, row) in enumerate(pairwise(prefix_counts)):
        merge_points = np.flatnonzero(diff_bits >> bit == 1)
        starts = prev_boundary.take(merge_points)
        ends = next_boundary.take(merge_points)
        next_boundary[starts], prev_boundary[ends] = ends, starts
        lengths = ends - starts
        run_ids = np.arange(len(merge_points)).repeat(lengths)
        positions = np.arange(len(run_ids)) + (ends - lengths.cumsum()).take(run_ids)
        row[:] = prev_row
        row[positions] = (cum_counts.take(ends) - cum_counts.take(starts)).take(run_ids)
    return prefix_counts


def pairs_by_order(max_order_pairs: np.ndarray) -> list[np.ndarray]:
    """Derive the pairs for each of ``ORDERS`` from the highest-order pairs.

    The top byte tags the order. Tags are control characters, which never occur in words, so word pairs need no tag.
    """
    byte_values = max_order_pairs & 255
    return [
        max_order_pairs >> 8 * (ORDERS[-1] - order + 1) << 8 | byte_values | tag << 56
        for tag, order in enumerate(ORDERS, 1)
    ]
