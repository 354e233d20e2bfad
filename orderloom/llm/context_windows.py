"""Window extraction and indexing, used to find every predictor's (context, byte) pair with a single lookup.

A window packs a byte and all the history any predictor uses into one integer, with that byte in the high bits. The
history covers the highest order or the current word prefix, whichever is longer, so it determines every other context.
"""

from __future__ import annotations

from functools import cached_property
from math import prod

import numpy as np

from orderloom.llm.context_tables import (
    ORDERS,
    ContextTable,
    log_odds,
    pairs_by_order,
    compute_prefix_counts,
)

HISTORY = 8
N_PREDICTORS = len(ORDERS) + 1
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_MAX_DEPTH = HISTORY - 1
_CACHE_LINE_BYTES = 64
_SLOTS_PER_WINDOW = 2
# The index is built in batches to bound memory usage.
_WINDOW_BATCH_SIZE = 2**17


class FrequentContexts(ContextTable):
    """All counts for contexts above a frequency threshold, with a hash index over their windows.

    A context's suffix is at least as frequent as the context itself, so if the table has a window's longest pair, it
    has all of its pairs. The index is only a fast path: windows evicted by a collision fall back to per-pair search.
    """

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up windows in the index and return their IDs and a miss mask. The IDs of misses are invalid."""
        slots, window_ids = _hash_windows(windows, len(self._slots))
        window_ids ^= self._slots.take(slots, mode="wrap")
        return window_ids, window_ids >= len(self._slots) // 2

    def odds_without(
        self,
        window_ids: np.ndarray,
        window_counts: np.ndarray,
        pairs: np.ndarray,
        pair_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log odds for the indexed windows and remaining pairs of held-out texts, excluding their own counts.

        ``window_counts`` counts the distinct ``window_ids`` in those texts, and ``pair_counts`` counts the distinct
        ``pairs`` outside those windows. The dtype of ``window_counts`` must be able to hold the texts' total byte count.
        """
        entries = self._entries.take(window_ids, axis=0).astype(np.intp)
        positions = self.pairs.searchsorted(pairs)
        held_out_counts = np.zeros(len(self.pairs), window_counts.dtype)
        held_out_counts[positions] = pair_counts
        np.add.at(held_out_counts, entries.ravel(), window_counts.repeat(N_PREDICTORS))
        held_out_ids = np.flatnonzero(held_out_counts > 0)
        held_out_pairs = self.pairs.take(held_out_ids)
        prefix_counts = self.paths.take(held_out_ids, axis=1)
        prefix_counts -= compute_prefix_counts(
            held_out_pairs, held_out_counts.take(held_out_ids)
        )
        odds = np.empty(len(held_out_counts), np.int64)
        odds[held_out_ids] = log_odds(held_out_pairs, prefix_counts)
        return odds.take(entries), odds.take(positions)

    @cached_property
    def window_odds(self) -> np.ndarray:
        """The log odds of each predictor for every indexed window."""
        pair_odds = np.append(self.own_odds, 0)
        odds = allocate_aligned(self._entries.shape, np.int64)
        for start in range(0, len(odds), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            odds[batch] = pair_odds.take(self._entries[batch])
        return odds

    @cached_property
    def windows(self) -> np.ndarray:
        """The indexed windows, with frequent ones first for CPU cache locality.

        ID 0 is a sentinel that never occurs in a text. Empty slots point to it.
        """
        tags, contexts = self.pairs >> 56, self.pairs >> 8
        is_max_order = tags == len(ORDERS)
        is_word = (tags == 0) | (tags > len(ORDERS))
        n_word_bytes = np.bitwise_count(
            (contexts.view(np.uint8) > ord(" ")).view(np.uint64)
        )
        pair_ids = np.flatnonzero(
            np.where(n_word_bytes < ORDERS[-1], is_max_order, is_word)
        )
        pair_ids = pair_ids.take(
            (-np.frexp(self.n.take(pair_ids))[1]).astype(np.int8).argsort(kind="stable")
        )
        n_unused = HISTORY - np.maximum(n_word_bytes.take(pair_ids), ORDERS[-1])
        return np.append(
            np.uint64(1),
            self.pairs.take(pair_ids) << 56
            | contexts.take(pair_ids) << 8 * n_unused >> 8,
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash slots, each packing a fingerprint above a window ID so that one read finds and verifies the window."""
        n_slots = 2 ** max(1, int(len(self.windows) * _SLOTS_PER_WINDOW).bit_length())
        positions, fingerprints = _hash_windows(self.windows[:0:-1], n_slots)
        slots = np.zeros(n_slots, np.uint64)
        # Give empty slots a fingerprint whose top bit cannot match any window that hashes there.
        slots[::2] = 2**63
        slots[positions] = fingerprints | np.arange(
            len(self.windows) - 1, 0, -1, dtype=np.uint64
        )
        return slots

    @cached_property
    def _entries(self) -> np.ndarray:
        """The table index of each predictor's pair for every window. Window ID 0 points past the end of the table."""
        entries = np.full((len(self.windows), N_PREDICTORS), len(self.pairs), np.int32)
        for start in range(1, len(entries), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pairs, pair_ids = factorize_window_pairs(self.windows[batch])
            entries[batch] = self.pairs.searchsorted(pairs).take(pair_ids)
        return entries


def allocate_aligned(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array so that rows span as few cache lines as possible."""
    buffer = np.empty(
        prod(shape) * np.dtype(dtype).itemsize + _CACHE_LINE_BYTES, np.uint8
    )
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


def extract_windows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the window and word depth of every byte after each row's leading ``HISTORY`` bytes."""
    # Each pass doubles the lookback used to measure the word length.
    word_lengths = (rows.ravel() > ord(" ")).view(np.uint8)
    for lag in (1, 2, 4):
        word_lengths[lag:] += (word_lengths[lag:] == lag).view(np.uint8) * word_lengths[
            :-lag
        ]
    word_lengths -= (word_lengths > _MAX_DEPTH).view(np.uint8)
    depth = word_lengths.reshape(rows.shape)[:, HISTORY - 1 : -1]
    windows = np.ndarray(depth.shape, "<u8", rows, 1, rows.strides).copy()
    n_unused = _MAX_DEPTH - np.maximum(depth, np.full_like(depth, ORDERS[-1]))
    masks = (8 * n_unused).astype(np.uint64)
    windows &= np.left_shift(np.uint64(2**64 - 1), masks, out=masks)
    return windows.ravel(), depth


def factorize_window_pairs(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows' distinct pairs, sorted within each predictor, and each window's indices into them."""
    (max_order_pairs, max_order_codes), (word_pairs, word_codes) = map(
        _factorize, _extract_pairs(windows)
    )
    pair_ids = np.empty((len(windows), N_PREDICTORS), np.int32)
    chunks = []
    offset = 0
    # Lower-order contexts are suffixes of the highest-order one, so derive them once per distinct highest-order pair.
    *lower_order_pairs, max_order_pairs = pairs_by_order(max_order_pairs)
    for predictor, (pairs, codes) in enumerate(map(_factorize, lower_order_pairs)):
        pair_ids[:, predictor] = (codes + offset).take(max_order_codes)
        chunks.append(pairs)
        offset += len(pairs)
    pair_ids[:, -2], pair_ids[:, -1] = max_order_codes + offset, word_codes + (
        offset + len(max_order_pairs)
    )
    return np.concatenate([*chunks, max_order_pairs, word_pairs]), pair_ids


def count_window_pairs(
    windows: np.ndarray, n: np.ndarray | None = None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each predictor's sorted distinct pairs and their counts, weighting windows by ``n`` if given."""
    (max_order_pairs, max_order_counts), word_pair_counts = (
        count_values(pairs, n) for pairs in _extract_pairs(windows)
    )
    *lower_order_pairs, max_order_pairs = pairs_by_order(max_order_pairs)
    return [
        *(count_values(pairs, max_order_counts) for pairs in lower_order_pairs),
        (max_order_pairs, max_order_counts),
        word_pair_counts,
    ]


def count_values(
    values: np.ndarray, n: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts, weighted by ``n`` if given. May sort ``values`` in place."""
    if n is None:
        values.sort()
        boundaries = _find_run_boundaries(values)
        return values.take(boundaries[:-1]), np.diff(boundaries)
    values, order = _sort_with_indices(values)
    boundaries = _find_run_boundaries(values)
    return values.take(boundaries[:-1]), np.diff(
        n.take(order).cumsum().take(boundaries[1:] - 1), prepend=0
    )


def _extract_pairs(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order pair and the word pair of each window."""
    byte_values, history = windows >> 56, windows << 8
    # Propagate each separator's flag to all earlier bytes, leaving only the current word unflagged.
    outside_word = (history.view(np.uint8) <= ord(" ")).view(np.uint64)
    for shift in (8, 16, 32):
        outside_word |= outside_word >> shift
    max_order_contexts = history >> 8 * (HISTORY - ORDERS[-1])
    word_contexts = history >> 8 * np.bitwise_count(outside_word)
    return max_order_contexts << 8 | byte_values, word_contexts << 8 | byte_values


def _factorize(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs, order = _sort_with_indices(pairs)
    is_first = _is_run_boundary(pairs)[:-1]
    codes = np.empty_like(order)
    codes[order] = is_first.cumsum() - 1
    return pairs.compress(is_first), codes


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and their original indices. Packs both into 64 bits if they fit, which sorts much faster."""
    n_bits = len(values).bit_length()
    if (
        not n_bits
        or int(values.max() - (min_value := values.min())).bit_length() + n_bits > 64
    ):
        order = values.argsort()
        return values.take(order), order
    packed = values - min_value << n_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed >> n_bits) + min_value, (packed & 2**n_bits - 1).view(np.int64)


def _is_run_boundary(values: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between runs of equal values, including both ends of the array."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_is_run_boundary(values))


def _hash_windows(windows: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's slot and fingerprint. The multiplier is odd, so distinct windows never share both.

    The fingerprint is the slot's lowest bit and the remaining hash bits, left-aligned to fit an ID below ``n_slots / 2``.
    """
    hashes = windows * HASH_MULTIPLIER
    n_bits = n_slots.bit_length() - 1
    slots = hashes >> 64 - n_bits
    hashes <<= n_bits - 1
    return slots.view(np.int64), hashes
