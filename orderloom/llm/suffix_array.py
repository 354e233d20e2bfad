"""Build an enhanced suffix array over a batch of excerpts and traverse its longest common prefix (LCP) interval tree.

The traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np

# Sentinel for a left-diverse suffix or interval: it has no preceding byte, or several different ones.
DIVERSE = -1
_HASH_BASE = 0x9E3779B97F4A7C15


def window_hashes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of ``length`` bytes at each start. Hashes can collide, so matches are only candidates."""
    data = np.frombuffer(text, np.uint8)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        data * np.full(len(data), _HASH_BASE, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(data), pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
    return (
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


def maximal_repeats(
    texts: Sequence[bytes], copies: Sequence[int], min_length: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the length and (text index, offset) locations of each maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if it cannot be extended in either direction without losing an occurrence. ``copies`` gives the
    number of identical copies of each text; locations in a text with multiple copies are listed twice. Every text must
    be at least ``min_length`` bytes long.
    """
    suffixes = sorted(
        (texts[text_idx][offset:], text_idx, offset)
        for text_idx, offset in _candidate_starts(texts, copies, min_length)
        for _ in range(min(copies[text_idx], 2))
    )
    locations = [suffix[1:] for suffix in suffixes]
    lcp_lengths = (
        common_prefix(left[0], right[0]) for left, right in pairwise(suffixes)
    )
    preceding_bytes = (
        texts[text_idx][offset - 1] if offset else DIVERSE
        for text_idx, offset in locations
    )
    for length, interval in diverse_intervals(lcp_lengths, preceding_bytes):
        if length >= min_length:
            yield length, locations[interval]


def diverse_intervals(
    lcp_lengths: Iterable[int], preceding_bytes: Iterable[int]
) -> Iterator[tuple[int, slice]]:
    """Yield left-diverse LCP intervals, whose suffixes share a prefix but not a preceding byte, innermost first."""
    # Open intervals as (LCP length, index of the first suffix, common preceding byte).
    stack = [(0, 0, DIVERSE)]
    for last, (prev_byte, next_lcp) in enumerate(
        zip(preceding_bytes, chain(lcp_lengths, [0]), strict=False)
    ):
        first = last
        while stack and stack[-1][0] >= next_lcp:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
            if length > next_lcp and prev_byte == DIVERSE:
                yield length, slice(first, last + 1)
        stack.append((next_lcp, first, prev_byte))


def _candidate_starts(
    texts: Sequence[bytes], copies: Sequence[int], min_length: int
) -> Iterator[tuple[int, int]]:
    """Return the (text index, offset) locations where a maximal repeat could start.

    Subtrees at depth ``min_length`` that cannot contain one are pruned to keep the suffix array sparse.
    """
    concatenated = b"".join(texts)
    n_windows = np.array([len(text) - min_length + 1 for text in texts])
    text_indices = np.repeat(np.arange(len(texts)), n_windows)
    offsets = (
        np.arange(len(text_indices)) - (n_windows.cumsum() - n_windows)[text_indices]
    )
    positions = np.arange(len(text_indices)) + text_indices * (min_length - 1)
    preceding_bytes = np.where(
        offsets > 0,
        np.frombuffer(concatenated, np.uint8)[positions - 1].astype(np.int16),
        DIVERSE,
    )

    hashes = window_hashes(concatenated, positions, min_length)
    order = hashes.argsort()
    group_starts = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    is_repeated = (
        np.add.reduceat(np.asarray(copies)[text_indices[order]], group_starts) > 1
    )
    min_byte = np.minimum.reduceat(preceding_bytes[order], group_starts)
    max_byte = np.maximum.reduceat(preceding_bytes[order], group_starts)
    is_candidate = is_repeated & ((min_byte != max_byte) | (min_byte == DIVERSE))
    candidates = order[
        np.repeat(is_candidate, np.diff(group_starts, append=len(order)))
    ]
    return zip(
        text_indices[candidates].tolist(), offsets[candidates].tolist(), strict=True
    )


def common_prefix(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8
