"""MinHash signatures and per-task near-duplicate matching: LSH banding, sequential pruning and exact verification.

Sequential pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

N_HASHES = 160
HASH_BYTES = 2
HASHES_PER_TEST = 32

_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"%d" % seed) % 2**32 | 1 for seed in range(N_HASHES)], np.uint32
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the Jaccard similarity of two texts' ``shingle_words``-word shingles must reach ``threshold``.

    ``miss_probability`` bounds both the probability that a pair exactly at the threshold shares no LSH band and the
    posterior probability that a pruned pair meets the threshold. Pairs below the threshold never match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or not self.band_width:
            raise ValueError(f"{N_HASHES} hashes cannot serve {self}.")

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per band that keeps the false negative rate within ``miss_probability``."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (N_HASHES // width)
            for width in range(1, N_HASHES + 1)
        }
        return max(
            (
                width
                for width, rate in miss_rates.items()
                if rate <= self.miss_probability
            ),
            default=0,
        )

    @property
    def n_bands(self) -> int:
        return N_HASHES // self.band_width

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum number of matches a pair needs to avoid pruning, keyed by the number of hashes compared.

        With a uniform prior, the posterior after m matches in n hashes is Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the CDF of Binomial(n + 1, threshold) at m.
        """
        p, min_matches = self.threshold, {}
        for n in range(HASHES_PER_TEST, N_HASHES + 1, HASHES_PER_TEST):
            cdf = accumulate(
                comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n + 1)
            )
            min_matches[n] = next(
                (m for m, mass in enumerate(cdf) if mass >= self.miss_probability), n
            )
        return min_matches

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, words: Sequence[bytes]) -> set[tuple]:
        """Return the distinct shingles. Input shorter than ``shingle_words`` yields one shingle, or none if empty."""
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        return self._hashes(text.lower().split()).view(np.int64)

    def sketch(self, text: bytes) -> tuple[int, bytes | None]:
        """Return the distinct shingle count and the MinHash signature."""
        words = text.lower().split()
        if not words:
            return 0, None
        hashes = (self._hashes(words) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        minima = np.min(
            [
                (hashes[i : i + _SHINGLE_BATCH_SIZE, None] * _PERMUTATIONS).min(0)
                for i in starts
            ],
            axis=0,
        )
        return (
            len(self.shingles(words)),
            (minima * _HASH_MULTIPLIER >> np.uint64(48)).astype("<u2").tobytes(),
        )

    def _hashes(self, words: Sequence[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        return hashes


class ComparisonTile:
    """A batch of texts compared in one task. ``component`` maps each text to the lowest index in its component."""

    def __init__(
        self,
        similarity: SimilarityConfig,
        labels: Sequence,
        signatures: Sequence[bytes],
        texts: Sequence[bytes],
    ):
        first_index_by_label: dict = {}
        self.component = np.array(
            [
                first_index_by_label.setdefault(label, i)
                for i, label in enumerate(labels)
            ]
        )
        self._similarity, self._texts = similarity, texts
        self._signatures = np.frombuffer(b"".join(signatures), "<u2").reshape(
            len(texts), N_HASHES
        )
        width = similarity.band_width
        n_bands = similarity.n_bands
        self._bands = (
            self._signatures[:, : n_bands * width].reshape(-1, n_bands, width)
            @ _PERMUTATIONS[:width]
        )
        self._shingle_numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def link(self, text_index: int, other_indices: np.ndarray) -> None:
        """Merge a text's component with the components of its near duplicates in ``other_indices``.

        The most likely candidates are verified first. Candidates already in the same component are skipped.
        """
        other_indices = other_indices[
            self.component[other_indices] != self.component[text_index]
        ]
        candidates = other_indices[
            (self._bands[other_indices] == self._bands[text_index]).any(axis=1)
        ]
        pending = self.survivors(text_index, candidates)
        batch_size = 1
        while len(pending):
            for match_index in self._confirmed(
                text_index, pending[:batch_size].tolist()
            ):
                min_component, max_component = sorted(
                    self.component[[text_index, match_index]]
                )
                self.component[self.component == max_component] = min_component
            pending = pending[batch_size:]
            batch_size = batch_size * 16
            pending = pending[self.component[pending] != self.component[text_index]]

    def survivors(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass sequential pruning, sorted by descending number of matching hashes."""
        matches = np.zeros(len(candidates), np.int64)
        for n_compared, min_matches in self._similarity.least_matches.items():
            if not len(candidates):
                break
            batch = self._signatures[:, n_compared - HASHES_PER_TEST : n_compared]
            matches += (batch[candidates] == batch[text_index]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def _confirmed(self, text_index: int, candidates: list[int]) -> Iterable[int]:
        """Return the candidates whose exact Jaccard similarity to the text meets the threshold."""
        query_set, *candidate_sets = self._numbered_sets([text_index, *candidates])
        in_query = np.zeros(len(self._shingle_numbers), bool)
        in_query[query_set] = True
        sizes = np.fromiter(map(len, candidate_sets), np.int64)
        n_shared = np.add.reduceat(
            in_query[np.concatenate(candidate_sets)],
            sizes.cumsum() - sizes,
            dtype=np.int64,
        )
        numerator, denominator = self._similarity.ratio
        return np.compress(
            n_shared * denominator >= (len(query_set) + sizes - n_shared) * numerator,
            candidates,
        )

    def _numbered_sets(self, text_indices: list[int]) -> Iterator[np.ndarray]:
        for text_index in text_indices:
            if text_index not in self._sets:
                shingles = map(
                    b" ".join,
                    self._similarity.shingles(self._texts[text_index].lower().split()),
                )
                self._sets[text_index] = np.fromiter(
                    map(self._shingle_numbers.__getitem__, shingles), np.intp
                )
            yield self._sets[text_index]
