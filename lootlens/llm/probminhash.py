"""Probability Jaccard similarity of weighted shingles (Moulton and Jiang, 2018) and ProbMinHash (Ertl, 2020)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lootlens.llm.batches import lengths_to_offsets, ragged_range
from lootlens.llm.words import splitmix64_mix

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)
_ARRIVALS_PER_PASS = 50_000


class WeightedShingles(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their positive weights."""

    hashes: np.ndarray
    weights: np.ndarray


def sketch(
    text_indices: np.ndarray,
    hashes: np.ndarray,
    weights: np.ndarray,
    num_texts: int,
    num_registers: int,
) -> np.ndarray:
    """Compute a ``num_registers``-byte signature per text. Registers match with probability equal to the similarity.

    Each shingle is a Poisson process, seeded by its hash, whose rate is its weight and whose arrivals are assigned to
    random registers. A register stores one byte of the earliest shingle's hash, so unrelated texts collide in 1 of
    256 registers. A shingle is pruned once its arrival time exceeds that of every register of its text, which happens
    immediately in long texts.
    """
    registers = np.full(
        (num_texts, num_registers), _pack_sort_keys(np.float32(np.inf), 0), np.uint64
    )
    last_arrivals = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        steps = min(max(_ARRIVALS_PER_PASS // len(hashes), 1), num_registers)
        random_bits = splitmix64_mix(
            hashes[:, None]
            + _STREAM_STEP
            * np.arange(num_drawn + 1, num_drawn + steps + 1, dtype=np.uint64)
        )
        wait_times = -np.log(((random_bits & _LOW_32_MASK) + 0.5) / 2**32)
        wait_times[:, 0] += last_arrivals
        arrivals = np.cumsum(wait_times, axis=1) if steps > 1 else wait_times
        sort_keys = _pack_sort_keys(arrivals / weights[:, None], hashes[:, None])
        register_indices = text_indices[:, None] * num_registers + (
            (random_bits >> 32) * np.uint64(num_registers) >> 32
        ).astype(np.int64)
        np.minimum.at(registers.ravel(), register_indices.ravel(), sort_keys.ravel())
        active = np.flatnonzero(sort_keys[:, -1] < registers.max(axis=1)[text_indices])
        text_indices = text_indices[active]
        hashes = hashes[active]
        weights = weights[active]
        last_arrivals = arrivals[active, -1]
        num_drawn += steps
    return registers.astype(np.uint8)


def probability_jaccard(left: WeightedShingles, right: WeightedShingles) -> float:
    """Compute the sum over common shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    With equal weights this is the ordinary Jaccard index. Sorting by ``x / y`` turns the inner sums into prefix sums.
    """
    right_indices = np.searchsorted(right.hashes, left.hashes)
    is_common = right.hashes.take(right_indices, mode="clip") == left.hashes
    x = left.weights[is_common]
    y = right.weights[right_indices[is_common]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = left.weights.sum() - np.cumsum(x)
    y_prefix_sums = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


class SimilarityBounds:
    """Vectorised upper bounds on the similarity between bags of shingles.

    If common shingles make up fractions ``a`` and ``b`` of two bags' weights, their similarity is at most
    ``ab / (a + b - ab)``. The bound is exact when all weights are equal.
    """

    def __init__(self, bags: Sequence[WeightedShingles]):
        hashes, weights = map(np.concatenate, zip(*bags))
        self._sizes = np.array([len(bag.hashes) for bag in bags])
        self._offsets = lengths_to_offsets(self._sizes)
        self._codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        bag_indices = np.repeat(np.arange(len(bags)), self._sizes)
        doc_frequencies = np.bincount(self._codes)
        self._shares = weights / np.bincount(bag_indices, weights)[bag_indices]
        self._own_shares = np.zeros(len(doc_frequencies))
        self.shared_with_any = np.bincount(
            bag_indices, self._shares * (doc_frequencies > 1)[self._codes], len(bags)
        )

    def rough_ceilings(self, bag_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return loose upper bounds from the weight each bag shares with any other, without comparing shingles."""
        return _similarity_upper_bound(
            self.shared_with_any[bag_index], self.shared_with_any[candidates]
        )

    def ceilings(self, bag_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return upper bounds from the weight a bag shares with each candidate. Candidate bags must be non-empty."""
        bag_slice = slice(self._offsets[bag_index], self._offsets[bag_index + 1])
        shingle_indices = ragged_range(
            self._offsets[candidates], self._sizes[candidates]
        )
        starts = lengths_to_offsets(self._sizes[candidates])[:-1]
        self._own_shares[self._codes[bag_slice]] = self._shares[bag_slice]
        matched_shares = self._own_shares[self._codes[shingle_indices]]
        self._own_shares[self._codes[bag_slice]] = 0
        return _similarity_upper_bound(
            np.add.reduceat(matched_shares, starts),
            np.add.reduceat(
                self._shares[shingle_indices] * (matched_shares > 0), starts
            ),
        )


def _similarity_upper_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * right / np.maximum(left + right - left * right, np.finfo(float).tiny)


def _pack_sort_keys(times: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack the time into the high 32 bits and the shingle hash into the low 32, so a single minimum yields both."""
    return (
        times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        | hashes & _LOW_32_MASK
    )
