"""FM-index over one shard of passages (Ferragina and Manzini, 2000), with search vectorized across query passages."""

from collections.abc import Iterable

import numpy as np

from ledgercast.llm.arrays import lengths_to_offsets, expand_run_indices


class BitVector:
    """A packed bit vector with a precomputed rank at the start of each 64-bit block."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._blocks)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before.take(block) + np.bitwise_count(
            self._blocks.take(block) & low_mask
        )


class WaveletTree:
    """An integer sequence stored as one bit vector per bit position, in the pointerless wavelet matrix layout."""

    def __init__(self, values: np.ndarray, bit_order: Iterable[int]):
        self._levels = []
        for bit in bit_order:
            bits = values & (1 << bit) != 0
            self._levels.append((bit, BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def sorted_place(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the elements less than each value, or equal to it and before its position. Requires LSB-first order."""
        for bit, level in self._levels:
            ones = level.rank(positions)
            positions = np.where(
                values & (1 << bit) != 0, level.zeros + ones, positions - ones
            )
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range ``[ranges[0], ranges[1])``. Requires MSB-first order."""
        minimums = np.zeros(ranges.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.rank(ranges)
            zeros = ranges - ones
            only_ones = zeros[0] == zeros[1]
            ranges = np.where(only_ones, level.zeros + ones, zeros)
            minimums += only_ones * (1 << bit)
        return minimums


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix offsets, sorted by at least their first ``depth`` symbols using generalized prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros(len(text), np.int64)
        for step in range(63 // rank_bits):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * (63 // rank_bits)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


class FMIndex:
    """An index over concatenated passages of positive ``symbols``, delimited by ``offsets``.

    Neither the text nor its suffix array is stored. One wavelet tree holds the Burrows-Wheeler transform. Another holds
    the passage id of each sorted suffix and is used to find the first passage that contains a pattern.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array = build_suffix_array(text, int(lengths.max()))
        passage_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
        self._size = len(text)
        self._preceding = WaveletTree(
            text[suffix_array - 1], range(int(text.max()).bit_length())
        )
        self._passages = WaveletTree(
            passage_ids[suffix_array], reversed(range(len(lengths).bit_length()))
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        search_limits: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query passages.

        Query ``p`` is matched against the first ``search_limits[p]`` indexed passages. Lengths below ``min_length`` are
        reported as 0, which avoids most searches: a query that matches in full needs one search, and any other needs
        one per end position at least ``min_length`` symbols from its start.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        lengths = np.diff(offsets)

        def backward_search(query_ids: np.ndarray, positions: np.ndarray) -> None:
            """Extend matches left from ``positions`` within the search limits, recording those that are long enough."""
            ranges = np.repeat([[0], [self._size]], len(positions), axis=1)
            length = 0
            while len(positions):
                positions, length = positions - 1, length + 1
                ranges = self._preceding.sorted_place(symbols[positions], ranges)
                active = ranges[0] < ranges[1]
                # Below min_length, this check only prunes searches early, so running it periodically is enough.
                if length >= min_length or length % 8 == 2:
                    active &= self._passages.minimum(ranges) < search_limits[query_ids]
                if length >= min_length:
                    np.maximum.at(match_lengths, positions[active], length)
                active &= positions > offsets[query_ids]
                query_ids = query_ids[active]
                positions = positions[active]
                ranges = ranges.compress(active, axis=1)

        candidate_ids = np.flatnonzero((lengths >= min_length) & (search_limits > 0))
        backward_search(candidate_ids, offsets[candidate_ids + 1])
        remaining_ids = candidate_ids[match_lengths[offsets[candidate_ids]] == 0]
        run_ids, run_offsets = expand_run_indices(lengths[remaining_ids] - min_length)
        backward_search(
            remaining_ids[run_ids],
            offsets[remaining_ids[run_ids]] + min_length + run_offsets,
        )
        return match_lengths
