"""Suffix array for finding all occurrences of many short patterns in a batch of strings."""

import numpy as np

from funnelhouse.llm.arrays import Ragged, concat_ranges, run_start_mask

SEPARATOR = 0


def encode_symbols(strings: list[str]) -> Ragged:
    """Return each string's code points, offset by one to reserve zero for the separator."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return Ragged.of_sizes(
        code_points.astype(np.int64) + 1, [len(string) for string in strings]
    )


class SuffixArray:
    """The suffixes of the concatenated strings, sorted by their first ``depth`` symbols."""

    def __init__(self, strings: list[str], depth: int):
        symbols = encode_symbols(strings)
        self.text = np.insert(symbols.values, symbols.offsets[1:], SEPARATOR)
        self.string_ends = symbols.offsets[1:] + np.arange(len(strings))
        self._order = self._sort_by_doubling(depth)

    def _sort_by_doubling(self, depth: int) -> np.ndarray:
        rank, prefix_length = self.text, 1
        while True:
            keys = rank << 32
            keys[:-prefix_length] |= rank[prefix_length:]
            order = np.argsort(keys)
            prefix_length *= 2
            if prefix_length >= depth:
                return order
            rank = np.empty_like(rank)
            rank[order] = np.cumsum(run_start_mask(keys[order]))

    def occurrences(self, patterns: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start offset in ``text`` of every occurrence.

        The search is vectorized across patterns. Two binary searches per symbol narrow each
        pattern's suffix range until the pattern ends or the range is empty.
        """
        lengths = patterns.sizes
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), len(self.text))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > depth) & (low < high))
            targets = patterns.values[patterns.offsets[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        counts = high - low
        return (
            np.repeat(np.arange(len(lengths)), counts),
            self._order[concat_ranges(low, counts)],
        )

    def _first_at_least(self, targets, depth: int, low, high) -> np.ndarray:
        """Find the first suffix in each range whose symbol at ``depth`` is at least the target."""
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = self.text[self._order[middle] + depth] < targets[pending]
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low
