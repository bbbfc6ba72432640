"""An enhanced suffix array for finding maximal repeats in a batch of short byte strings.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import flatten_bytes

_NO_BYTE = -1
_ROWS_PER_COMPARISON = 2048


@dataclass(frozen=True)
class SuffixArray:
    """Suffixes in sorted order, each identified by its ``string`` index and ``start`` offset.

    ``common`` is the LCP array: the length of the longest common prefix of each suffix and the previous one.
    ``left`` is the byte that precedes each suffix in its string.
    """

    string: np.ndarray
    start: np.ndarray
    common: np.ndarray
    left: np.ndarray

    @classmethod
    def build(
        cls, strings: pa.Array, string_ids: np.ndarray, starts: np.ndarray
    ) -> "SuffixArray":
        """Sort the given suffixes of ``strings``. Each suffix uses as much memory as the longest string."""
        data, bounds = flatten_bytes(strings)
        sizes = np.diff(bounds)
        width = sizes.max()
        padded = np.zeros((len(sizes), 2 * width), np.uint8)
        padded[np.arange(2 * width) < sizes[:, None]] = data
        suffixes = sliding_window_view(padded, width, axis=1)[string_ids, starts]
        lengths = sizes[string_ids] - starts
        # Break ties by length: if two suffixes are equal after padding, the shorter is a prefix of the longer.
        keys = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(width), len(starts), [None, pa.py_buffer(suffixes)]
        )
        sort_keys = [("bytes", "ascending"), ("length", "ascending")]
        order = (
            pc.sort_indices(
                pa.record_batch({"bytes": keys, "length": lengths}), sort_keys
            )
            .to_numpy()
            .view(np.int64)
        )

        lcp = np.zeros(len(order), np.int64)
        for chunk_start in range(1, len(order), _ROWS_PER_COMPARISON):
            indices = order[chunk_start - 1 : chunk_start + _ROWS_PER_COMPARISON]
            chunk = suffixes[indices]
            mismatches = np.ones((len(indices) - 1, width + 1), bool)
            np.not_equal(chunk[1:], chunk[:-1], out=mismatches[:, :-1])
            min_lengths = np.minimum(lengths[indices[1:]], lengths[indices[:-1]])
            lcp[chunk_start : chunk_start + _ROWS_PER_COMPARISON] = np.minimum(
                mismatches.argmax(axis=1), min_lengths
            )

        string_ids = string_ids[order]
        starts = starts[order]
        return cls(
            string_ids,
            starts,
            lcp,
            np.where(
                starts > 0, padded[string_ids, starts - 1].astype(np.int16), _NO_BYTE
            ),
        )

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield each maximal repeat as (length, start, end), where suffixes ``[start, end)`` are all its occurrences.

        Traverses the LCP interval tree bottom-up with a stack. Each interval's common prefix is right-maximal.
        It is also left-maximal if the bytes preceding the interval's suffixes are not all equal.
        """
        left_differs = np.ones(len(self.left), bool)
        left_differs[1:] = (self.left[1:] != self.left[:-1]) | (
            self.left[1:] == _NO_BYTE
        )
        left_diff_counts = np.cumsum(left_differs)

        # Prune subtrees whose root is not left-maximal, since none of their intervals can be.
        meets_min_length = self.common >= min_length
        subtree_ids = np.cumsum(~meets_min_length) - 1
        is_left_maximal = np.bincount(subtree_ids, meets_min_length & left_differs) > 0
        depths = np.append(
            np.where(meets_min_length & is_left_maximal[subtree_ids], self.common, 0), 0
        )

        boundaries = np.flatnonzero(np.diff(depths)) + 1
        stack = [(0, 0)]
        for index, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
            interval_start = index - 1
            while stack[-1][0] > depth:
                length, interval_start = stack.pop()
                if left_diff_counts[index - 1] > left_diff_counts[interval_start]:
                    yield length, interval_start, index
            if stack[-1][0] < depth:
                stack.append((depth, interval_start))
