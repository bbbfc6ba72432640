"""Helpers for running NumPy over Arrow batches of texts or grouped rows in bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.runtime import ship_library

SLICE_BYTES = 2**20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that passes whole texts, as bytes, to ``batch_fn`` in slices of about ``slice_bytes``."""
    ship_library(spark)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(text_slice) for text_slice in slices(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(process_texts, return_type).asNondeterministic()


def map_groups(
    df: DataFrame,
    key: str,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    batch_rows: int = 256,
) -> DataFrame:
    """Repartition by the integer column ``key`` and call ``batch_fn`` on batches of complete groups.

    Each call receives about ``batch_rows`` rows and the group offsets. With millions of small groups, this is much
    cheaper than one call per group. The caller must bound the group size.
    """
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            starts = run_bounds(batch[key].to_numpy())[:-1]
            for first, last in pairwise(_even_split_indices(starts, batch_rows)):
                yield batch_fn(
                    batch[starts[first] : starts[last]],
                    starts[first : last + 1] - starts[first],
                )
            pending_group = batch[starts[-1] :]
        if pending_group is not None:
            yield batch_fn(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each exceeding ``slice_bytes`` by at most one text."""
    for start, end in pairwise(
        _even_split_indices(flatten_bytes(texts)[1], slice_bytes)
    ):
        yield texts[start:end]


def _even_split_indices(offsets: np.ndarray, target_size: int) -> np.ndarray:
    """Return indices into ``offsets``, including the first and last, whose values are about ``target_size`` apart."""
    return run_bounds(offsets[:-1] // target_size)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_bounds(sizes)[run_idx]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of the words in ``word_mask``, and each text's offsets into those arrays."""
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(word_mask & ~is_continuation[1:])
    return starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded 8-byte sliding window as a uint64 at each offset from 0 through ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def keep_first_bytes(windows: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Zero all but the first ``byte_counts`` bytes of each value from :func:`uint64_windows`."""
    return windows & _LOW_BYTE_MASKS[np.clip(byte_counts, 0, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    n_chunks = (lengths + 7) // 8
    span_idx, chunk_idx = enumerate_runs(n_chunks)
    remaining = lengths[span_idx] - 8 * chunk_idx
    values = keep_first_bytes(
        uint64_windows(data)[starts[span_idx] + 8 * chunk_idx], remaining
    )
    return np.add.reduceat(
        mix64(mix64(values) + remaining.view(np.uint64) * GOLDEN_RATIO),
        sizes_to_bounds(n_chunks)[:-1],
    )
