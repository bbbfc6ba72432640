"""Prefilter rows during the scan so that only candidates are shuffled for an exact join or ranking.

A set of keys that is too large to broadcast is reduced to a Bloom filter: a small table of 64-bit words, in which each
key sets a few bits of one word. A row whose bits are not all set cannot match any of the keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import (
    fits_broadcast,
    materialize,
    is_within_broadcast_limit,
    row_bytes,
)

# At or below these key and row counts, a Bloom filter costs more than it saves.
SMALL_KEY_COUNT = 5_000
SMALL_ROW_COUNT = 50_000
KEYS_PER_WORD = 5
BITS_PER_KEY = 5
# Caps the broadcast size. Exceeding the filter's capacity adds false positives, but never false negatives.
MOST_WORDS = 2**21
# Keys are binned by references per byte on a log2 scale, with this many bins per doubling.
FREQUENCY_BINS_PER_DOUBLING = 8
# Below this share of all key references, a second join costs more than the shuffle it avoids.
MIN_HOT_KEY_SHARE = 0.25

# (candidates that need an exact check, rows ruled out). The latter is ``None`` if prefiltering was skipped.
PrefilterResult = tuple[DataFrame, DataFrame | None]


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> PrefilterResult:
    """Split ``df`` into possible matches and definite non-matches in the materialized ``lookup``. Null matches null."""
    # Equal values of different types have different hashes.
    if (
        df.select(*keys).dtypes != lookup.select(*keys).dtypes
        or (count := lookup.count()) <= SMALL_KEY_COUNT
    ):
        return df, None
    return _split_by_key_hashes(
        df, keys, lookup.select(F.xxhash64(*keys).alias("_hash")), count
    )


def prefilter_duplicates(df: DataFrame, keys: Sequence[str]) -> PrefilterResult:
    """Split ``df`` into rows with possibly duplicate keys and rows with unique keys. Only hashes are shuffled.

    ``df`` is read more than once and should be materialized.
    """
    if df.count() <= SMALL_ROW_COUNT:
        return df, None
    hashes = df.select(F.xxhash64(*keys).alias("_hash"))
    duplicate_hashes = materialize(
        hashes.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    return _split_by_key_hashes(df, keys, duplicate_hashes, duplicate_hashes.count())


def split_join_by_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], uses: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Split a join of ``df`` to a materialized ``lookup`` that is too large to broadcast into (left, right) pairs.

    The most frequent keys in ``uses`` get a separate pair whose lookup side is broadcast, so their rows avoid a
    shuffle. Both sides are split by the same Bloom filter, so ``uses`` affects only performance, never the result.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        return [(df, lookup)]
    hashes, count = _find_hot_keys(lookup, keys, uses)
    if not count:
        return [(df, lookup)]
    (hot_rows, cold_rows), (hot_lookup, cold_lookup) = (
        _split_by_key_hashes(side, keys, hashes, count) for side in (df, lookup)
    )
    return (
        [(hot_rows, F.broadcast(hot_lookup)), (cold_rows, cold_lookup)]
        if fits_broadcast(hot_lookup)
        else [(df, lookup)]
    )


def _find_hot_keys(
    lookup: DataFrame, keys: Sequence[str], uses: DataFrame
) -> tuple[DataFrame | None, int]:
    """Return the hashes and count of the keys worth broadcasting. Only one row per frequency bin is collected.

    The selected keys use at most half the broadcast limit, leaving room for Bloom filter false positives.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    key_stats = materialize(
        lookup.select(
            key_hash, row_bytes(lookup).alias("bytes"), F.lit(0).alias("uses")
        )
        .union(uses.select(key_hash, F.lit(0), F.lit(1)))
        .groupBy("_hash")
        .agg(F.sum("bytes").alias("bytes"), F.sum("uses").alias("uses"))
        .where("uses > 0")
        .withColumn(
            "grade",
            F.expr(
                f"floor({FREQUENCY_BINS_PER_DOUBLING} * log2(uses / greatest(bytes, 1)))"
            ),
        )
    )
    histogram = (
        key_stats.groupBy("grade")
        .agg(F.sum("bytes"), F.count("*"), F.sum("uses"))
        .collect()
    )
    hot_bytes = num_keys = hot_uses = 0
    for bin_id, bin_bytes, bin_keys, bin_uses in sorted(histogram, reverse=True):
        if not is_within_broadcast_limit(2 * (hot_bytes + bin_bytes)):
            break
        min_bin = bin_id
        hot_bytes = hot_bytes + bin_bytes
        num_keys = num_keys + bin_keys
        hot_uses = hot_uses + bin_uses
    if hot_uses <= MIN_HOT_KEY_SHARE * sum(row[-1] for row in histogram):
        return None, 0
    return key_stats.where(F.col("grade") >= min_bin).select("_hash"), num_keys


def _split_by_key_hashes(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, count: int
) -> PrefilterResult:
    num_words = min(count // KEYS_PER_WORD + 1, MOST_WORDS)

    def get_word_index(key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 32) % num_words

    def get_bitmask(key_hash: Column) -> Column:
        positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        masks = (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in positions
        )
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    build_hash = F.col("_hash")
    probe_hash = F.xxhash64(*keys)
    bloom_filter = F.broadcast(
        hashes.groupBy(get_word_index(build_hash).alias("_word")).agg(
            F.bit_or(get_bitmask(build_hash)).alias("_bits")
        )
    )
    might_contain = (get_word_index(probe_hash) == F.col("_word")) & (
        get_bitmask(probe_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    # Avoid an inner or outer join here: the optimizer would push a later semi-join below it and shuffle every row.
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )
