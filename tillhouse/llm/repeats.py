"""Exact substring deduplication with suffix arrays, for a corpus of any size.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, a substring selected by
content alone, so identical windows have identical anchors. Consecutive windows usually share an anchor, and
together form a *tile*. All occurrences of a window are therefore in tiles with the same anchor, so the anchor
serves as a partition key that splits the corpus's suffix array into independent parts:

1. Tiles are first shuffled as hashes. A tile with a unique anchor contains no repeat, and if all tiles of an anchor
   are identical, the whole tile is a repeat. Neither case requires fetching the tile's bytes.
2. The remaining tiles are counted and deduplicated.
3. Each anchor's tiles are indexed in a suffix array, which gives every occurrence of their maximal repeats.
4. If an anchor is skewed (too many distinct tiles for one task), its tiles are searched recursively with longer
   anchors. At the last level the anchor is the whole window and has only one distinct tile.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    GOLDEN_RATIO,
    uint64_windows,
    enumerate_runs,
    keep_first_bytes,
    flatten_bytes,
    map_groups,
    run_bounds,
    make_text_udf,
)
from tillhouse.llm.runtime import let, steps, store, utf8
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.operators.joins import lookup_join

MIN_REPEAT_BYTES = 200
ANCHOR_TILES = 1024

# Number of candidate anchor positions at each recursion depth, as a fraction of the window length.
_CHOICE_SHARES = (0.64, 0.06, 0.0)
_TILING_SLICE_BYTES = 2**16
_LOW_32_MASK = 2**32 - 1
_TILES_TYPE = "array<struct<anchor: long, content: long, offset: int, size: int>>"
_MATCH_SCHEMA = "key binary, start long, length long, passage binary"

# Converts the suffix array of a batch of tiles into (tile, start, length, passage) rows.
MatchReporter = Callable[
    [pa.Array, SuffixArray, int], tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]
]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    anchor_tiles: int = ANCHOR_TILES,
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated passages, adding or replacing the ``removed_spans``, ``kept_bytes`` and ``kept_text`` columns.

    A byte is removed if it is in a substring of ``min_bytes`` bytes that also occurs at another position, in the same
    document or any other. All occurrences are removed, and matches never cross document boundaries.
    ``removed_spans`` lists the merged spans in order, as ``start`` and ``end`` byte offsets. ``kept_bytes`` holds the
    remaining bytes and may contain partial characters; ``kept_text`` keeps or drops each character whole, based on
    its first byte.

    Null text is treated as empty, and long text is not truncated. Ids are not used, so they may be null, and
    duplicate rows count as repeats of each other. Empty input produces empty output.
    """
    text = utf8(text_column)
    with steps() as store_result:
        search = _RepeatSearch(min_bytes, anchor_tiles, _find_covered_spans)
        spans = store_result(
            search.over(
                _key_by_digest(documents, text), per_text=_merge_spans_by_text
            ).dropDuplicates(["key"])
        )

    keyed_documents = documents.select(
        _digest(text).alias("key"), F.struct("*").alias("row")
    )
    keyed_documents = lookup_join(keyed_documents, spans, ["key"])
    text = utf8(f"row.`{text_column}`")
    removed_spans = F.coalesce("spans", F.array())
    new_columns = {
        "removed_spans": removed_spans,
        "kept_bytes": _remove_spans(text, removed_spans, lambda _, offset: offset).cast(
            "binary"
        ),
        "kept_text": _remove_spans(text, removed_spans, _next_char_boundary),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in new_columns
    ]
    return keyed_documents.withColumns(new_columns).select(
        *passthrough_columns, *new_columns
    )


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    anchor_tiles: int = ANCHOR_TILES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per occurrence of a repeated passage: ``group_id``, document id, byte ``start`` and ``length``.

    A group lists every occurrence of its passage in the corpus, and the groups cover exactly what
    :func:`remove_repeats` removes. The suffix arrays find repeats that are maximal within tiles; those that continue
    into adjacent tiles with the same occurrences are merged. A passage therefore ends where its occurrences diverge,
    or within one tile of where additional occurrences begin. Edge cases are handled as in :func:`remove_repeats`.
    """
    text = utf8(text_column)
    with steps() as store_result:
        matches = store(
            _RepeatSearch(min_bytes, anchor_tiles, _find_all_occurrences)
            .over(_key_by_digest(documents, text))
            .distinct()
        )
        origins = matches.groupBy("passage").agg(F.min("start").alias("origin"))
        aligned_matches = store(
            lookup_join(matches, origins, ["passage"], "inner").withColumn(
                "shift", F.expr("start - origin")
            )
        )

        # Passages with the same layout occur in the same texts, at the same relative offsets.
        layout_hashes = [
            F.bit_xor(F.xxhash64(F.lit(seed), "key", "shift")) for seed in range(2)
        ]
        passages = aligned_matches.groupBy("passage", "origin", "length").agg(
            F.array(*layout_hashes).alias("layout")
        )
        occurrences = aligned_matches.select("passage", "key", "start").join(
            _merge_passage_chains(passages), "passage"
        )
        doc_ids = documents.select(
            F.col(id_column).alias("id"), _digest(text).alias("key")
        )
        return store_result(
            occurrences.join(doc_ids, "key").select(
                F.lower(F.hex("passage")).alias("group_id"),
                F.col("id").alias(id_column),
                "start",
                "length",
            )
        )


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    anchor_tiles: int
    report: MatchReporter

    def over(
        self,
        texts: DataFrame,
        depth: int = 0,
        per_text: Callable[[DataFrame], DataFrame] = lambda found: found,
    ) -> DataFrame:
        """Search a DataFrame of ``key`` and ``text``, returning the matches from ``report`` with their row's key.

        ``per_text`` can first aggregate the matches, which it receives keyed by the row id ``number``.
        """
        tiled_texts = store(
            self._tiled(texts, max(1, int(self.window * _CHOICE_SHARES[depth])))
        )
        keys = tiled_texts.select("number", "key")
        all_tiles = tiled_texts.select("number", F.inline("tiles"))
        anchor_stats = all_tiles.groupBy("anchor").agg(
            F.count("*").alias("count"),
            (F.min("content") != F.max("content")).alias("is_varied"),
        )
        candidates = store(
            lookup_join(
                all_tiles,
                anchor_stats.where("count > 1").drop("count"),
                ["anchor"],
                "inner",
            )
        )
        candidates = candidates.withColumn(
            "tile", _longs_to_binary("anchor", "content")
        )

        tiles_to_search = candidates.where("is_varied")
        tile_matches = self._within(
            store(_deduplicate_tiles(tiles_to_search, keys, texts)), depth
        ).withColumnRenamed("key", "tile")
        substring_matches = tiles_to_search.join(tile_matches, "tile").selectExpr(
            "number", "offset + start AS start", "length", "passage"
        )
        full_tile_matches = candidates.where("NOT is_varied").select(
            "number", "offset", "size", "tile"
        )
        return (
            per_text(substring_matches.union(full_tile_matches))
            .join(keys, "number")
            .drop("number")
        )

    def _tiled(self, texts: DataFrame, choices: int) -> DataFrame:
        tile_fn = partial(tile_texts, window=self.window, choices=choices)
        tiles = make_text_udf(
            texts.sparkSession, tile_fn, _TILES_TYPE, _TILING_SLICE_BYTES
        )("text")
        return texts.select("key", tiles.alias("tiles")).withColumn(
            "number", F.monotonically_increasing_id()
        )

    def _within(self, tiles: DataFrame, depth: int) -> DataFrame:
        """Find the matches in deduplicated tiles, recursing on skewed anchors."""
        skewed_anchors = store(
            tiles.groupBy("anchor")
            .count()
            .where(F.col("count") > self.anchor_tiles)
            .select("anchor")
        )
        if depth + 1 == len(_CHOICE_SHARES) or not skewed_anchors.count():
            return self._scan(tiles)
        # Two copies are enough to detect a repeated tile, however often it occurs.
        copies = F.explode(F.array_repeat("text", F.col("is_repeated").cast("int") + 1))
        skewed_tiles = store(
            tiles.join(skewed_anchors, "anchor", "left_semi").select(
                "key", copies.alias("text")
            )
        )
        return self._scan(
            tiles.join(skewed_anchors, "anchor", "left_anti")
        ).unionByName(self.over(skewed_tiles, depth + 1))

    def _scan(self, tiles: DataFrame) -> DataFrame:
        window, report = self.window, self.report

        def scan_batch(batch: pa.RecordBatch, _: np.ndarray) -> pa.RecordBatch:
            tile_ids, starts = enumerate_runs(
                np.diff(flatten_bytes(batch["text"])[1]) - window + 1
            )
            # Add each repeated tile's longest suffix twice so that the whole tile is reported as a repeat.
            repeated_ids = np.flatnonzero(batch["is_repeated"])
            suffixes = SuffixArray.build(
                batch["text"],
                np.append(tile_ids, repeated_ids),
                np.append(starts, np.zeros_like(repeated_ids)),
            )
            tile_ids, starts, lengths, passages = report(
                batch["text"], suffixes, window
            )
            keys = batch["key"].take(tile_ids)
            return pa.record_batch(
                {"key": keys, "start": starts, "length": lengths, "passage": passages}
            )

        return map_groups(tiles, "anchor", scan_batch, _MATCH_SCHEMA)


def tile_texts(texts: pa.Array, window: int, choices: int) -> pa.Array:
    """Split each text into tiles, returning their ``anchor`` and ``content`` hashes, ``offset`` and ``size``.

    A window's anchor starts at whichever of its first ``choices`` positions has the lowest hash (leftmost on ties),
    and is ``window - choices + 1`` bytes long.
    """
    data, bounds = flatten_bytes(texts)
    anchor_bytes = window - choices + 1
    # Pack the hash into the high bits and the position into the low bits, so a sliding minimum also gives the argmin.
    minimizers = (
        keep_first_bytes(uint64_windows(data)[:-1], anchor_bytes) * GOLDEN_RATIO
    )
    minimizers &= _LOW_32_MASK << 32
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    run_starts = np.union1d(run_bounds(minimizers), bounds[bounds < len(minimizers)])
    starts, ends = run_starts[:-1], run_starts[1:]
    text_ids = np.searchsorted(bounds, starts, side="right") - 1
    sizes = np.minimum(ends - 1 + window, bounds[text_ids + 1]) - starts
    starts, text_ids, sizes = (
        values[sizes >= window] for values in (starts, text_ids, sizes)
    )

    anchor_starts = (minimizers[starts] & _LOW_32_MASK).astype(np.int64)
    fields = {
        "anchor": _hash_byte_ranges(data, anchor_starts, anchor_starts + anchor_bytes),
        "content": _hash_byte_ranges(data, starts, starts + sizes),
        "offset": (starts - bounds[text_ids]).astype(np.int32),
        "size": sizes.astype(np.int32),
    }
    tile_bounds = np.searchsorted(text_ids, np.arange(len(bounds)))
    return pa.ListArray.from_arrays(
        tile_bounds, pa.record_batch(fields).to_struct_array()
    )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    raw = data.tobytes()
    hashes = [
        xxhash.xxh3_64_intdigest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_covered_spans(tiles: pa.Array, suffixes: SuffixArray, window: int):
    """Return the byte spans covered by maximal repeats in each tile."""
    match_lengths = np.zeros(len(suffixes.start), np.int64)
    for length, interval_start, interval_end in reversed(
        list(suffixes.maximal_repeats(window))
    ):
        match_lengths[interval_start:interval_end] = length

    (suffix_indices,) = match_lengths.nonzero()
    starts = suffixes.start[suffix_indices]
    tile_ids, starts, ends = _merge_spans(
        suffixes.string[suffix_indices], starts, starts + match_lengths[suffix_indices]
    )
    return tile_ids, starts, ends - starts, pa.nulls(len(tile_ids), pa.binary())


def _find_all_occurrences(tiles: pa.Array, suffixes: SuffixArray, window: int):
    """Return every occurrence of each maximal repeat, with a digest of its bytes."""
    lengths, interval_starts, interval_ends = (
        np.array(list(suffixes.maximal_repeats(window)), np.int64).reshape(-1, 3).T
    )
    tile_bytes = tiles.to_pylist()
    digests = [
        xxhash.xxh3_128_digest(tile_bytes[tile_id][start : start + length])
        for tile_id, start, length in zip(
            suffixes.string[interval_starts], suffixes.start[interval_starts], lengths
        )
    ]
    repeat_ids, offsets = enumerate_runs(interval_ends - interval_starts)
    suffix_indices = interval_starts[repeat_ids] + offsets
    return (
        suffixes.string[suffix_indices],
        suffixes.start[suffix_indices],
        lengths[repeat_ids],
        pa.array(digests, pa.binary()).take(repeat_ids),
    )


def _deduplicate_tiles(
    tiles: DataFrame, keys: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each distinct tile with its ``text``, extracted from an arbitrary occurrence."""
    distinct_tiles = tiles.groupBy("anchor", "content").agg(
        (F.count("*") > 1).alias("is_repeated"),
        *(F.first(name).alias(name) for name in ("number", "offset", "size")),
    )
    return (
        texts.dropDuplicates(["key"])
        .join(distinct_tiles.join(keys, "number"), "key")
        .select(
            "anchor",
            _longs_to_binary("anchor", "content").alias("key"),
            "is_repeated",
            F.substring("text", F.col("offset") + 1, F.col("size")).alias("text"),
        )
    )


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per group. Packing the group id into the high bits allows a single pass."""
    starts = np.sort(group_ids << 32 | starts)
    ends = np.sort(group_ids << 32 | ends)
    is_new_span = starts > np.append(-1, ends[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & _LOW_32_MASK, ends & _LOW_32_MASK


def _merge_spans_by_text(found: DataFrame) -> DataFrame:
    """Merge each text's matches into a ``spans`` array, whose size is bounded by the text length."""

    def merge_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        starts = batch["start"].to_numpy()
        text_ids, starts, ends = _merge_spans(
            enumerate_runs(np.diff(bounds))[0],
            starts,
            starts + batch["length"].to_numpy(),
        )
        spans = pa.ListArray.from_arrays(
            run_bounds(text_ids),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        return pa.record_batch(
            {"number": batch["number"].take(bounds[:-1]), "spans": spans}
        )

    schema = "number long, spans array<struct<start: long, end: long>>"
    return map_groups(
        found.select("number", "start", "length"),
        "number",
        merge_batch,
        schema,
        batch_rows=10_000,
    )


def _merge_passage_chains(passages: DataFrame) -> DataFrame:
    """Merge overlapping passages with the same layout, returning each chain's first ``passage`` and total ``length``."""
    layout_window = Window.partitionBy("layout").orderBy("origin", "passage")
    end = F.col("origin") + F.col("length")
    prev_max_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("opens", F.col("origin") > prev_max_end)
        .withColumn("chain", F.count_if("opens").over(layout_window))
        .groupBy("layout", "chain")
        .agg(
            F.min(F.struct("origin", "passage")).alias("first"), F.max(end).alias("end")
        )
        .selectExpr("first.passage", "end - first.origin AS length")
    )


def _key_by_digest(documents: DataFrame, text: Column) -> DataFrame:
    return documents.select(_digest(text).alias("key"), text.alias("text"))


def _digest(data: Column) -> Column:
    return _longs_to_binary(*(F.xxhash64(F.lit(seed), data) for seed in range(2)))


def _longs_to_binary(*columns: Column | str) -> Column:
    return F.concat(
        *(F.lpad(F.unhex(F.hex(column)), 8, F.lit(b"\0")) for column in columns)
    )


def _remove_spans(
    data: Column, spans: Column, adjust_offset: Callable[[Column, Column], Column]
) -> Column:
    """Return the bytes outside ``spans`` as a string, which Spark does not validate as UTF-8.

    ``adjust_offset`` is applied to each span boundary before slicing.
    """

    def concat_remaining(data: Column) -> Column:
        def adjust_boundaries(offsets: Column) -> Column:
            return F.transform(
                offsets, lambda offset: adjust_offset(data, offset.cast("int"))
            )

        starts = F.array_prepend(adjust_boundaries(spans["end"]), 0)
        ends = F.array_append(adjust_boundaries(spans["start"]), F.length(data))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "")

    return let(data, concat_remaining)


def _next_char_boundary(data: Column, offset: Column) -> Column:
    """Return the first UTF-8 character boundary at or after ``offset``."""
    continuation = F.regexp_extract(
        F.hex(F.substring(data, offset + 1, 3)), "^(?:[89AB].)*", 0
    )
    return offset + (F.length(continuation) / 2).cast("int")
