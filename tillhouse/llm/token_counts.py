"""Exact token counts using a two-tier map-side lookup.

The first tier is built from Misra-Gries summaries, merged as in Agarwal et al., "Mergeable Summaries" (2012).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sizes_to_bounds,
    uint64_windows,
    keep_first_bytes,
    flatten_bytes,
    mix64,
    slices,
    make_text_udf,
)
from tillhouse.llm.pretokens import (
    ID_TYPE,
    PretokenEncoder,
    SharedTokenizer,
    read_tokenizer,
)
from tillhouse.llm.runtime import ship_library, steps, store, to_valid_utf8

KEY_WORDS = 3
MAX_KEY_BYTES = 8 * KEY_WORDS - 1
TABLE_ENTRIES = 2**17
SUMMARIES_PER_TASK = 64

# A task buffers this multiple of the summary capacity before merging.
_SUMMARY_SLACK = 4
_COUNTS_SCHEMA = "pretoken binary, count long"


@dataclass(frozen=True)
class LengthTable:
    """An open-addressing hash table mapping short pre-tokens to token counts, using 25 bytes per slot.

    Keys store the pre-token's bytes and length, so hash collisions cannot cause false hits. Zero marks an empty slot.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, pretokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct ``pretokens``, skipping any too long for a key. The load factor is at most 0.5."""
        capacity = 2 * len(pretokens) + 1
        table = cls(
            np.zeros((capacity, KEY_WORDS), np.uint64), np.zeros(capacity, np.uint8)
        )
        pending, keys, slots = table._probes(pretokens)
        while len(pending):
            can_insert = np.zeros(len(pending), bool)
            can_insert[np.unique(slots, return_index=True)[1]] = True
            can_insert &= table.lengths[slots] == 0
            table.keys[slots[can_insert]] = keys[can_insert]
            table.lengths[slots[can_insert]] = lengths[pending[can_insert]]
            pending = pending[~can_insert]
            keys = keys[~can_insert]
            slots = (slots[~can_insert] + 1) % capacity
        return table

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or zero if it is not in the table."""
        token_counts = np.zeros(len(pretokens), np.int64)
        pending, keys, slots = self._probes(pretokens)
        while len(pending):
            is_hit = (self.keys[slots] == keys).all(axis=1)
            token_counts[pending[is_hit]] = self.lengths[slots[is_hit]]
            keep_probing = ~is_hit & (self.lengths[slots] != 0)
            pending = pending[keep_probing]
            keys = keys[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self.lengths)
        return token_counts

    def _probes(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, packed keys and initial probe slots of the pre-tokens that fit in a key."""
        data, bounds = flatten_bytes(pretokens)
        indices = np.flatnonzero(np.diff(bounds) <= MAX_KEY_BYTES)
        starts = bounds[indices, None]
        ends = bounds[indices + 1, None]
        positions = starts + 8 * np.arange(KEY_WORDS)
        keys = keep_first_bytes(
            uint64_windows(data)[np.minimum(positions, ends)], ends - positions
        )
        keys[:, -1:] |= (ends - starts).astype(np.uint64) << 56
        hashes = np.zeros(len(indices), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes ^ word)
        return indices, keys, (hashes % len(self.lengths)).astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    table: LengthTable | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes`` and ``n_tokens``, without added tokens or truncation.

    The first tier is a broadcast hash ``table`` of token counts for frequent pre-tokens. Misses are encoded on
    demand through a per-worker cache. No shuffle is needed. By default the table is built in an initial pass over
    all documents. Passing one that :func:`build_length_table` built with the same tokenizer skips that pass and
    gives the same counts regardless of the corpus it was built from.

    Null or empty texts have zero bytes and tokens, and texts of any length are counted in full. A special token's
    string counts as that token. Duplicate rows and null ids get no special handling, other columns are ignored,
    and empty input gives an empty result.
    """
    spark = documents.sparkSession
    text = to_valid_utf8(text_column)
    tokenizer = spark.sparkContext.broadcast(
        SharedTokenizer(read_tokenizer(tokenizer_path))
    )
    broadcast_table = spark.sparkContext.broadcast(
        table or build_length_table(documents, tokenizer_path, text_column=text_column)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.value.encoder
        pretokens, bounds = encoder.split(texts)
        lengths = broadcast_table.value.get(pretokens.dictionary)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = _encoded_lengths(encoder, pretokens.dictionary.take(misses))
        return pa.array(
            np.diff(sizes_to_bounds(lengths[pretokens.indices.to_numpy()])[bounds])
        )

    n_tokens = make_text_udf(spark, count_batch_tokens, "long")(text)
    return documents.select(
        id_column,
        F.length(text).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def build_length_table(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    entries: int = TABLE_ENTRIES,
    text_column: str = "text",
) -> LengthTable:
    """Build a lookup table of at most ``entries`` frequent pre-tokens from the full text of all ``documents``.

    Among pre-tokens that fit in a key, any with a relative frequency above 1 / (``entries`` + 1) is included.
    Each task summarises its own texts. The summaries are tree-merged through shared storage, without a shuffle,
    and only the final one is collected. Null texts are ignored, and empty input gives an empty table.
    """
    spark = documents.sparkSession
    ship_library(spark)
    definition = read_tokenizer(tokenizer_path)
    tokenizer = spark.sparkContext.broadcast(SharedTokenizer(definition))
    summarise_counts = partial(summarise, entries=entries)
    texts = documents.select(to_valid_utf8(text_column).alias("text"))
    with steps():
        summaries = store(
            texts.mapInArrow(
                lambda batches: summarise_counts(_count_pretokens(batches, tokenizer)),
                _COUNTS_SCHEMA,
            )
        )
        num_tasks = len(summaries.inputFiles())
        while (num_tasks := math.ceil(num_tasks / SUMMARIES_PER_TASK)) > 1:
            summaries = store(
                summaries.coalesce(num_tasks).mapInArrow(
                    summarise_counts, _COUNTS_SCHEMA
                )
            )
        frequent_pretokens = (
            summaries.coalesce(1)
            .mapInArrow(summarise_counts, _COUNTS_SCHEMA)
            .toArrow()["pretoken"]
            .combine_chunks()
        )
    return LengthTable.build(
        frequent_pretokens,
        _encoded_lengths(PretokenEncoder(definition), frequent_pretokens),
    )


def summarise(
    tallies: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    """Reduce (``pretoken``, ``count``) batches to one Misra-Gries summary of at most ``entries`` rows."""
    buffer, buffered_rows = [], 0
    for batch in tallies:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows > _SUMMARY_SLACK * entries:
            buffer = [_merge_frequency_summaries(buffer, entries)]
            buffered_rows = len(buffer[0])
    if buffer:
        yield _merge_frequency_summaries(buffer, entries)


def _merge_frequency_summaries(
    tallies: list[pa.RecordBatch], entries: int
) -> pa.RecordBatch:
    """Sum counts per pre-token, subtract the (``entries`` + 1)-th largest if any, and keep the positive counts."""
    combined = pa.concat_batches(tallies)
    distinct = combined["pretoken"].dictionary_encode()
    counts = np.bincount(
        distinct.indices.to_numpy(), combined["count"].to_numpy()
    ).astype(np.int64)
    if len(counts) > entries:
        counts -= np.partition(counts, -entries - 1)[-entries - 1]
    return pa.record_batch({"pretoken": distinct.dictionary, "count": counts}).filter(
        counts > 0
    )


def _count_pretokens(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield pre-token frequencies for each slice of texts, skipping pre-tokens too long for a key."""
    for batch in batches:
        for texts in slices(batch["text"]):
            pretokens, _ = tokenizer.value.encoder.split(texts)
            distinct = pretokens.dictionary
            counts = np.bincount(pretokens.indices.to_numpy())
            fits_in_key = np.diff(flatten_bytes(distinct)[1]) <= MAX_KEY_BYTES
            yield pa.record_batch(
                {"pretoken": distinct.cast(pa.binary()), "count": counts}
            ).filter(fits_in_key)


def _encoded_lengths(encoder: PretokenEncoder, pretokens: pa.Array) -> np.ndarray:
    return (
        np.diff(flatten_bytes(encoder.encode_pretokens(pretokens))[1])
        // ID_TYPE.itemsize
    )
