"""Pack tokenized documents into training sequences with best-fit vector bin packing.

Documents are split only when they exceed the sequence length, as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Sequences are chosen as in Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sizes_to_bounds,
    unflatten_bytes,
    enumerate_runs,
    flatten_bytes,
    make_text_udf,
)
from tillhouse.llm.pretokens import ID_TYPE, SharedTokenizer, read_tokenizer
from tillhouse.llm.runtime import ship_library, store, to_valid_utf8
from tillhouse.operators.ranking import with_row_number

SEQUENCE_TOKENS = 2048
_ENCODING_SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class BestFitPacker:
    """Assigns pieces to sequences under per-sequence capacity limits.

    A piece of n tokens consumes n ``tokens``, one ``documents`` slot and n**2 of the ``attention`` budget, which
    defaults to the cost of one full-length piece. Each resource is normalized by its capacity and scaled by
    ``weights``. Among the sequences with enough of all three, ``residual_norm`` picks the one left with the least
    remaining capacity, and ``dot_product`` picks the one whose load best aligns with the piece's demand.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: Literal["residual_norm", "dot_product"] = "dot_product"

    def __post_init__(self):
        if self.rule not in ("residual_norm", "dot_product") or self.capacity.min() < 1:
            raise ValueError(f"unknown rule or empty capacity in {self}")

    @property
    def capacity(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.float64)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(int(self.capacity[2])))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces in input order and return the sequence id and token offset of each."""
        capacity = self.capacity
        scale = np.array(self.weights) / capacity**2
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        # Only the first ``n_open`` columns are in use: the sequences that can still fit the smallest piece.
        remaining = np.empty((3, len(lengths)))
        open_ids = np.empty(len(lengths), np.int64)
        min_demand = _resource_demand(lengths.min(initial=self.tokens))
        n_open = n_sequences = 0
        for piece_idx, length in enumerate(lengths.tolist()):
            demand = _resource_demand(length)
            slot = self._choose(remaining[:, :n_open], demand, scale)
            if slot is None:
                slot = n_open
                remaining[:, slot], open_ids[slot] = capacity, n_sequences
                n_open, n_sequences = n_open + 1, n_sequences + 1
            sequence_ids[piece_idx], offsets[piece_idx] = (
                open_ids[slot],
                self.tokens - remaining[0, slot],
            )
            remaining[:, slot] -= demand
            if (remaining[:, slot] < min_demand).any():
                n_open -= 1
                remaining[:, slot], open_ids[slot] = (
                    remaining[:, n_open],
                    open_ids[n_open],
                )
        return sequence_ids, offsets

    def _choose(
        self, remaining: np.ndarray, demand: np.ndarray, scale: np.ndarray
    ) -> int | None:
        (feasible,) = (
            (remaining[0] >= demand[0])
            & (remaining[1] >= demand[1])
            & (remaining[2] >= demand[2])
        ).nonzero()
        if not len(feasible):
            return None
        candidates = remaining.take(feasible, axis=1)
        if self.rule == "dot_product":
            return feasible[((scale * demand) @ candidates).argmin()]
        return feasible[(scale @ (candidates - demand[:, None]) ** 2).argmin()]


def _resource_demand(length: int) -> np.ndarray:
    return np.array([length, 1, length * length], np.float64)


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    piece_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: document id, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to each document. Documents longer than ``piece_tokens`` are split so that the first
    piece holds the remainder and the rest are full length. ``ids`` holds little-endian 32-bit integers.

    Null or empty text produces only the EOS token, and long texts are never truncated. Duplicate rows and rows with
    null ids each get their own pieces. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        SharedTokenizer(read_tokenizer(tokenizer_path))
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, bounds = tokenizer.value.encoder.encode(texts)
        ids = np.insert(ids, bounds[1:], eos_token_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // piece_tokens)
        doc_idx, piece_idx = enumerate_runs(piece_counts)
        end = (
            doc_lengths[doc_idx]
            - (piece_counts[doc_idx] - 1 - piece_idx) * piece_tokens
        )
        start = np.maximum(end - piece_tokens, 0)
        id_bytes = unflatten_bytes(
            ids, sizes_to_bounds(end - start) * ID_TYPE.itemsize
        ).cast(pa.binary())
        fields = {
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": id_bytes,
        }
        return pa.ListArray.from_arrays(
            sizes_to_bounds(piece_counts), pa.record_batch(fields).to_struct_array()
        )

    return_type = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    pieces = make_text_udf(
        spark, tokenize_and_split, return_type, _ENCODING_SLICE_BYTES
    )(F.col("text"))
    return (
        documents.select(
            F.col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
        )
        .select("id", pieces.alias("pieces"))
        .select(F.col("id").alias(id_column), F.inline("pieces"))
    )


def pack_pieces(
    pieces: DataFrame,
    packer: BestFitPacker = BestFitPacker(),
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    Pieces are sorted by descending length and assigned round-robin to shards of at most ``shard_pieces``. Every shard
    gets the same length distribution, so packing is nearly as tight as a single global pass. Only lengths are
    shuffled to the shards.

    Ties are broken by a row hash, so results are deterministic. Duplicate rows are packed separately, and null
    lengths count as zero. Raises ``ValueError`` if a piece exceeds ``packer.longest_piece``, so split documents at
    that length first. Empty input returns an empty DataFrame.
    """
    ship_library(pieces.sparkSession)
    length = F.coalesce("length", F.lit(0)).cast("long")
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), length.alias("length")
    )
    with_row_ids = store(
        rows.withColumns(
            {"tie": F.xxhash64("row"), "address": F.monotonically_increasing_id()}
        )
    )
    n_pieces, max_length = with_row_ids.select(F.count("*"), F.max("length")).first()
    if n_pieces and max_length > packer.longest_piece:
        raise ValueError(
            f"a piece has {max_length} tokens, but at most {packer.longest_piece} fit a sequence"
        )
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        local_ids, offsets = packer.place(shard["length"].to_numpy())
        sequence_ids = local_ids * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                "address": shard["address"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    assignments = (
        with_row_number(
            with_row_ids.drop("row"), "rank", [F.desc("length"), "tie", "address"]
        )
        .select("address", "length", "rank", (F.col("rank") % n_shards).alias("shard"))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "address long, sequence_id long, offset long")
    )
    return with_row_ids.join(assignments, "address").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training example per ``sequence_id``, with ``input_ids`` and piece ``lengths`` for attention masking."""

    def unpack_token_ids(sequence_bytes: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(sequence_bytes)
        return pa.ListArray.from_arrays(
            bounds // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
        )

    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sort_array(F.collect_list(F.struct("offset", "length")))["length"].alias(
            "lengths"
        ),
    )
    input_ids = make_text_udf(
        packed_pieces.sparkSession, unpack_token_ids, "array<int>"
    )(F.col("ids"))
    return sequences.select("sequence_id", input_ids.alias("input_ids"), "lengths")
