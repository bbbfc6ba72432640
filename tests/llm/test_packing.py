import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    token_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows, without
from tillhouse.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from tillhouse.llm.queries import best_fit_packing


def check_sequence_lengths(pieces: list[dict]) -> dict[int, int]:
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    return sizes


def test_splits_only_oversized_documents_and_packs_tightly(spark, tmp_path):
    texts = [None, "", " a" * 2047, " a" * 2048, " a" * 4095, generate_text(30_000, 0)]
    texts += [generate_text(i * 37 % 400, i) for i in range(150)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            metadata = {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": end - start,
            }
            expected.append(metadata | {"ids_crc32": zlib.crc32(ids[start:end])})

    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    actual = collect_rows(best_fit_packing(spark, corpus_dir))
    assert_rows_equal(without(actual, "sequence_id", "offset"), expected)
    sizes = check_sequence_lengths(actual).values()
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


def test_documents_round_trip_through_sharded_packing(spark):
    texts = [generate_text(i * 7 % 50, i) for i in range(200)]
    pieces_df = tokenize_pieces(documents(spark, enumerate(texts)), piece_tokens=64)
    packed_df = pack_pieces(pieces_df, BestFitPacker(tokens=64), shard_pieces=80)
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }

    actual = sorted(collect_rows(packed_df), key=lambda piece: piece["piece"])
    restored = defaultdict(list)
    for piece in actual:
        restored[piece["doc_id"]] += sequences[piece["sequence_id"]]["input_ids"][
            piece["offset"] :
        ][: piece["length"]]
    assert restored == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert check_sequence_lengths(actual) == {
        seq_id: sum(row["lengths"]) for seq_id, row in sequences.items()
    }
    assert len(sequences) <= 1.04 * sum(check_sequence_lengths(actual).values()) / 64
    assert_rows_equal(
        pack_pieces(
            pieces_df.repartition(2), BestFitPacker(tokens=64), shard_pieces=80
        ),
        actual,
    )


@pytest.mark.parametrize("rule", ["dot_product", "residual_norm"])
def test_sequences_respect_capacities_and_cannot_be_merged(rule):
    packer = BestFitPacker(
        tokens=100, documents=4, attention=3600, weights=(1, 1, 1), rule=rule
    )
    lengths = np.sort(
        np.random.default_rng(1).integers(1, packer.longest_piece + 1, 500)
    )[::-1]
    sequence_ids, _ = packer.place(lengths)
    usage = np.stack(
        [np.bincount(sequence_ids, lengths**power) for power in (1, 0, 2)], axis=1
    )
    assert (usage.max(axis=0) == packer.capacity).all()
    can_merge = (usage[:, None] + usage <= packer.capacity).all(axis=2)
    assert not np.triu(can_merge, 1).any()


@pytest.mark.parametrize("rule", ["dot_product", "residual_norm"])
def test_weights_determine_resource_priority(rule):
    lengths = np.array([90, 30, 30, 5])
    assert BestFitPacker(100, 3, weights=(1, 0, 0), rule=rule).place(lengths)[
        0
    ].tolist() == [0, 1, 1, 0]
    assert BestFitPacker(100, 3, weights=(0, 1, 0), rule=rule).place(lengths)[
        0
    ].tolist() == [0, 1, 1, 1]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="at most 10"):
        pack_pieces(spark.sql("SELECT 11 AS length"), BestFitPacker(attention=100))


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(pack_pieces(tokenize_pieces(documents(spark, []))))
