import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_binary_array,
    documents,
    get_physical_plan,
    generate_text,
    token_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows
from tillhouse.llm import token_counts
from tillhouse.llm.pretokens import PretokenEncoder, read_tokenizer
from tillhouse.llm.queries import document_token_counts
from tillhouse.llm.token_counts import (
    LengthTable,
    count_tokens,
    build_length_table,
    summarise,
)

# Fragments that the tokenizer's split pattern treats specially.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\x0b",
    "\x1c",
    "\x00",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    "a",
    "the",
    "s",
    "ll",
    "'",
    "'s",
    "7",
    "٣",
    ".",
    ",",
    "!?",
    "é",
    "\u0301",
    "中",
    "😀",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def encoder() -> PretokenEncoder:
    return PretokenEncoder(read_tokenizer(), cache_entries=64)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_pretoken_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(to_binary_array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(token_ids, texts)
    )


def test_length_table_matches_only_stored_keys():
    keys = [f"w{i}" for i in range(1000)] + ["a", "a\0", "b" * 23, "b" * 24]
    lengths = np.arange(len(keys)) % 23 + 1
    table = LengthTable.build(to_binary_array(keys), lengths)
    assert table.get(to_binary_array(keys)).tolist() == [*lengths[:-1], 0]
    assert not table.get(to_binary_array(["w1000", "a\0\0", "b" * 22, "\0"])).any()


@settings(max_examples=200, deadline=None, database=None)
@given(
    parts=st.lists(st.text("aaaabbcdefghij", max_size=30), min_size=1, max_size=8),
    entries=st.integers(1, 6),
)
def test_frequency_summary_respects_size_and_error_bounds(parts, entries):
    batches = [
        pa.record_batch(
            {"pretoken": to_binary_array(list(part)), "count": np.ones(len(part), int)}
        )
        for part in parts
    ]
    (summary,) = summarise(batches, entries)
    estimated = dict(zip(*summary.to_pydict().values()))
    exact = Counter("".join(parts))
    assert len(summary) <= entries
    assert all(
        0 <= n - estimated.get(item.encode(), 0) <= exact.total() / (entries + 1)
        for item, n in exact.items()
    )


def test_length_table_is_built_from_all_texts_and_handles_unseen_text(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "SUMMARIES_PER_TASK", 2)
    texts = [generate_text(40, seed) + " qzxqj" * 10 for seed in range(50)] + [
        generate_text(4000, "long") + " jqxzk" * 900,
        None,
        "",
    ]
    table = build_length_table(
        documents(spark, list(enumerate(texts))).repartition(5), entries=32
    )
    assert np.count_nonzero(table.lengths) <= 32
    assert table.get(to_binary_array([" qzxqj", " jqxzk"])).tolist() == [
        len(token_ids(" qzxqj")),
        len(token_ids(" jqxzk")),
    ]

    unseen_text = "unseen words, and qzxqj"
    (row,) = collect_rows(
        count_tokens(documents(spark, [(1, unseen_text)]), table=table)
    )
    assert row["n_tokens"] == len(token_ids(unseen_text))


def test_null_and_empty_texts_have_zero_tokens(spark):
    assert [
        row["n_tokens"]
        for row in collect_rows(count_tokens(documents(spark, [(1, None), (2, "")])))
    ] == [0, 0]


def test_counts_match_tokenizer(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "x <|endoftext|> y",
        " a" * 1024,
        " a" * 1025,
        "z" * 50_000,
        generate_text(150_000, 0),
    ]
    texts += [generate_text(200, seed) for seed in range(30)]
    rows = [*enumerate(texts), (9, texts[9]), (None, "no id")]
    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    counts = [
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        document_token_counts(spark, corpus_dir),
        [
            {"doc_id": doc_id, "n_bytes": size, "n_tokens": n, "over_limit": n > 1024}
            for doc_id, size, n in counts
        ],
    )


def test_plan_has_no_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(
        count_tokens(spark.read.parquet(f"{sample}/documents.parquet"))
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(count_tokens(documents(spark, [])))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
