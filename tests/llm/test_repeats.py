import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_binary_array,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows
from tillhouse.llm.batches import enumerate_runs
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.repeats import remove_repeats, find_repeat_groups, tile_texts
from tillhouse.llm.suffix_array import SuffixArray

SHORT_TEXTS = st.lists(st.text("ab\0", min_size=1, max_size=30), min_size=1, max_size=4)


def expected_repeat_spans(
    texts: list[bytes], window: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


@settings(max_examples=200, deadline=None, database=None)
@given(SHORT_TEXTS)
def test_maximal_repeats_match_brute_force(texts):
    occurrences = defaultdict(set)
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                occurrences[text[start:end]].add((index, start))

    def can_extend(positions: set, offset: int) -> bool:
        adjacent_chars = {
            texts[n][start + offset] if 0 <= start + offset < len(texts[n]) else None
            for n, start in positions
        }
        return len(adjacent_chars) == 1 and None not in adjacent_chars

    expected = [
        (len(substring), sorted(positions))
        for substring, positions in occurrences.items()
        if len(positions) > 1
        and not can_extend(positions, -1)
        and not can_extend(positions, len(substring))
    ]
    suffixes = SuffixArray.build(
        to_binary_array(texts), *enumerate_runs(np.array([len(text) for text in texts]))
    )
    entries = list(zip(suffixes.string.tolist(), suffixes.start.tolist()))
    actual = [
        (length, sorted(entries[lo:hi]))
        for length, lo, hi in suffixes.maximal_repeats(2)
    ]
    assert sorted(actual) == sorted(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4), st.integers(1, 6))
def test_each_window_maps_to_one_tile_with_content_defined_anchor(
    texts, anchor_choices
):
    anchors = {}
    for text, tiles in zip(
        texts,
        tile_texts(to_binary_array(texts), 6, anchor_choices).to_pylist(),
        strict=True,
    ):
        windows = [
            (tile["offset"] + step, tile["anchor"])
            for tile in tiles
            for step in range(tile["size"] - 5)
        ]
        assert [start for start, _ in windows] == list(range(len(text) - 5))
        assert all(
            anchors.setdefault(text[start : start + 6], anchor) == anchor
            for start, anchor in windows
        )


def test_removal_matches_brute_force(spark, tmp_path):
    digits = "".join(random.Random(1).choices("0123456789", k=1000))
    long_text = generate_text(40_000, "long")
    base_text = generate_text(400, "base")
    texts = [
        None,
        "",
        "short",
        "short",
        f"a{digits[:200]}b",
        f"c{digits[:200]}",
        f"a{digits[300:499]}b",
        f"c{digits[300:499]}d",
        digits[600:750],
        digits[750:900],
        digits[600:900],
        "y" * 200,
        "z" * 201,
        "ab" * 3000,
        f"é{base_text[:300]}é",
        long_text,
        f"start {long_text[5000:9000]} end",
        *(replace_random_words(base_text, i, i) for i in range(12)),
    ]
    rows = [
        *enumerate(texts),
        (99, generate_text(60, 1)),
        (99, generate_text(60, 1)),
        (99, generate_text(60, 2)),
        (None, long_text[-300:]),
    ]
    encoded = [(text or "").encode() for _, text in rows]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(remove_spans(text, spans)).hexdigest(),
        }
        for (doc_id, _), text, spans in zip(
            rows, encoded, expected_repeat_spans(encoded, 200)
        )
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    assert_rows_equal(repeated_passages(spark, corpus_dir), expected)


def test_removal_handles_skewed_anchors_and_multibyte_characters(spark):
    rng = random.Random(1)
    line = generate_text(4, "line")[:25]
    passage = generate_text(12, "passage")

    def generate_noise() -> str:
        return "".join(rng.choices("éèũ©€😀ab", k=rng.randint(0, 12)))

    texts = [
        generate_noise() + rng.choice([line, passage]) + generate_noise()
        for _ in range(120)
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_rows(
        remove_repeats(docs, min_bytes=34, anchor_tiles=3).orderBy("doc_id")
    )
    for row, text, spans in zip(
        actual,
        texts,
        expected_repeat_spans([text.encode() for text in texts], 34),
        strict=True,
    ):
        offsets = [len(text[:index].encode()) for index in range(len(text))]
        kept_chars = [
            c
            for c, offset in zip(text, offsets)
            if not any(start <= offset < end for start, end in spans)
        ]
        assert [(span["start"], span["end"]) for span in row["removed_spans"]] == spans
        assert (row["kept_bytes"], row["kept_text"]) == (
            remove_spans(text.encode(), spans),
            "".join(kept_chars),
        )
        assert row["key"] == row["spans"] == "clash"


def test_repeat_group_lists_all_occurrences_of_full_passage(spark):
    passage_a = generate_text(150, 1)
    passage_b = generate_text(40, 2)
    texts = [
        f"1{passage_a}2",
        f"33{passage_a}4{passage_b}5",
        f"{passage_b}6{passage_b}",
        passage_a,
        generate_text(80, 3),
        None,
    ]
    groups = defaultdict(set)
    for row in collect_rows(find_repeat_groups(documents(spark, enumerate(texts)))):
        groups[row["group_id"]].add((row["doc_id"], row["start"], row["length"]))
    expected = [
        {
            (doc_id, match.start(), len(match[0]))
            for doc_id, text in enumerate(texts[:-1])
            for match in re.finditer(passage.encode(), text.encode())
        }
        for passage in (passage_a, passage_b)
    ]
    assert sorted(groups.values(), key=min) == expected
