import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    to_binary_array,
    reference_components,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.tables import assert_rows_equal
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import near_duplicate_documents
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.session import create_literal_df


def shingles_of(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def expected_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[dict]:
    shingle_sets = [(doc_id, shingles_of(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(candidates, 2)
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    roots = reference_components((doc_id for doc_id, _ in rows), edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": roots[doc_id],
            "kept": roots[doc_id] == doc_id,
        }
        for doc_id, shingles in shingle_sets
    ]


def test_clusters_match_brute_force(spark, tmp_path):
    base_words = generate_text(104, "edge").split()
    long_text = generate_text(60_000, "long")
    chain = [generate_text(150, "chain")]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 2, step))
    texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É a",
        "é a",
        # The truncated texts share exactly 85 and 84 of the base text's 100 shingles.
        " ".join(base_words),
        " ".join(base_words[:89]),
        " ".join(base_words[-88:]),
        long_text,
        replace_random_words(long_text, 300, 1),
        long_text[: len(long_text) // 2],
        "a " * 9,
        "a " * 5,
        *chain[::2],
        *chain[1::2],
    ]
    rows = [
        *enumerate(texts, -3),
        (0, texts[3]),
        (None, texts[3]),
        (None, None),
        (90, "é a"),
        (90, "one two three"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    assert_rows_equal(
        near_duplicate_documents(spark, corpus_dir), expected_near_duplicates(rows, 85)
    )


def test_splitting_skewed_buckets_and_large_clusters_preserves_matches(spark):
    template = generate_text(120, "template")
    passage = generate_text(70, "passage")
    outliers = [replace_random_words(template, 5, f"far {i}") for i in range(12)]
    overlapping = [f"{passage} {generate_text(45, i)}" for i in range(50)]
    texts = (
        [replace_random_words(template, i % 3, i) for i in range(60)]
        + outliers
        + overlapping
    )
    texts += [
        replace_random_words(text, 1, i)
        for i, text in enumerate(outliers + overlapping[:15])
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), bucket_rows=3, block_bytes=8000),
        expected_near_duplicates(rows, 80),
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(100, 1)
    rows = [
        (2, text),
        (1, replace_random_words(text, 1, 1)),
        (3, "x"),
        (3, "x"),
        (4, None),
        (5, None),
        (None, text),
    ]
    expected = [rows[1], *rows[3:]]
    actual_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(actual_df, with_conflicting_columns(documents(spark, expected)))


def test_signatures_estimate_jaccard_similarity():
    config = SimilarityConfig(hashes=1000)
    text = generate_text(2000, 1)
    texts = [text, replace_random_words(text, 100, 1)]
    signature_x, signature_y = map(
        config.signature, config.shingle_sets(to_binary_array(texts))
    )
    x, y = map(shingles_of, texts)
    assert (signature_x == signature_y).mean() == pytest.approx(
        len(x & y) / len(x | y), abs=0.05
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
        (200, 100),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        create_literal_df(spark, [*edges, (None, 7)], "a long, b long")
    )
    assert_rows_equal(
        actual_df,
        [
            {"node": node, "component": root}
            for node, root in expected.items()
            if node != root
        ],
    )
