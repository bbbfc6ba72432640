from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    replace_random_words,
    generate_text,
    token_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import collect_rows
from tillhouse.session import materialize, create_literal_df

PASSAGE = generate_text(60, "passage")
CLEAN_DOCS = [
    (doc_id, generate_text(70, doc_id), "abc"[doc_id % 3]) for doc_id in range(150)
]
TOXIC_DOCS = [
    (
        doc_id,
        replace_random_words(generate_text(70, doc_id), 4, doc_id, TOXIC_WORDS),
        "a",
    )
    for doc_id in range(200, 240)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1], "b"),
    (301, replace_random_words(CLEAN_DOCS[1][1], 1, 1), "c"),
    CLEAN_DOCS[2],
]
SHARED_PASSAGE_DOCS = [
    (400, f"first<{PASSAGE}>é", "a"),
    (401, f"second[{PASSAGE}]", "a"),
    (402, f"{PASSAGE} {PASSAGE}", "a"),
]
EDGE_CASE_DOCS = [
    (500, None, "a"),
    (501, "", None),
    (None, "no id", "a"),
    (502, generate_text(5000, "long"), "c"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    overlapping_docs = [
        (doc_id, text + (generate_text(40, doc_id) if doc_id < 402 else ""), source)
        for doc_id, text, source in SHARED_PASSAGE_DOCS
    ]
    labels = [(row[0], 0) for row in CLEAN_DOCS[:120]] + [
        (row[0], 1) for row in TOXIC_DOCS[:30]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=with_conflicting_columns(
            documents(
                spark,
                CLEAN_DOCS
                + TOXIC_DOCS
                + DUPLICATE_DOCS
                + overlapping_docs
                + EDGE_CASE_DOCS,
            )
        ),
        labels=create_literal_df(spark, labels, "doc_id long, toxic int"),
    )


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(collect_rows(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = collect_rows(corpus_pipeline.run(spark, folder))
    raw, non_toxic, deduped, passage_deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_inputs
    )
    assert all(list(rows[0]) == list(stage_inputs[0][0]) for rows in stage_inputs)

    assert raw - non_toxic == Counter(row[0] for row in TOXIC_DOCS)
    assert non_toxic - deduped == Counter(row[0] for row in DUPLICATE_DOCS)
    assert deduped - passage_deduped == Counter([402])
    texts = {row["doc_id"]: row["text"] for row in stage_inputs[3]}
    assert texts[400] == f"first<>é{generate_text(40, 400)}" and all(
        texts[row[0]] == row[1] for row in CLEAN_DOCS + EDGE_CASE_DOCS
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_inputs[3] if row["text"]
    )
    assert (
        max(mixed.values()) == 2
        and mixed.keys() <= passage_deduped.keys()
        and mixed != passage_deduped
    )

    packed_tokens = Counter(
        token
        for piece in pieces
        for token in np.frombuffer(piece["ids"], "<u4").tolist()
    )
    assert packed_tokens == Counter(
        token for row in stage_inputs[4] for token in [*token_ids(row["text"]), 0]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert not collect_rows(stage(spark, materialize(documents(spark, [])), folder))
