import os
import zlib
from copy import copy

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    TOXIC_WORDS,
    to_binary_array,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows, read_source_rows
from tillhouse.llm.labelled import TrainingExamples, fit_on_sample
from tillhouse.llm.quality_neighbours import NeighbourModel
from tillhouse.llm.queries import quality_scores, toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.session import create_literal_df

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_score"),
    [(toxicity_scores, "toxic", 0, 5, 0.5), (quality_scores, "quality", 2, 4, 0.7)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, label, fold, folds, least_score
):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    actual = collect_rows(query(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in actual
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= least_score)
        for row in actual
    )
    labels = {
        row["doc_id"]: row[label] for row in read_source_rows(corpus_dir, "labels")
    }
    for class_id in (0, 1):
        predictions = [
            row["predicted"]
            for row in actual
            if row["held_out"] and labels.get(row["doc_id"]) == class_id
        ]
        assert predictions.count(class_id) >= 0.8 * len(predictions) > 0

    flipped_label = F.expr(
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    flipped_corpus_dir = write_corpus(
        tmp_path,
        labels=spark.read.parquet(f"{corpus_dir}/labels.parquet").withColumn(
            label, flipped_label
        ),
        documents=spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
            "doc_id", "text"
        ),
    )
    assert_rows_equal(query(spark, flipped_corpus_dir), actual)


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_scores_edge_case_rows(spark, tmp_path, query):
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, generate_text(200_000, 1)),
        (5, "a b"),
        (5, "a b"),
        (None, "a b"),
    ]
    label_rows = [
        (1, 1, 1),
        (3, None, None),
        (5, 1, 0),
        (5, 0, 0),
        (None, 1, 1),
        (77, 0, 1),
    ]
    labels_df = create_literal_df(spark, label_rows, LABEL_SCHEMA)
    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_rows(
        query(spark, write_corpus(tmp_path, documents=docs, labels=labels_df))
    )
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= row["score"] <= 1 and row["held_out"] is not None for row in actual
    )
    assert scores[1] == scores[2] and scores[5] == scores[None]
    assert not collect_rows(
        query(
            spark,
            write_corpus(tmp_path, documents=docs.limit(0), labels=labels_df.limit(0)),
        )
    )


def test_detects_unseen_misspellings_and_toxicity_at_end_of_long_text():
    clean = [generate_text(60, seed) for seed in range(300)]
    toxic = [
        replace_random_words(generate_text(60, -seed), 3, seed, TOXIC_WORDS)
        for seed in range(1, 60)
    ]
    model = ToxicityModel.train(
        TrainingExamples(to_binary_array(clean + toxic), np.arange(359) >= 300)
    )
    # Misspellings of the synthetic toxic words.
    misspelt = replace_random_words(
        generate_text(60, "new"), 6, 1, ["Grobnitzz", "zurgwa1t", "BLIXFARBS!"]
    )
    toxic_at_end = f"{generate_text(20_000, 'late')} {' '.join(TOXIC_WORDS * 400)}"
    assert (
        model.score(
            to_binary_array([misspelt, toxic_at_end, generate_text(60, "new"), ""])
        )
        >= 0.5
    ).tolist() == [True, True, False, False]


def test_knn_scores_match_brute_force():
    texts = [generate_text(30 + i % 40, i) for i in range(400)]
    labels = np.random.default_rng(1).random(100) < 0.5
    model = NeighbourModel.train(
        TrainingExamples(to_binary_array(texts[:100]), labels),
        dimensions=12,
        neighbours=5,
    )
    expected = []
    for vector in model.embed(to_binary_array(texts)):
        neighbours = sorted(zip(model.vectors @ vector, labels), reverse=True)[:5]
        weights = [cosine / (1.01 - cosine) ** 2 for cosine, _ in neighbours]
        expected.append(np.average([label for _, label in neighbours], weights=weights))
    assert model.score(to_binary_array(texts)) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("kind", [ToxicityModel, NeighbourModel])
def test_model_without_training_examples_predicts_negative_class(kind):
    model = kind.train(TrainingExamples(to_binary_array([]), np.zeros(0, bool)))
    assert (model.score(to_binary_array(["", "some words"])) < 0.5).all()
    assert model.score(to_binary_array([""])) < 0.5


def test_training_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)])
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2, 0) for doc_id in range(1000)], LABEL_SCHEMA
    )
    assert len(fit_on_sample(copy, docs, labels_df, "quality", 30, 10_000).texts) == 30
    examples = fit_on_sample(copy, docs, labels_df, "quality", 30, 125)
    assert [
        int(text) % 2 for text in examples.texts.to_pylist()
    ] == examples.labels.tolist()
    assert len(examples.labels) == 12
