"""Train a classifier on a size-limited sample of labelled documents."""

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.runtime import ship_library, steps, store, to_valid_utf8

Model = TypeVar("Model")


class TrainingExamples(NamedTuple):
    """Full document texts as bytes, with boolean labels (True for label 1)."""

    texts: pa.Array
    labels: np.ndarray


def fit_on_sample(
    train_fn: Callable[[TrainingExamples], Model],
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_documents: int,
    max_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Model:
    """Run ``train_fn`` on an executor with a labelled sample capped at ``max_documents`` and ``max_bytes`` of text.

    Sampling uses a hash of the id, so it is deterministic and only sampled texts are shuffled. Labels other than
    0 and 1, null ids and labels with no matching document are ignored. Null text is treated as empty. Identical
    texts are deduplicated, and conflicting labels for an id or a text resolve to 1.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    with steps():
        # At most ``max_documents`` rows remain, and only their sizes go through the single-partition window.
        unique_examples = store(
            texts.join(F.broadcast(sampled_labels), "id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumns({"draw": F.xxhash64("text"), "size": F.length("text")})
        )
        within_budget = (
            unique_examples.where(F.col("size") <= max_bytes)
            .select("draw", "size")
            .orderBy("draw")
            .limit(max_documents)
            .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
            .where(F.col("total") <= max_bytes)
        )
        return _train_on_executor(
            train_fn,
            unique_examples.join(F.broadcast(within_budget), "draw", "left_semi"),
        )


def _train_on_executor(
    train_fn: Callable[[TrainingExamples], Model], sample: DataFrame
) -> Model:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            rows = pa.concat_batches(rows)
            model = train_fn(
                TrainingExamples(rows["text"], rows["label"].to_numpy() == 1)
            )
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    ship_library(sample.sparkSession)
    results = (
        sample.coalesce(1)
        .sortWithinPartitions("draw")
        .mapInArrow(train_partition, "model binary")
        .collect()
    )
    return (
        pickle.loads(results[0].model)
        if results
        else train_fn(TrainingExamples(pa.array([], pa.binary()), np.zeros(0, bool)))
    )
