"""A similarity-weighted k-nearest-neighbours quality classifier over latent semantic analysis (LSA) embeddings.

The embeddings follow Deerwester et al., "Indexing by Latent Semantic Analysis" (1990). Quality depends on formatting
as much as on topic, so each word contributes two terms: its hash and its word shape.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    flatten_bytes,
    hash_spans,
    is_space,
    slices,
    make_text_udf,
    word_spans,
)
from tillhouse.llm.labelled import TrainingExamples
from tillhouse.llm.runtime import to_valid_utf8

WORD_TERMS = 768
TEXTS_PER_BLOCK = 256

# A word shape is a bitmask: one bit per character class present, plus one if the word repeats the previous word.
_CHARACTER_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    ".,;:'\"()-",
    "!?",
    "#*$%&@^~+=",
    "|<>[]{}/\\_`",
)
_REPEAT_BIT = len(_CHARACTER_CLASSES)
_SHAPE_BITS = np.array(
    [
        sum((chr(byte) in chars) << bit for bit, chars in enumerate(_CHARACTER_CLASSES))
        for byte in range(256)
    ],
    np.uint8,
)
TOTAL_TERMS = WORD_TERMS + 2 ** (_REPEAT_BIT + 1)


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model holding the LSA ``projection`` matrix and the training examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def train(
        cls, examples: TrainingExamples, dimensions: int = 32, neighbours: int = 7
    ) -> "NeighbourModel":
        """Compute the top LSA components of the examples' TF-IDF vectors and project the examples onto them."""
        tf = np.concatenate(
            [
                np.zeros((0, TOTAL_TERMS), np.float32),
                *map(_term_weights, _iter_blocks(examples.texts)),
            ]
        )
        idf = 1 + np.log(
            (1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)), dtype=np.float32
        )
        tfidf = _l2_normalize(tf * idf)
        components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
        return cls(
            idf[:, None] * components,
            _l2_normalize(tfidf @ components),
            examples.labels,
            neighbours,
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalized embedding of each text, or a zero vector if it has no words."""
        return _l2_normalize(_term_weights(texts) @ self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted fraction of each text's nearest neighbours that have label 1."""
        return np.concatenate(
            [
                self._vote(self.embed(block) @ self.vectors.T)
                for block in _iter_blocks(texts)
            ]
        )

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(similarities))
        votes = np.zeros((2, len(similarities)))
        # For small k, repeated argmax is faster than argpartition.
        for _ in range(min(self.neighbours, len(self.labels))):
            nearest = similarities.argmax(axis=1)
            votes[self.labels[nearest].astype(int), row_indices] += _vote_weight(
                similarities[row_indices, nearest]
            )
            similarities[row_indices, nearest] = -1
        return np.divide(
            votes[1],
            votes.sum(axis=0),
            out=np.zeros(len(row_indices)),
            where=votes[1] > 0,
        )


def score_quality(
    documents: DataFrame,
    model: NeighbourModel,
    score_column: str = "score",
    text_column: str = "text",
) -> DataFrame:
    """Add or overwrite ``score_column`` with a quality score from 0 to 1, without a shuffle.

    The model is broadcast (its size is bounded by the training sample), and each document is compared with every
    training example. Ties between neighbours are broken by sample order. The score depends only on the full text,
    so duplicate rows get the same score and other columns may be null. Null texts, empty texts and texts with no
    similar example score 0. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    return documents.withColumn(score_column, score_udf(to_valid_utf8(text_column)))


def _vote_weight(similarities: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to vote weights: zero when non-positive, rising steeply as they approach 1."""
    return np.maximum(similarities, 0) / (1.01 - similarities) ** 2


def _iter_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    for batch in slices(texts):
        for start in range(0, len(batch), TEXTS_PER_BLOCK):
            yield batch[start : start + TEXTS_PER_BLOCK]


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix of square-root-scaled term counts."""
    data, bounds = flatten_bytes(texts)
    starts, lengths, word_bounds = word_spans(~is_space(data), bounds)
    hashes = hash_spans(data, starts, lengths)
    row_offsets = np.repeat(np.arange(len(texts)) * TOTAL_TERMS, np.diff(word_bounds))
    word_shapes = np.bitwise_or.reduceat(_SHAPE_BITS.take(data), starts).astype(
        np.int64
    )
    word_shapes[1:] |= (
        (hashes[1:] == hashes[:-1]) & (row_offsets[1:] == row_offsets[:-1])
    ) << _REPEAT_BIT
    flat_indices = np.concatenate(
        [
            row_offsets + (hashes % WORD_TERMS).astype(np.int64),
            row_offsets + WORD_TERMS + word_shapes,
        ]
    )
    return np.sqrt(
        np.bincount(flat_indices, minlength=len(texts) * TOTAL_TERMS), dtype=np.float32
    ).reshape(-1, TOTAL_TERMS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-30)[
        :, None
    ]
    return vectors
