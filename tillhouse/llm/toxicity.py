"""A toxicity classifier that feeds mean-pooled subword embeddings to a linear softmax layer.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), and Bojanowski et al., "Enriching Word
Vectors with Subword Information" (2017). Misspellings preserve most character n-grams, so the model tolerates them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import (
    GOLDEN_RATIO,
    sizes_to_bounds,
    unflatten_bytes,
    enumerate_runs,
    flatten_bytes,
    hash_spans,
    run_bounds,
    slices,
    make_text_udf,
    word_spans,
)
from tillhouse.llm.labelled import TrainingExamples
from tillhouse.llm.runtime import to_valid_utf8

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 23
TOXICITY_THRESHOLD = 0.5
# Smoothing term added to each text's word count when averaging, to stabilise the scores of very short texts.
NEUTRAL_WORDS = 20

_WORD_BOUNDARY = 0x20
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    A subword gets an embedding if it is at least ``least_lift`` times as frequent in toxic texts as in clean ones,
    using a lower bound with z-score ``confidence``. At most ``max_subwords`` are selected. All others map to the
    zero vector, which keeps the model small and prevents overfitting to rare words.
    """

    dimensions: int = 16
    max_subwords: int = 30_000
    least_lift: float = 4.0
    confidence: float = 2.5
    passes: int = 200
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


class _WordCounts(NamedTuple):
    """A batch's (``text``, ``word``, ``count``) rows, subword buckets per word, and text ``lengths`` in words."""

    text: np.ndarray
    word: np.ndarray
    count: np.ndarray
    bucket_word: np.ndarray
    bucket: np.ndarray
    lengths: np.ndarray


class _SubwordMatrix(NamedTuple):
    """A sparse COO matrix where ``share`` is the frequency of a ``subword`` in a ``text``, per hundred words."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier made up of the selected hash ``buckets`` (sorted), their ``embeddings``, and a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls, examples: TrainingExamples, config: TrainingConfig = TrainingConfig()
    ) -> "ToxicityModel":
        """Jointly fit the embeddings and softmax layer with full-batch Adam on the cross-entropy loss.

        If either class has no examples, no subwords are selected and every text gets the same score.
        """
        buckets = _select_predictive_buckets(examples, config)
        num_toxic = np.count_nonzero(examples.labels)
        num_clean = np.count_nonzero(~examples.labels)
        model = cls(
            buckets,
            np.zeros((len(buckets), config.dimensions)),
            np.random.default_rng(config.seed).normal(
                0, config.dimensions**-0.5, (config.dimensions, 2)
            ),
            np.log([num_clean + 1, num_toxic + 0.5]),
        )
        if not len(buckets):
            return model

        features = model._bags(examples.texts)
        parameters = [model.embeddings, model.output, model.bias]
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        for epoch in range(config.passes):
            learning_rate = config.learning_rate * (1 - epoch / config.passes)
            gradients = model._gradients(features, examples.labels, config.weight_decay)
            for parameter, (first_moment, second_moment), gradient in zip(
                parameters, moments, gradients
            ):
                first_moment += (gradient - first_moment) * max(0.1, 1 / (epoch + 1))
                second_moment += (gradient**2 - second_moment) * max(
                    0.01, 1 / (epoch + 1)
                )
                parameter -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self._probabilities(self._bags(texts), len(texts))

    def _probabilities(self, features: _SubwordMatrix, num_texts: int) -> np.ndarray:
        # Averaging and the output layer are both linear, so the embeddings can be projected before pooling.
        subword_logits = self.embeddings @ np.diff(self.output)[:, 0]
        logits = np.bincount(
            features.text, features.share * subword_logits[features.subword], num_texts
        ) + np.diff(self.bias)
        return (1 + np.tanh(logits / 2)) / 2

    def _gradients(
        self, features: _SubwordMatrix, labels: np.ndarray, weight_decay: float
    ) -> list[np.ndarray]:
        errors = (self._probabilities(features, len(labels)) - labels) / len(labels)
        class_signs = np.array([-1, 1])
        subword_grads = np.outer(
            np.bincount(
                features.subword,
                features.share * errors[features.text],
                len(self.buckets),
            ),
            class_signs,
        )
        return [
            subword_grads @ self.output.T + weight_decay * self.embeddings,
            self.embeddings.T @ subword_grads + weight_decay * self.output,
            errors.sum() * class_signs,
        ]

    def _bags(self, texts: pa.Array) -> _SubwordMatrix:
        has_embedding = np.zeros(2**BUCKET_BITS, bool)
        has_embedding[self.buckets] = True
        chunks, text_offset = [], 0
        for words in map(_count_words, slices(texts)):
            in_vocab = np.flatnonzero(has_embedding[words.bucket])
            in_vocab = in_vocab[np.argsort(words.bucket_word[in_vocab], kind="stable")]
            sizes = np.bincount(
                words.bucket_word[in_vocab], minlength=words.word.max(initial=0) + 1
            )
            row, position = enumerate_runs(sizes[words.word])
            subwords = np.searchsorted(self.buckets, words.bucket[in_vocab])[
                sizes_to_bounds(sizes)[words.word[row]] + position
            ]
            text_ids = words.text[row]
            chunks.append(
                (
                    text_offset + text_ids,
                    subwords,
                    100 * words.count[row] / (words.lengths[text_ids] + NEUTRAL_WORDS),
                )
            )
            text_offset += len(words.lengths)
        return _SubwordMatrix(*map(np.concatenate, zip(*chunks)))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    score_column: str = "score",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``score_column`` with each document's probability of being toxic. No shuffle is needed.

    The score depends only on the full text, so duplicate rows score the same and other columns may be null. Null or
    empty texts get the same low score as texts with no known subwords. Empty input gives an empty result.
    """
    return documents.withColumn(
        score_column, _toxicity_score(documents, model, text_column)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    return documents.where(_toxicity_score(documents, model, text_column) < threshold)


def _toxicity_score(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.score(texts)),
        "double",
    )
    return score_udf(to_valid_utf8(text_column))


def _select_predictive_buckets(
    examples: TrainingExamples, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets that get an embedding. Words count once per text to limit the effect of outlier texts."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    text_offset = 0
    for words in map(_count_words, slices(examples.texts)):
        is_toxic = examples.labels[text_offset + words.text]
        for class_counts, class_mask in zip(counts, (~is_toxic, is_toxic)):
            np.add.at(
                class_counts,
                words.bucket,
                np.bincount(words.word, class_mask).astype(np.int32)[words.bucket_word],
            )
        text_offset += len(words.lengths)

    # Lower bound of the Wilson score interval for the share of a bucket's occurrences that are toxic.
    candidates = np.flatnonzero(counts[1])
    (clean, toxic), z = counts[:, candidates].astype(np.float64), config.confidence
    lower_bound = (
        toxic + z**2 / 2 - z * np.sqrt(toxic * clean / (toxic + clean) + z**2 / 4)
    ) / (toxic + clean + z**2)
    lift = lower_bound / (1 - lower_bound) * counts[0].sum() / max(counts[1].sum(), 1)
    top_indices = np.argsort(-lift, kind="stable")[: config.max_subwords]
    return np.sort(candidates[top_indices[lift[top_indices] >= config.least_lift]])


def _count_words(texts: pa.Array) -> _WordCounts:
    data, bounds = flatten_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    in_word = _IS_WORD_BYTE.take(data)
    _, sizes, word_bounds = word_spans(in_word, bounds)
    words = unflatten_bytes(data[in_word], sizes_to_bounds(sizes)).dictionary_encode()
    lengths = np.diff(word_bounds)
    pairs = np.sort(
        np.repeat(np.arange(len(texts)) << 32, lengths) | words.indices.to_numpy()
    )
    runs = run_bounds(pairs)
    pairs = pairs[runs[:-1]]
    return _WordCounts(
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.diff(runs),
        *_hash_subwords(words.dictionary),
        lengths,
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, bucket) arrays for each whole word and its character n-grams, including boundary markers."""
    data, bounds = flatten_bytes(words)
    padded = np.insert(data, np.repeat(bounds, 2)[1:-1], _WORD_BOUNDARY)
    code_points = np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")
    char_word_ids = (np.cumsum(code_points == _WORD_BOUNDARY, dtype=np.int32) - 1) // 2

    word_ids = [np.arange(len(words), dtype=np.int32)]
    hashes = [hash_spans(data, bounds[:-1], np.diff(bounds))]
    rolling_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        rolling_hashes = (
            rolling_hashes[:-1] + code_points[length - 1 :]
        ) * GOLDEN_RATIO
        if length in NGRAM_LENGTHS:
            end_word_ids = char_word_ids[length - 1 :]
            is_within_word = char_word_ids[: len(end_word_ids)] == end_word_ids
            word_ids.append(end_word_ids[is_within_word])
            hashes.append(rolling_hashes[is_within_word])
    return np.concatenate(word_ids), (
        np.concatenate(hashes) >> (64 - BUCKET_BITS)
    ).view(np.int64)
