"""A quality classifier based on supervised subword embeddings (Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and character n-grams are hashed to learned embeddings. A text is represented by the mean of its
embeddings and classified by a softmax layer. Each task runs stochastic gradient descent (SGD) on a shard of the
examples, and Spark averages the resulting models after every epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from skytally.llm.columns import with_struct_fields
from skytally.llm.hashing import hash_char_ngrams, hash_ngrams, hash_slots, hash_words
from skytally.llm.sampling import sample_labelled_texts
from skytally.llm.tasks import Columns, map_groups, to_strings, make_text_udf
from skytally.storage import materialize_and_clean_shuffle

_CHAR_NGRAM_SIZES = (2, 3, 4)
_NUM_LABELS = 2
_EXAMPLES_PER_SHARD = 4_000
_BYTES_PER_SHARD = 2**23
_PARAMETERS_PER_ROW = 2**12


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The model has ``2**slot_bits`` embeddings. Small shards repeat their examples to reach ``min_steps`` per epoch.
    """

    max_examples: int = 12_000
    slot_bits: int = 17
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 4_000
    learning_rate: float = 0.1
    seed: int = 0


class SubwordModel:
    """A binary text classifier. The last two rows of ``parameters`` are the softmax layer; the rest are embeddings."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices for a text and the weight of each in the mean embedding."""
        slots, counts = np.unique(
            np.concatenate(list(self._slots(text))).astype(np.int32), return_counts=True
        )
        return slots, (counts / counts.sum()).astype(np.float32)

    def learn(
        self, slots: np.ndarray, weights: np.ndarray, label: int, learning_rate: float
    ) -> None:
        """Take one gradient step, scaled so that the update to the mean embedding is independent of text length."""
        output = self.parameters[-_NUM_LABELS:]
        vectors = self.parameters.take(slots, axis=0)
        mean = weights @ vectors
        error = _softmax(output @ mean)
        error[label] -= 1
        self.parameters[slots] = vectors - np.outer(
            weights * (learning_rate / (weights @ weights)), error @ output
        )
        output -= learning_rate * np.outer(error, mean) / max(1.0, mean @ mean)

    def score(self, text: str) -> float:
        """Return the probability of label 1."""
        partial_sums = [
            (self._margins.take(slots).sum(), len(slots)) for slots in self._slots(text)
        ]
        total, count = map(sum, zip(*partial_sums))
        return (1 + math.tanh(total / count / 2)) / 2

    @cached_property
    def _margins(self) -> np.ndarray:
        """Each embedding's logit margin for label 1. The layer is linear, so it can be applied before averaging."""
        return (
            self.parameters[:-_NUM_LABELS] @ (self.parameters[-1] - self.parameters[-2])
        ).astype(np.float64)

    def _slots(self, text: str) -> Iterator[np.ndarray]:
        bits = (len(self.parameters) - _NUM_LABELS).bit_length() - 1
        word_hashes = hash_words(text.encode().split())
        # All bigrams of a repeated word share one hash, so that repetition is detected even for unseen words.
        bigram_hashes = hash_ngrams(word_hashes, 2) * (
            word_hashes[1:] != word_hashes[:-1]
        )
        yield hash_slots(np.concatenate([word_hashes, bigram_hashes]), bits)
        for ngram_hashes in hash_char_ngrams(f" {text} ", _CHAR_NGRAM_SIZES):
            yield hash_slots(ngram_hashes, bits)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit a classifier for the 0/1 ``label_col`` of ``labels`` on the full text of up to ``max_examples`` documents.

    With no training examples, the model scores every text 0.5.
    """
    examples = materialize_and_clean_shuffle(
        sample_labelled_texts(docs, labels, label_col, training.max_examples)
    )
    num_examples, total_bytes = examples.agg(
        F.count("*"), F.sum(octet_length("text"))
    ).first()
    num_shards = math.ceil(
        max(
            num_examples / _EXAMPLES_PER_SHARD, (total_bytes or 0) / _BYTES_PER_SHARD, 1
        )
    )
    sharded = examples.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(num_shards))
    ).repartitionById(num_shards, "shard")

    parameters = np.zeros(
        (2**training.slot_bits + _NUM_LABELS, training.dimensions), np.float32
    )
    init_std = training.dimensions**-0.5
    parameters[-_NUM_LABELS:] = np.random.default_rng(training.seed).normal(
        0, init_std, (_NUM_LABELS, training.dimensions)
    )
    for epoch in range(training.epochs if num_examples else 0):
        parameters_bc = docs.sparkSession.sparkContext.broadcast(parameters)
        models = map_groups(
            sharded,
            "shard",
            partial(_train_shard_epoch, parameters_bc, training, epoch),
            "block int, values binary",
        )
        blocks = sorted(
            map_groups(
                models, "block", _average_parameters, "block int, values binary"
            ).collect()
        )
        parameters = np.frombuffer(
            b"".join(block["values"] for block in blocks), np.float32
        ).reshape(parameters.shape)
        parameters_bc.destroy()
    return SubwordModel(parameters)


def with_quality_scores(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1 for the full ``text``, and ``predicted``, 1 if ``score`` >= 0.5.

    Null is scored as the empty string, which has its own embedding. Only the ``text`` column is read.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Columns:
        scores = np.array([model_bc.value.score(text) for text in to_strings(texts)])
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, make_text_udf(score_texts, "score double, predicted int")("text")
    )


def _train_shard_epoch(
    start: Broadcast, training: TrainingConfig, epoch: int, shard: pa.Table
) -> Columns:
    """Run one SGD epoch on a shard and return the parameters in blocks.

    The learning rate decays linearly to 0 over all epochs.
    """
    shard, model = shard.sort_by("doc_id"), SubwordModel(start.value.copy())
    features = [
        model.features(text) for text in to_strings(shard["text"].combine_chunks())
    ]
    labels = shard["label"].to_pylist()
    rng = np.random.default_rng([training.seed, epoch])
    num_passes = max(math.ceil(training.min_steps / len(labels)), 1)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(labels)) for _ in range(num_passes)]
    ).tolist()
    for step, index in enumerate(shuffled_indices):
        progress = (epoch + step / len(shuffled_indices)) / training.epochs
        model.learn(
            *features[index], labels[index], training.learning_rate * (1 - progress)
        )
    blocks = np.array_split(
        model.parameters.ravel(), math.ceil(model.parameters.size / _PARAMETERS_PER_ROW)
    )
    return {
        "block": list(range(len(blocks))),
        "values": [block.tobytes() for block in blocks],
    }


def _average_parameters(block: pa.Table) -> Columns:
    shard_parameters = [
        np.frombuffer(values, np.float32)
        for values in sorted(block["values"].to_pylist())
    ]
    return {
        "block": [block["block"][0].as_py()],
        "values": [np.mean(shard_parameters, axis=0).tobytes()],
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
