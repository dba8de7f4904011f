"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended spectrum presence kernel: the number of character n-grams of all ``NGRAM_SIZES`` that two
texts share, cosine-normalised. The Nystroem method restricts the regression to the span of a few landmark texts,
so that tasks only sum fixed-size matrices. A one-vs-rest regression is solved for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, create_map, lit

from skytally.llm.columns import with_struct_fields
from skytally.llm.hashing import hash_char_ngrams, hash_slots
from skytally.llm.sampling import deterministic_uniform
from skytally.llm.tasks import (
    Columns,
    map_partitions,
    map_chunks,
    to_strings,
    make_text_udf,
)
from skytally.storage import materialize_and_clean_shuffle

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)

_SLOT_BITS = 17
_TEXT_BATCH_SIZE = 64
_NGRAM_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class _KernelMap:
    """A linear map of a text's kernel features. ``matrix`` has one row per n-gram in ``slots``."""

    slots: np.ndarray
    matrix: np.ndarray

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        values = np.zeros((len(texts), self.matrix.shape[1]))
        for offset in range(0, len(texts), _TEXT_BATCH_SIZE):
            presence = [
                _ngram_presence(text)
                for text in texts[offset : offset + _TEXT_BATCH_SIZE]
            ]
            features = np.stack([mask.take(self.slots) for mask in presence])
            block = values[offset:][: len(presence)]
            for start in range(0, len(self.slots), _NGRAM_BATCH_SIZE):
                slot_slice = slice(start, start + _NGRAM_BATCH_SIZE)
                block += features[:, slot_slice].astype(np.float32) @ self.matrix[
                    slot_slice
                ].astype(np.float32, copy=False)
            block /= np.sqrt([[max(np.count_nonzero(mask), 1)] for mask in presence])
        return values


@dataclass(frozen=True)
class LanguageModel:
    """Regression coefficients premultiplied by the landmark features, so that scoring is one matrix product."""

    languages: tuple[str, ...]
    decide: _KernelMap


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 12_000,
    landmarks: int = 384,
    ridge: float = 0.03,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    The ``max_examples`` and ``landmarks`` budgets are split evenly across languages, with at least one per language.
    Texts are deduplicated within each language. With no training examples, the model always predicts ``und``.
    """
    valid = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid = valid.select(
        col("text").alias("text"), col("lang").cast("string").alias("lang")
    )
    counts = dict(
        valid.groupBy("lang").agg(approx_count_distinct("text")).take(landmarks + 1)
    )
    if len(counts) > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks.")
    if not counts:
        return LanguageModel(
            (UNDETERMINED,), _KernelMap(np.empty(0, np.int64), np.empty((0, 1)))
        )
    languages = tuple(sorted(counts))
    quota = max(max_examples // len(counts), 1)

    # Downsample first to shuffle only about as many texts as needed. Duplicates are kept or dropped together.
    fractions = create_map(
        *[
            lit(value)
            for lang in languages
            for value in (lang, 1.2 * (quota + 30) / counts[lang])
        ]
    )
    sample = materialize_and_clean_shuffle(
        _limit_per_language(
            valid.filter(
                deterministic_uniform("text") < fractions[col("lang")]
            ).distinct(),
            quota,
        )
    )
    landmark_map, norms = _build_landmark_map(
        _limit_per_language(sample, landmarks // len(languages))
    )
    moments, targets = _compute_normal_equations(sample, landmark_map, languages)

    features = landmark_map.matrix
    blocks = [
        features[start : start + _NGRAM_BATCH_SIZE]
        for start in range(0, len(features), _NGRAM_BATCH_SIZE)
    ]
    landmark_kernel = sum(
        block.T.astype(np.float32) @ block.astype(np.float32) for block in blocks
    )
    system = (moments + ridge * landmark_kernel) / np.outer(norms, norms)
    coefficients = (
        np.linalg.lstsq(system, targets / norms[:, None], rcond=1e-12)[0]
        / norms[:, None]
    )
    weights = np.concatenate([block @ coefficients for block in blocks]).astype(
        np.float32
    )
    return LanguageModel(languages, _KernelMap(landmark_map.slots, weights))


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language for the full ``text``, and its ``score`` in [0, 1].

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model had no training
    examples. Ties are broken by language name. Only the ``text`` column is read.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_languages(chunk: pa.Array) -> Columns:
        texts = to_strings(chunk)
        raw_scores = model_bc.value.decide(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(model_bc.value.languages, object)[
            raw_scores.argmax(axis=1)
        ]
        scores = raw_scores.max(axis=1).clip(0, 1) * has_letter
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": scores,
        }

    return with_struct_fields(
        docs, make_text_udf(predict_languages, "lang_pred string, score double")("text")
    )


def _limit_per_language(examples: DataFrame, limit: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(deterministic_uniform("text"))
    )
    return (
        examples.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )


def _build_landmark_map(landmark_docs: DataFrame) -> tuple[_KernelMap, np.ndarray]:
    """Return a map from a text to its kernel value with each landmark times that landmark's norm, and the norms."""

    def compute_spectra(chunk: pa.RecordBatch) -> Columns:
        return {
            "spectrum": [
                np.packbits(_ngram_presence(text)).tobytes()
                for text in to_strings(chunk["text"])
            ]
        }

    packed = sorted(
        bytes(row.spectrum)
        for row in map_chunks(
            landmark_docs, compute_spectra, "spectrum binary"
        ).collect()
    )
    bits = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
    slots = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bits)))
    features = np.stack([np.unpackbits(spectrum)[slots] for spectrum in bits], axis=1)
    return _KernelMap(slots, features), np.sqrt(features.sum(axis=0))


def _compute_normal_equations(
    sample: DataFrame, landmark_map: _KernelMap, languages: Sequence[str]
) -> list[np.ndarray]:
    """Compute K^T K and K^T Y, where K is the example-by-landmark kernel matrix and Y one-hot encodes the languages."""
    landmark_map_bc = sample.sparkSession.sparkContext.broadcast(landmark_map)
    num_landmarks = landmark_map.matrix.shape[1]

    def compute_partial_sums(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for chunk in chunks:
            kernels = landmark_map_bc.value(to_strings(chunk["text"]))
            total += kernels.T @ np.hstack(
                [kernels, np.equal.outer(to_strings(chunk["lang"]), languages)]
            )
        cells = np.flatnonzero(np.triu(total))
        yield {"cell": cells, "value": total.ravel()[cells]}

    sums = (
        map_partitions(sample, compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    upper = np.zeros((num_landmarks, num_landmarks + len(languages)))
    upper.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return [
        upper[:, :num_landmarks] + np.triu(upper[:, :num_landmarks], 1).T,
        upper[:, num_landmarks:],
    ]


def _ngram_presence(text: str) -> np.ndarray:
    """Return a mask of the text's hashed n-grams, after lowercasing and replacing non-letters with spaces."""
    presence = np.zeros(2**_SLOT_BITS, bool)
    for ngram_hashes in hash_char_ngrams(
        f" {text.lower()} ", NGRAM_SIZES, _build_letter_table()
    ):
        presence[hash_slots(ngram_hashes, _SLOT_BITS)] = True
    return presence


@cache
def _build_letter_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, ord(" "))
