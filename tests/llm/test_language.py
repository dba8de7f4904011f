import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from skytally.llm.quality.language import (
    NGRAM_SIZES,
    fit_language_model,
    with_languages,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.inspecting import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    prose,
    with_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "first": "ka lo mi ne su ta".split(),
    "second": "ak ol im en us at".split(),
    "third": "да не мо ру ши ко".split(),
}


def examples(spark, rows):
    return make_df(spark, "text string, lang string", rows).coalesce(3)


def make_language_samples(seeds, num_words):
    return [
        (prose(seed, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    majority_rows = [
        (prose(seed, 40, SYLLABLES["first"]), "first") for seed in range(100, 900)
    ]
    invalid_rows = [(None, "none"), ("12345", "digits"), (prose(0), None)]
    rows = make_language_samples(range(20), 40) + majority_rows + invalid_rows
    return fit_language_model(
        with_conflicting_columns(examples(spark, rows), "place"),
        max_examples=90,
        landmarks=24,
    )


def test_classifies_held_out_texts_despite_class_imbalance(spark, model):
    held_out_rows = make_language_samples(
        range(1_000, 1_040), 8
    ) + make_language_samples([2_000], 40_000)
    predictions = with_languages(examples(spark, held_out_rows), model)
    assert model.languages == tuple(SYLLABLES)
    assert predictions.filter(
        (col("lang") != col("lang_pred")) | ~col("score").between(0.3, 1)
    ).isEmpty()
    assert "Exchange" not in get_query_plan(predictions)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def compute_kernel(left_texts, right_texts):
        normalized = [
            " " + "".join(char if char.isalpha() else " " for char in text) + " "
            for text in [*left_texts, *right_texts]
        ]
        ngram_sets = [
            {text[i : i + n] for n in NGRAM_SIZES for i in range(len(text) - n + 1)}
            for text in normalized
        ]
        left_sets = ngram_sets[: len(left_texts)]
        right_sets = ngram_sets[len(left_texts) :]
        return np.array(
            [
                [
                    len(left & right) / (len(left) * len(right)) ** 0.5
                    for right in right_sets
                ]
                for left in left_sets
            ]
        )

    train_rows = make_language_samples(range(3), 5)
    held_out_texts = [text for text, _ in make_language_samples([9], 5)]
    texts = [text for text, _ in train_rows]
    one_hot_labels = [[lang == name for name in SYLLABLES] for _, lang in train_rows]
    expected = compute_kernel(held_out_texts, texts) @ np.linalg.solve(
        compute_kernel(texts, texts) + 0.5 * np.eye(len(texts)), one_hot_labels
    )
    assert fit_language_model(examples(spark, train_rows), ridge=0.5).decide(
        held_out_texts
    ) == pytest.approx(expected, abs=0.01)


def test_learns_languages_with_only_duplicate_examples(spark):
    distinct_df = examples(spark, make_language_samples([0], 40))
    duplicated_df = distinct_df.withColumn(
        "copy", explode(sequence(lit(1), lit(5_000)))
    )
    predictions = with_languages(
        distinct_df, fit_language_model(duplicated_df, max_examples=9, landmarks=3)
    )
    assert_rows_equal(
        predictions.select("lang", "lang_pred"), [(lang, lang) for lang in SYLLABLES]
    )


def test_text_without_letters_is_undetermined(spark, model):
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "LANG_PRED",
    )
    rows = with_languages(docs, model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = {(row.text, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {
        (text, 0.0) for text in (*EDGE_CASE_TEXTS[:3], EDGE_CASE_TEXTS[8])
    }


def test_empty_tables(spark, model):
    assert with_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(examples(spark, []))
    assert_rows_equal(
        with_languages(documents(spark, ["word"]), empty_model),
        [(0, "word", "und", 0.0)],
    )
