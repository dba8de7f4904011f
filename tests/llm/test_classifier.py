import numpy as np
import pytest

from skytally.llm.quality import classifier
from skytally.llm.quality.classifier import (
    TrainingConfig,
    fit_quality_model,
    with_quality_scores,
)
from skytally.llm.sampling import sample_labelled_texts
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.inspecting import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    junk,
    prose,
    with_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(slot_bits=14, epochs=2, min_steps=1_000)


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def text_and_label(seed: int) -> tuple[str, int]:
    if seed % 4:
        return prose(seed), 1
    return (junk(seed) if seed % 16 else f"stutter{seed} " * 80), 0


@pytest.fixture(scope="module")
def model(spark):
    texts, train_labels = zip(*map(text_and_label, range(200)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifier, "_EXAMPLES_PER_SHARD", 70)
        return fit_quality_model(
            documents(spark, texts),
            labels(spark, enumerate(train_labels)),
            training=FAST_TRAINING,
        )


def test_shard_averaged_model_classifies_held_out_texts(spark, model):
    texts, expected_labels = zip(
        *map(text_and_label, range(1_000, 1_100)), (prose(0, 60_000), 1)
    )
    scored = with_quality_scores(documents(spark, texts), model)
    assert_rows_equal(scored.select("doc_id", "predicted"), enumerate(expected_labels))
    assert "Exchange" not in get_query_plan(scored)


def test_score_is_softmax_of_mean_embedding(model):
    indices, weights = model.features(prose(7, 10) + junk(7)[:40])
    exp_logits = np.exp(model.parameters[-2:] @ (weights @ model.parameters[indices]))
    assert model.score(prose(7, 10) + junk(7)[:40]) == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, rows), "score", "label", "quality", "shard"
    )
    labels_df = labels(spark, [(doc_id, (doc_id or 0) % 2) for doc_id, _ in rows])
    scored = with_quality_scores(
        docs, fit_quality_model(docs, labels_df, training=FAST_TRAINING)
    ).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1


def test_empty_tables(spark, model):
    assert with_quality_scores(documents(spark, []), model).collect() == []
    docs = documents(spark, ["word"])
    assert_rows_equal(
        with_quality_scores(docs, fit_quality_model(docs, labels(spark, []))),
        [(0, "word", 0.5, 1)],
    )


def test_sampling_respects_limit_and_keeps_one_valid_label_per_document(spark):
    docs = make_docs_with_ids(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (None, "e")]
    )
    labels_df = labels(
        spark, [(1, 1), (1, 0), (2, None), (3, 7), (4, 1), (4, 1), (None, 1)]
    )
    assert collect_sorted_rows(
        sample_labelled_texts(docs, labels_df, "quality", 10)
    ) == [(1, 0, "b"), (4, 1, None)]
    assert sample_labelled_texts(docs, labels_df, "quality", 1).count() == 1
