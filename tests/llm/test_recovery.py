"""Results must not change when failed tasks are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql.functions import col

from skytally.llm.dedup.repeats import with_repeated_spans
from skytally.llm.quality.classifier import (
    TrainingConfig,
    fit_quality_model,
    with_quality_scores,
)
from skytally.llm.tokens.packing import EvolutionConfig, pack_documents
from tests.llm.corpus import documents, prose


def scored(docs, _):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    return with_quality_scores(
        docs,
        fit_quality_model(
            docs, labels, training=TrainingConfig(slot_bits=10, min_steps=50)
        ),
    )


OPERATORS = {
    "repeats": lambda docs, _: with_repeated_spans(docs),
    "packing": lambda docs, tokenizer_file: pack_documents(
        docs, tokenizer_file, 64, 2, EvolutionConfig(2, 3, 2, 1)
    ),
    "classifier": scored,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_when_each_shard_task_is_retried(
    spark, tokenizer_file, monkeypatch, name
):
    docs = documents(
        spark, [prose(seed, 30) + prose(seed % 5, 30) for seed in range(20)]
    )
    expected = sorted(OPERATORS[name](docs, tokenizer_file).collect())
    original_apply = GroupedData.applyInArrow

    def flaky_apply(grouped_data, func, schema):
        def fail_once(group):
            result = func(group)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            return result

        return original_apply(grouped_data, fail_once, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", flaky_apply)
    assert sorted(OPERATORS[name](docs, tokenizer_file).collect()) == expected
