"""Quality filtering with interpretable rules on text statistics: two fixed rules, then a learned decision list.

Statistics and verdicts are built-in expressions evaluated in the scan stage. No Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skytally.llm.quality.decision_lists import Rule, first_matching_rule, learn_rules
from skytally.llm.quality.statistics import text_statistics, with_text_counts
from skytally.llm.sampling import sample_labelled_texts, deterministic_uniform


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that match the documents labelled 0, from the statistics of at most ``max_examples`` documents.

    ``labels`` must have a ``doc_id`` and the 0/1 ``label_col``. Returns no rules unless both classes are present.
    """
    statistics = text_statistics()
    examples = with_text_counts(
        sample_labelled_texts(docs, labels, label_col, max_examples)
    )
    statistic_cols = [column.alias(name) for name, column in statistics.items()]
    rows = sorted(
        examples.select(
            deterministic_uniform("doc_id"), "label", *statistic_cols
        ).collect()
    )
    values = {name: [row[name] for row in rows] for name in statistics}
    return learn_rules(values, [row.label == 0 for row in rows], min_precision)


def with_quality_verdicts(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``with_text_counts`` columns, plus ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``min_words`` words (including null or empty texts) or with more than
    ``max_repeat_percent`` of their words in repeated trigrams. ``rejected_by`` describes the first matching rule, if
    any. ``kept`` is true if neither applies. Each row's result depends only on its ``text``.
    """
    exceeds_repeat_limit = 100 * col("n_repeat_words") > max_repeat_percent * col(
        "n_words"
    )
    checks = {
        "base_failed": (col("n_words") < min_words) | exceeds_repeat_limit,
        "rejected_by": first_matching_rule(rules, text_statistics()),
    }
    checked = with_text_counts(docs).withColumns(checks)
    return checked.withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())
