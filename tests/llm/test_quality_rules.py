import random
import re
import unicodedata
from collections import Counter

from pyspark.sql.functions import col

from skytally.llm.quality.decision_lists import (
    Condition,
    first_matching_rule,
    learn_rules,
)
from skytally.llm.quality.rules import learn_quality_rules, with_quality_verdicts
from skytally.llm.quality.statistics import COUNTS, with_text_counts
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.inspecting import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    junk,
    prose,
    with_conflicting_columns,
)


def compute_reference_counts(text: str) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for i in range(3)
            }
        ),
        len(lines),
        sum(unicodedata.category(char) == "Lu" for char in text),
        sum(char in "0123456789" for char in text),
        sum(char in ".!?" for char in text),
    )


def labels(spark, quality_labels):
    return make_df(spark, "doc_id long, quality int", enumerate(quality_labels))


def test_text_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b", "A", " ", " ", "\n", "#"], k=size))
        for size in range(150)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "a a a",
                "a a a a",
                prose(0, 100_000),
                "la " * 50_000,
            ]
        )
    ]
    rows += [(None, "no id"), rows[5]]
    docs = with_conflicting_columns(
        make_docs_with_ids(spark, rows), "words", "passed", "N_WORDS"
    )
    expected = [
        (doc_id, "given", *compute_reference_counts(text or ""))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        with_text_counts(docs).select("doc_id", "words", *COUNTS), expected
    )


def test_sequential_covering_learns_conjunction_and_threshold_despite_label_noise():
    rng = random.Random(0)
    features = {
        name: [rng.random() for _ in range(3_000)] for name in ("x", "y", "z", "noise")
    }
    true_labels = [
        x > 0.6 and y <= 0.4 or z > 0.9 for x, y, z, _ in zip(*features.values())
    ]
    rules = learn_rules(
        features, [is_bad != (rng.random() < 0.02) for is_bad in true_labels]
    )
    learned = {
        frozenset(
            (cond.statistic, cond.is_above, round(cond.threshold, 1)) for cond in rule
        )
        for rule in rules
    }
    assert learned == {
        frozenset({("x", True, 0.6), ("y", False, 0.4)}),
        frozenset({("z", True, 0.9)}),
    }


def test_learns_no_rules_from_empty_single_class_or_uninformative_data():
    assert learn_rules({"x": []}, []) == []
    assert learn_rules({"x": [1.0, 2.0, 3.0]}, [True] * 3) == []
    assert learn_rules({"x": [1.0, 2.0, 3.0]}, [False] * 3) == []
    assert learn_rules({"x": [1.0] * 40}, [True, False] * 20) == []


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("x", True, 1), Condition("x", False, 2)),
        (Condition("x", True, 0.5),),
    ]
    actual_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": col("id")}).alias("rule")
    )
    assert_rows_equal(
        actual_df, [(0, None), (1, "x > 0.5"), (2, "x > 1 AND x <= 2"), (3, "x > 0.5")]
    )


def test_learned_rules_reject_held_out_junk_without_python_udfs_or_shuffle(spark):
    def make_corpus(seeds):
        return documents(
            spark, [prose(seed) if seed % 4 else junk(seed) for seed in seeds]
        )

    rules = learn_quality_rules(
        make_corpus(range(160)),
        labels(spark, [int(seed % 4 > 0) for seed in range(160)]),
    )
    verdicts_df = with_quality_verdicts(make_corpus(range(400, 480)), rules).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        verdicts_df, [(doc_id, False, doc_id % 4 > 0) for doc_id in range(80)]
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(verdicts_df, "simple"))


def test_base_rule_boundaries_without_learned_rules(spark):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words,
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]), "kept")
    verdicts_df = with_quality_verdicts(
        docs, learn_quality_rules(docs, labels(spark, []))
    )
    assert_rows_equal(
        verdicts_df.select("doc_id", "kept"),
        enumerate([False, True, True, False, False]),
    )
    assert with_quality_verdicts(documents(spark, []), []).collect() == []
