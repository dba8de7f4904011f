import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from skytally.storage import materialize
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    replace_random_words,
    make_docs_with_ids,
    junk,
    prose,
    with_conflicting_columns,
)

PASSAGE, ITEM = prose(900, 70), prose(901, 30)

BASELINE_DOCS = {seed: prose(seed) if seed % 4 else junk(seed) for seed in range(60)}
INJECTED_DOCS = {
    100: None,
    101: "far too short",
    102: prose(1),
    103: replace_random_words(prose(2), 1, 0),
    104: f"{prose(104)}\n{PASSAGE}",
    105: f"{PASSAGE}\t{prose(105)}",
    106: PASSAGE,
    107: f"{prose(107)} {ITEM}",
    108: prose(108, 30_000),
    None: prose(109),
}


def write_tables(spark, data_dir, texts: dict) -> str:
    rows = [*texts.items(), *list(texts.items())[5:6]]
    docs = make_docs_with_ids(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    label_rows = [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in texts if doc_id in BASELINE_DOCS
    ]
    tables = {
        "documents": with_conflicting_columns(
            docs, "kept", "n_words", "others", "is_cut", "contaminated"
        ),
        "labels": make_df(spark, "doc_id long, quality int", label_rows),
        "benchmark": make_df(spark, "item_id long, text string", [(0, ITEM)]),
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path, token_ids):
    data_dir = write_tables(spark, tmp_path, BASELINE_DOCS | INJECTED_DOCS)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected = [*(BASELINE_DOCS | INJECTED_DOCS).items(), (5, BASELINE_DOCS[5])]
    dropped_ids_by_stage = [{*range(0, 60, 4), 100, 101}, {102, 103}, {106}, {107}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        expected = [row for row in expected if row[0] not in dropped_ids]
        if name == "minhash_near_dedup":
            expected.pop()
        if name == "suffix_array_dedup":
            expected = [
                (doc_id, text.removeprefix(PASSAGE)) for doc_id, text in expected
            ]
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        actual_df = docs.select("doc_id", "text", "n_chars", "kept", "contaminated")
        assert_rows_equal(
            actual_df,
            [(doc_id, text, len(text), "given", "given") for doc_id, text in expected],
        )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    token_counts_df = pieces_df.groupBy("doc_id").agg(F.sum("length").alias("tokens"))
    assert_rows_equal(
        token_counts_df,
        [(doc_id, len(token_ids(text)) + 1) for doc_id, text in expected],
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: prose(1), 2: prose(1)}], ids=["empty", "two_copies"]
)
def test_pipeline_end_to_end(spark, tmp_path, texts):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))
    assert_rows_equal(
        pieces_df.select("doc_id", "sequence_id", "offset"),
        [(1, 0, 0)] if texts else [],
    )
