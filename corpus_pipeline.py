"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, whatever their names, and
empty input produces empty output. Each result is materialized as Parquet before the next stage reads it, so losing an
executor requires recomputing at most part of one stage.

    spark-submit --py-files skytally.zip corpus_pipeline.py DATA_FOLDER RESULT_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from skytally.llm.columns import other_columns
from skytally.llm.dedup.contamination import with_benchmark_matches
from skytally.llm.dedup.near_copies import drop_near_duplicates
from skytally.llm.dedup.repeats import with_repeated_spans
from skytally.llm.dedup.spans import remove_spans_as_text
from skytally.llm.quality.rules import learn_quality_rules, with_quality_verdicts
from skytally.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER,
    read_table,
)
from skytally.llm.tokens.encoding import tokenizer_path
from skytally.llm.tokens.packing import pack_documents
from skytally.operators.projection import select_once
from skytally.session import build_session
from skytally.storage import materialize_step


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules (e.g. null, empty or short text) or the rules learned from labels."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        with_quality_verdicts(_nest_other_columns(docs), rules)
        .filter("kept")
        .select(*_unnested_column_names(docs))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with a null ID or no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that also occur in an earlier document, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Those without duplicate spans, including null texts, are unchanged.
    """
    has_repeats = size("repeated_spans") > 0
    derived_columns = {
        "is_cut": has_repeats,
        "text": remove_spans_as_text(col("text"), col("repeated_spans")),
    }
    deduped_df = select_once(
        with_repeated_spans(_nest_other_columns(docs)),
        ["doc_id", "others"],
        derived_columns,
    )
    deduped_df = deduped_df.filter(~col("is_cut") | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("is_cut"), length).otherwise(col("others.n_chars"))
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return deduped_df.select(*_unnested_column_names(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    flagged_df = with_benchmark_matches(
        _nest_other_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*_unnested_column_names(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return pack_documents(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir))
    return docs


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all non-text columns in a struct so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", struct(*other_columns(docs, ["text"])).alias("others")
    )


def _unnested_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name.lower() == "`text`" else f"others.{name}"
        for name in other_columns(docs, [])
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("result", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.result
    )
