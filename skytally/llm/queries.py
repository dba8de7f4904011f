"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``url_labels`` (url, blocked).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
)

from skytally.llm.dedup.contamination import with_benchmark_matches
from skytally.llm.dedup.minhash import MinHash
from skytally.llm.dedup.near_copies import find_near_duplicate_groups
from skytally.llm.dedup.repeats import with_repeated_spans
from skytally.llm.dedup.spans import remove_spans_as_bytes
from skytally.llm.quality.classifier import fit_quality_model, with_quality_scores
from skytally.llm.quality.language import fit_language_model, with_languages
from skytally.llm.quality.rules import learn_quality_rules, with_quality_verdicts
from skytally.llm.sampling import assign_fold
from skytally.llm.tokens.counting import with_token_counts
from skytally.llm.tokens.encoding import tokenizer_path
from skytally.llm.tokens.packing import pack_documents
from skytally.llm.web.archive import ContentArchive
from skytally.llm.web.urls import UrlRule, fit_url_model, with_url_verdicts
from skytally.llm.web.warc import archive_pages, read_archived_pages, sha1_to_base32
from skytally.sources.tables import table_path
from skytally.storage import create_temp_dir

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (word-bigram Jaccard similarity >= 0.8) and flag the document kept from each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2, percent=80)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans_as_bytes(col("text"), spans), 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(col("doc_id"), 5) == 0
    predictions = with_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One of three folds is excluded from training and flagged as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = assign_fold(col("doc_id"), 3) == 1
    scored = with_quality_scores(
        docs, fit_quality_model(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document segment."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the sequence length."""
    with_counts = with_token_counts(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER)
    )
    return with_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching benchmark items."""
    matches = with_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select("doc_id", "contaminated", "similarity", "item_ids")


def archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back and return record metadata. Sizes and digests come from the stored bytes."""
    archive = ContentArchive(spark, create_temp_dir(spark))
    archive_pages(read_table(spark, data_dir, "pages"), archive)
    return read_archived_pages(archive).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1_to_base32(sha1("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on ``url_labels``."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "url_labels")
    )


def classify_pages(pages: DataFrame, url_labels: DataFrame) -> DataFrame:
    """Classify pages as in ``url_verdicts``, using labels from any source."""
    classified = with_url_verdicts(pages, fit_url_model(url_labels), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    checked = with_quality_verdicts(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return checked.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")
