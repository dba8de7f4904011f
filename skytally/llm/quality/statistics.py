"""Per-document text statistics, computed with built-in functions only and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from skytally.llm.columns import other_columns
from skytally.operators.projection import select_once

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_sentence_marks",
)

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns for each ``text``. All counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>``, and ``n_sentence_marks`` counts ``.!?``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    three-word window (trigram) that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    passthrough = struct(*other_columns(docs, COUNTS)).alias("passed")
    # Give each array its own column, so that it is computed once rather than on every use inside a lambda.
    tokenized = (
        docs.select(passthrough, coalesce("text", lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(_WORD), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        )
        .withColumn("windows", _sorted_windows(words))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_digits": _count_characters(text, "[0-9]"),
        "n_sentence_marks": _count_characters(text, "[.!?]"),
    }
    with_counts = select_once(
        tokenized, ["passed"], {name: counts[name].cast("long") for name in COUNTS}
    )
    return with_counts.select("passed.*", *COUNTS)


def text_statistics() -> dict[str, Column]:
    """Return length-normalised ratios of the ``COUNTS``, keyed by name. A ratio is 0 if its denominator is 0."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    }
    return {
        name: coalesce(try_divide(numer, denom), lit(0.0))
        for name, (numer, denom) in ratios.items()
    }


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class))


def _sorted_windows(words: Column) -> Column:
    """Return each window's text (``wording``) and ``start`` index, sorted so that duplicates are adjacent."""
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    ngrams = transform(
        starts,
        lambda i: concat_ws(
            " ", *[words[i + offset] for offset in range(_WINDOW_WORDS)]
        ),
    )
    windows = arrays_zip(ngrams.alias("wording"), starts.alias("start"))
    return when(size(words) > _WINDOW_WORDS, sort_array(windows))


def _count_repeated_words(windows: Column) -> Column:
    def covered_positions(i: Column) -> Column:
        return array(
            *[
                windows[i - lag]["start"] + offset
                for lag in (0, 1)
                for offset in range(_WINDOW_WORDS)
            ]
        )

    indices = sequence(lit(1), array_size(windows) - 1)
    duplicates = F.filter(
        indices, lambda i: windows[i]["wording"] == windows[i - 1]["wording"]
    )
    return coalesce(
        array_size(array_distinct(flatten(transform(duplicates, covered_positions)))),
        lit(0),
    )
