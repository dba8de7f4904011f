"""Small test corpora. All texts, URLs and labels are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "two words",
    "\x00 nul\x00 \x1c\x1f \x85 no\xa0break \u2028 wide\u3000space",
    "ÉCOLE École İstanbul ΟΔΥΣΣΕΎΣ straße",
    "日本語のテキストには空白がありません。😀😀 e\u0301 𝔘𝔫𝔦",
    "12345 67890 !!! ### $$$ <> | & % *",
    "it's they'RE  we'll \n\n 'd <|endoftext|>x  <|endoftext|> <|end",
    "same line\nsame line\n\n \nsame line \r\nsame line",
]

_SYLLABLES = "ka lo mi ne su ta ri po ve du ba xi ho fa gu ze".split()


def prose(seed: int, words: int = 120, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of random words. Different seeds have almost no n-grams in common."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for word in random_words
    ).rstrip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with unique placeholders."""
    words_and_spaces = re.split(r"(\s)", text)
    for i in random.Random(seed).sample(
        range(0, len(words_and_spaces), 2), num_replacements
    ):
        words_and_spaces[i] = f"edit{seed}x{i // 2}"
    return "".join(words_and_spaces)


def junk(seed: int) -> str:
    """Generate one of three variants of low-quality text."""
    words = prose(seed).split()
    variants = [
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
    ]
    return variants[seed % len(variants)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs_with_ids(spark, enumerate(texts))


def make_docs_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, a column whose name needs quoting, and a map column, which Spark can't hash."""
    edge_case_cols = {
        "odd.name `quoted`": lit(1),
        "tags": create_map(lit("key"), lit("value")),
    }
    return df.withColumns({name: lit("given") for name in names} | edge_case_cols)
