import pytest

from skytally.llm import sieve
from tests.comparing import assert_tables_equal


@pytest.mark.parametrize("most_words", [1, 2**22], ids=["saturated", "roomy"])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, no_broadcasts, most_words
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = spark.range(5_000)
    keys_df = spark.range(-70, 9_000, 7)
    assert_tables_equal(sieve.bloom_semi_join(df, keys_df), df.filter("id % 7 = 0"))
    assert_tables_equal(sieve.bloom_anti_join(df, keys_df), df.filter("id % 7 > 0"))
