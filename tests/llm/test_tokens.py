import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skytally.llm.tokens.counting import TokenCountTable, with_token_counts
from skytally.llm.tokens.encoding import load_encoder, tokenizer_path
from skytally.llm.tokens.packing import EvolutionConfig, pack_documents
from tests.comparing import assert_rows_equal
from tests.inspecting import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_ids,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r'.,<|>!a1é×日😀\x1c\x85\xa0\u2003\u3000",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return load_encoder(tokenizer_file)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text()
        | st.none(),
        max_size=6,
    )
)
def test_token_ids_match_whole_text_encoding(encoder, token_ids, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])] == list(
        map(token_ids, texts)
    )


def encode_with_reference_tokenizer(path: str, texts: list[str]) -> list[list[int]]:
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counting_and_packing_are_exact_with_normalizing_tokenizers(spark, name):
    path = tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *FRAGMENTS,
        "<s> a </s>",
        prose(0, 5_000),
    ]
    docs = documents(spark, texts)
    expected = encode_with_reference_tokenizer(path, [text or "" for text in texts])
    assert_rows_equal(
        with_token_counts(docs, path).select("doc_id", "n_tokens"),
        list(enumerate(map(len, expected))),
    )

    packed_ids = [[] for _ in texts]
    for piece in sorted(
        pack_documents(
            docs, path, 64, 2, EvolutionConfig(1, 2, 1, 1), with_ids=True
        ).collect()
    ):
        packed_ids[piece.doc_id] += piece.ids
    assert packed_ids == [[*ids, 2] for ids in expected]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        load_encoder(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_lookup_table_requires_exact_key_match():
    table = TokenCountTable(
        pa.array([b"a", b"fifteen bytes ok"[:15]]), pa.array([1, 4]).to_numpy()
    )
    lookup_keys = [
        b"a",
        b"a\0",
        b"b",
        b"fifteen bytes o",
        b"fifteen bytes ok",
        b"fifteen bytes x",
    ]
    assert table.lengths(pa.array(lookup_keys)).tolist() == [1, 0, 0, 4, 0, 0]


@pytest.mark.parametrize("table_entries", [0, 50, 2**16])
def test_token_counts_are_exact_for_any_lookup_table_size(
    spark, tokenizer_file, token_ids, table_entries
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(0, 50_000), "x" * 20_000]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = with_conflicting_columns(make_docs_with_ids(spark, rows), "n_tokens")
    counts_df = with_token_counts(docs, tokenizer_file, table_entries).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(token_ids(text)))
            for doc_id, text in rows
        ],
    )
    assert "Exchange" not in get_query_plan(counts_df)


def test_empty_input_returns_no_counts(spark, tokenizer_file):
    assert with_token_counts(documents(spark, []), tokenizer_file).collect() == []
