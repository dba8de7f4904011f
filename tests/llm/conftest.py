import pytest
from tokenizers import Tokenizer

from skytally.llm.queries import TOKENIZER
from skytally.llm.tokens.encoding import tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def token_ids(tokenizer_file):
    """Return a reference encoder that passes the whole text directly to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
