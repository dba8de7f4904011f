"""Tokenizers that encode each distinct pre-token once per worker.

BPE never merges across the boundaries that its pre-tokenizer draws, so a text's ids are those of its pre-tokens, end
to end. Texts are cut here only where that pre-tokenizer is certain to cut, judging by a few bytes. A stretch that
stays uncut (a contraction, a special token, Chinese prose) is treated as one pre-token and split further by the
tokenizer's library, so the ids are always the library's own. Such cuts are known for plain byte-level BPE. Any other
tokenizer may rewrite its input first, and so gets whole texts.
"""

import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skytally.llm.arrays import to_binary_array, to_utf8_buffers
from skytally.llm.tasks import to_byte_strings

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_PRE_TOKENS = 650_000
_MAX_CACHE_KEY_BYTES = 48
_ENCODE_BATCH_SIZE = 4_096


def _byte_mask(members) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACE = _byte_mask(string.whitespace.encode())
_VISIBLE = _byte_mask(range(0x21, 0x7F))
_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
# First bytes of the two-byte and three-byte UTF-8 ranges that hold no white space.
_VISIBLE_PAIR_LEAD = _byte_mask(range(0xC3, 0xE0))
_VISIBLE_TRIPLE_LEAD = _byte_mask([0xE0, *range(0xE4, 0xEF)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer file's content, to be broadcast. Each worker then builds up a bounded cache of its own."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self._cache: dict[bytes, bytes] = {}

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pre-tokens of all texts, and the offsets between which each text's lie."""
        data, bounds = to_utf8_buffers(texts)
        cuts = np.flatnonzero(self._is_cut(data, bounds))
        return to_binary_array(data, cuts), np.searchsorted(cuts, bounds)

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens, and the offsets between which each one's lie."""
        coded = pre_tokens.dictionary_encode()
        distinct = to_byte_strings(coded.dictionary)
        encoded = list(map(self._cache.get, distinct))
        missed = [at for at, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(missed), _ENCODE_BATCH_SIZE):
            places = missed[start : start + _ENCODE_BATCH_SIZE]
            for at, ids in zip(
                places, self._encode_anew([distinct[at] for at in places])
            ):
                encoded[at] = ids
        data, bounds = to_utf8_buffers(
            pa.array(encoded, pa.large_binary()).take(coded.indices)
        )
        return data.view(ID_TYPE), bounds // ID_TYPE.itemsize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets between which each text's lie. No special token is added."""
        pre_tokens, text_bounds = self.pre_tokens(texts)
        ids, bounds = self.encode_pre_tokens(pre_tokens)
        return ids, bounds[text_bounds]

    def _is_cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[bounds] = True
        return is_cut

    def _encode_anew(self, pre_tokens: list[bytes]) -> list[bytes]:
        texts = [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        encoded = [np.array(ids, ID_TYPE).tobytes() for ids in self._library_ids(texts)]
        # Frequent pre-tokens turn up early, so the newest entries are the ones to give way.
        while len(self._cache) > _MAX_CACHED_PRE_TOKENS:
            self._cache.popitem()
        self._cache.update(
            entry
            for entry in zip(pre_tokens, encoded)
            if len(entry[0]) <= _MAX_CACHE_KEY_BYTES
        )
        return encoded

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _ByteLevelEncoder(Encoder):
    def __init__(self, definition: bytes, special_tokens: list[str]):
        super().__init__(definition)
        self._ends_word = _byte_mask(
            set(string.punctuation.encode()) - set("".join(special_tokens).encode())
        )

    def _is_cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Cut where white space begins, between a word and punctuation, and between a lone line break and a word."""
        ends_visible = _VISIBLE[data]
        leads = np.flatnonzero(data[:-2] >= 0xC0)
        ends_visible[leads[_VISIBLE_PAIR_LEAD[data[leads]]] + 1] = True
        ends_visible[leads[_VISIBLE_TRIPLE_LEAD[data[leads]]] + 2] = True

        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = ends_visible[:-1] & _SPACE[data[1:]]
        marks = np.flatnonzero(self._ends_word[data[1:]]) + 1
        is_cut[marks] = _ALPHANUMERIC[data[marks - 1]]
        line_starts = np.flatnonzero(is_cut[:-2] & (data[:-1] == ord("\n"))) + 1
        is_cut[line_starts] = (_ALPHANUMERIC | _VISIBLE_PAIR_LEAD)[data[line_starts]]
        is_cut[bounds] = True
        return is_cut


class _SentencePieceEncoder(Encoder):
    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return self._tokenizer.encode(texts, num_threads=1)

    @cached_property
    def _tokenizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)


def load_encoder(path: str) -> Encoder:
    """Read a ``.json`` file of the ``tokenizers`` library, or a ``.model`` file of ``sentencepiece``."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer file.")
    definition = file.read_bytes()
    if file.suffix == ".model":
        return _SentencePieceEncoder(definition)
    settings = json.loads(definition)
    if _is_plain_byte_level(settings):
        return _ByteLevelEncoder(
            definition, [token["content"] for token in settings["added_tokens"]]
        )
    return Encoder(definition)


def _is_plain_byte_level(settings: dict) -> bool:
    splitting = settings["pre_tokenizer"] or {}
    reach_beyond_themselves = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in settings["added_tokens"]
    )
    return (
        settings["normalizer"] is None
        and splitting.get("type") == "ByteLevel"
        and splitting.get("use_regex", True)
        and not splitting["add_prefix_space"]
        and not reach_beyond_themselves
    )
