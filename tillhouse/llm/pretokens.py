"""Exact byte-level BPE that encodes each distinct pre-token once.

Such a tokenizer first splits a text by a fixed pattern and never merges across the splits. So a text can be cut
at any of them, and its parts encoded apart and remembered. Only splits that hold under every version of Unicode
are used here; a part that spans others is simply split further by the tokenizer itself.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    sizes_to_bounds,
    unflatten_bytes,
    flatten_bytes,
    is_space,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

CACHE_ENTRIES = 500_000
MAX_CACHED_PRETOKEN_BYTES = 64
_PARTS_PER_CALL = 512

# The UTF-8 lead bytes of all white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_UNKNOWN, _ALPHANUMERIC, _PUNCTUATION, _OTHER_VISIBLE = range(4)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
_BYTE_CLASSES[
    [lead for lead in range(0xC2, 0xF5) if lead not in _UNICODE_SPACE_LEAD_BYTES]
] = _OTHER_VISIBLE
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER`` in the folder ``TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    parsed = json.loads(definition)
    splitter = parsed["pre_tokenizer"] or {}
    splits_plainly = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    sees_context = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in parsed["added_tokens"]
    )
    if (
        not splits_plainly
        or sees_context
        or parsed["normalizer"]
        or parsed["model"].get("dropout")
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be applied a pre-token at a time"
        )
    return definition


class PretokenEncoder:
    """A tokenizer for valid UTF-8, with a bounded cache of the pre-tokens that it has met."""

    def __init__(self, definition: str, cache_entries: int = CACHE_ENTRIES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = {
            number: token.content.encode()
            for number, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._specials = list(added.values())
        # The vocabulary spells each byte as one character.
        spellings = {
            number: token for token, number in self._tokenizer.get_vocab().items()
        } | added
        self._token_bytes = np.array(
            [len(spellings.get(number, "")) for number in range(max(spellings) + 1)]
        )
        self._cache: dict[bytes, bytes] = {}
        self._cache_entries = cache_entries

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pre-tokens of all texts in a row, and the bounds of each text among them."""
        data, bounds = flatten_bytes(texts)
        kinds = _BYTE_CLASSES.take(data)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = (kinds[:-1] == _ALPHANUMERIC) & (kinds[1:] == _PUNCTUATION)

        # The last white space before a visible character starts a pre-token. Unless it is a blank, it also ends it.
        is_visible = np.append(kinds != _UNKNOWN, False)
        is_visible[bounds] = False
        special_spans = self._special_spans(data.tobytes())
        for start, _ in special_spans:
            is_visible[start] = False
        is_last_space = is_space(data) & is_visible[1:]
        is_cut[:-1] |= is_last_space
        is_cut[1:] |= is_last_space & (data != 0x20)

        for start, end in special_spans:
            is_cut[start + 1 : end] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        return unflatten_bytes(data, cuts).dictionary_encode(), np.searchsorted(
            cuts, bounds
        )

    def _special_spans(self, data: bytes) -> list[tuple[int, int]]:
        """Where the strings of added tokens stand. The tokenizer treats what precedes one as a text of its own."""
        spans = []
        for special in self._specials:
            start = -1
            while (start := data.find(special, start + 1)) >= 0:
                spans.append((start, start + len(special)))
        return spans

    def encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """The ids of each pre-token, as the bytes of an ``ID_TYPE`` array."""
        wanted = pretokens.to_numpy(zero_copy_only=False)
        found = np.array(list(map(self._cache.get, wanted)), object)
        misses = np.flatnonzero(np.equal(found, None))
        is_word = _is_space_prefixed_word(pretokens.take(misses))
        for places, encode in (
            (misses[is_word], self._encode_as_text),
            (misses[~is_word], self._encode_apart),
        ):
            for first in range(0, len(places), _PARTS_PER_CALL):
                some = places[first : first + _PARTS_PER_CALL]
                ids, bounds = encode(pretokens.take(some))
                found[some] = unflatten_bytes(ids, bounds * ID_TYPE.itemsize).to_numpy(
                    zero_copy_only=False
                )

        if len(self._cache) >= self._cache_entries:
            self._make_room()
        short = misses[
            np.diff(flatten_bytes(pretokens)[1])[misses] <= MAX_CACHED_PRETOKEN_BYTES
        ]
        self._cache.update(zip(wanted[short], found[short]))
        return pa.array(found, pa.large_binary())

    def _make_room(self) -> None:
        """Frequent pre-tokens are met early, so the older half stays. The very oldest go too, in case times change."""
        self._cache = dict(
            islice(
                self._cache.items(), self._cache_entries // 32, self._cache_entries // 2
            )
        )

    def _encode_as_text(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words that start with a blank split just so when written in a row, and one text is encoded twice as fast."""
        data, bounds = flatten_bytes(words)
        (encoding,) = self._tokenizer.encode_batch_fast(
            [data.tobytes().decode()], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)

    def _encode_apart(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pretokens.cast(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            parts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), sizes_to_bounds(
            np.bincount(encoding.word_ids, minlength=len(parts))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text among them."""
        pretokens, text_bounds = self.split(texts)
        data, bounds = flatten_bytes(
            self.encode_pretokens(pretokens.dictionary).take(pretokens.indices)
        )
        return data.view(ID_TYPE), bounds[text_bounds] // ID_TYPE.itemsize


def _is_space_prefixed_word(pretokens: pa.Array) -> np.ndarray:
    """Which pre-tokens are a blank and then nothing that could be white space."""
    data, bounds = flatten_bytes(pretokens)
    spaces = np.diff(
        sizes_to_bounds(is_space(data) | np.isin(data, _UNICODE_SPACE_LEAD_BYTES))[
            bounds
        ]
    )
    return (data[bounds[:-1]] == 0x20) & (spaces == 1) & (np.diff(bounds) > 1)


@dataclass
class SharedTokenizer:
    """A tokenizer to broadcast. A worker keeps it, and so its cache, for just as long as its tasks use it."""

    definition: str

    @cached_property
    def encoder(self) -> PretokenEncoder:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return PretokenEncoder(self.definition)
