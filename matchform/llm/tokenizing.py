"""Encode text to token ids with a ``tokenizers`` file, encoding each distinct word once rather than per occurrence."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchform.llm.arrays import lengths_to_offsets, from_binary, to_binary
from matchform.llm.words import WHITE_SPACE, word_hashes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_PUNCTUATION = b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_FRAGMENTS_PER_CALL = 256
_BYTES_PER_SLOT = 10
# An optional space, then Latin, Greek or Cyrillic letters, which all Unicode versions in use classify identically.
_SINGLE_WORD_PATTERN = r"^ ?[^\P{L}\x{530}-\x{10FFFF}]+$"
# Byte-level models map printable Latin-1 bytes to themselves and all other bytes to characters starting at U+0100.
_IS_INVISIBLE = np.array(
    [chr(code) == " " or not chr(code).isprintable() for code in range(256)]
)
_BYTE_CHARACTERS = np.where(
    _IS_INVISIBLE, 255 + _IS_INVISIBLE.cumsum(), np.arange(256)
).astype("<u2")


def _fragment_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer always splits, regardless of the wider context.

    It splits before whitespace that follows non-whitespace, before visible ASCII that follows such a newline, and
    before sentence punctuation that follows an ASCII letter or digit.
    """
    content = data.tobytes()
    start_flags = content.translate(
        bytes(
            (code in WHITE_SPACE) | (code in _PUNCTUATION) << 1 for code in range(256)
        )
    )
    end_flags = content.translate(
        bytes((code > 0x20) | bytes([code]).isalnum() << 1 for code in range(256))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        np.frombuffer(start_flags, np.uint8)[1:]
        & np.frombuffer(end_flags, np.uint8)[:-1]
    )
    may_be_wide = np.frombuffer(
        content.translate(bytes(code in _WIDE_SPACE_BYTES for code in range(256))), bool
    )
    is_start[2:-1] &= ~may_be_wide[:-2]
    newlines = np.flatnonzero(is_start[:-2] & (data[:-1] == ord("\n")))
    is_start[
        newlines[(data[newlines + 1] > 0x20) & (data[newlines + 1] < 0x7F)] + 1
    ] = True
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _supports_fragment_encoding(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, which yields the same ids for a whole text as for its fragments."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    settings = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
    )
    has_cross_fragment_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*token["content"].encode()} & {*delimiters}
        for token in config["added_tokens"]
        for delimiters in (WHITE_SPACE, _PUNCTUATION)
    )
    return (
        settings == ("ByteLevel", True, False)
        and not config["normalizer"]
        and not has_cross_fragment_tokens
    )


class TokenEncoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. The tokenizer file is read on the driver and defaults to one in
    ``TOKENIZER_DIR``. Broadcast the encoder so that each worker can cache up to ``memory_bytes`` of encoded fragments
    across tasks.
    """

    def __init__(self, path: str | None = None, memory_bytes: int = 48 << 20):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_fragment = _supports_fragment_encoding(config)
        self._words_are_pre_tokens = not any(
            token["content"].isalpha() for token in config["added_tokens"]
        )
        self._memory_bytes = memory_bytes
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``eos_id`` to each text. Nulls are treated as empty."""
        if self._by_fragment:
            data, text_offsets = from_binary(texts, np.uint8)
            starts = _fragment_starts(data, text_offsets)
            fragments = to_binary(data, starts).dictionary_encode()
            ids, offsets = from_binary(
                self._recall(fragments.dictionary).take(fragments.indices), self.dtype
            )
            offsets = offsets[np.searchsorted(starts, text_offsets)]
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.array(
                [token for encoding in encodings for token in encoding.ids], self.dtype
            )
            offsets = lengths_to_offsets(
                np.array([len(encoding) for encoding in encodings], np.int64)
            )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    @cached_property
    def _slots(self) -> np.ndarray:
        """Hash table mapping each slot to the cache index of its most recently inserted fragment."""
        return np.zeros(self._memory_bytes // _BYTES_PER_SLOT + 1, np.int32)

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct fragments, encoding any cache misses.

        Eviction keeps the oldest entries, since the fragments seen first tend to be the most frequent.
        """
        slots = (word_hashes(fragments) % len(self._slots)).view(np.int64)
        cache_idx = self._slots.take(slots)
        is_hit = pc.equal(
            self._known.take(pa.array(cache_idx, mask=cache_idx >= len(self._known))),
            fragments,
        )
        misses = np.flatnonzero(~is_hit.fill_null(False).to_numpy(zero_copy_only=False))
        is_word = pc.match_substring_regex(
            fragments.take(misses).view(pa.large_string()), _SINGLE_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._words_are_pre_tokens
        word_idx = misses[is_word]
        other_idx = misses[~is_word]
        misses = np.append(word_idx, other_idx)
        self._slots[slots[misses]] = cache_idx[misses] = len(self._known) + np.arange(
            len(misses)
        )
        new_fragments = fragments.take(misses)
        encoded_words = self._encode_words(fragments.take(word_idx))
        all_ids = pa.concat_arrays(
            [
                self._known_ids,
                encoded_words,
                *self._encode_fragments(fragments.take(other_idx)),
            ]
        )
        if (
            self._known.nbytes + new_fragments.nbytes + all_ids.nbytes
            <= self._memory_bytes
        ):
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_fragments]),
                all_ids,
            )
        else:
            self._known, self._known_ids = (
                self._known[: len(self._known) // 2],
                all_ids[: len(self._known) // 2],
            )
        return all_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode single words directly with the tokenizer's model. Skipping pre-tokenization is three times as fast."""
        data, offsets = from_binary(words, np.uint8)
        chars = _BYTE_CHARACTERS.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, id_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(chars[start:end])]
            id_offsets.append(len(ids))
        return to_binary(np.array(ids, self.dtype), np.array(id_offsets))

    def _encode_fragments(self, fragments: pa.Array) -> list[pa.Array]:
        strings = (
            fragments.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = []
        for start in range(0, len(strings), _FRAGMENTS_PER_CALL):
            batch = strings[start : start + _FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(encoding.word_ids, minlength=len(batch))
            encoded.append(
                to_binary(
                    np.array(encoding.ids, self.dtype), lengths_to_offsets(lengths)
                )
            )
        return encoded
