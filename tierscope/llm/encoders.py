"""A common tokenizer interface for splicing, supporting both ``tokenizers`` and ``sentencepiece`` files.

A *pre-token* is a span of text that the model encodes independently of its context.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple, Protocol

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# The character SentencePiece uses to represent a space within a piece.
_SPACE_MARKER = "\u2581"


class Encoding(NamedTuple):
    """A text's token ``ids``, with lookups by token index for code point offsets and pre-token starts."""

    ids: list[int]
    offset: Callable[[int], int]
    begins_pre_token: Callable[[int], bool]


class Encoder(Protocol):
    """A tokenizer that does not add special tokens, truncate or pad.

    Attributes:
        clearance: The length of the longest string matched before pre-tokenization.
        splits_at_spaces: Whether splitting a text before a space that follows a visible character and encoding
            both parts separately yields the same tokens as encoding the full text.
    """

    clearance: int
    splits_at_spaces: bool

    def encode(self, text: str) -> Encoding:
        """Encode a text into token ids and their offsets."""

    def lengths(self, texts: list[str]) -> list[int]:
        """Return the token count for each text."""


class JsonEncoder:
    """An ``Encoder`` for a ``tokenizers`` JSON file, using the pre-tokenizer configured in that file."""

    def __init__(self, model_bytes: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(model_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(model_bytes)
        self.clearance = max(
            (len(token["content"]) for token in config["added_tokens"]), default=1
        )
        self.splits_at_spaces = _is_plain_byte_level(config)

    def encode(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return Encoding(
            encoded.ids,
            offset=lambda index: encoded.token_to_chars(index)[0],
            begins_pre_token=lambda index: encoded.token_to_word(index)
            != encoded.token_to_word(index - 1),
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class PieceEncoder:
    """An ``Encoder`` for a SentencePiece BPE model.

    If no piece has a space after a non-space character, merges cannot cross word boundaries, so each word and its
    leading spaces form a pre-token. Otherwise pre-token boundaries are unknown and every text is encoded in full.
    """

    clearance = 1
    # The model prepends a space to every text.
    splits_at_spaces = False

    def __init__(self, model_bytes: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model_bytes, num_threads=1)
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        self._keeps_words_apart = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )

    def encode(self, text: str) -> Encoding:
        encoded = self._processor.encode(text, return_type="offset_mapping")
        pieces = encoded["pieces"]
        offsets = encoded["offsets"]

        def is_word_start(index: int) -> bool:
            follows_word = not pieces[index - 1].endswith(_SPACE_MARKER)
            return (
                self._keeps_words_apart
                and follows_word
                and pieces[index].startswith(_SPACE_MARKER)
            )

        return Encoding(encoded["ids"], lambda index: offsets[index][0], is_word_start)

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self._processor.encode(texts)))


ENCODERS_BY_SUFFIX: dict[str, Callable[[bytes], Encoder]] = {
    ".json": JsonEncoder,
    ".model": PieceEncoder,
}


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, where only a word's first character can be a space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
