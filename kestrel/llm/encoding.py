"""Token ids of whole texts, with a memo of the words seen by each Python worker.

The library call costs far more per word than a dictionary lookup, and most
words of a corpus repeat.  Texts are cut at spaces and newlines, each piece is
encoded once per worker, and a text's ids are the joined ids of its pieces.
That equals encoding the whole text for tokenizers that drop white space and
never merge across it, which ``TokenEncoder`` checks when it loads a file.
"""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

MEMO_PIECES = 500_000
"""Pieces that a worker remembers (about 100 MB) before it starts afresh."""

LONGEST_REMEMBERED = 64
"""Characters of the longest piece worth remembering."""

ID_TYPE = np.dtype("<u4")

_CLOSING = ".,!?;:"

_CASE_MATTERS = re.compile(r"<\||[^\x00-ſ]")
"""Special strings, and letters whose lower case may depend on their context."""


class _ByteLetters(dict):
    """Letters as the byte-level alphabet of the tokenizers library writes them."""

    def __missing__(self, code: int) -> str:
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = out = split.pre_tokenize_str(chr(code))[0][0]
        return out


class _Memo(dict):
    def __init__(self, encode) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TokenEncoder:
    """Encodes texts with one tokenizer file, without added special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _ByteLetters()
        self._by_piece = self._drops_white_space()
        self._lowers = self._library("WORD Éa") == self._library("word éa")
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._memo = _Memo(self._piece)

    def _library(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype=ID_TYPE).tobytes()

    def _drops_white_space(self) -> bool:
        apart = self._library("Words") + self._library("apart,") + self._library("x")
        return self._library("Words  apart,\n x ") == apart

    def _word(self, word: str) -> bytes:
        """A run of Latin letters: one unit for the pre-tokenizer, so that the
        model can take it directly."""
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
            word = word.translate(self._letters)
        return b"".join([self._id_bytes[t.id] for t in self._tokenizer.model.tokenize(word)])

    def _piece(self, piece: str) -> bytes:
        if not piece:
            return b""
        word = piece.rstrip(_CLOSING)
        if word.isalpha() and word.islower() and (word.isascii() or max(word) < "ƀ"):
            return self._word(word) if word == piece else self._memo[word] + self._memo[piece[len(word):]]
        return self._library(piece)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers (null: none)."""
        if not text:
            return b""
        if not self._by_piece:
            return self._library(text)
        if self._lowers and not _CASE_MATTERS.search(text):
            text = text.lower()
        return b"".join(map(self._memo.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for a tokenizer file; kept between tasks."""
    return TokenEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
