"""Token ids of texts under a byte-level BPE vocabulary.

The vocabulary is a `tokenizers` JSON file. Most of a corpus is the same
words again, so a worker keeps the ids of pieces of text that it has seen. A
piece is a word with the single space or line feed before it: the splitting
rule of this family always starts a new token there, so the ids of the pieces
end to end are the ids of the text. Texts with white space in a row, or with
an added token's string, take the general way.
"""

from __future__ import annotations

import json
import re

import numpy as np

from headway.llm.words import worker_cache

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES_IN_A_ROW = re.compile(r"\s\s")
_MOST_PIECES = 400_000  # kept by a worker; about 90 MB


def _byte_of_character() -> dict[str, int]:
    """The vocabulary spells bytes as characters: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenBytes(dict):
    """From a piece of text to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        import tiktoken

        spec = json.loads(vocabulary)
        if (spec["model"]["type"], spec["pre_tokenizer"]["type"]) != ("BPE", "ByteLevel"):
            raise ValueError("the vocabulary is not a byte-level BPE")
        added = [t["content"] for t in spec["added_tokens"]]
        of = _byte_of_character()
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in added}
        self._encode = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._vocabulary, self._general = vocabulary, None
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MOST_PIECES:
            self.clear()
        text = piece if piece[:1] == "\n" else " " + piece
        ids = self[piece] = np.array(self._encode(text), "<u4").tobytes()
        return ids

    def _encode_with_added(self, text: str) -> bytes:
        """For texts with an added token's string. They are rare, and most workers save the room."""
        if self._general is None:
            from tokenizers import Tokenizer

            self._general = Tokenizer.from_str(self._vocabulary)
        return np.array(self._general.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        if not text:
            return b""
        if self._added.search(text):
            return self._encode_with_added(text)
        if _SPACES_IN_A_ROW.search(text):
            return np.array(self._encode(text), "<u4").tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        # A line feed at the very start leaves `first` empty and its piece in `rest`.
        head = np.array(self._encode(first), "<u4").tobytes() if first else b""
        return head + b"".join(map(self.__getitem__, rest))


def token_bytes(vocabulary: str) -> TokenBytes:
    """The worker's one encoder for this vocabulary."""
    return worker_cache(("tokens", hash(vocabulary)), lambda: TokenBytes(vocabulary))
