"""Tokenizers applied piece by piece, with a memory of pieces already encoded.

White space that follows a visible character always starts a new pre-token in
the vocabularies used here, so a text may be cut there and its pieces encoded
on their own: joined, their ids equal those of the whole text.  Words recur, so
most pieces are looked up rather than encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

from martforge.llm.common import Memo

#: Distinct pieces a worker remembers before it starts afresh.
PIECE_MEMO = 500_000

#: Pre-token pattern of byte-level BPE vocabularies.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space other than single blanks and line ends between visible characters.
_UNEVEN = re.compile(r"[^\S \n]|[ \n][ \n]")


def vocabulary_version(path: str) -> str:
    """Digest of a vocabulary file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


class _Pieces(Memo):
    """Piece -> what ``encode`` gives for it."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece):
        if len(self) >= PIECE_MEMO:
            self.clear()
        self[piece] = value = self.encode(piece)
        return value


class TokenCounter:
    """Counts tokens as ``tokenizers`` does for a vocabulary file that drops white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = _Pieces(self._encode)

    def _encode(self, piece: bytes) -> int:
        return len(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids)

    def count(self, text: bytes) -> int:
        return sum(map(self.pieces.use().__getitem__, text.split()))


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary file of ``tokenizers``, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        if content["model"]["type"] != "BPE" or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        self.special = [t["content"] for t in content["added_tokens"]]
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})
        self.pieces = _Pieces(self._encode)

    def _encode(self, piece: str) -> bytes:
        text = piece if piece[:1] == "\n" else " " + piece
        return b"".join(i.to_bytes(4, "little") for i in self.encoding.encode_ordinary(text))

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        if _UNEVEN.search(text):
            return b"".join(i.to_bytes(4, "little") for i in self.encoding.encode_ordinary(text))
        first, *rest = text.replace("\n", " \n").split(" ")
        start = b"".join(i.to_bytes(4, "little") for i in self.encoding.encode_ordinary(first))
        return start + b"".join(map(self.pieces.use().__getitem__, rest))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)
