"""A public byte-level BPE vocabulary, carried to the tasks that tokenize."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

_DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# The pattern that cuts text into pieces before the vocabulary's merges apply. White space is first
# taken in strides. That changes no piece, but the matcher overflows at a million single steps.
_PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{2048})*\s+(?!\S)|\s+"""
# A new piece begins at every space that a word follows, so the parts between count separately.
_WORD_START = re.compile(r" (?=\S)")
_WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Tokenizer:
    """The ranks of a vocabulary's tokens. The first free id marks the end of a text."""

    ranks: dict[bytes, int] = field(repr=False)

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Read a ``.tiktoken`` rank file, by default the 50k one in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file, or set TOKENIZER_DIR")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self) -> tuple:
        """Send only the ranks to a task, which builds its own encoder and cache."""
        return type(self), (self.ranks,)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's token ids, then the end-of-text id, which no text can produce by itself."""
        encoding = self._encoding
        ids = (
            encoding.encode_to_numpy(t or "", disallowed_special=())
            for t in texts.to_pylist()
        )
        return [np.append(tokens, encoding.n_vocab).astype(np.int32) for tokens in ids]

    def count(self, texts: pa.Array) -> list[int]:
        """The lengths that ``encode`` would give, encoding a recurring word only once."""
        words = (_WORD_START.split(text or "") for text in texts.to_pylist())
        encode = self._encoding.encode_ordinary
        count_spaced = self._count_spaced
        return [
            len(encode(first)) + sum(map(count_spaced, rest)) + 1
            for first, *rest in words
        ]

    @cached_property
    def _count_spaced(self) -> Callable[[str], int]:
        encode = self._encoding.encode_ordinary
        return lru_cache(_WORD_CACHE_SIZE)(lambda word: len(encode(" " + word)))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
