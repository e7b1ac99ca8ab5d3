"""Token ids of a byte-level BPE vocabulary, the same as the tokenizers library gives."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

#: How the vocabulary cuts text before merging: contractions, letters, digits, other signs, white space.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder from the text of a vocabulary file; its special tokens in a text become their ids."""
    spec, of = json.loads(vocabulary), byte_characters()
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(of[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
