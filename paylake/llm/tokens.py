"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# The same vocabulary in another format, which also lists the special tokens.
TOKENIZER = "byte_bpe_50k.json"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes whole texts; a special token written out in one gets its own id."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
        self._bpe = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def packed_ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=2)
def encoder(folder: str | None = None) -> Encoder:
    """The encoder of the vocabulary in ``folder`` (default: TOKENIZER_DIR),
    kept for all tasks of a Python worker."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"])
