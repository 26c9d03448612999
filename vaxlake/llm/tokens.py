"""Byte-level BPE token ids of whole texts, from public vocabulary files."""

from __future__ import annotations

import base64
import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEncoder:
    """Encodes texts with the vocabulary of a rank file and the added tokens of the tokenizer's JSON file.

    An added token, such as ``<|endoftext|>``, gives its one id wherever it stands in a text.
    The fast encoder gives up on very long runs of white space; such texts go to the slower one.
    """

    def __init__(self, rank_file: bytes, tokenizer_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        added = {token["content"]: token["id"] for token in json.loads(tokenizer_file)["added_tokens"]}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.any_text = Tokenizer.from_buffer(tokenizer_file)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = self.any_text.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()
