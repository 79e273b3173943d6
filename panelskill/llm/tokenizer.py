"""Byte-level BPE token ids, as fast as long corpora need them.

``byte_bpe_50k.json`` and ``byte_bpe_50k.tiktoken`` hold the same vocabulary.
The second is encoded several times faster, so it serves all texts except the
few whose runs of white space are too long for its splitting pattern.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's own tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_folder() -> str:
    """The folder of vocabulary files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _ranked(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _plain(folder: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True  # a special token's name inside a text is ordinary text
    return tokenizer


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of a text without special tokens."""
    try:
        return _ranked(folder).encode_to_numpy(text)
    except ValueError:
        return np.array(_plain(folder).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def token_bytes(folder: str) -> np.ndarray:
    """Number of bytes that each id stands for."""
    encoding = _ranked(folder)
    return np.array([len(encoding.decode_single_token_bytes(k)) for k in range(encoding.n_vocab)], np.int64)
