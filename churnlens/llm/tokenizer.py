"""The byte-level BPE tokenizer shared by the operators, loaded once per Python worker."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How text is cut into words before merging; the last part of each is white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the folder of the tokenizer files or set TOKENIZER_DIR")
    return folder


@lru_cache(maxsize=4)
def byte_bpe(folder: str, markers: tuple[str, ...] = ()) -> tiktoken.Encoding:
    """The vocabulary of ``byte_bpe_50k`` in ``folder``; the end-of-text token and any ``markers`` have the ids after it."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={s: len(ranks) + i for i, s in enumerate((END_OF_TEXT, *markers))})


@lru_cache(maxsize=4)
def token_sizes(folder: str, markers: tuple[str, ...] = ()) -> np.ndarray:
    """Number of bytes of each token."""
    encoding = byte_bpe(folder, markers)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
