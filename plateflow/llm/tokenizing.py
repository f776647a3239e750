"""Byte-level tokenizing of texts of any length, inside Python workers."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np

# The tokenizer's split pattern, with possessive quantifiers for speed.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# The pattern cannot look back over a million white-space characters; such runs are encoded apart.
_LONG_RUN = 100_000
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG_RUN)


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file (base64 token and id per line)."""
    from base64 import b64decode

    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_pair_encoder(ranks: dict[bytes, int], special: dict[str, int] | None = None) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids; strings in ``special`` become their own ids."""
    import tiktoken

    words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special or {})

    @cache
    def spaces() -> tiktoken.Encoding:
        # Few workers ever meet a long run, so the others do not hold a second copy of the ranks.
        return tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= _LONG_RUN else ():
            # The last white-space character belongs to what follows.
            end = run.end() - (run.end() < len(text))
            parts += [words.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      spaces().encode_to_numpy(text[run.start():end])]
            at = end
        parts.append(words.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    return encode
