"""Reading the words of texts of any length in blocks of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[ \t-\r]")


def word_blocks(text: bytes, overlap: int, size: int = 1 << 20) -> Iterator[tuple[list[bytes], int]]:
    """The words between ASCII white space, in blocks of about ``size`` bytes.

    Every block begins with up to ``overlap`` words that came before it, so that
    runs of up to ``overlap + 1`` words can be read across the blocks, and
    brings at least one new word; the number returned is the first new one's place.
    """
    carried, at = [], 0
    while at < len(text):
        space = _SPACE.search(text, at + size)
        end = space.start() if space else len(text)
        found = text[at:end].split()
        if found:
            words = carried + found
            yield words, len(carried)
            carried = words[max(0, len(words) - overlap):]
        at = end
