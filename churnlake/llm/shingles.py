"""Sets of hashed five-word shingles, computed for many texts at once with NumPy.

Words are runs of characters other than ASCII white space, compared after
lower-casing A-Z.  A text of one to four words has its whole sequence as its
only shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from churnlake.llm.words import byte_set, rolled, text_bytes, word_bounds, word_hashes

WORDS = 5
_SPACE = byte_set((9, 13), (32, 32))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes (uint64) of each text, in order; null counts as no text."""
    data, edges = text_bytes(texts)
    starts, ends, first = word_bounds(data, edges, _SPACE)
    words = word_hashes(data, starts, ends)
    shingles = rolled(words, WORDS)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            yield np.unique(shingles[a : b - WORDS + 1])
        elif b > a:
            yield rolled(np.append(words[a:b], np.uint64(b - a)), b - a + 1)
        else:
            yield np.zeros(0, np.uint64)
