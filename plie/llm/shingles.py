"""Word shingles of a text as 64-bit numbers."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle
from xxhash import xxh3_64_intdigest

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Texts are split in pieces of about this many bytes, cut at white space.
PIECE = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers in which each bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        space = SPACE.search(data, at + PIECE) if at + PIECE < len(data) else None
        end = space.end() if space else len(data)
        yield data[at:end]
        at = end


def word_keys(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    data = (text or "").encode("utf-8", "replace").lower()
    found = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) for words in (piece.split() for piece in _pieces(data))]
    return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint64), *found])


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct shingles of ``width`` words, ascending; a shorter text is one shingle, one without words none."""
    words = word_keys(text)
    width = min(width, len(words))
    if not width:
        return words
    keys = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        keys = mix(keys + words[k:len(words) - width + 1 + k])
    return np.unique(keys)
