"""Vectorised word hashing over batches of texts.

Words are runs of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D), with A-Z lower-cased and every other character
left as it is. A word is known by a 64-bit hash of its bytes, computed for a
whole batch at once from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

_SPACES = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Texts are hashed together in groups of about this many bytes, which bounds the working arrays.
GROUP_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[65:91] = _CODES[97:123]
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, GROUP_BYTES + 2), _powers(_INVERSE, GROUP_BYTES + 2)


def _hash_group(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts in order, and the number of words of each."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(starts, bounds, side="right")
    return words, np.diff(upto, prepend=0)


_next_space = re.compile(rb"[ \t-\r]").search


def _long(text: bytes) -> np.ndarray:
    """The word hashes of a text that is hashed in parts, each up to a white space after GROUP_BYTES."""
    found, start = [], 0
    while start < len(text):
        space = _next_space(text, start + GROUP_BYTES)
        end = space.end() if space else len(text)
        found.append(_hash_group([text[start:end]])[0])
        start = end
    return np.concatenate(found)


def hashed_words(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """The word hashes of each UTF-8 text, in order."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        if len(text) > 2 * GROUP_BYTES:
            yield from _split(group)
            yield _long(text)
            group, size = [], 0
            continue
        if group and size + len(text) >= GROUP_BYTES:
            yield from _split(group)
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    yield from _split(group)


def _split(group: list[bytes]) -> Iterator[np.ndarray]:
    if not group:
        return
    words, counts = _hash_group(group)
    yield from np.split(words, np.cumsum(counts)[:-1])


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Distinct hashes of runs of `width` words, ascending.

    Fewer words make one shingle of the whole sequence; no words make none.
    """
    if len(words) == 0:
        return words
    run = min(width, len(words))
    total = np.zeros(len(words) - run + 1, dtype=np.uint64)
    for k in range(run):
        total = mix(total + words[k : len(words) - run + 1 + k])
    return np.unique(total)
