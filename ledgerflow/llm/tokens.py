"""Hashes of words and word sequences, computed over a text's bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE, LETTER, MARK = 0, 1, 2
_SPACES = np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8)

# Every byte that is not a space belongs to a word.
WORDS = np.full(256, LETTER, dtype=np.uint8)
WORDS[_SPACES] = SPACE
# Letters and digits apart from punctuation; bytes of non-ASCII characters are letters.
LETTERS_AND_MARKS = np.full(256, MARK, dtype=np.uint8)
LETTERS_AND_MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
LETTERS_AND_MARKS[_SPACES] = SPACE

AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32

_FACTOR = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = 1 << n.bit_length()
        _powers = np.full(n, _FACTOR, dtype=np.uint64)
        _inverses = np.full(n, pow(_FACTOR, -1, 2**64), dtype=np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_arrays(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying them; NULL gives an empty array."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    missing = texts.is_null().to_numpy(zero_copy_only=False)
    for start, end, gone in zip(at[:-1], at[1:], missing):
        yield whole[start : start if gone else end]


def token_bounds(text: np.ndarray, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes of one class, spaces left out."""
    kinds = np.concatenate(([SPACE], classes[text], [SPACE]))
    turns = np.flatnonzero(kinds[1:] != kinds[:-1])
    starts = turns[kinds[turns + 1] != SPACE]
    ends = turns[kinds[turns] != SPACE]
    return starts, ends


def token_hashes(text: np.ndarray, classes: np.ndarray = WORDS, letters: np.ndarray = AS_IS) -> np.ndarray:
    """A 64-bit hash of each token; equal tokens have equal hashes."""
    starts, ends = token_bounds(text, classes)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    _grow(len(text) + 1)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((letters[text].astype(np.uint64) + np.uint64(1)) * _powers[: len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` tokens; a shorter text is one shingle of all it has."""
    if len(hashes) < width:
        width = max(len(hashes), 1)
    out = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        out = mix(out + hashes[i : i + len(out)])
    return out
