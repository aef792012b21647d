"""Words of whole texts as 64-bit hashes, computed on flat byte arrays.

A word is a longest run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. Hashes are polynomials of random byte values modulo 2**64, so that all words of a
block of texts come from one running sum.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that start a character, in contrast to UTF-8 continuation bytes.
LEAD = (np.arange(256) & 0xC0) != 0x80
LOWER = np.arange(256)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUE = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed by one running sum; longer single words get a digest instead.
SPAN = 1 << 16
#: Stands for the missing words of a text with fewer than ``SHINGLE`` words.
NO_WORD = np.uint64(0x5851F42D4C957F2D)
SHINGLE = 5


def _powers(base: int) -> np.ndarray:
    steps = np.full(SPAN, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWER:
        _POWER["up"] = _powers(_BASE)
        _POWER["down"] = _powers(pow(_BASE, -1, 2**64))
    return _POWER["up"], _POWER["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANK) -> Words:
    """Byte positions of all words; no word spans two texts. ``between`` marks the bytes outside words."""
    inside = ~between[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    real = inside[starts] if len(data) else np.zeros(len(starts), bool)
    starts, ends = starts[real], ends[real]
    return Words(starts, ends, np.searchsorted(starts, offsets))


def word_codes(data: np.ndarray, words: Words, between: np.ndarray = BLANK) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal exactly for equal words, and the distinct words by number."""
    ends = np.zeros(len(words.start) + 1, np.int64)
    np.cumsum(words.end - words.start, out=ends[1:])
    letters = pa.py_buffer(data[~between[data]])
    found = pa.Array.from_buffers(pa.large_string(), len(words.start), [None, pa.py_buffer(ends), letters]).dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def hash_words(data: np.ndarray, words: Words, ignore_case: bool) -> np.ndarray:
    """One 64-bit hash for each word; ``ignore_case`` treats A-Z as a-z."""
    up, down = _power_tables()
    value = _BYTE_VALUE[LOWER] if ignore_case else _BYTE_VALUE
    out = np.empty(len(words.start), np.uint64)
    first = 0
    while first < len(out):
        begin = words.start[first]
        last = int(np.searchsorted(words.end, begin + SPAN, side="right"))
        if last == first:
            word = data[begin : words.end[first]]
            word = LOWER[word].astype(np.uint8) if ignore_case else word
            out[first] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")
            first += 1
            continue
        part = data[begin : words.end[last - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value[part] * up[: len(part)], out=total[1:])
        a, b = words.start[first:last] - begin, words.end[first:last] - begin
        out[first:last] = (total[b] - total[a]) * down[a]
        first = last
    return mix(out)


def hash_shingles(hashes: np.ndarray, first: np.ndarray, short_texts: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's runs begin.

    With ``short_texts``, a text of one to four words has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - SHINGLE + 1, 0)
    if short_texts:
        runs = np.where((counts > 0) & (runs == 0), 1, runs)
    begin = np.zeros(len(runs) + 1, np.int64)
    np.cumsum(runs, out=begin[1:])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    padded = np.concatenate([hashes, np.full(SHINGLE, NO_WORD)])
    short = np.flatnonzero((counts < SHINGLE) & (runs > 0))
    out = padded[at]
    for k in range(1, SHINGLE):
        word = padded[at + k]
        missing = short[counts[short] <= k]
        word[begin[missing]] = NO_WORD
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(out), begin
