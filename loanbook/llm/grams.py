"""Word n-grams of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import re

import numpy as np

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A random value for each byte, so that the hash of a gram is a random sum of its bytes.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scattered over the whole range, equal ones alike."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_grams(texts: list[str | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all n-grams of words, and where each text's begin (one more than texts).

    Words are runs of letters, digits and underscores in lower case. A text with fewer words than
    `size` has one gram of all of them; a text without words has none. Repeats are kept.
    """
    words = [_WORD.findall((text or "").lower()) for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate([[0], np.cumsum(np.where(counts, np.maximum(counts - size + 1, 1), 0))])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    data = np.frombuffer((" ".join(" ".join(x) for x in words if x) + " ").encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 32)
    begins = np.concatenate([[0], ends[:-1] + 1])
    with np.errstate(over="ignore"):
        # The hash of each word, then of each gram of neighbouring words.
        powers = np.cumprod(np.full(int((ends - begins).max()) + 1, _BASE))
        place = np.arange(len(data)) - np.repeat(begins, ends - begins + 1)
        hashes = mixed(np.add.reduceat(_VALUES[data] * powers[place], begins))
        full = counts[counts > 0]
        first_word = np.concatenate([[0], np.cumsum(full)])[:-1]
        grams = np.maximum(full - size + 1, 1)
        at = np.repeat(first_word - np.concatenate([[0], np.cumsum(grams)])[:-1], grams) + np.arange(grams.sum())
        length = np.repeat(np.minimum(full, size), grams)
        out = np.zeros(len(at), np.uint64)
        for k in range(size):
            inside = length > k
            out[inside] = out[inside] * _BASE + hashes[at[inside] + k] + np.uint64(k + 1)
    return mixed(out), starts
