"""Word arrays shared by the text operators that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd

# ASCII punctuation becomes a blank before words are cut.
_PUNCTUATION = bytes(32 if chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else b for b in range(256))
# Characters handled at once; one longer text is a slice of its own.
SLICE_CHARS = 2_000_000


def slices(texts: Sequence[str], most: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive ranges of whole texts that hold about ``most`` characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


def hashed_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all plain words, and the index of the text each stands in."""
    words = [plain_words(t) for t in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(lengths.sum()), object)
    flat[:] = list(chain.from_iterable(words))
    hashes = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
    return hashes, np.repeat(np.arange(len(words)), lengths)


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and their texts."""
    n = max(0, len(hashes) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = rows[:n] == rows[size - 1 : size - 1 + n]
    return mixed[inside], rows[:n][inside]
