"""Words of many texts as 64-bit hashes, worked out for a whole batch at once."""

from __future__ import annotations

import numpy as np

# Lower-cases A-Z; bytes that belong to no word become blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


# Texts are worked out in slices of about so many characters, as each takes some 20 bytes on the way.
SLICE = 1 << 20


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, one text after another, and the number of words of each text."""
    slices = np.cumsum([0, *map(len, texts)]) // SLICE
    cuts = [0, *(np.flatnonzero(slices[1:-1] > slices[:-2]) + 1).tolist(), len(texts)]
    parts = [_hash_slice(texts[start:end]) for start, end in zip(cuts, cuts[1:], strict=False)]
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def _hash_slice(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data = [text.encode("utf-8", "surrogatepass").translate(LETTERS) for text in texts]
    buffer = np.frombuffer(b" " + b" ".join(data) + b" ", dtype=np.uint8)
    inside = buffer != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([0, *[len(part) + 1 for part in data]])
    counts = np.diff(np.searchsorted(starts, bounds + 1))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    # Words of up to 8 bytes are read at once; longer ones add 8 bytes at a time.
    padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    hashes, at, left = (ends - starts).astype(np.uint64) * FACTOR, starts.copy(), ends - starts
    rows = np.arange(len(starts))
    while len(rows):
        part = eights[at].copy().view("<u8").ravel()
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        mixed = (hashes[rows] ^ part) * FACTOR
        hashes[rows] = mixed ^ (mixed >> np.uint64(29))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes, counts
