"""Repeatable pseudo-random draws computed from row content.

``DataFrame.sample`` with a seed changes with the partitioning, so every random
choice here hashes a seed, a purpose label and the row's own key instead. The
same inputs give the same draws on any cluster layout, and different purposes
(or dates) draw independently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_MASK = (1 << _BITS) - 1


def _parts(seed: int, purpose: str, keys) -> list[Column]:
    cols = [F.lit(int(seed)).cast("bigint"), F.lit(purpose)]
    for k in keys:
        cols.append(F.col(k) if isinstance(k, str) else k)
    return cols


def draw_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 64-bit hash of (seed, purpose, keys)."""
    return F.xxhash64(*_parts(seed, purpose, keys))


def draw_unit(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) for (seed, purpose, keys)."""
    return (draw_hash(seed, purpose, *keys).bitwiseAND(F.lit(_MASK))
            / F.lit(float(1 << _BITS)))


def draw_int(lo: Column | int, hi: Column | int, seed: int, purpose: str,
             *keys: Column | str) -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    lo_c = F.lit(lo) if isinstance(lo, int) else lo
    hi_c = F.lit(hi) if isinstance(hi, int) else hi
    span = (hi_c - lo_c + 1).cast("bigint")
    return (lo_c + F.floor(draw_unit(seed, purpose, *keys) * span)).cast("bigint")


def draw_hex(length: int, seed: int, purpose: str, *keys: Column | str) -> Column:
    """``length`` lower-case hex characters (up to 64) derived from the keys."""
    text = F.concat_ws("|", *[c.cast("string") for c in _parts(seed, purpose, keys)])
    return F.substring(F.sha2(text, 256), 1, length)


def keep_with_probability(fraction: float, seed: int, purpose: str,
                          *keys: Column | str) -> Column:
    """Boolean draw that is true with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return draw_unit(seed, purpose, *keys) < F.lit(float(fraction))
