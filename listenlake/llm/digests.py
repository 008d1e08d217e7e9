"""Short fingerprints of texts that stay alike when a text changes a little.

A digest counts the hashed byte triplets of a text in buckets and keeps for each
bucket only the quartile its count falls in, with the length of the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 1024
# A hash of a triplet is the exclusive or of one entry of each table.
TABLES = np.random.Generator(np.random.PCG64(20240229)).integers(0, BUCKETS, (3, 256), dtype=np.uint16)
# Differences in length count up to this many doublings' worth, of an eighth of a doubling each.
MOST_LENGTH = 64


def digest(text: str) -> str:
    """Two hexadecimal digits for the length, then two bits for each bucket."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(TABLES[0][data[:-2]] ^ TABLES[1][data[1:-1]] ^ TABLES[2][data[2:]], minlength=BUCKETS) if len(
        data) > 2 else np.zeros(BUCKETS, np.int64)
    quarters = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = (counts[:, None] > quarters).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return bytes([min(255, round(8 * np.log2(len(data) + 1)))]).hex() + packed.tobytes().hex()


def _codes(digest_: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(digest_[2:]), np.uint8)
    return (packed[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).astype(np.int16)


def likeness(one: str, other: str) -> float:
    """1 for equal digests, falling to 0 with the quartile steps between them and the difference in length."""
    if one == other:
        return 1.0
    steps = np.abs(_codes(one) - _codes(other)).sum()
    length = min(MOST_LENGTH, abs(int(one[:2], 16) - int(other[:2], 16)))
    # Unrelated texts are 1.25 steps a bucket apart on average.
    return float(max(0.0, 1 - steps / (1.25 * BUCKETS)) * (1 - length / (2 * MOST_LENGTH)))


def text_digest(text: Column) -> Column:
    """The digest of each text; NULL counts as empty."""
    @F.pandas_udf("string")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(digest)

    return digests(F.coalesce(text, F.lit("")))


def digest_likeness(one: Column, other: Column) -> Column:
    """Likeness of two digests from 0 to 1; NULL where either is."""
    @F.pandas_udf("double")
    def alike(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(ones, others, strict=True)], dtype="float64")

    return alike(one, other)
