"""Find credentials in texts by their form and by the entropy of random-looking strings."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}")
WINDOW = 20
# Strings that look random and are none: alphabets and digits in order, and marked examples.
ALLOWED = (r"(?i)abcdefghij|0123456789|example|placeholder|x{8}",)
SPANS = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and the bits a character from which a window of them looks random."""

    name: str
    form: re.Pattern
    bits: float


# Words of any language stay under these: a window of 20 characters holds 4.32 bits at most.
CLASSES = (
    CharacterClass("digits and a-f", re.compile(r"(?=.*[0-9])[0-9a-fA-F]+"), 3.1),
    CharacterClass("letters only", re.compile(r"[A-Za-z]+"), 4.15),
    CharacterClass("letters, digits and signs", re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"), 3.75),
)


def random_spans(text: str, bits: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Spans covered by windows of ``text`` with at least ``bits`` of Shannon entropy a character.

    The entropy of a window is log2(w) - sum(c * log2(c)) / w over its character
    counts c; moving on by one character changes two counts only.
    """
    weight = [0.0, *[c * log2(c) for c in range(1, window + 1)]]
    most = (log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = defaultdict(int)
    total, start, end = 0.0, -1, -1
    for at, char in enumerate(text):
        counts[char] += 1
        total += weight[counts[char]] - weight[counts[char] - 1]
        if at >= window:
            old = text[at - window]
            counts[old] -= 1
            total -= weight[counts[old] + 1] - weight[counts[old]]
        if at >= window - 1 and total <= most:
            if at - window >= end:
                if end > 0:
                    yield start, end
                start = at - window + 1
            end = at + 1
    if end > 0:
        yield start, end


def secret_spans(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[int, str, int]]:
    """All spans of ``text`` as (start, kind, end), by start and then kind."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [(match.start(), 0, match.end()) for match in ASSIGN.finditer(text) if len(match[1]) >= 6]
    if "AKIA" in text:
        found += [(match.start(), 1, match.end()) for match in ACCESS.finditer(text)]
    found += [(match.start(), 2, match.end()) for match in HEX.finditer(text)]
    known = list(found)
    for match in CANDIDATE.finditer(text):
        string = match[0]
        kind = next((kind for kind in CLASSES if kind.form.fullmatch(string)), None)
        if kind and not any(pattern.search(string) for pattern in allowed):
            for start, end in random_spans(string, kind.bits):
                start, end = start + match.start(), end + match.start()
                if not any(first <= start and end <= last for first, _, last in known):
                    found.append((start, 3, end))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Spans of each text that look like credentials.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id`` and ``spans``, an
    array of kind, start and end (in code points, end exclusive) by start and
    then kind: ``assign`` (a name such as "password" with its value), ``access``
    (cloud access keys), ``hex`` (24 or more hexadecimal digits) and ``entropy``,
    other strings that look random. Strings that match one of the regular
    expressions in ``allowed`` are no ``entropy`` spans. NULL and empty texts
    have no spans.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        patterns = [re.compile(pattern) for pattern in allowed]
        return pd.Series([[{"kind": kind, "start": start, "end": end}
                           for start, kind, end in secret_spans(text, patterns)] for text in texts])

    return docs.select("doc_id", spans(F.coalesce("text", F.lit(""))).alias("spans"))
