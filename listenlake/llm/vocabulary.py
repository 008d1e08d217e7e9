"""Ids and prefix token counts of whole texts, from a public tokenizer file.

The tokenizers covered here drop white space and end each word with a marked
token, so the tokens of a text are those of its pieces between white space, one
after another. Words follow a steep frequency law, so every worker process
remembers the pieces it has met and asks the library for new ones only.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

WORD_END = "</w>"
# White space that Python's split() and the tokenizers' \s both know, as one blank.
BLANKS = "\t\n\r\x0b\x0c"
# Python splits at these four as well; the tokenizers treat them as symbols.
SEPARATORS = "\x1c\x1d\x1e\x1f"
REMEMBERED = 300_000
# Words share beginnings; those of up to this many characters are worked out once.
SHARED = 24
NO_LETTERS = ("", 0, 0)
PROBES = ("Word", "ÉTÉ", "straße", "naïve", "слово", "漢字", "a", "thereabouts")


def _byte_symbols() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + at) for at, byte in enumerate(rest)}


BYTE_SYMBOLS = _byte_symbols()


def symbols(word: str) -> str:
    """One character for each UTF-8 byte of ``word``, as byte-level vocabularies spell it."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def plain_word(piece: str) -> str | None:
    """``piece`` normalised, if it is letters only and lowering it letter by letter is safe."""
    if piece.isalpha() and "Σ" not in piece:
        return unicodedata.normalize("NFC", piece).lower()
    return None


class Remembered(dict):
    """A dictionary that works out missing values and starts over when it is full."""

    def __init__(self, work_out: Callable, size: int = REMEMBERED):
        super().__init__()
        self.work_out, self.size = work_out, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.work_out(key)
        return value


class TextEncoder:
    """Token ids of whole texts as the library gives them, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.splits = (self.model.end_of_word_suffix == WORD_END
                       and self._library("a \n b") == self._library("a") + self._library("b"))
        self.direct = self.splits and all(
            self._library(word) == [token.id for token in self.model.tokenize(symbols(plain_word(word)))]
            for word in PROBES)
        self.words = Remembered(self._word)
        self.signs = Remembered(lambda signs: self._packed(self._library(signs)))
        self.pieces = Remembered(self._piece)

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.dtype.itemsize == 2 else 'I'}", *ids)

    def _word(self, plain: str) -> bytes:
        return self._packed([token.id for token in self.model.tokenize(symbols(plain))])

    def _piece(self, piece: str) -> bytes:
        word = piece.rstrip(".,")
        plain = plain_word(word) if self.direct else None
        # Lower-casing may leave a letter's mark by itself, which the library joins to the sign after it.
        if plain is None or len(plain) != len(word):
            return self._packed(self._library(piece))
        ids = self.words[plain]
        return ids + self.signs[piece[len(word):]] if len(word) < len(piece) else ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed little-endian in ``dtype``."""
        if not self.splits or any(mark in text for mark in SEPARATORS):
            return self._packed(self._library(text))
        return b"".join(map(self.pieces.__getitem__, text.split()))


class PrefixCounter:
    """Token counts of all prefixes of a text, by dynamic programming over its characters.

    A word's encoding ends in one token, and what stands before that token is
    encoded as if it stood alone. So the count of a prefix is the count of a
    shorter prefix plus one, where the last token is the only one that the
    merge rules leave next to the token before it.
    """

    def __init__(self, path: str):
        self.encoder = TextEncoder(path)
        if not self.encoder.direct:
            raise ValueError(f"{path}: prefix counts need a lower-case byte-level vocabulary with word ends")
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair)
                  for pair in model["merges"]]
        self.open_model = BPE(vocab=model["vocab"], merges=merges)
        tokens = {token.removesuffix(WORD_END) for token in model["vocab"]}
        # For each spelling: is it a token inside a word, and one at its end?
        self.forms = {token: (token in model["vocab"], token + WORD_END in model["vocab"]) for token in tokens}
        self.longest = max(map(len, tokens))
        self.prefixes: dict[str, tuple[str, int, int]] = {"": NO_LETTERS}
        self.stay_open = Remembered(self._stay_open)
        self.stay_closed = Remembered(self._stay_closed)
        self.words = Remembered(self.word_steps)
        self.pieces = Remembered(self._piece)

    def _stay_open(self, pair: tuple[str, str]) -> bool:
        tokens = [token.value for token in self.open_model.tokenize(pair[0] + pair[1])]
        return tokens == [token for token in pair if token]

    def _stay_closed(self, pair: tuple[str, str]) -> bool:
        tokens = [token.value for token in self.encoder.model.tokenize(pair[0] + pair[1])]
        return tokens == [token for token in (pair[0], pair[1] + WORD_END) if token]

    def word_steps(self, word: str) -> bytes:
        """How the token count changes with each letter of ``word``, which the tokenizer keeps in one piece."""
        spelled = symbols(word)
        shared = spelled[:SHARED]
        known = self.prefixes
        if len(known) > REMEMBERED:
            known.clear()
            known[""] = NO_LETTERS
        # Most new words differ from known ones in their last letters only, so look from the end.
        at = len(shared)
        while shared[:at] not in known:
            at -= 1
        # For each prefix: its last token if the word goes on, the count if it goes on, the count if it ends.
        states = [known[shared[:end]] for end in range(at + 1)]
        for end in range(at + 1, len(shared) + 1):
            known[shared[:end]] = state = self._next_state(shared[:end], states)
            states.append(state)
        for end in range(SHARED + 1, len(spelled) + 1):
            states.append(self._next_state(spelled[max(0, end - self.longest):end], states))
        counts = [state[2] for state in states]
        if len(word) < len(spelled):  # keep the counts at the ends of letters, not within them
            counts = [counts[end] for end in accumulate([len(letter.encode()) for letter in word], initial=0)]
        return self._steps(counts[1:])

    def _next_state(self, tail: str, states: list[tuple[str, int, int]]) -> tuple[str, int, int]:
        """The state after ``tail``, the last characters read, from those of all shorter prefixes."""
        last, going, ending = "", 0, 0
        for start in range(len(tail)):
            token = tail[start:]
            form = self.forms.get(token)
            if form:
                before = states[start - len(tail)]
                if not going and form[0] and self.stay_open[before[0], token]:
                    last, going = token, before[1] + 1
                if not ending and form[1] and self.stay_closed[before[0], token]:
                    ending = before[1] + 1
                if going and ending:
                    break
        return last, going, ending

    @staticmethod
    def _steps(counts: list[int]) -> bytes:
        return struct.pack(f"<{len(counts)}h", *map(sub, counts, [0, *counts]))

    def _piece(self, piece: str) -> bytes:
        word = piece.rstrip(".,")
        plain = plain_word(word)
        if plain is not None and len(plain) == len(word):
            return self.words[plain] + (self.words[piece[len(word):]] if len(word) < len(piece) else b"")
        return self._mixed_steps(piece) if piece else b""

    def _mixed_steps(self, piece: str) -> bytes:
        """Steps of a piece of letters, digits and signs, which the tokenizer splits further."""
        tokenizer = self.encoder.tokenizer
        normal = tokenizer.normalizer.normalize_str(piece)
        if len(normal) != len(piece) or "<|" in piece:  # positions differ, or special tokens: ask for each prefix
            return self._asked_steps(piece)
        steps, at = [], 0
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(normal):
            part = normal[start:end]
            # 'll and its like, cut short, are two parts
            contraction = part[0] == "'" and len(part) > 1 and part[1].isalpha()
            steps += [b"\0\0" * (start - at), self._asked_steps(part) if contraction else self.words[part]]
            at = end
        return b"".join(steps) + b"\0\0" * (len(piece) - at)

    def _asked_steps(self, piece: str) -> bytes:
        """Steps by encoding every prefix with the library."""
        return self._steps([len(self.encoder._library(piece[:end])) for end in range(1, len(piece) + 1)])

    def steps(self, text: str) -> bytes:
        """How the token count changes with each character of ``text``, as little-endian int16."""
        for blank in BLANKS:
            text = text.replace(blank, " ")
        return b"\0\0".join(map(self.pieces.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TextEncoder(path)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The worker process's prefix counter for a tokenizer file."""
    return PrefixCounter(path)
