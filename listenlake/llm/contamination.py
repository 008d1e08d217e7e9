"""Find test items in training texts with suffix arrays over the training words.

Each task builds suffix arrays over the texts it reads, one a batch, and looks up
every suffix of every test item by binary search. Words that no item has cannot
be part of a match, so suffixes that start with one are left out of the arrays
and the others end there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.words import word_hashes

WINDOW = 10
# Test items are looked up in blocks of about this many words, one pass over the texts for each.
BLOCK_WORDS = 4_000_000
MATCHES = "array<struct<item_id: string, item_word: int, word: int, n_words: int>>"




def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``words`` that begin with a word over 0, sorted by up to ``depth`` words at least."""
    rank, reach = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        later = np.zeros_like(rank)
        later[:-reach] = rank[reach:]
        later[rank == 0] = 0
        pair = rank * (later.max(initial=0) + 1) + later
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[False], pair[order[1:]] != pair[order[:-1]]])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(new) + (pair[order[0]] > 0)
        reach *= 2
        if new.all():
            break
    return order[words[order] > 0]


def search(words: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``windows``, the range of ``order`` whose suffixes start with it."""
    size = windows.shape[1]
    padded = np.concatenate([words, np.zeros(size, words.dtype)])

    def bound(after: bool) -> np.ndarray:
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order), np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            suffix = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(size)]
            differs = suffix != windows
            first = differs.argmax(axis=1)[:, None]
            sign = np.sign(np.take_along_axis(suffix, first, 1) - np.take_along_axis(windows, first, 1)).ravel()
            right = open_ & ((sign < 0) | (after & (sign == 0)))
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        return low

    return bound(False), bound(True)


@dataclass
class TestBlock:
    """Words of some test items as numbers from 1 on, ready to be looked up."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus 1
    items: list[str | None]
    words: np.ndarray  # of all items, one after another
    item_of: np.ndarray
    first: np.ndarray  # where each item starts in words
    windows: dict[int, np.ndarray]  # by window length, where windows start in words

    @classmethod
    def of(cls, ids: list[str | None], hashes: np.ndarray, counts: np.ndarray, window: int) -> TestBlock:
        vocabulary, words = np.unique(hashes, return_inverse=True)
        first = np.cumsum(counts) - counts
        windows: dict[int, list[np.ndarray]] = {}
        for start, count in zip(first, counts, strict=True):
            if count:
                size = min(int(count), window)
                windows.setdefault(size, []).append(np.arange(start, start + count - size + 1))
        return cls(vocabulary, ids, words.astype(np.int64) + 1, np.repeat(np.arange(len(ids)), counts), first,
                   {size: np.concatenate(starts) for size, starts in windows.items()})

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words by their hashes, 0 for those that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def matches(self, words: np.ndarray, text_of: np.ndarray) -> pd.DataFrame:
        """Longest verbatim matches: text, its first word there (in ``words``), item, first word and length."""
        found = []
        # Between two texts there is a word that nothing matches, and no run that is too short is kept.
        known = np.concatenate([words > 0, [False]])
        breaks = np.concatenate([[True], text_of[1:] != text_of[:-1], [True]])
        begins = np.flatnonzero(known & (breaks | np.concatenate([[True], ~known[:-1]])))
        stops = np.flatnonzero(known[:-1] & (breaks[1:] | ~known[1:])) + 1
        long = stops - begins >= min(self.windows, default=1)
        begins, stops = begins[long], stops[long]
        if len(begins) and self.windows:
            sizes = stops - begins + 1
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begins, sizes)
            closing = np.cumsum(sizes) - 1
            shard = words[np.minimum(place, len(words) - 1)]
            shard[closing] = 0
            order = suffix_array(shard, max(self.windows))
            for size, starts in self.windows.items():
                low, high = search(shard, order, self.words[starts[:, None] + np.arange(size)])
                count = high - low
                at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
                found.append(pd.DataFrame({"at": place[order[at]], "from": np.repeat(starts, count), "size": size}))
        if not found:
            return pd.DataFrame({name: np.empty(0, np.int64) for name in ("at", "from", "length")})
        # Windows that follow each other in both the text and the item are one longer match.
        all_ = pd.concat(found, ignore_index=True)
        all_["shift"], all_["item"] = all_["at"] - all_["from"], self.item_of[all_["from"]]
        all_["text"] = text_of[all_["at"]]
        all_ = all_.sort_values(["text", "item", "shift", "at"], ignore_index=True)
        joins = (all_[["text", "item", "shift"]] == all_[["text", "item", "shift"]].shift()).all(axis=1) & (
            all_["at"] == all_["at"].shift() + 1)
        runs = all_.groupby((~joins).cumsum())
        return pd.DataFrame({"at": runs["at"].first(), "from": runs["from"].first(),
                             "length": runs["size"].last() + runs["at"].last() - runs["at"].first()})


def test_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[TestBlock]:
    """The items of ``items`` in blocks of bounded size, read one after another."""
    ids, hashes, counts, total = [], [], [], 0
    rows = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    for item_id, text in rows.toLocalIterator():
        own, count = word_hashes([text])
        ids.append(item_id)
        hashes.append(own)
        counts.append(count[0])
        total += len(own)
        if total >= block_words:
            yield TestBlock.of(ids, np.concatenate(hashes), np.array(counts), window)
            ids, hashes, counts, total = [], [], [], 0
    if total or not ids:
        yield TestBlock.of(ids, np.concatenate([np.empty(0, np.uint64), *hashes]), np.array(counts, dtype=np.int64), window)


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find every place where a text holds ``window`` successive words of a test item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``. An item with fewer words counts if all of them occur in a row.
    Words are runs of letters, digits and non-ASCII characters; A-Z equal a-z.
    Returns for each document ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    match), ``item_ids`` (sorted, each once; items without an id are left out)
    and ``matches``: the longest verbatim matches with their places, counted in
    words from 0. NULL and empty texts have no words, and so no match. Every text
    is read once for each block of items; ``doc_id`` and the text's digest join the
    blocks. Every row of ``docs`` gives one row, however often it is repeated.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).alias("text")
    passes = []
    for number, block in enumerate(test_blocks(items, window, block_words)):
        passes.append(docs.select("doc_id", F.sha2(text, 256).alias("_text"), _look_up(spark.sparkContext.broadcast(block))(text).alias("_found"))
                      .select("doc_id", "_text", F.lit(number).alias("_block"), "_found.*"))
    if len(passes) == 1:
        return passes[0].select("doc_id", "n_words", _hit_words("matches").alias("n_hit"),
                                _item_ids("matches").alias("item_ids"), "matches")
    every = passes[0]
    for other in passes[1:]:
        every = every.unionByName(other)
    # Equal rows have equal matches: they are joined as one, and repeated after.
    joined = every.groupBy("doc_id", "_text").agg(
        F.max("n_words").alias("n_words"), (F.count(F.lit(1)) / len(passes)).cast("bigint").alias("_rows"),
        F.flatten(F.collect_set(F.struct("_block", "matches"))["matches"]).alias("matches"))
    return joined.withColumn("_row", F.explode(F.sequence(F.lit(1), "_rows"))).select("doc_id", "n_words", _hit_words("matches").alias("n_hit"),
                         _item_ids("matches").alias("item_ids"), "matches")


def _item_ids(matches: str) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.transform(matches, lambda match: match["item_id"]))))


def _hit_words(matches: str) -> Column:
    """Words inside at least one of a text's matches."""
    def hit(own: np.ndarray) -> int:
        end = total = 0
        for start, size in sorted((match["word"], match["n_words"]) for match in own):
            total += max(0, start + size - max(start, end))
            end = max(end, start + size)
        return total

    @F.pandas_udf("bigint")
    def hit_words(texts: pd.Series) -> pd.Series:
        return pd.Series([hit(own) if len(own) else 0 for own in texts])

    return hit_words(matches)


def _look_up(shared):
    @F.pandas_udf(f"n_words bigint, matches {MATCHES}")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        block = shared.value
        hashes, counts = word_hashes(texts.tolist())
        text_of, first = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        if len(hashes) and len(block.words):
            for at, start, length in block.matches(block.number(hashes), text_of).itertuples(index=False):
                item, text = block.item_of[start], text_of[at]
                matches[text].append({"item_id": block.items[item], "item_word": start - block.first[item],
                                      "word": at - first[text], "n_words": length})
        return pd.DataFrame({"n_words": counts, "matches": matches})

    return look_up


def drop_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` without the texts that hold a test item, or ``window`` successive words of one."""
    for block in test_blocks(items, window, block_words):
        clean = _is_clean(docs.sparkSession.sparkContext.broadcast(block))
        docs = docs.where(clean(F.coalesce("text", F.lit(""))))
    return docs


def _is_clean(shared):
    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        block = shared.value
        hashes, counts = word_hashes(texts.tolist())
        text_of, clean = np.repeat(np.arange(len(texts)), counts), np.ones(len(texts), bool)
        if len(hashes) and len(block.words):
            clean[text_of[block.matches(block.number(hashes), text_of)["at"]]] = False
        return pd.Series(clean)

    return is_clean
