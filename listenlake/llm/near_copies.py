"""Group near-identical texts by BagMinHash signatures and exact multiset overlap.

A text is the multiset of its five-word shingles, and two texts are alike if the
weighted Jaccard similarity of their multisets is at least 0.8. Texts whose
signatures agree in a band are candidates; candidates are compared exactly, in
tasks of bounded size, and what hangs together forms a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.words import FACTOR, word_hashes
from listenlake.session import require_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the least similarity shares a band with probability 0.997, a pair at 0.5 with 0.12.
BANDS, ROWS = 32, 8
# Shingles that one comparing task holds, about.
BLOCK_SHINGLES = 2_000_000
# Links that one task settles, about.
TASK_LINKS = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_counts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles of a text, ascending, and how often each occurs; a shorter text is one shingle."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = mix(shingles * FACTOR + words[at:len(words) - size + 1 + at])
    return np.unique(shingles, return_counts=True)


def bag_min_hash(shingles: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Signature whose registers agree between two multisets with probability of their weighted Jaccard similarity.

    Every shingle owns random points in time, weight and register, the same ones
    in every text; a text sees those at weights up to the shingle's count, and a
    register keeps its earliest. The weights are split into strips (0, 1],
    (1, 2], (2, 4], (4, 8] ..., each a Poisson process of its own, so a shingle
    costs as many strips as the logarithm of its count. A strip is followed until
    it is later than every register.
    """
    owners, lowers, uppers = [np.arange(len(shingles))], [np.zeros(len(shingles))], [np.ones(len(shingles))]
    lower = 1
    while (more := np.flatnonzero(counts > lower)).size:
        owners.append(more)
        lowers.append(np.full(len(more), float(lower)))
        uppers.append(np.full(len(more), 2.0 * lower))
        lower *= 2
    owner, low, high = map(np.concatenate, (owners, lowers, uppers))
    stream = mix(shingles[owner] + high.astype(np.uint64) * FACTOR)
    count, time = counts[owner], np.zeros(len(owner))
    registers = np.full(size, np.inf)
    # So many points at a time that most registers are met at once.
    steps = max(1, int(1.3 * size * np.log(size) / len(owner)))
    step = np.arange(1, steps + 1, dtype=np.uint64) * FACTOR
    while len(stream):
        first = mix(stream[:, None] + step)
        second = mix(first + np.uint64(1))
        waits = -np.log(((first >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        times = time[:, None] + np.cumsum(waits, axis=1) / ((high - low) * size)[:, None]
        register = ((second & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
        weight = low[:, None] + (high - low)[:, None] * (second >> np.uint64(32)).astype(np.float64) * 2.0 ** -32
        seen = weight < count[:, None]
        np.minimum.at(registers, register[seen].astype(np.int64), times[seen])
        time, stream = times[:, -1], stream + step[-1]
        going = time < registers.max()
        stream, time, low, high, count = stream[going], time[going], low[going], high[going], count[going]
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    rows = registers.view(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for at in range(ROWS):
        keys = mix(keys * FACTOR + rows[:, at])
    return keys.view(np.int64)


def overlap_links(bags: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> list[tuple[int, int]]:
    """Links that join all bags hanging together by pairs of at least ``similarity``.

    A copy number makes every occurrence of a shingle an element of its own, so
    shared elements are the overlap of the multisets. Two bags this much alike
    share one of their rarest elements, so only those are indexed, and passages
    that many texts share bring no candidates. Each bag is compared once, with
    the candidates not yet linked.
    """
    elements = [mix(np.repeat(own, counts) + (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
                    .astype(np.uint64) * FACTOR) for own, counts in bags]
    sizes = np.array([len(own) for own in elements])
    bounds = np.cumsum([0, *sizes])
    every, number, frequency = np.unique(np.concatenate([np.empty(0, np.uint64), *elements]), return_inverse=True, return_counts=True)
    # Elements by their place in ascending order of frequency.
    rank = np.empty(len(every), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(every))
    ranked = [np.sort(rank[number[start:end]]) for start, end in zip(bounds, bounds[1:], strict=False)]
    rarest = [own[:len(own) - int(np.ceil(similarity * len(own) - 1e-9)) + 1] for own in ranked]
    left, links, indexed = np.ones(len(bags), bool), [], 0
    waiting: list[int] = []
    while left.any():
        if not waiting:
            waiting = [int(np.argmax(left))]
            left[waiting] = False
        if not indexed or left.sum() * 2 < indexed:
            members = np.flatnonzero(left)
            indexed = max(1, len(members))
            keys = np.concatenate([np.empty(0, np.int64), *[rarest[at] for at in members]])
            order = np.argsort(keys, kind="stable")
            keys, holders = keys[order], np.repeat(members, [len(rarest[at]) for at in members])[order]
        at = waiting.pop()
        low, high = np.searchsorted(keys, rarest[at]), np.searchsorted(keys, rarest[at], "right")
        count = high - low
        near = np.unique(holders[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)])
        near = near[left[near] & (np.minimum(sizes[near], sizes[at]) >= similarity * np.maximum(sizes[near], sizes[at]) - 1e-9)]
        if len(near):
            other = np.concatenate([ranked[one] for one in near])
            found = ranked[at][np.minimum(np.searchsorted(ranked[at], other), sizes[at] - 1)] == other
            shared = np.add.reduceat(found, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            near = near[shared >= similarity * (sizes[near] + sizes[at] - shared) - 1e-9]
            links += [(at, one) for one in near.tolist()]
            left[near] = False
            waiting += near.tolist()
    return links


def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one partition as links from every node to the lowest one it hangs together with."""
    lower: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := lower.setdefault(node, node)) != node:
            lower[node] = lower[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            first, second = sorted((root(a), root(b)))
            lower[second] = first
    yield pd.DataFrame([(node, root(node)) for node in list(lower)], columns=["a", "b"], dtype="int64")


def connected(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``root`` for the ends ``a`` and ``b`` of ``links``; nodes that hang together share a root.

    While there are more than ``task_links`` for one task, every partition
    settles its own links. Every node then follows the first of its neighbours and itself, and
    links join the followed nodes. Nodes are ordered by number and by a hash in
    turn: the first settles groups around one node at once, the second halves
    long chains, so few steps are needed either way. What each step leaves is
    checkpointed; the last links are settled together.
    """
    require_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    roots, by_number = None, True
    while (parts := 1 + links.count() // task_links) > 1:
        links = links.coalesce(parts).mapInPandas(settle, "a bigint, b bigint").checkpoint()

        def place(node: str, by_number: bool = by_number) -> Column:
            return F.struct((F.lit(0) if by_number else F.xxhash64(node)).alias("order"), F.col(node).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        follow = (both.groupBy("a").agg(F.min(place("b")).alias("first"))
                  .select(F.col("a").alias("_from"), F.least("first", place("a"))["id"].alias("_to"))).checkpoint()
        roots = follow_roots(roots, follow)
        other = follow.select(F.col("_from").alias("_b"), F.col("_to").alias("_to_b"))
        links = (links.join(follow, F.col("a") == F.col("_from")).join(other, F.col("b") == F.col("_b"))
                 .where("_to <> _to_b")
                 .select(F.least("_to", "_to_b").alias("a"), F.greatest("_to", "_to_b").alias("b"))
                 .distinct().checkpoint())
        by_number = not by_number
    last = links.coalesce(1).mapInPandas(settle, "a bigint, b bigint").toDF("_from", "_to")
    return follow_roots(roots, last).checkpoint()


def follow_roots(roots: DataFrame | None, follow: DataFrame) -> DataFrame:
    """``roots`` after one more step, in which the nodes ``_from`` went on to ``_to``."""
    if roots is None:
        return follow.select(F.col("_from").alias("node"), F.col("_to").alias("root"))
    return (roots.join(follow, F.col("root") == F.col("_from"), "left")
            .select("node", F.coalesce("_to", "root").alias("root")))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document; near copies share the class of their lowest ``doc_id``.

    ``docs`` needs a whole-number ``doc_id`` that names one document, and ``text``.
    Texts with the same shingles are one text from the start, however many there
    are. Texts without any word are alike only if they are equal, and NULL equals
    the empty text. Rows without a ``doc_id`` get a NULL class. No group is cut:
    one that is too large for a task is compared block by block. Runs several
    jobs eagerly, with intermediate results in the checkpoint folder.
    """
    require_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("content binary, shingles bigint, bands array<bigint>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows, (hashes, counts) = [], word_hashes(texts.tolist())
        for text, words in zip(texts, np.split(hashes, np.cumsum(counts)[:-1]), strict=True):
            own, often = shingle_counts(words)
            total = int(often.sum())
            content = blake2b(own.tobytes() + often.tobytes() if total else text.encode(), digest_size=16).digest()
            # Multisets of fewer shingles can only be alike if they are equal.
            rows.append((content, total, band_keys(bag_min_hash(own, often)) if total * (1 - similarity) >= similarity - 1e-9 else []))
        return pd.DataFrame(rows, columns=["content", "shingles", "bands"])

    text = F.coalesce("text", F.lit("")).alias("text")
    signed = docs.select("doc_id", sign(text).alias("_s")).select("doc_id", "_s.*").checkpoint()
    contents = signed.groupBy("content").agg(F.min("doc_id").alias("first"), F.first("shingles").alias("shingles"))
    # Equal contents have equal bands, so those of any one copy will do.
    bands = signed.select("content", F.explode("bands").alias("band")).distinct().join(
        contents.where("first is not null").select("content", "first"), "content").select("band", "first").checkpoint()
    groups = bands.groupBy("band").agg(F.min("first").alias("lead"), F.max("first").alias("_last")).where("lead <> _last")
    candidates = connected(bands.join(groups, "band").select(F.col("first").alias("a"), F.col("lead").alias("b")))
    sized = candidates.join(contents.select("first", "shingles"), F.col("node") == F.col("first")).select("node", "root", "shingles")
    blocks = sized.groupBy(F.col("root").alias("_root")).agg(F.ceil(F.sum("shingles") / block_shingles).cast("int").alias("_n"))
    # Every pair of blocks meets in one task; a group of one block is one task.
    placed = (sized.join(blocks, F.col("root") == F.col("_root"))
              .withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_n")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
              .select("node", "root", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = word_hashes(group["text"].tolist())
        bags = [shingle_counts(words) for words in np.split(hashes, np.cumsum(counts)[:-1])]
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in overlap_links(bags, similarity)], columns=["a", "b"])

    links = (docs.select("doc_id", text).join(placed, F.col("doc_id") == F.col("node"))
             .groupBy("root", "low", "high").applyInPandas(compare, "a bigint, b bigint"))
    classes = connected(links)
    lowest = classes.groupBy("root").agg(F.min("node").alias("class_id"))
    joined = classes.join(lowest, "root").select("node", "class_id")
    return (signed.select("doc_id", "content").join(contents.select("content", "first"), "content")
            .join(joined, F.col("first") == F.col("node"), "left")
            .select("doc_id", F.coalesce("class_id", "first").alias("class_id")))


def keep_first_copies(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` without the documents that have a lower ``doc_id`` in their class."""
    dropped = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
