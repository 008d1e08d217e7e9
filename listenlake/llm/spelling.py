"""Group spelling variants: words one letter apart, found by walking a trie kept as a table.

The trie is cut in half by its words' length. A word and its neighbour agree
before or after the letter that differs, so every word starts from the middle,
once forwards and once backwards, with states (word, letters left, node) at all
nodes of its own path. The first join with the trie's edges takes a state over
the differing letter, further ones along the rest of the word. An edge spans the
greatest power of two of the letters left, so the joins grow with the logarithm
of a word's length. A node also knows how many letters are left below it, so a
state only meets words of fitting length. States that reach the end of a word
have found a neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.session import require_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHORTEST, LEAST_USES, DOMINANCE = 7, 2, 10


def words_of(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` letters; only A-Z are lower-cased."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))).alias("word"))
    # The general function is much faster, and gives the same for words of A-Z alone.
    plain = F.octet_length("word") == F.length("word")
    return runs.select("doc_id", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITAL, SMALL)).alias("word"))


def _step(left: Column) -> Column:
    """The greatest power of two that is at most ``left``; 0 for 0."""
    return F.when(left > 0, F.pow(F.lit(2), F.floor(F.log2(left + 0.5)))).otherwise(0).cast("int")


def _walks(words: DataFrame) -> list[tuple[DataFrame, Column]]:
    """The words as ``path`` in both ways, with the depth from which their own states start."""
    length = F.length("word")
    return [(words.select("word", F.col("word").alias("path"), length.alias("length"), F.lit(False).alias("backwards")), F.floor(length / 2)),
            (words.select("word", F.reverse("word").alias("path"), length.alias("length"), F.lit(True).alias("backwards")), F.ceil(length / 2))]


def _at_depths(walk: DataFrame, first: Column, last: Column) -> DataFrame:
    return walk.where(first <= last).select("*", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("depth"))


def _node(depth: Column, left: Column) -> Column:
    """The number of a node: its path and the letters left below it, or the word that ends there."""
    return F.when(left == 0, F.xxhash64("word")).otherwise(F.xxhash64("backwards", F.left("path", depth), left))


def _edges(words: DataFrame, crossing: bool) -> DataFrame:
    """``edge``, a number made of a node and the letters after it, and the node ``to`` which it leads.

    Edges that are ``crossing`` first pass one ``letter``, whichever it is.
    """
    parts = []
    for walk, _ in _walks(words):
        depth, left = F.col("depth"), F.col("length") - F.col("depth")
        after, rest = (depth + 1, left - 1) if crossing else (depth, left)
        step = _step(rest)
        first = F.floor((F.col("length") - 1) / 2)
        if not crossing:  # the step after the differing letter leaves less than half of what it started from
            first = F.col("length") - F.floor((F.col("length") - first - 2) / 2)
        each = _at_depths(walk, first, F.col("length") - 1)
        parts.append(each.select(
            F.xxhash64(_node(depth, left), F.substring("path", after + 1, step)).alias("edge"),
            *([F.ascii(F.substring("path", depth + 1, F.lit(1))).alias("letter")] if crossing else []),
            _node(after + step, rest - step).alias("to")))
    # Dealt by edge before equal ones are dropped, they need not be dealt again for a join.
    return parts[0].unionByName(parts[1]).repartition("edge").distinct()


def _starts(words: DataFrame) -> DataFrame:
    """All states before the differing letter, with the edge they need and the letter they do not."""
    parts = []
    for walk, half in _walks(words):
        depth, more = F.col("depth"), F.col("more")
        left = F.col("length") - depth + more
        each = _at_depths(walk, half, F.col("length")).select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("more")).where(left > 0)
        step = _step(left - 1)
        parts.append(each.select(
            F.xxhash64("word").alias("id"), "backwards", (left - 1 - step).alias("left"), F.ascii(F.substring("path", depth + 1, F.lit(1))).alias("own"),
            F.xxhash64(F.xxhash64("backwards", F.left("path", depth), left), F.substring("path", depth + 2 - more, step)).alias("edge")))
    return parts[0].unionByName(parts[1])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that are one inserted, deleted or replaced letter apart.

    ``words`` needs ``word``, each one once, and ``n``. Returns ``word``, ``n``,
    ``near`` and ``near_n``, with both orders of every pair. NULL and words of one
    letter or none have no neighbours here. Work grows with the words' letters
    and their neighbours, however many words share a beginning.
    """
    words = words.select("word", "n").where(F.length("word") > 1)
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    # A letter inserted next to its like gives the same word in several places; the last place counts.
    states = (_starts(words).join(_edges(words, True), "edge").where("own <> letter")
              .select("id", "backwards", "left", F.col("to").alias("node")))
    own = words.select(F.xxhash64("word").alias("id"), "word", "n")
    states = states.join(own, "id").select("word", "n", "backwards", "left", "node")
    further = _edges(words, False)
    # One join for each power of two in the letters left, of which the first join took one.
    for _ in range(max(left.bit_count() for left in range(longest // 2 + 2)) - 1):
        step = _step(F.col("left"))
        rest = F.when(F.col("backwards"), F.reverse(F.left("word", F.col("left")))).otherwise(F.right("word", F.col("left")))
        states = (states.withColumn("edge", F.when(F.col("left") > 0, F.xxhash64("node", F.left(rest, step))).otherwise(F.col("node")))
                  .join(further, "edge", "left").where("left = 0 or to is not null")
                  .select("word", "n", "backwards", (F.col("left") - step).alias("left"),
                          F.when(F.col("left") > 0, F.col("to")).otherwise(F.col("node")).alias("node")))
    # The numbers of nodes are hashes, so the words themselves are compared in the end. What differs after
    # the middle is found forwards, though a letter inserted beside its like may be found backwards as well.
    half = F.floor(F.length("word") / 2).cast("int")
    found = (states.join(own.select("id", F.col("word").alias("near"), F.col("n").alias("near_n")), F.col("node") == F.col("id"))
             .where((F.levenshtein("word", "near", 1) == 1) & (~F.col("backwards") | (F.left("word", half) != F.left("near", half)))))
    pair, swapped = F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # A replaced letter is found from both words, an inserted one from the shorter.
    longer = F.length("near") > F.length("word")
    return found.select(F.inline(F.when(longer, F.array(pair, swapped)).otherwise(F.array(pair))))


def spelling_groups(occurrences: DataFrame, shortest: int = SHORTEST, least_uses: int = LEAST_USES,
                    dominance: int = DOMINANCE) -> DataFrame:
    """Every frequent word with the far more frequent neighbour it is probably a variant of.

    ``occurrences`` has one row for each use of a ``word``; NULL, words of fewer
    than ``shortest`` letters and those used less than ``least_uses`` times are
    left out. Returns ``word``, ``form`` (its near word of most uses, the first by
    code point on a tie, if used at least ``dominance`` times as often), ``root``
    (where the forms lead in the end), ``n``, ``n_near`` and ``form_n``. Writes the
    counted words and their forms to the checkpoint folder.
    """
    require_checkpoint_dir(occurrences.sparkSession)
    counted = (occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_uses)
               # A word becomes many states and edges, so few bytes of words are work for all tasks.
               .repartition(int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))).checkpoint())
    leads = F.col("near_n") >= dominance * F.col("n")
    best = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.when(leads, F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best"))
    neighbours = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")).checkpoint()
    # Every form is used ``dominance`` times as often as the last, so the paths are short; doubling halves them.
    roots = neighbours.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return (counted.join(neighbours, "word", "left").join(roots.drop("next"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
