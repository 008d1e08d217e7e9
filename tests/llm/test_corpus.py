"""The corpus operators against brute force, the tokenizer library and exact round trips.

All texts, credentials included, are made up for these tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from listenlake.llm import (boilerplate, contamination, digests, mixing, near_copies, prefix_counts, quality, secrets,
                            token_files, toxicity, vocabulary)

SCHEMA = "doc_id bigint, text string, source string, size int"
ODD = [None, "", "   ", "a", "don't  we'll", "x<|endoftext|>y", "ΑΣ été\n\tstraße.", "1234 a1b2", "a\x1cb", "z" * 3000, "SESİ. SESİ, İ."]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "sti", "n", "lom", "ve", "tu")]
    made = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(30)]
    near = [text.replace(text.split()[9], "other", 1) for text in made[:8]]
    return [*ODD, *made, *near, made[0], made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(at, text, f"s{at % 3}" if at % 7 else None, 0) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_prefix_counts_equal_the_library(docs, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    counted = prefix_counts.prefix_token_counts(docs, tokenizer)
    for row in counted.collect():
        text = texts[row.doc_id] or ""
        totals = np.cumsum(np.frombuffer(row.steps, "<i2"))
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        for end in range(1, min(len(text), 60) + 1):
            assert totals[end - 1] == len(library.encode(text[:end], add_special_tokens=False).ids), text[:end]
    cuts = counted.select("doc_id", prefix_counts.longest_prefix(F.col("steps"), F.lit(5)).alias("cut"), "steps")
    assert all(row.used <= 5 for row in cuts.select(
        prefix_counts.tokens_in_prefix(F.col("steps"), F.col("cut")).alias("used")).collect())


def test_token_files_round_trip(spark, docs, texts, tokenizer, scratch):
    library = Tokenizer.from_file(tokenizer)
    token_files.write_token_files(docs, tokenizer, f"{scratch}/tokens", 2)
    read = {row.doc_id: row.ids for row in token_files.read_tokens(spark, f"{scratch}/tokens").collect()}
    assert read == {at: [*library.encode(text or "", add_special_tokens=False).ids, 2] for at, text in enumerate(texts)}
    start = 0
    for row in token_files.read_index(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        assert (row.start, row.n_tokens) == (start, len(read[row.doc_id]))
        start += row.n_tokens


def test_token_files_hold_a_bounded_number_of_records(spark, docs, texts, tokenizer, scratch):
    token_files.write_token_files(docs, tokenizer, f"{scratch}/small", 2, file_records=3)
    index = token_files.read_index(spark, f"{scratch}/small").orderBy("doc_id").collect()
    assert max(Counter(row.file for row in index).values()) == 3
    assert [row.doc_id for row in index] == list(range(len(texts)))
    assert [row.start for row in index] == [sum(row.n_tokens for row in index[:at]) for at in range(len(index))]


def test_vocabularies_with_capitals_keep_them(tmp_path):
    # A small vocabulary made up for the test.
    tokens = ["W", "w", "o", "r", "d</w>", "a</w>", "b</w>"]
    model = BPE(vocab={token: at for at, token in enumerate(tokens)}, merges=[], end_of_word_suffix="</w>")
    library = Tokenizer(model)
    library.pre_tokenizer = WhitespaceSplit()
    library.save(str(tmp_path / "cased.json"))
    encoder = vocabulary.TextEncoder(str(tmp_path / "cased.json"))
    for text in ("Word word", "word a  Word b"):
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == library.encode(text).ids


def test_damaged_record_is_refused():
    data = bytearray(token_files.frame(7, b"\1\0\2\0", 2) + b"\n")
    assert token_files.read_record(bytes(data), 0)[1].tolist() == [1, 2]
    data[-8] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_record(bytes(data), 0)


def test_mix_meets_every_target(docs):
    rows = mixing.mix_sources(docs).collect()
    for source in {row.source for row in rows}:
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) < 1
        assert own[0].target <= 3 * own[0].source_size == 3 * sum(row["size"] for row in own)
    assert all(row.taken <= 3 * row["size"] for row in rows)
    mixed = mixing.apply_mix(docs, mixing.mix_sources(docs))
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == sum(row.taken for row in rows) and mixed.columns == docs.columns


def test_near_copy_classes_equal_brute_force(docs, texts):
    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        size = min(5, len(words))
        return Counter(tuple(words[at:at + size]) for at in range(len(words) - size + 1)) if size else Counter([text or ""])

    bags, classes = [shingles(text) for text in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
                low, high = sorted((classes[a], classes[b]))
                classes = [low if own == high else own for own in classes]
    for block in (2_000_000, 300):  # one task, and several blocks compared pair by pair
        found = near_copies.near_copy_classes(docs, block_shingles=block)
        assert [row.class_id for row in found.orderBy("doc_id").collect()] == classes
    assert near_copies.keep_first_copies(docs, found).count() == len(set(classes))


def test_connected_settles_chains_and_stars_in_any_number_of_tasks(spark):
    links = [(at, at + 1) for at in range(40)] + [(100, at) for at in range(101, 130)] + [(7, 7), (130, 101), (130, 101)]
    links = spark.createDataFrame(links, "a bigint, b bigint").repartition(5)
    for task_links in (1000, 20):
        roots = {row.node: row.root for row in near_copies.connected(links, task_links).collect()}
        assert set(roots) == {*range(41), *range(100, 131)}
        assert len({roots[at] for at in range(41)}) == len({roots[at] for at in range(100, 131)}) == 1
        assert roots[0] != roots[100]
    assert near_copies.connected(links.limit(0)).count() == 0


def test_benchmark_passages_equal_brute_force(spark, docs, texts):
    passage, whole = texts[13], texts[14]
    items = [("a", " ".join(passage.split()[5:25])), ("b", "KIRA, kin"), ("c", None), (None, whole), ("d", ""), ("e", whole), ("f", "ba")]
    # Repeated rows and rows without an id stay rows of their own.
    rows = docs.select("doc_id", "text").collect() + [(13, passage), (None, passage), (None, passage), (None, "kira kin dora")]
    more = spark.createDataFrame(rows, "doc_id bigint, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))

    expected = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for item, said in items:
            said = words(said)
            size = min(10, len(said))
            windows = {tuple(said[at:at + size]) for at in range(len(said) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= {item} - {None}
        expected.append((doc_id, len(own), len(hit), tuple(sorted(found))))
    items = spark.createDataFrame(items, "item_id string, text string")
    for block_words in (contamination.BLOCK_WORDS, 10):
        found = contamination.find_items(more, items, block_words=block_words).collect()
        assert Counter((row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in found) == Counter(expected)
    clean = contamination.drop_matches(more, items).collect()
    assert Counter(row.doc_id for row in clean) == Counter(row[0] for row in expected if not row[2])


def test_secrets(spark):
    made = 'x token = "k9Zp4QmR7tVx2LwB8nYc" AKIA' + "Q7" * 8 + " " + "0f3a" * 6 + " ordinarywordsthatarelong secret: ab"
    row = secrets.find_secrets(spark.createDataFrame([(1, made), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [span.kind for span in row[0].spans if span.kind != "entropy"] == ["assign", "access", "hex"] and row[1].spans == []


def test_random_keys_stand_out_by_entropy(spark):
    key = "k9Zp4QmR7tVx2LwB8nYcJ5hD3fGs6WqT"
    row = secrets.find_secrets(spark.createDataFrame([(1, f"see {key} and thereisnothingtofindhereatall")], "doc_id bigint, text string")).first()
    assert [(span.kind, span.start, span.end) for span in row.spans] == [("entropy", 4, 36)]


def test_classifiers_separate_made_up_classes(spark, texts):
    plain = [text for text in texts[10:40]]
    rows = [(at, plain[at % 30] + (" grobian fiesling" if at % 4 == 0 else ""), "s", 0) for at in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.where("doc_id < 160").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    score = toxicity.toxicity_score(docs, toxicity.train_toxicity(docs, labels))
    scored = docs.where("doc_id >= 160").select("doc_id", score("text").alias("score")).collect()
    assert all((row.score > 0.5) == (row.doc_id % 4 == 0) for row in scored)
    odd = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text")))
    scored = quality.score_quality(odd, labels.withColumnRenamed("toxic", "quality")).where("doc_id >= 160").collect()
    assert all((row.score > 0.5) == (row.doc_id % 4 == 0) for row in scored)


def test_digests(texts):
    text = texts[12]
    assert digests.likeness(digests.digest(text), digests.digest(text)) == 1
    close = digests.likeness(digests.digest(text), digests.digest(text + " more"))
    assert 0 <= digests.likeness(digests.digest(text), digests.digest("0123456789" * 40)) < close <= 1
    assert digests.digest("") == digests.digest("")


def test_site_lines(spark):
    pages = [(at, f"http://A.example/{at}", f"<p>menu</p><script>x</script><p>story {at}</p>") for at in range(5)]
    pages += [(9, None, "<p>menu</p>"), (10, "http://b.example", None)]
    rows = boilerplate.drop_site_lines(spark.createDataFrame(pages, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [row.text for row in rows] == [*(f"story {at}" for at in range(5)), "menu", ""]
