"""Spelling groups against a comparison of all words. The words are made up for these tests."""

import random
from collections import Counter

from listenlake.llm import spelling


def near(one, other):
    if len(one) > len(other):
        one, other = other, one
    at = next((at for at, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), len(one))
    return one != other and one[at + (len(one) == len(other)):] == other[at + 1:]


def test_groups_equal_brute_force(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abé", k=rng.randint(2, 9))) for _ in range(700)]
    words += ["z" * size for size in (3, 4, 5, 70, 71, 72, 74)] * 2 + ["abababab"] * 40 + ["ababababa"] * 2 + ["abababaé"] * 500
    uses = [(word, at) for at, word in enumerate(words + [word for word in words[:500]])] + [(None, 1), ("", 1), ("a", 1), ("b", 1), ("a", 2)]
    counts = {word: n for word, n in Counter(word for word, _ in uses if word).items() if n >= 2}
    expected = set()
    forms = {}
    for word, n in counts.items():
        alike = [other for other in counts if len(word) > 1 < len(other) and near(word, other)]
        best = min(alike, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        expected.add((word, forms.get(word), n, len(alike)))
    rows = spelling.spelling_groups(spark.createDataFrame(uses, "word string, n int"), shortest=1).collect()
    assert {(row.word, row.form, row.n, row.n_near) for row in rows} == expected and len(rows) == len(expected)
    for row in rows:
        root = row.word
        while root in forms:
            root = forms[root]
        assert row.root == root and row.form_n == counts.get(row.form)
    assert any(row.form != row.root != row.word for row in rows)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀÉABC_abcdefg1Straße-lang été"), (2, None), (3, "")], "doc_id bigint, text string")
    assert sorted(row.word for row in spelling.words_of(docs, 5).collect()) == ["abcdefg", "straße", "ÀÉabc"]
    assert spelling.spelling_groups(spelling.words_of(docs.where("doc_id > 1"))).count() == 0
