"""Spelling variants against a comparison of all pairs. All words are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.llm import spelling
from vitrine.llm.spelling import letter_runs, lower_ascii, spelling_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, least_length, least_count, ratio):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_length and c >= least_count}
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    def root(w):
        return w if form[w] is None else root(form[w])
    return {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


def made_up(seed, alphabet, stems):
    rng = random.Random(seed)
    words = []
    for _ in range(stems):
        stem = "".join(rng.choices(alphabet, k=rng.randint(5, 9)))
        words += [stem] * rng.choice([1, 2, 30, 400])
        for _ in range(6):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", rng.choice(alphabet), stem[at] * 2]) + stem[at + 1 :]] * rng.choice([1, 2, 3, 25])
    return words


@pytest.mark.parametrize("tile", [2048, 16])
def test_same_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)  # 16: many words share a half, which is cut into several tiles
    words = made_up(1, "abéÿ", 60) + made_up(2, "ab", 20) + [None, "", None]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = [tuple(r) for r in spelling_variants(rows, least_length=5, least_count=2, ratio=10).collect()]
    want = expected(words, 5, 2, 10)
    assert len(got) == len(want) and set(got) == want
    assert any(form and form != root for _, form, root, *_ in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    texts = ["Straße NAÏVE x1yz", None, "", "!?", "ab cd-EFG"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(letter_runs("text", 2)).collect()] == [["Straße", "NAÏVE", "yz"], [], [], [], ["ab", "cd", "EFG"]]
    words = spark.createDataFrame([("NAÏVE",), ("naïve",), ("É",), ("",), (None,)], "word string")
    assert [r[0] for r in words.select(lower_ascii(F.col("word"))).collect()] == ["naÏve", "naïve", "É", "", None]
    long = "word " * 300_000
    assert spark.createDataFrame([(long,)], "text string").select(letter_runs("text", 3)).first()[0] == ["word"] * 300_000
