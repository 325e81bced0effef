"""Segmentation sums against listing every segmentation; held-out accuracy on two invented languages."""

import random

import numpy as np

from vitrine.llm import language
from vitrine.llm.vocabulary import model_path


def every_cut(word, weights):
    if not word:
        return 1.0
    return sum(weights[word[:i]] * every_cut(word[i:], weights) for i in range(1, len(word) + 1) if word[:i] in weights)


def test_forward_and_backward_sum_all_segmentations():
    names = ["a", "b", "ab", "ba", "aba", "c", "bc"]
    weights = np.array([[0.2], [0.1], [0.3], [0.05], [0.15], [0.1], [0.07], [0.01]])
    by_name = dict(zip(names, weights[:, 0])) | {"x": 0.01}
    words = ["ab", "ababa", "cbcabab", "xab", "a"]
    lattice = language.Lattice(words, language.Trie(names))
    ends, begins = lattice.forward(weights)[lattice.first + lattice.length], lattice.backward(weights)[lattice.first]
    expected = [every_cut(w, by_name) for w in words]
    np.testing.assert_allclose(ends[:, 0], expected)
    np.testing.assert_allclose(begins[:, 0], expected)


def test_long_words_are_summed_across_parts():
    rng = random.Random(2)
    names = ["▁", "a", "b", "ab", "ba", "abba", "bbab", "aabbaabb", "▁ab"]
    weights = np.array([[rng.random(), rng.random()] for _ in [*names, "other"]])
    model = language.LanguageModel(["x", "y"], language.Trie(names), weights)
    by_name = dict(zip(names, weights))
    words = ["".join(rng.choice("abc" if n % 2 else "ab") for _ in range(n)) for n in (1, 5, 46, 47, 48, 49, 95, 96, 97, 300, 3000)]
    for word, got in zip(words, language.word_logs(words, model)):
        word = "▁" + word
        sums, scale = [np.ones(2)], np.zeros(2)  # the latest sums, over what has been divided out
        for end in range(1, len(word) + 1):
            found = sums[-1] * by_name.get(word[end - 1], weights[-1])
            for size in range(2, min(end, 8) + 1):
                found = found + sums[-size] * by_name.get(word[end - size : end], 0)
            scale += np.log(found)
            sums = [x / found for x in sums[-8:]] + [np.ones(2)]
        np.testing.assert_allclose(got, scale, rtol=1e-9)


def test_number_signs_are_no_letters(spark):
    model = language.fit(spark.createDataFrame([("koko rara", "xa"), ("gorst", "xb")], "text string, lang string"), model_path())
    found = language.WordScores(model).best(["½", "x² ", "² ³ ½", "①", "Ⅷ", "é"])
    assert [lang == "und" for lang in found["lang"]] == [True, False, True, True, True, False]
    assert language.letter_words("A½b c²") == ["a", "b", "c"]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    parts = {"xa": ["ko", "ra", "mi", "tun", "é"], "xb": ["ble", "ra", "gor", "mi", "st"]}

    def text(lang):
        return " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(40))

    known = [(text(lang), lang) for lang in parts for _ in range(60)] + [(None, "xa"), ("no label", None), ("12", "xb")]
    model = language.fit(spark.createDataFrame(known, "text string, lang string"), model_path())
    new = [(text(lang), lang) for lang in parts for _ in range(50)]
    odd = [(None, "und"), ("", "und"), ("12 34 !", "und")]
    shown = spark.createDataFrame(new + odd, "text string, score string")
    got = shown.select("*", language.language_column(spark, model)("text").alias("found")).collect()
    assert all(r.found.lang == r.score and 0 <= r.found.score <= 1 for r in got)
    long = "".join(rng.choice("korami") for _ in range(20_000))
    scores = language.WordScores(model).best([long, long + " ko"])
    assert np.isfinite(scores["score"]).all()


def test_no_labels_means_undetermined(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"), model_path())
    got = spark.createDataFrame([("some words",)], "text string").select(language.language_column(spark, model)("text").alias("f")).collect()
    assert tuple(got[0].f) == ("und", 0.0)
