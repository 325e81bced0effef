"""Spelling variants: words one edit apart, and the frequent form that a rare word stands for.

Two words are one edit apart if what they share at their beginnings and at
their ends covers all but one character of the longer one.  So they share at
least half of it on one side, and only words that agree in such a half are
compared: in tiles, sorted by that half, blocks of words meet as matrices of
code points.  A half that very many words share is cut into several parts,
each pair of which is compared once.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint, materialize

#: Words in one tile, about.
TILE = 2048
#: Words of a tile compared at a time.
ROWS = 256


def letter_runs(text: Column | str, least: int = 1) -> Column:
    """The maximal runs of Latin letters of a text that have at least ``least`` letters; none if it is null."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0)), F.array().cast("array<string>")
    )


def lower_ascii(word: Column) -> Column:
    """A word with A-Z in lower case and everything else as it is."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def spelling_variants(words: DataFrame, *, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct word of the column ``word``.

    ``words`` has one row for each occurrence, ``n`` counts them; shorter and
    rarer words than asked for are left out, and so are nulls.  ``n_near``
    counts the words one inserted, deleted or replaced code point away.
    ``form`` is the most frequent of them, with its count ``form_n``, if it
    occurs at least ``ratio`` (over 1) times as often as the word; ties go to
    the first in code-point order.  ``root`` follows the forms to the last
    one.  Other columns play no part; no words give an empty result.
    """
    counted, found = materialize(
        words.where(F.char_length("word") >= least_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count),
        F.count("*").alias("words"),
    )
    best = (
        _tiles(counted, found["words"])
        .groupBy("longer", "tail", "tile", "first", "second")
        .applyInPandas(_compare, "word string, n_near long, near_n long, near string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    )
    often = -F.col("best.order") >= ratio * F.col("n")
    variants = checkpoint(
        counted.join(best, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(variants.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _tiles(counted: DataFrame, words: int) -> DataFrame:
    """Every word at the halves by which it can meet others: its tile, its part of a crowded half, and the parts compared.

    A pair is looked for by the length of its longer word; a word may be the
    longer or the shorter one.
    """
    halves = counted.select(
        "word", "n", F.explode(F.array(F.char_length("word"), F.char_length("word") + 1)).alias("longer")
    ).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("tail"))
    size = F.floor(F.col("longer") / 2).cast("int")
    halves = halves.withColumn("half", F.when(F.col("tail"), F.right("word", size)).otherwise(F.left("word", size)))
    group = ["longer", "tail", "half"]
    crowded = halves.groupBy(*group).count().where(F.col("count") > TILE).select(*group, F.ceil(F.col("count") / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    return (
        halves.join(crowded, group, "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumns({"part": part, "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))})
        .select(
            F.pmod(F.xxhash64(*group), F.lit(words // (4 * TILE) + 1)).alias("tile"),
            F.least("part", "other").alias("first"),
            F.greatest("part", "other").alias("second"),
            "part", "word", "n", *group,
        )
    )


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a tile: how many near words it has there, and the most frequent of them."""
    longer, tail = int(rows["longer"].iloc[0]), bool(rows["tail"].iloc[0])
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    rows["order"] = np.arange(len(rows))  # the lowest near word is the best one
    rows = rows.sort_values("half")
    words, halves, n, order, part = (rows[name].to_numpy() for name in ("word", "half", "n", "order", "part"))
    place = np.argsort(order)
    starts, ends = _points(words, longer), _points([word[::-1] for word in words], longer)
    whole = starts[:, -1] != 0
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    sides = [(slice(None), slice(None))] if first == second else [(part == first, part == second), (part == second, part == first)]
    found = []
    for own, other in sides:
        own, other = np.arange(len(rows))[own], np.arange(len(rows))[other]
        for at in range(0, len(own), ROWS):
            some = own[at : at + ROWS]
            reach = other[np.searchsorted(halves[other], halves[some[0]]) : np.searchsorted(halves[other], halves[some[-1]], "right")]
            before = _shared(starts[some], starts[reach])
            near = (before + _shared(ends[some], ends[reach]) >= longer - 1) & (before < longer)
            # each pair counts on one side only, and pairs of two shorter words under their own length
            near &= (before < longer // 2) if tail else (before >= longer // 2)
            near &= whole[some][:, None] | whole[reach]
            has = np.flatnonzero(near.any(axis=1))
            if len(has):
                best = place[np.where(near[has], order[reach], len(rows)).min(axis=1)]
                found.append((words[some[has]], near[has].sum(axis=1), n[best], words[best]))
    columns = map(np.concatenate, zip(*found)) if found else [[]] * 4
    return pd.DataFrame({name: pd.Series(x, dtype=object) for name, x in zip(("word", "n_near", "near_n", "near"), columns)})


def _points(words: np.ndarray | list[str], width: int) -> np.ndarray:
    """Words as rows of code points, padded with zeros at the end."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``left`` has in common with each row of ``right``."""
    same = np.ones((len(left), len(right)), bool)
    length = np.zeros(same.shape, np.int16)
    for a, b in zip(left.T, right.T):
        same &= a[:, None] == b
        length += same
    return length


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, root`` until no root has a root of its own; every round doubles the steps taken."""
    while True:
        following = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms, found = materialize(
            forms.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"),
            F.count("further").alias("moved"),
        )
        forms = forms.drop("further")
        if not found["moved"]:
            return forms
