"""Encoding against the library's own, whole texts and texts in chunks. All texts are made up."""

import random

import numpy as np
import pytest
import sentencepiece

from vitrine.llm import pieces
from vitrine.llm.vocabulary import model_path


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def texts():
    rng = random.Random(4)
    words = ["the", "Ünder", "ing", "tion", "  ", "日本", "\n", "\U0001f600", "été", "a" * 9, "0x41", "<s>", ".", "ou", "er", "\0", "\t"]
    for joined in ("", " "):
        for size in (1, 50, 700):
            yield joined.join(rng.choice(words) for _ in range(size))
    yield "a" * 3000
    yield "".join(rng.choice("etaoinshr") for _ in range(4000))
    yield " " * 2500
    yield "x"


@pytest.mark.parametrize("neighbours", [2, 16])
def test_ids_equal_the_library_and_decode_to_the_text(spark, library, monkeypatch, neighbours):
    monkeypatch.setattr(pieces, "NEIGHBOURS", neighbours)
    rows = [(i, t, i) for i, t in enumerate([None, "", *texts(), *texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = pieces.encode(docs, model_path(), chunk=300)
    decoded = encoded.select("row.*", encoded.ids.alias("found"), pieces.decode_column(spark, model_path())("ids").alias("back"))
    got = decoded.collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.found == (None if r.text is None else library.encode(r.text))
        assert r.back == r.text


def test_chunks_cut_inside_words(library, monkeypatch):
    monkeypatch.setattr(pieces, "SLACK", 0)
    coder = pieces.Coder.load(model_path())
    for text in texts():
        for chunk in (17, 100, 257):
            parts = coder.chunks(text, chunk)
            ends = coder.path([coder.matrix(*part[1:]) for part in parts])
            ids = [i for (_, body, beyond, _), (a, b) in zip(parts, ends) for i in coder.ids((body + beyond)[a : len(body) + b])]
            assert ids == library.encode(text)


def test_matrices_combine_in_any_grouping(library, monkeypatch):
    monkeypatch.setattr(pieces, "SLACK", 0)
    coder = pieces.Coder.load(model_path())
    for text in texts():
        matrices = [coder.matrix(*part[1:]) for part in coder.chunks(text, 100)]
        at_once = coder.combined(matrices)
        one_by_one = matrices[0]
        for matrix in matrices[1:]:
            one_by_one = coder.combined([one_by_one, matrix])
        assert sorted(at_once) == sorted(one_by_one) and len({(a, b) for a, _, b, _ in at_once}) == len(at_once)


def test_empty_table(spark):
    assert pieces.encode(spark.createDataFrame([], "text string"), model_path()).collect() == []
