"""Removed bytes against the definition, string by string. All texts are made up."""

import hashlib
import random

from vitrine.llm import repeated_bytes


def expected(rows):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first[data[at : at + 50]] = min(i, first.get(data[at : at + 50], i))
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        yield i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_against_the_definition(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "TASK", 500)
    rng = random.Random(3)
    chars = "abcdé \n"
    text = lambda n: "".join(rng.choice(chars) for _ in range(n))
    shared = [text(n) for n in (43, 49, 50, 51, 75, 130, 400)]
    rows = []
    for i in range(150):
        rows.append((i, "".join(text(rng.randrange(60)) + rng.choice(shared) for _ in range(rng.randrange(6)))))
    rows += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 400), (204, "x" * 60), rows[5], (5, rows[9][1]), (300, rows[3][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, spans string").repartition(5)
    got = [tuple(r)[:5] for r in repeated_bytes.remove_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(expected(rows))


def test_long_texts_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "AT_ONCE", 100)
    rng = random.Random(4)
    body = "".join(rng.choice("abcdefgh") for _ in range(1000))
    batch = repeated_bytes.pd.DataFrame({"id": [1], "body": [body.encode()]})
    seen = []
    for data, _, offset, starts, _ in repeated_bytes._joined([batch]):
        for part, at in enumerate(offset):
            seen += range(at, at + starts[part + 1] - starts[part] - 49)
    assert seen == list(range(951))


def test_null_id_and_empty_table(spark):
    text = "0123456789" * 6
    docs = spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in repeated_bytes.remove_repeated_bytes(docs).collect()) == [("4", 0), ("None", 60)]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).collect() == []
