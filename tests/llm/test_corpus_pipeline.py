"""The stages together on a few made-up documents with nulls and repeats."""

import random
from collections import Counter

import corpus_pipeline
from tests.test_session import stored
from vitrine.session import checkpoint


def test_stages_keep_clean_documents_and_one_of_each_group(spark, scratch):
    rng = random.Random(9)
    words = {"xa": ["kora", "mitun", "tun", "rako"], "xb": ["gorble", "mist", "best", "stor"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice("abcdef") for _ in range(150))
    rows = [(i, text(("xa", "xb")[i % 2]), ("xa", "xb")[i % 2], f"s{i % 3}", 0) for i in range(40)]
    same_id = (5, text("xa"), "xa", "s1", 0)
    copies = [(100 + i, rows[i][1].title(), "xa", "s0", 0) for i in (0, 2, 4)]
    odd = [(None, text("xb"), "xb", None, None), (None, text("xb"), None, "s0", 1), (60, None, "xa", "s0", 0), (61, "", "xa", "s0", 0), (62, "12 !", None, None, 0)]
    docs = spark.createDataFrame([*rows, rows[3], same_id, *copies, *odd], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = checkpoint(stage(spark, docs, scratch))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert left == sorted([(r[0], r[1]) for r in [*rows, same_id, *odd[:2]]], key=str)
    before = stored(spark)
    result = corpus_pipeline.run(spark, scratch).collect()
    assert len(stored(spark) - before) == 1
    assert {r.doc_id for r in result} <= {r[0] for r in [*rows, *odd[:2]]}
    assert all(len(r.ids) == r.n_tokens > 0 for r in result)


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_last_stages_on_odd_rows(spark):
    """Made-up rows: nulls, an empty text, a repeated row and columns named like inner ones."""
    rows = [(1, None, "a"), (2, "", "a"), (3, "one two", None), (3, "one two", None), (None, "three", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "'en' AS lang", "7 AS ids", "8 AS key", "9 AS row"
    )
    drawn = corpus_pipeline.mixed_sources(spark, docs, "")
    assert drawn.columns == docs.columns
    counts = Counter((r.doc_id, r.text, r.source) for r in drawn.collect())
    assert counts and all(n <= 2 * rows.count(row) for row, n in counts.items())
    found = corpus_pipeline.encoded(spark, docs, "").collect()
    assert len(found) == len(rows)
    tokens = {r.doc_id: r.n_tokens for r in found}
    assert tokens[1] is None and tokens[2] == 0 and tokens[3] > 0 and tokens[None] > 0
