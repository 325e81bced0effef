"""Targets against step-by-step sharing; what is taken against the targets. All rows are made up."""

import random

import pytest

from pyspark.sql import functions as F

from vitrine.llm.mixing import decide, drawn, mixed, plan_mix


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.fixture
def rows():
    rng = random.Random(2)
    sources = ["a"] * 40 + ["B", "é", "zz", "\U0001f600", "￿", None]
    made = [(i, " \t".join("w" * rng.choice([1, 9, 200])), rng.choice(sources), "x") for i in range(600)]
    return [*made, (7, None, "a", None), (None, "lone words", None, None), (None, "lone words", None, None), (8, "", "blank", "y")]


def shared_out(sizes, weights, total, most):
    target, full = {}, set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else weights[s] * left / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_are_met_to_the_word(spark, rows):
    plan = plan_mix(documents(spark, rows), words_per_shard=500).select("row.*", "source_size", "target", "taken", "draws").toDF(
        "doc_id", "text", "source", "old", "source_size", "target", "taken", "draws"
    ).collect()
    assert len(plan) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    expected = shared_out(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    taken = {}
    for r in plan:
        size = len((r.text or "").split())
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6
        assert 0 <= r.taken <= 2 * size and r.taken == sum(d.words for d in r.draws)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    shards = {}
    for r in plan:
        for d in r.draws:
            shards[d.shard] = shards.get(d.shard, 0) + 1
    assert len(shards) > 8


def test_plan_counts_what_the_mix_draws(spark, rows):
    docs = documents(spark, rows[:600])
    drawn = {}
    for r in mixed(docs, words_per_shard=500).collect():
        drawn[r.doc_id] = drawn.get(r.doc_id, 0) + len(r.text.split())
    plan = plan_mix(docs, whole=True, words_per_shard=500).select("row.doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in plan if r.taken} == {i: n for i, n in drawn.items() if n}


def test_mix_repeats_whole_documents_and_reruns_agree(spark, rows):
    docs = documents(spark, rows)
    first, second = ([tuple(r) for r in mixed(docs, words_per_shard=500).collect()] for _ in range(2))
    assert sorted(first, key=str) == sorted(second, key=str)
    assert set(first) <= set(rows)
    assert abs(sum(len((t or "").split()) for _, t, _, _ in first) / sum(len((t or "").split()) for _, t, _, _ in rows) - 1.5) < 0.1


def test_shards_are_partitions_of_disjoint_blocks(spark, rows):
    docs = documents(spark, rows)
    mix = decide(docs, whole=True, words_per_shard=500, keep=("doc_id",))
    placed = drawn(docs, mix).select("key", "pass", "shard", F.spark_partition_id().alias("part"), F.col("row.source").alias("source")).collect()
    assert mix.shards > 64 and all(r.part == r.shard for r in placed)
    assert len({r.shard for r in placed}) > 0.9 * mix.shards
    homes = {}
    for r in placed:
        homes.setdefault((r.source, r.key, r["pass"]), set()).add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    blocks = mix.blocks.selectExpr("origin", "block", "full", "inline(passes)").collect()
    assert len({(r.origin, r.block, r["pass"]) for r in blocks}) == len(blocks)
    per_shard = {}
    for r in blocks:
        per_shard[r.shard] = per_shard.get(r.shard, 0) + 1
    assert max(per_shard.values()) - min(per_shard.values()) <= 2


def test_columns_named_like_inner_ones_stay(spark, rows):
    docs = documents(spark, rows[:50]).toDF("doc_id", "text", "source", "size").withColumns(
        {"key": F.lit("k"), "shard": F.lit("s"), "origin": F.lit("o"), "blocks": F.lit("b")}
    )
    found = mixed(docs, words_per_shard=500)
    assert found.columns == docs.columns
    assert {(r.key, r.shard, r.origin, r.blocks) for r in found.collect()} == {("k", "s", "o", "b")}


def test_empty_table(spark):
    assert plan_mix(documents(spark, [])).collect() == []
    assert mixed(documents(spark, [])).collect() == []
