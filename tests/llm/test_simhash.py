"""Fingerprints against their definition; groups against a comparison of all pairs. All texts are made up."""

import random
import re

import numpy as np
import xxhash

from vitrine.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{i}É" for i in range(60)] + ["The", "THE", " x", "a b"]
    texts = [None, "", " \t\n", "one", "two words", "One"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 10, 400]))]
        texts += [" ".join(base), "\t ".join(base), " ".join([*base, "more"]), " ".join([*base[:-1], "end"])]
    rows = [(i, t, f"x{i}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t) for t in texts]
    expected = {(i, f"{p:016x}", g) for (i, p), g in zip(enumerate(prints), plain_groups(prints))}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == expected


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (None, "d")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 5), (5, 5), (5, 5), (None, None)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_every_close_pair_is_linked_within_and_across_shards():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 2000, dtype=np.uint64)
    near = centres ^ (np.uint64(1) << rng.integers(0, 64, 2000, dtype=np.uint64))
    values = np.unique(np.concatenate([centres, near, near ^ np.uint64(1)]))
    shard, row = simhash.shards_of(values, simhash.plant(values[::9], 16), 2)
    linked = {}

    def find(x):
        while linked.get(x, x) != x:
            x = linked[x]
        return x

    for one in np.unique(shard):
        here = values[row[shard == one]]
        for a, b in zip(*simhash.links_within(here, 2)):
            linked[max(find(here[a]), find(here[b]))] = min(find(here[a]), find(here[b]))
    for at, value in enumerate(values):
        for other in values[np.flatnonzero(np.bitwise_count(values ^ value) <= 2)]:
            assert find(other) == find(value)
