"""Near-duplicate texts by SimHash fingerprints, compared through a vantage-point tree.

A fingerprint is one 64-bit number per text.  Fingerprints differing in a few
bits belong to texts that share most of their shingles.  The tree splits the
fingerprints by Hamming distance from chosen vantage points into shards; by
the triangle inequality two fingerprints within ``r`` bits differ by at most
``r`` in their distance from any vantage point, so only those near a border
are copied to the shard on its other side, and every close pair still meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, local_roots
from vitrine.llm.rows import some_rows
from vitrine.session import checkpoint

SHINGLE_SEED = 42
#: Fingerprints sampled to place the vantage points; their number doesn't affect results.
TREE_SAMPLE = 8192
#: Fingerprints that a shard should hold, and those compared directly within one.
SHARD, BLOCK = 4096, 1024


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are lower-cased in A-Z and cut at ASCII white space; fingerprints
    come from all shingles of ``words`` words.  Two texts are linked if their
    fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is
    the smallest id reachable through links.  Null and blank texts have the
    fingerprint zero; null ids never become a component's id unless the whole
    component has none.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    marked = checkpoint(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(words)(F.col(text_col)).alias("print"))
    )
    firsts = checkpoint(marked.groupBy("print").agg(F.min("id").alias("first")))
    groups = connected_components(close_pairs(firsts.select("print"), max_bits))
    linked = groups.join(firsts, F.col("node") == F.col("print")).select("print", "component", "first")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    moved = checkpoint(linked.join(lowest, "component").select("print", "lowest"))
    firsts = checkpoint(
        firsts.join(moved, "print", "left").select("print", F.coalesce("lowest", "first").alias("component_id"))
    )
    return marked.join(firsts, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_column(words: int):
    """A column function: text to its SimHash fingerprint as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(text, words) for text in batch], dtype="int64")

    return fingerprint


def text_fingerprint(text: str | None, words: int) -> int:
    """The signed 64-bit SimHash of a text: each bit is set if it is set in over half the shingle hashes."""
    plain = b" ".join((text or "").encode().lower().split())
    if not plain:
        return 0
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(plain)]
    ends = ends[words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        part = [digest(plain[i:j], SHINGLE_SEED) for i, j in zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(ends)).view(">i8")[0])


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of one another.

    ``prints`` has one column of distinct longs.  Dense groups come out as
    one link per member, not as all their pairs.
    """
    spark = prints.sparkSession
    name = prints.columns[0]
    sample = np.array(sorted(r[0] for r in some_rows(prints, TREE_SAMPLE).collect()), np.int64)
    total = prints.count()
    tree = spark.sparkContext.broadcast(plant(sample.view(np.uint64), max(16, SHARD * len(sample) // max(total, 1))))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[name].to_numpy(np.int64)
            shard, row = shards_of(values.view(np.uint64), tree.value, max_bits)
            yield pd.DataFrame({"shard": shard, "print": values[row]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["print"].to_numpy(np.int64))
        left, right = links_within(values.view(np.uint64), max_bits)
        return pd.DataFrame({"a": values[left], "b": values[right]})

    return (
        prints.mapInPandas(route, "shard long, print long")
        .groupBy("shard")
        .applyInPandas(compare, "a long, b long")
    )


def plant(sample: np.ndarray, leaf: int) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree as nodes (vantage point, radius, inner child, outer child).

    Children are node numbers, or ``-1 - shard`` for shards.  Each node's
    radius halves the sample that reaches it.
    """
    nodes: list[list[int]] = []
    shards = 0
    waiting = [(sample, -1, 0)]
    while waiting:
        points, parent, side = waiting.pop()
        at = len(nodes)
        inner = outer = points[:0]
        if len(points) > leaf:
            away = np.bitwise_count(points ^ points[0])
            radius = int(np.median(away))
            inner, outer = points[away <= radius], points[away > radius]
        if len(inner) and len(outer):
            nodes.append([int(points[0]), radius, 0, 0])
            waiting += [(inner, at, 2), (outer, at, 3)]
        else:
            at, shards = -1 - shards, shards + 1
        if parent >= 0:
            nodes[parent][side] = at
    return [tuple(node) for node in nodes]


def shards_of(values: np.ndarray, tree: list[tuple[int, int, int, int]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that each value goes to, as parallel arrays (shard, position in ``values``)."""
    found = []
    waiting = [(0 if tree else -1, np.arange(len(values)))]
    while waiting:
        at, rows = waiting.pop()
        if at < 0:
            found.append((np.full(len(rows), -1 - at), rows))
            continue
        point, radius, inner, outer = tree[at]
        away = np.bitwise_count(values[rows] ^ np.uint64(point)).astype(np.int64)
        waiting += [(inner, rows[away <= radius]), (outer, rows[away > radius - reach])]
    return np.concatenate([s for s, _ in found]), np.concatenate([r for _, r in found])


def links_within(values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) joining all of the distinct ``values`` within ``reach`` bits, by a tree of their own."""
    left, right = [], []
    waiting = [np.arange(len(values))]
    while waiting:
        rows = waiting.pop()
        if len(rows) > BLOCK:
            away = np.bitwise_count(values[rows] ^ values[rows[0]]).astype(np.int64)
            radius = int(np.median(away))
            inner, outer = rows[away <= radius], rows[away > radius - reach]
            if max(len(inner), len(outer)) < 0.9 * len(rows):
                waiting += [inner, outer]
                continue
        for at in range(0, len(rows), BLOCK):
            for other in range(at, len(rows), BLOCK):
                a, b = rows[at : at + BLOCK], rows[other : other + BLOCK]
                i, j = np.nonzero(np.bitwise_count(values[a][:, None] ^ values[b]) <= reach)
                both = np.concatenate([a, b])
                root = local_roots(len(both), i, j + len(a))
                child = np.flatnonzero(both[root] != both)
                left.append(both[root[child]])
                right.append(both[child])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])
