"""Near-duplicate vectors by refining a neighbour graph (NN-descent).

Neighbour lists start from vectors on the same side of random planes.  In each
round the neighbours of a vector, in both directions, are compared with each
other, since neighbours of neighbours are likely neighbours.  A list that is
full of links grows, and new planes bring together pairs that the earlier ones
cut apart.  A sample compared with all vectors audits how many links were
found; rounds go on until nearly all are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components, local_roots
from vitrine.llm.rows import some_rows
from vitrine.llm.vectors import matrix, usable
from vitrine.session import checkpoint

#: Length of a neighbour list, neighbours passed on from one comparison, and sets of random planes.
LIST, PASSED, PLANES = 8, 4, 4
#: Vectors on one side of all planes, vectors compared at once, and rows that go to one task.
SIDE, TOGETHER, TASK = 64, 512, 20_000
#: Vectors in the audit's first sample, the share of their links to find, and the most rounds.
AUDIT, RECALL, ROUNDS = 200, 0.98, 8
#: Groups of linked vectors that the sample should meet; up to ``GROW`` times as many vectors are taken for it.
GROUPS, GROW = 50, 16
PAIR = "a long, b long, score double, link boolean"


def near_duplicate_vectors(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least: float = 0.98,
) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label are linked from a cosine of ``least`` on.
    ``component_id`` is the smallest id reachable, and the vector with that id
    is kept.  Vectors that are null, zero or not finite, and those without a
    label, have no links.  Rows that repeat with the same id, label and vector
    are one vector and get the same result; exact copies under other ids count
    as links.  An empty table gives an empty result.
    """
    rows = checkpoint(
        vectors.select(
            F.col(id_col).alias("id"),
            # only vectors of one length can be compared
            F.concat_ws(" ", F.size(vector_col), F.col(label_col).cast("string")).alias("label"),
            F.when(usable(vector_col) & F.col(label_col).isNotNull(), F.col(vector_col)).alias("vector"),
        ).withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    )
    nodes = checkpoint(
        rows.where("key IS NOT NULL")
        .dropDuplicates(["key", "id"])
        .groupBy("key", "label")
        .agg(F.first("vector").alias("vector"), F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    groups = _components(nodes, least)
    counted = _count_links(nodes, groups, least)
    lowest = groups.join(nodes, "key").groupBy("component").agg(F.min("first").alias("lowest"))
    found = checkpoint(
        nodes.select("key", "first", "copies")
        .join(groups.join(lowest, "component"), "key", "left")
        .join(counted, "key", "left")
        .select(
            "key",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("lowest", "first").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return rows.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _components(nodes: DataFrame, least: float) -> DataFrame:
    """``key, component`` of every vector with links."""
    data = nodes.select("key", "label", "vector")
    pairs = checkpoint(_compare(_same_side(data, 0), data, least))
    lists, links, joined = _best(pairs, least, 0), pairs.where("link").select("a", "b"), -1
    for turn in range(1, ROUNDS + 1):
        lists = checkpoint(lists)
        around = lists.union(lists.select("b", "a", "score")).select(F.col("a").alias("centre"), F.col("b").alias("key"))
        around = around.union(lists.select("a", "a")).distinct()
        pairs = checkpoint(_compare(around.union(_same_side(data, turn)), data, least))
        links = checkpoint(links.union(pairs.where("link").select("a", "b")).distinct())
        lists = _best(lists.withColumn("link", F.lit(False)).union(pairs), least, turn)
        groups = checkpoint(connected_components(links)).withColumnRenamed("node", "key")
        known, joined = joined, groups.where("key <> component").count()
        true, recall = _audit(data, groups, least)
        # without links in the sample, a round that joins hardly any more vectors is the last
        if known >= RECALL * joined if recall is None else recall >= RECALL:
            return checkpoint(connected_components(links.union(true))).withColumnRenamed("node", "key")
    raise RuntimeError(f"less than {RECALL:.0%} of the links found in {ROUNDS} rounds (sample: {recall})")


def _same_side(data: DataFrame, turn: int) -> DataFrame:
    """``centre, key``: vectors of one label on the same side of all planes of a set share a centre.

    The number of planes follows the size of the label, and each turn has its own planes.
    The first turn has one more set of centres, dealt at random, so that vectors that are
    alone between the planes have neighbours too.
    """
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / SIDE))).cast("int").alias("planes")
    sized = data.join(data.groupBy(F.col("label").alias("of")).agg(planes), F.expr("label = of")).drop("of")

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                values, planes = matrix(same["vector"]), same["planes"].to_numpy(np.int64)
                for i in range(PLANES):
                    # one plane a row: labels with fewer planes have the first ones
                    normals = np.random.default_rng([turn, i]).normal(size=(planes.max(), values.shape[1]))
                    side = (values @ normals.T > 0) @ (1 << np.arange(planes.max(), dtype=np.int64))
                    yield same[["key", "label"]].assign(plane=i, side=side & ((1 << planes) - 1))

    found = sized.where("planes > 0").mapInPandas(sides, "key long, label string, plane int, side long")
    if turn == 0:
        dealt = F.expr("pmod(xxhash64(key, 'dealt'), shiftleft(1L, planes))")
        found = found.union(sized.select("key", "label", F.lit(-1), dealt))
    return found.select(F.xxhash64("label", F.lit(turn), "plane", "side").alias("centre"), "key")


def _compare(places: DataFrame, data: DataFrame, least: float) -> DataFrame:
    """Compare the vectors around each centre (``centre, key``).

    Returns each one's best partners, and links that join all that are linked.
    Centres with very many vectors are cut into blocks, and every two blocks are compared.
    """
    places = checkpoint(places)
    large = places.groupBy("centre").agg(F.ceil(F.count("*") / TOGETHER).alias("blocks")).where("blocks > 1")
    others = F.explode(F.expr("filter(sequence(0, blocks - 1), other -> other <> block OR blocks = 1)"))
    members = (
        places.join(large.withColumnRenamed("centre", "of"), F.expr("centre = of"), "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .select("centre", "key", "block", others.alias("other"))
        .select("centre", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    tasks = math.ceil(members.count() / TASK) or 1

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["centre", "low", "high", "key"])
        keys, groups = rows["key"].to_numpy(np.int64), rows[["centre", "low", "high"]].to_numpy(np.int64)
        found = [_pairs(keys[low:high], part, least) for low, high, part in _runs(groups, rows["vector"])]
        table = pd.DataFrame(np.concatenate([f[0] for f in found]), columns=["a", "b"])
        table["score"], table["link"] = np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])
        return table.sort_values(["link", "score"], ascending=False).drop_duplicates(["a", "b"])

    return (
        members.join(data.select("key", "vector"), "key")
        .groupBy(F.pmod(F.xxhash64("centre", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(lambda rows: pairs(rows), PAIR)
    )


def _runs(places: np.ndarray, vectors: pd.Series) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of equal rows of ``places`` with their vectors, scaled to length one."""
    cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
    values = vectors.tolist()
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)]):
        part = np.array(values[low:high], np.float64)
        yield low, high, part / np.sqrt((part**2).sum(axis=1))[:, None]


def _pairs(keys: np.ndarray, values: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(keys)
    if n < 2:
        return np.zeros((0, 2), np.int64), np.zeros(0), np.zeros(0, bool)
    scores = values @ values.T
    np.fill_diagonal(scores, -2)
    near = np.argpartition(-scores, min(PASSED, n - 1) - 1, axis=1)[:, :PASSED]
    mine = np.repeat(np.arange(n), near.shape[1])
    left, right = np.nonzero(np.triu(scores >= least, 1))
    child, root = mine[:0], mine[:0]
    if len(left):
        roots = local_roots(n, left, right)
        child = np.flatnonzero(roots != np.arange(n))
        root = roots[child]
    ends = np.stack([keys[np.concatenate([mine, child])], keys[np.concatenate([near.ravel(), root])]], axis=1)
    link = np.arange(len(ends)) >= len(mine)
    return ends, np.concatenate([scores[mine, near.ravel()], np.full(len(child), least)]), link


def _best(pairs: DataFrame, least: float, turn: int) -> DataFrame:
    """The best neighbours of each vector: ``LIST`` of them, and twice as many each round while all are links."""
    by_score = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    rank = F.col("rank")
    return (
        pairs.where("NOT link").groupBy("a", "b").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_score))
        .where((rank <= LIST) | (F.col("score") >= least) & (rank <= LIST << turn))
        .drop("rank")
    )


def _audit(data: DataFrame, groups: DataFrame, least: float) -> tuple[DataFrame, float | None]:
    """Compare a sample of bounded size with every vector.

    Returns links (``a, b``) from each sampled vector to all components it is linked with,
    and the share of its links that lie within its own: the mean over vectors or over groups,
    whichever is lower, so that neither a large group nor many pairs hide the other.  The
    share is None if the sample has no links.
    """
    placed = checkpoint(
        data.join(groups, "key", "left").select("key", "label", "vector", F.coalesce("component", "key").alias("component"))
    )
    size = AUDIT
    while True:
        asked = placed.join(some_rows(placed.select("key"), size), "key")
        links = checkpoint(_links_of(asked.toPandas(), placed, least))
        each = links.groupBy("a").agg(F.sum("n").alias("n"), (F.sum(F.expr("if(own, n, 0)")) / F.sum("n")).alias("found"))
        met = each.agg(
            F.least(F.avg("found"), F.sum(F.col("found") / F.col("n")) / F.sum(1 / F.col("n"))).alias("recall"),
            F.coalesce(F.sum(1 / F.col("n")), F.lit(0.0)).alias("groups"),
        ).first()
        if met["groups"] >= GROUPS or not 0 < size < GROW * AUDIT:
            return links.select("a", "b"), met["recall"]
        size *= 4


def _links_of(asked: pd.DataFrame, placed: DataFrame, least: float) -> DataFrame:
    """``a, b, own, n``: for each vector of ``asked`` its links by component, with one partner and their number."""
    sample = placed.sparkSession.sparkContext.broadcast(asked)

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_label = dict(list(sample.value.groupby("label")))
        for batch in batches:
            for label, same in batch.groupby("label"):
                everyone = by_label.get(label, same[:0])
                for low in range(0, len(everyone), TOGETHER):
                    mine = everyone[low : low + TOGETHER]
                    one, two = (matrix(x["vector"]) for x in (mine, same))
                    one, two = (x / np.sqrt((x**2).sum(axis=1))[:, None] for x in (one, two))
                    i, j = np.nonzero(one @ two.T >= least)
                    found = pd.DataFrame({"a": mine["key"].to_numpy()[i], "b": same["key"].to_numpy()[j]})
                    found["component"] = same["component"].to_numpy()[j]
                    found["own"] = found["component"] == mine["component"].to_numpy()[i]
                    found = found[found["a"] != found["b"]].groupby(["a", "component", "own"], as_index=False)
                    yield found.agg(b=("b", "min"), n=("b", "size"))[["a", "b", "own", "n"]]

    return placed.mapInPandas(links, "a long, b long, own boolean, n long")


def _count_links(nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``key, others``: how many vectors of other values each one is linked with.

    All links lie within components, so their members are compared directly,
    those of large components in blocks that spread over the tasks.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TOGETHER).alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    members = checkpoint(
        groups.join(sizes, "component")
        .join(nodes.select("key", "vector", "copies"), "key")
        .select("component", "key", "vector", "copies", block.alias("block"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    tasks = math.ceil(members.count() / TASK) or 1

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["component", "low", "high"])
        copies, block = rows["copies"].to_numpy(), rows["block"].to_numpy()
        others = np.zeros(len(rows), np.int64)
        for low, high, part in _runs(rows[["component", "low", "high"]].to_numpy(np.int64), rows["vector"]):
            linked = part @ part.T >= least
            np.fill_diagonal(linked, False)
            mine = block[low:high]
            if mine.min() != mine.max():
                linked &= mine[:, None] != mine  # pairs within a block are counted where it meets itself
            others[low:high] = linked @ copies[low:high]
        return pd.DataFrame({"key": rows["key"], "others": others})

    return (
        members.groupBy(F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks)).alias("task"))
        .applyInPandas(lambda rows: count(rows), "key long, others long")
        .groupBy("key")
        .agg(F.sum("others").alias("others"))
    )
