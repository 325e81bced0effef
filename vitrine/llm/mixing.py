"""Mix the documents of several sources to target weights.

Each source's documents are dealt by a hash into blocks of about equal size.
A source gives whole passes over its blocks plus part of a last pass, which
makes its quota of blocks.  A tree splits all quotas among the output shards:
at each node the blocks are shuffled and cut into equal parts, one for each
child, so how many of each source a child gets follows the multivariate
hypergeometric distribution.  Each shard then takes its own run of every
source's shuffled blocks, and its rows are shuffled locally.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.rows import WORD, packed, unpacked
from vitrine.session import checkpoint, materialize

#: Blocks that make up a shard, and children of a node of the tree.
BLOCKS, CHILDREN = 64, 64


class Mix(NamedTuple):
    """What a mix takes, decided from ids and sizes only."""

    #: One row per document: what was kept of it, ``key``, ``size``, ``source_size``, ``target``, ``taken``, ``draws``.
    documents: DataFrame
    #: ``origin, blocks``: each source and the number of blocks it is dealt into.
    sources: DataFrame
    #: ``origin, block, passes, full, upto``: where each pass over a block goes, and the last key of the last pass.
    blocks: DataFrame
    shards: int


def plan_mix(docs: DataFrame, **how) -> DataFrame:
    """Decide what the mix takes of each row of ``docs``; the arguments are those of ``decide``.

    The result has one row per row of ``docs``: ``row`` (its columns, or only
    those in ``keep``), ``size`` (words; null texts: 0), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``draws``, an array of
    (``shard``, ``order``, ``words``) with an element for each time the mix
    takes the row.
    """
    return decide(docs, **how).documents.select("row", "size", "source_size", "target", "taken", "draws")


def mixed(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: rows of ``docs``, once for each time they are drawn whole, shuffled within output shards.

    Takes the arguments of ``decide`` but ``whole`` and ``keep``, as no
    document is cut here.  Each shard is a partition of the result.
    """
    named = {name: how[name] for name in ("id_col", "text_col", "source_col", "seed") if name in how}
    mix = decide(docs, whole=True, keep=(how.get("id_col", "doc_id"),), **how)
    return drawn(docs, mix, **named).select(*unpacked(docs.columns))


def decide(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    volume: float = 1.5,
    most: int = 2,
    whole: bool = False,
    words_per_shard: int = 1 << 22,
    seed: int = 0,
    keep: tuple[str, ...] | None = None,
) -> Mix:
    """Plan a mix of the rows of ``docs``.

    Sources in code point order (null last, a source of its own) have the
    ``weights``, repeated as needed, and share ``volume`` times all words.  No
    target exceeds ``most`` times its source; the excess goes to the others by
    weight.  Shards hold about ``words_per_shard`` words.

    One document per source is cut so that the source meets its target to the
    word; with ``whole`` it is taken in full if more than half of it is due,
    and rows that repeat an id and text within a source are taken together.
    Otherwise rows that repeat are separate documents.  Reruns give the same
    mix.  An empty table gives an empty plan.  ``keep`` names the columns that
    stay with the plan; all do by default, texts included.
    """
    origin, key = _names(id_col, text_col, source_col, seed)
    rows, total = materialize(
        docs.select(
            packed(docs) if keep is None else F.struct(*keep).alias("row"),
            origin,
            key,
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        F.sum("size").alias("words"),
    )
    shards = 1
    while shards * words_per_shard < volume * (total["words"] or 0):
        shards *= 2
    sources = checkpoint(_targets(rows, weights, volume, most, max(1, words_per_shard // BLOCKS)))
    rows = rows.join(sources, "origin").withColumn("block", _block(seed))
    taken = _passes(rows, sources, shards, seed)

    in_block = Window.partitionBy("origin", "block")
    if whole:
        repeats = F.sum("size").over(Window.partitionBy("origin", "block", "key"))
        due = F.col("rest") - F.col("ahead") - F.sum("size").over(in_block.orderBy("key")) + repeats
        last = F.when(2 * due > repeats, F.col("size"))
    else:
        so_far = F.sum("size").over(in_block.orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0))
        due = F.col("rest") - F.col("ahead") - so_far + F.col("size")
        last = F.when(due > 0, F.least(due, F.col("size")))
    documents = checkpoint(
        rows.join(taken, ["origin", "block"], "left")
        .withColumn("last", last)
        .select(
            "row", "origin", "block", "key", "size", "source_size", "target", "full", "last", "passes",
            (F.col("full") * F.col("size") + F.coalesce("last", F.lit(0))).alias("taken"),
            F.transform(
                _drawn_passes(F.col("last").isNotNull()),
                lambda p: F.struct(
                    p["shard"].alias("shard"),
                    _order(p["pass"], seed).alias("order"),
                    F.when(p["pass"] < F.col("full"), F.col("size")).otherwise(F.col("last")).alias("words"),
                ),
            ).alias("draws"),
        )
    )
    # written, so that its real size decides whether texts can stay in place while they are joined with it
    blocks = checkpoint(
        documents.where("passes IS NOT NULL").groupBy("origin", "block").agg(
            F.any_value("passes").alias("passes"),
            F.any_value("full").alias("full"),
            F.max(F.when(F.col("last").isNotNull(), F.col("key"))).alias("upto"),
        )
    )
    return Mix(documents.drop("origin", "block", "full", "last", "passes"), sources.select("origin", "blocks"), blocks, shards)


def drawn(
    docs: DataFrame, mix: Mix, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Draw the documents of a ``mix`` that takes them whole: ``row``, ``key``, ``pass`` and ``shard``.

    Only here do texts move: to their shards, and before that to their blocks
    if the list of blocks is too large to send around.  Partition n is shard n.
    """
    origin, key = _names(id_col, text_col, source_col, seed)
    return (
        docs.select(packed(docs), origin, key)
        .join(mix.sources, "origin")
        .withColumn("block", _block(seed))
        .join(mix.blocks, ["origin", "block"])
        .select("row", "key", F.inline(_drawn_passes(F.col("key") <= F.col("upto"))))
        .repartitionById(mix.shards, F.col("shard").cast("int"))
        .sortWithinPartitions(_order(F.col("pass"), seed), "key")
    )


def _names(id_col: str, text_col: str, source_col: str, seed: int) -> tuple[Column, Column]:
    """``origin``, the source as a text that is never null, and ``key``, a hash that tells documents apart."""
    origin = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    return origin.alias("origin"), F.xxhash64(id_col, text_col, source_col, F.lit(seed)).alias("key")


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64("key", F.lit(seed), F.lit("block")), F.col("blocks"))


def _order(nth: Column, seed: int) -> Column:
    return F.xxhash64("key", nth, F.lit(seed))


def _drawn_passes(in_last: Column) -> Column:
    """Those passes over a document's block that take the document."""
    return F.filter(
        F.coalesce("passes", F.expr("CAST(array() AS array<struct<pass: bigint, shard: bigint>>)")),
        lambda p: (p["pass"] < F.col("full")) | F.coalesce(in_last, F.lit(False)),
    )


def _targets(rows: DataFrame, weights: tuple[float, ...], volume: float, most: int, block: int) -> DataFrame:
    """``origin, source_size, target, full, rest, blocks``: whole passes over each source and words of the last one.

    With the sources in the order in which they reach their limit, the level
    (words per unit of weight) is the largest that any cut of this order into
    full and open sources gives.
    """
    sizes = rows.groupBy("origin").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    everything = Window.partitionBy(F.lit(0))
    name = (F.col("origin") == "", F.col("origin"))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), *name)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    spent = F.sum("limit").over(by_limit) - F.col("limit")
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", F.get(listed, F.pmod(F.row_number().over(everything.orderBy(*name)) - 1, F.lit(len(weights)))))
        .withColumn("limit", (most * F.col("source_size")).cast("double"))
        .withColumn("level", (volume * F.sum("source_size").over(everything) - spent) / open_weight)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .withColumn("full", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.round(F.col("target") - F.col("full") * F.col("source_size")).cast("long"))
        .withColumn("blocks", F.ceil((F.col("source_size") + F.col("n")) / block))
        .select("origin", "source_size", "target", "full", "rest", "blocks")
    )


def _passes(rows: DataFrame, sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """``origin, block, ahead, passes``: words of the source in front of each block, and the shard of each pass over it."""
    blocks = checkpoint(
        rows.groupBy("origin", "block").agg(F.sum("size").alias("words")).withColumn("order", F.xxhash64("origin", "block", F.lit(seed)))
    )
    shuffled = _with_sums_ahead(blocks, "origin", F.shiftright("order", 48), ["order", "block"], words=F.col("words"), n=F.lit(1))
    quota = checkpoint(
        shuffled.join(sources.select("origin", "full", "rest"), "origin")
        .select("*", F.explode(F.expr("sequence(0, full)")).alias("pass"))
        .where("pass < full OR words_ahead < rest")
        .select("origin", "block", "pass", F.col("words_ahead").alias("ahead"), (F.col("pass") * F.col("n_all") + F.col("n_ahead")).alias("nth"))
    )
    split = _split(quota.select("origin", "nth"), shards, seed)
    runs = _with_sums_ahead(split, "origin", F.floor(F.col("shard") / CHILDREN), ["shard", "nth"], n=F.lit(1))
    return (
        quota.join(runs.select("origin", F.col("n_ahead").alias("nth"), "shard"), ["origin", "nth"])
        .groupBy("origin", "block")
        .agg(F.any_value("ahead").alias("ahead"), F.collect_list(F.struct("pass", "shard")).alias("passes"))
    )


def _split(quota: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give each unit ``origin, nth`` of the quotas a ``shard``, going down the tree one level at a time."""
    nodes = quota.withColumn("shard", F.lit(0).cast("long"))
    while shards > 1:
        children = min(shards, CHILDREN)
        nodes = nodes.withColumn("order", F.xxhash64("origin", "nth", F.lit(shards), F.lit(seed)))
        cut = _with_sums_ahead(nodes, "shard", F.shiftright("order", 48), ["order", "origin", "nth"], n=F.lit(1))
        child = F.floor(F.col("n_ahead") * children / F.col("n_all"))
        nodes = checkpoint(cut.select("origin", "nth", (F.col("shard") * children + child).alias("shard")))
        shards //= children
    return nodes


def _with_sums_ahead(rows: DataFrame, group: str, part: Column, order: list[str], **values: Column) -> DataFrame:
    """Add each value's sum over the rows of the group in front (``_ahead``) and over all of them (``_all``).

    ``part`` cuts the groups, in the same order, into pieces that are summed
    apart, so no task needs to sort a whole group.
    """
    whole = Window.partitionBy(group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("part", part)
    parts = rows.groupBy(group, "part").agg(*[F.sum(value).alias(name) for name, value in values.items()]).select(
        group,
        "part",
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in values],
        *[F.sum(name).over(whole).alias(f"{name}_all") for name in values],
    )
    sums = {
        f"{name}_ahead": F.col(f"{name}_before") + F.sum(value).over(inside) - value for name, value in values.items()
    }
    return rows.join(parts, [group, "part"]).withColumns(sums).drop("part", *[f"{name}_before" for name in values])
