"""Remove runs of lines that already occurred earlier in the corpus, by winnowing.

From each line on, the lines up to ``GRAM`` words form a gram.  Of the grams
that start within ``GRAM`` words of one another the one with the smallest hash
is a fingerprint, so any repeated run of ``2 * GRAM`` words or more has the
same fingerprint at each of its places.  The lines before and after it, one
more at a time, are its contexts.  A place loses the lines of every context
that has an earlier place, so it need not be compared with all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.rows import WORD, maybe_among, packed, unpacked
from vitrine.session import checkpoint, materialize

#: Words in a gram, and words within which one gram is picked.
GRAM = 25


def remove_repeated_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated runs taken out of the text column; all rows and columns stay.

    A run is a sequence of whole lines.  Each run of 50 words or more that
    occurred before (in a smaller id, or further up in the same text) is
    removed, and so are shorter ones of 25 words or more that share a
    fingerprint.  Blank lines inside a removed run go with it; the other lines
    keep their order and bytes.  Null texts stay null, null ids count as the
    smallest.  Rows that repeat with the same id and text are one document and
    get the same result.  An empty table stays empty.
    """
    removed, found = materialize(removed_lines(docs, id_col=id_col, text_col=text_col), F.count("*").alias("n"))
    text = F.col("row").getField(text_col)
    rows = docs.select(packed(docs), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"))
    rows = maybe_among(rows, F.col("body"), removed.select("body"), found["n"])
    changed = (
        rows.where("maybe")
        .join(removed.withColumnsRenamed({"id": "of", "body": "with"}), F.expr("id <=> of AND body = with"), "left")
        .select(*unpacked(docs.columns, **{text_col: F.when(F.col("runs").isNull(), text).otherwise(_without(text))}))
    )
    return rows.where("NOT maybe").select(*unpacked(docs.columns)).union(changed)


def _without(text: Column) -> Column:
    """The lines of ``text`` outside ``runs``, a sorted array of disjoint (first, last) line numbers."""
    return F.array_join(
        F.flatten(
            F.transform(
                F.expr("sequence(0, size(runs))"),
                lambda i: F.slice(
                    F.split(text, "\n"),
                    F.coalesce(F.get("runs", i - 1).getField("last") + 1, F.lit(0)) + 1,
                    F.greatest(
                        F.lit(0),
                        F.coalesce(F.get("runs", i).getField("first"), F.size(F.split(text, "\n")))
                        - F.coalesce(F.get("runs", i - 1).getField("last") + 1, F.lit(0)),
                    ),
                ),
            )
        ),
        "\n",
    )


def removed_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, body, runs`` for the documents that lose lines: the text's hash and its (first, last) line numbers."""
    prints = checkpoint(_fingerprints(_lines(docs, id_col, text_col)))
    repeated, found = materialize(prints.groupBy("gram").count().where("count > 1").select("gram"), F.count("*").alias("n"))
    spans = checkpoint(
        maybe_among(prints, F.col("gram"), repeated, found["n"])
        .where("maybe")
        .join(repeated, "gram", "leftsemi")
        .select("id", "body", "line", "gram", F.explode(_contexts()).alias("of"))
        .select("id", "body", "line", "gram", "of.*")
    )
    place = F.struct("id", "body", "line")
    earliest = spans.groupBy("gram", "context").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    matched = (
        spans.join(earliest, ["gram", "context"])
        .where(~place.eqNullSafe(F.col("earliest")))
        .groupBy("id", "body", "line")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    by_place = Window.partitionBy("id", "body").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matched.withColumn("new", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("new").over(by_place))
        .groupBy("id", "body", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("id", "body")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: document, line number, hash, and the words that precede it."""
    known = F.transform(
        F.split(text_col, "\n"),
        lambda line: F.struct(F.xxhash64(line, F.length(line)).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")),
    )
    return (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body"), known.alias("lines"))
        .dropDuplicates(["id", "body"])
        .select("id", "body", F.posexplode("lines").alias("line", "of"))
        .select("id", "body", "line", "of.hash", "of.words")
        .where("words > 0")
        .withColumn("start", F.sum("words").over(Window.partitionBy("id", "body").orderBy("line")) - F.col("words"))
    )


def _fingerprints(lines: DataFrame) -> DataFrame:
    """The picked grams, each with the lines around it (nearest first, the gram's ``own`` lines first in ``after``)."""
    in_text = Window.partitionBy("id", "body").orderBy("start")
    ahead, behind = in_text.rangeBetween(0, GRAM - 1), in_text.rangeBetween(1 - GRAM, 0)
    near = F.struct("line", "hash", "start")
    return (
        lines.withColumn(
            "gram",
            F.when(F.sum("words").over(ahead) >= GRAM, F.xxhash64(F.collect_list("hash").over(ahead))),
        )
        .withColumn("own", F.count("*").over(ahead).cast("int"))
        .withColumn("least", F.min("gram").over(ahead))
        .withColumn("picked", F.max("least").over(behind) == F.col("gram"))
        .withColumn("before", F.collect_list(near).over(in_text.rangeBetween(-2 * GRAM, -1)))
        .withColumn("after", F.collect_list(near).over(in_text.rowsBetween(0, 2 * GRAM)))
        .where("picked")
        .withColumn("before", F.reverse("before"))
        .withColumn("after", F.filter("after", lambda x: x["start"] < F.col("start") + F.col("words") + 2 * GRAM))
        .select(
            "id",
            "body",
            "line",
            "gram",
            "own",
            *[F.transform(c, lambda x: F.struct(x["line"], x["hash"])).alias(c) for c in ("before", "after")],
        )
    )


def _contexts() -> Column:
    """``context, first, last``: a hash of the gram with 0, 1, 2, ... lines after it, or 1, 2, ... before, and their line numbers."""

    def longer(side: str) -> Column:
        return F.transform(
            side,
            lambda x, i: F.struct(
                F.xxhash64(F.lit(side), F.slice(F.col(side).getField("hash"), F.lit(1), i + 1)).alias("context"),
                (x["line"] if side == "before" else F.col("line")).alias("first"),
                (x["line"] if side == "after" else F.col("line")).alias("last"),
            ),
        )

    return F.concat(F.slice(longer("after"), F.col("own"), F.size("after")), longer("before"))
