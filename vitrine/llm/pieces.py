"""Encode texts into SentencePiece ids and back; very long texts are encoded in parallel.

In a byte-pair model a sequence of pieces is a text's encoding exactly when
every two neighbours stay apart if encoded together.  So a long text can be
cut anywhere.  Each chunk yields a matrix over its border states: from the
place where its first piece may begin to the place where the first piece of
the next chunk may, with the pieces that meet there.  An entry weighs 0 if the
pieces fit and minus infinity (it is left out) if not, and matrices combine by
maximum and sum, in any grouping.  A parallel scan combines those of neighbouring
chunks, then those of neighbouring groups, until one is left for each text.  On the
way back every group's two ends fix those of its members: only one path joins
them.  The chunks are then encoded on their own.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.rows import packed
from vitrine.llm.vocabulary import SPACE, read_model
from vitrine.session import checkpoint, materialize

#: Texts with more characters than this are encoded in chunks of this length.
CHUNK = 1 << 15
#: How far a chunk's end may move to meet the start of a word.
SLACK = 1 << 10
#: Neighbouring matrices that one step of the scan combines.
NEIGHBOURS = 16
#: Units of text whose ids a task remembers.
KEPT = 200_000
BYTE = re.compile("<0x(..)>")


def encode(docs: DataFrame, model: str, *, text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``ids``, the model's encoding of the whole text.

    ``model`` is the path of a byte-pair SentencePiece model file.  Null texts
    have null ids and empty ones no ids.  Rows that repeat are encoded each.
    """
    coder = docs.sparkSession.sparkContext.broadcast(Coder.load(model))

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([None if text is None else coder.value.encode(text) for text in batch], dtype=object)

    rows = docs.select(packed(docs), F.col(text_col).alias("text"))
    short = rows.where(F.coalesce(F.length("text") <= chunk, F.lit(True))).select("row", ids("text").alias("ids"))
    long = checkpoint(rows.where(F.length("text") > chunk).withColumn("key", F.monotonically_increasing_id()))
    return short.union(long.join(_encode_long(long, coder, chunk), "key").select("row", "ids"))


def decode_column(spark, model: str):
    """A column function: ids to their text; null stays null."""
    coder = spark.sparkContext.broadcast(Coder.load(model))

    @F.pandas_udf("string")
    def text(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([None if row is None else coder.value.decode(row.tolist()) for row in batch], dtype=object)

    return text


def _encode_long(texts: DataFrame, coder, chunk: int) -> DataFrame:
    """``key, ids`` for texts of any length, with one task per chunk at most."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                pieces = coder.value.chunks(text, chunk)
                yield pd.DataFrame(pieces, columns=["nth", "body", "beyond", "fixed"]).assign(key=key)

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                entries = coder.value.matrix(row.body, row.beyond, row.fixed)
                yield pd.DataFrame(entries, columns=["enter", "first", "leave", "last"]).assign(key=row.key, nth=row.nth)

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        entries = coder.value.combined(_by_place(rows))
        return pd.DataFrame(entries, columns=["enter", "first", "leave", "last"]).assign(key=rows["key"].iat[0], nth=rows["parent"].iat[0])

    def descend(rows: pd.DataFrame) -> pd.DataFrame:
        ends = coder.value.path(_by_place(rows), int(rows["start"].iat[0]), int(rows["end"].iat[0]))
        return pd.DataFrame(ends, columns=["enter", "leave"]).assign(key=rows["key"].iat[0], nth=range(rows["nth"].min(), rows["nth"].max() + 1))

    def backtrace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [
                coder.value.ids((row.body + row.beyond)[row.enter : len(row.body) + row.leave])
                for row in batch.itertuples()
            ]
            yield pd.DataFrame({"key": batch["key"], "nth": batch["nth"], "ids": ids})

    chunks = checkpoint(texts.select("key", "text").mapInPandas(cut, "key long, nth int, body string, beyond string, fixed boolean"))
    spread = chunks.repartition("key", "nth")
    entry = "key long, nth int, enter int, first string, leave int, last string"
    parent = F.floor(F.col("nth") / NEIGHBOURS).cast("int")
    level, size = materialize(spread.mapInPandas(matrices, entry), F.max("nth").alias("last"))
    levels = []
    while size["last"]:
        levels.append(level.withColumn("parent", parent))
        level, size = materialize(levels[-1].groupBy("key", "parent").applyInPandas(combine, entry), F.max("nth").alias("last"))
    ends = level.select("key", "nth", F.lit(0).alias("enter"), F.lit(0).alias("leave")).distinct()
    for level in reversed(levels):
        above = ends.select("key", F.col("nth").alias("parent"), F.col("enter").alias("start"), F.col("leave").alias("end"))
        ends = level.join(above, ["key", "parent"]).groupBy("key", "parent").applyInPandas(descend, "key long, nth int, enter int, leave int")
    return (
        spread.join(ends, ["key", "nth"])
        .mapInPandas(backtrace, "key long, nth int, ids array<int>")
        .groupBy("key")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("nth", "ids"))), lambda x: x["ids"])).alias("ids"))
    )


def _by_place(rows: pd.DataFrame) -> list[list[tuple[int, str, int, str]]]:
    """The matrices of neighbours, in the order of the text."""
    return [
        list(entries[["enter", "first", "leave", "last"]].itertuples(index=False, name=None))
        for _, entries in rows.groupby("nth", sort=True)
    ]


class Coder:
    """A byte-pair model that encodes text as it stands, without the space that the library puts in front."""

    def __init__(self, proto: bytes, longest: int, word: str):
        self.proto, self.longest, self.word = proto, longest, word
        self._start()

    @classmethod
    def load(cls, path: str) -> Coder:
        model = read_model(path)
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or spec.precompiled_charsmap or spec.remove_extra_whitespaces:
            raise ValueError(f"{path}: only byte-pair models that leave the text as it is are supported")
        names = [p.piece for p in model.pieces]
        inner = any(SPACE in name.lstrip(SPACE) for name in names)
        spec.add_dummy_prefix = False
        # without pieces that hold a space after another character, words are encoded independently
        return cls(model.SerializeToString(), max(map(len, names)), ".+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _start(self) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        self.units = re.compile(self.word, re.DOTALL)
        self.seen: dict[str, array] = {}
        self.fits = lru_cache(1 << 16)(self._fits)

    def __reduce__(self):
        return Coder, (self.proto, self.longest, self.word)

    def encode(self, text: str) -> np.ndarray:
        return self.ids(escaped(text))

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)[1:]

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text in which spaces are escaped."""
        units = self.units.findall(text)
        new = [unit for unit in dict.fromkeys(units) if unit not in self.seen]
        if len(self.seen) + len(new) > KEPT:
            self.seen.clear()
            new = list(dict.fromkeys(units))
        self.seen.update((unit, array("i", ids)) for unit, ids in zip(new, self.model.encode(new, num_threads=1)))
        found = array("i")
        for unit in units:
            found += self.seen[unit]
        return np.frombuffer(found, np.int32) if found else np.zeros(0, np.int32)

    def chunks(self, text: str, chunk: int) -> list[tuple[int, str, str, bool]]:
        """Chunks as (number, body, the characters after it that a piece may reach, whether it begins a word)."""
        text = escaped(text)
        cuts, fixed = [0], [True]
        while cuts[-1] + chunk + SLACK + self.longest < len(text):  # a piece may span one cut, not two
            at = cuts[-1] + chunk
            word = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, at, at + SLACK) if self.word != ".+" else None
            cuts.append(word.start() if word else at)
            fixed.append(bool(word))
        cuts.append(len(text))
        return [
            (i, text[low:high], "" if high == len(text) or fixed[i + 1] else text[high : high + self.longest], fixed[i])
            for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
        ]

    def matrix(self, body: str, beyond: str, fixed: bool) -> list[tuple[int, str, int, str]]:
        """Entries (enter, first piece, leave, last piece) of a chunk; places count from its start and its end."""
        if fixed and not beyond:
            return [(0, "", 0, "")]  # whole words: nothing to fit at either end
        entries = []
        for enter in range(1 if fixed else min(self.longest, len(body))):
            whole = self.cut(body[enter:] + beyond)
            for leave in range(max(1, len(beyond))):
                pieces = self._ending(whole, body[enter:] + beyond[:leave])
                if len(pieces[-1]) > leave:
                    entries.append((enter, pieces[0], leave, pieces[-1]))
        return entries

    def _ending(self, whole: list[str], text: str) -> list[str]:
        """The first and last pieces of ``text``, which is ``whole`` with its end cut off."""
        back = 4 * self.longest
        while back < len(text):
            at, kept = 0, 0
            while at < len(text) - back:
                at += len(whole[kept])
                kept += 1
            tail = self.cut(text[at:])
            if tail and self.fits(whole[kept - 1], tail[0]):
                return [whole[0], tail[-1]]
            back *= 4
        return self.cut(text)

    def combined(self, matrices: list[list[tuple[int, str, int, str]]]) -> list[tuple[int, str, int, str]]:
        """One matrix for a run of neighbours, each half combined first."""
        if len(matrices) == 1:
            return matrices[0]
        middle = len(matrices) // 2
        after: dict[int, list] = {}
        for enter, *rest in self.combined(matrices[middle:]):
            after.setdefault(enter, []).append(rest)
        return [
            (enter, first, leave, last)
            for enter, first, border, left in self.combined(matrices[:middle])
            for right, leave, last in after.get(border, [])
            if not left or not right or self.fits(left, right)
        ]

    def path(self, chunks: list[list[tuple[int, str, int, str]]], start: int = 0, end: int = 0) -> list[tuple[int, int]]:
        """The (enter, leave) of each chunk on the one path through all matrices that has the given ends."""
        reached: list[dict[tuple[int, str], tuple]] = [{(start, ""): ()}]
        for entries in chunks:
            now = {}
            for enter, first, leave, last in entries:
                for (at, before) in reached[-1]:
                    if at == enter and (not before or not first or self.fits(before, first)):
                        now[leave, last] = (enter, (at, before))
            reached.append(now)
        state = next(state for state in reached[-1] if state[0] == end)
        ends = []
        for states in reached[:0:-1]:
            enter, before = states[state]
            ends.append((enter, state[0]))
            state = before
        return ends[::-1]

    def cut(self, text: str) -> list[str]:
        """The pieces of an escaped text as they stand in it; a character spelt in bytes is one piece."""
        pieces, at = [], 0
        for piece in self.model.encode(text, out_type=str):
            byte = BYTE.fullmatch(piece)
            if byte and int(byte[1], 16) & 0xC0 == 0x80:
                continue
            pieces.append(text[at : at + (1 if byte else len(piece))])
            at += len(pieces[-1])
        return pieces

    def _fits(self, left: str, right: str) -> bool:
        return self.cut(left + right) == [left, right]


def escaped(text: str) -> str:
    return (SPACE + text).replace(" ", SPACE) if text else ""
