"""Vector codes: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are fitted in rounds: parts move to their nearest entry, entries
to the mean of their parts.  Every part keeps its entry and exact distance.
If that entry stayed where it was, only the entries that moved can be nearer,
and only they are compared; other parts look at all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.vectors import finite, whole_numbers
from vitrine.session import checkpoint


def compress(
    vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """``row, code, error`` for every vector, and the codebook of each part.

    ``row`` holds the other columns of ``vectors``.  Components count as
    ``floor(scale * x)``.  ``code`` has the number of an entry for each part,
    ``error`` is the sum of squared distances to them; ties go to the lower
    number.  The codebooks start as the parts of the vectors with the
    smallest ids and hold whole numbers; an entry without parts stays.

    Vectors that are null or have null or non-finite components are left out,
    and so are those of another length than most.  Repeated rows count as
    often as they occur.  With fewer vectors than ``entries`` the codebooks
    are as much smaller; an empty table gives an empty result.
    """
    others = [vectors[f"`{name}`"] for name in vectors.columns if name != vector_col]
    state = checkpoint(
        vectors.where(finite(vector_col)).select(
            F.struct(*others).alias("row"), F.col(id_col).alias("id"), whole_numbers(vector_col, scale).alias("numbers")
        )
    )
    common = state.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), "length").first()
    state = state.where(F.size("numbers") == (common["length"] if common else 0))
    first = state.orderBy(F.asc_nulls_last("id"), "numbers").limit(entries).collect()
    state = state.drop("id")
    start = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), common["length"] if common else 0)
    books, old = np.array_split(start, parts, axis=1), None
    for _ in range(rounds if first else 0):
        state = checkpoint(_assigned(state, books, old))
        books, old = _means(state, books), books
    return _assigned(state, books, old).select("row", "code", F.aggregate("gaps", F.lit(0).cast("long"), lambda a, x: a + x).alias("error")), books


def _assigned(state: DataFrame, books: list[np.ndarray], old: list[np.ndarray] | None) -> DataFrame:
    """Every part at its nearest entry; ``old`` are the codebooks of the last assignment, if there was one."""
    cuts = np.cumsum([book.shape[1] for book in books])[:-1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            numbers = np.split(np.array(rows["numbers"].tolist(), np.int64), cuts, axis=1)
            if old is None:
                found = [_nearest(part, book, np.arange(len(book))) for part, book in zip(numbers, books)]
            else:
                codes, gaps = np.array(rows["code"].tolist()), np.array(rows["gaps"].tolist())
                found = [_moved(*each) for each in zip(numbers, books, old, codes.T, gaps.T)]
            codes, gaps = (np.stack(x, axis=1) for x in zip(*found))
            yield rows[["row", "numbers"]].assign(code=list(codes), gaps=list(gaps))

    kinds = {field.name: field.dataType.simpleString() for field in state.schema}
    return state.mapInPandas(assign, f"row {kinds['row']}, numbers {kinds['numbers']}, code array<int>, gaps array<long>")


def _nearest(part: np.ndarray, book: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the entries ``among`` (ascending) for every part, and its squared distance."""
    gaps = np.zeros((len(part), len(among)), np.int64)
    for own, entry in zip(part.T, book[among].T):
        gaps += (own[:, None] - entry) ** 2
    at = gaps.argmin(axis=1)
    return among[at], gaps[np.arange(len(part)), at]


def _moved(part: np.ndarray, book: np.ndarray, old: np.ndarray, code: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entries after some have moved, from those before."""
    active = (book != old).any(axis=1)
    if not active.any():
        return code, gap
    code, gap = code.copy(), gap.copy()
    lost = active[code]
    code[lost], gap[lost] = _nearest(part[lost], book, np.arange(len(book)))
    other, distance = _nearest(part[~lost], book, np.flatnonzero(active))
    better = (distance < gap[~lost]) | ((distance == gap[~lost]) & (other < code[~lost]))
    code[~lost], gap[~lost] = np.where(better, other, code[~lost]), np.where(better, distance, gap[~lost])
    return code, gap


def _means(state: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry at the mean of its parts, rounded down; each task sums up what it reads."""
    cuts = np.cumsum([book.shape[1] for book in books])[:-1]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for rows in batches:
            if len(rows):
                numbers = np.split(np.array(rows["numbers"].tolist(), np.int64), cuts, axis=1)
                for total, part, code in zip(totals, numbers, np.array(rows["code"].tolist()).T):
                    np.add.at(total, code, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        flat = np.concatenate([total.ravel() for total in totals])
        yield pd.DataFrame({"cell": np.flatnonzero(flat), "total": flat[flat != 0]})

    summed = state.select("numbers", "code").mapInPandas(sums, "cell int, total long").groupBy("cell").agg(F.sum("total"))
    flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books), np.int64)
    for cell, total in summed.collect():  # as many rows as the codebooks have numbers, whatever the table's size
        flat[cell] = total
    result, at = [], 0
    for book in books:
        shape = (len(book), book.shape[1] + 1)
        total = flat[at : at + shape[0] * shape[1]].reshape(shape)
        at += shape[0] * shape[1]
        result.append(np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book))
    return result
