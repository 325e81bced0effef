"""Remove byte strings that an earlier document has, by refining buckets of strings.

Every position of a text belongs to the bucket of the 25 bytes that start
there.  A 50-byte string is the bucket of its start refined by the bucket 25
bytes on; these bucket numbers are hashes, made the same way from buckets of
16, 8, 4, 2 and 1 bytes.  Each 50-byte string is represented by the smallest of the
26 buckets inside it.  Only strings whose representative occurs in several
different texts are refined and compared over the whole corpus; exact copies
are found by their hash alone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint

#: Bytes in a string, and in the buckets it is refined from.
LENGTH, HALF = 50, 25
#: Text bytes worked on at once, and representatives or strings that should go to one task.
AT_ONCE, TASK = 1 << 21, 1 << 19
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``spans``.

    Removed are the bytes of every 50-byte string that also starts in a
    document with a smaller id, judged on the texts as given.  ``spans`` are
    the removed (start, end) byte ranges.  Null texts are empty.  Rows with the
    same id don't take from each other; null ids count as the largest.
    An empty table gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b"")).alias("body"),
    )
    size = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    copied = checkpoint(_copies(texts))
    tasks = math.ceil(size * 2 / (HALF + 2) / TASK) or 1
    shared = checkpoint(
        texts.mapInPandas(lambda b: _representatives(b, tasks), "task int, data binary")
        .repartition(tasks, "task")
        .mapInPandas(lambda b: _in_several(b, tasks), "task int, data binary")
        .repartition(tasks, "task")
        .mapInPandas(lambda b: _by_document(b, np.uint64), "id long, shared binary")
    )
    covered = (
        texts.join(shared, "id")
        .join(copied, "id", "left")
        .mapInPandas(lambda b: _strings(b, tasks), "task int, runs binary, data binary")
        .repartition(tasks, "task")
        .mapInPandas(lambda b: _taken(b, tasks), "task int, data binary")
        .repartition(tasks, "task")
        .mapInPandas(lambda b: _by_document(b, np.int64, np.uint32, np.uint32), "id long, covered binary")
    )
    result = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>"
    return (
        texts.join(checkpoint(covered), "id", "left")
        .join(copied, "id", "left")
        .mapInPandas(_cut, result)
        .withColumn("id", F.when(F.col("id") < (1 << 63) - 1, F.col("id")))
        .withColumnRenamed("id", id_col)
    )


def _copies(texts: DataFrame) -> DataFrame:
    """``id, copies``: the hashes of those of its texts that a smaller id has too."""
    named = texts.select("id", F.sha2("body", 256).alias("name"))
    first = named.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = named.join(first.drop("last"), "name").where("id > first")
    return copies.groupBy("id").agg(F.collect_set(F.unhex("name")).alias("copies"))


def _is_copy(text: bytes, copies) -> bool:
    return copies is not None and hashlib.sha256(text).digest() in {bytes(c) for c in copies}


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * SPREAD) ^ right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the ``HALF`` bytes at each position that has as many."""
    known = _mix(data.astype(np.uint64), np.uint64(1))
    for size in (1, 2, 4, 8):
        known = _mix(known[:-size], known[size:])
    return _mix(known[: len(known) - HALF + 16], known[HALF - 16 :])


def representatives(known: np.ndarray) -> np.ndarray:
    """For each 50-byte string, the smallest of the buckets inside it."""
    for size in (1, 2, 4, 8):
        known = np.minimum(known[:-size], known[size:])
    return np.minimum(known[: len(known) - HALF + 15], known[HALF - 15 :])


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pd.DataFrame]]:
    """Texts end to end in limited portions; of long ones, overlapping parts.

    Yields the bytes, and for each part its row, its offset in the text and
    its start among the bytes, with the batch.
    """
    for batch in batches:
        parts, row, offset, total = [], [], [], 0
        for i, body in enumerate(batch["body"]):
            for at in range(0, max(len(body) - LENGTH + 1, 0), AT_ONCE):
                parts.append(body[at : at + AT_ONCE + LENGTH - 1])
                row.append(i)
                offset.append(at)
                total += len(parts[-1])
                if total >= AT_ONCE:
                    yield _portion(parts, row, offset, batch)
                    parts, row, offset, total = [], [], [], 0
        if parts:
            yield _portion(parts, row, offset, batch)


def _portion(parts, row, offset, batch):
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return np.frombuffer(b"".join(parts), np.uint8), np.array(row), np.array(offset, np.int64), starts, batch


def _places(starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For ``n`` strings, the part each starts in, and whether it also ends there."""
    part = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:n]
    return part, np.arange(n) + LENGTH <= starts[1:][part]


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join([len(columns[0]).to_bytes(8, "little"), *[np.ascontiguousarray(c).tobytes() for c in columns]]), 1)


def _unpack(blobs, *kinds) -> list[np.ndarray]:
    found = [[np.zeros(0, kind)] for kind in kinds]
    for blob in blobs:
        data = zstandard.decompress(blob)
        n, at = int.from_bytes(data[:8], "little"), 8
        for kind, into in zip(kinds, found):
            into.append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(x) for x in found]


def _dealt(owner: np.ndarray, tasks: int, *columns: np.ndarray) -> pd.DataFrame:
    """Rows dealt out to tasks by the hash in ``owner``, packed."""
    task = (owner >> np.uint64(32)) % np.uint64(tasks)
    order = np.argsort(task, kind="stable")
    cuts = np.searchsorted(task[order], np.arange(tasks + 1))
    rows = [(t, _pack(*[c[order[a:b]] for c in columns])) for t, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pd.DataFrame(rows, columns=["task", "data"])


def _name(text: bytes) -> int:
    """Tells the texts of one id apart."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=4).digest())


def _representatives(batches: Iterator[pd.DataFrame], tasks: int) -> Iterator[pd.DataFrame]:
    for data, row, _, starts, batch in _joined(batches):
        least = representatives(buckets(data))
        part, inside = _places(starts, len(least))
        new = inside & np.concatenate([[True], (least[1:] != least[:-1]) | (part[1:] != part[:-1]) | ~inside[:-1]])
        least, owner = least[new], row[part[new]]
        ids = batch["id"].to_numpy(np.int64)[owner]
        used, which = np.unique(owner, return_inverse=True)
        names = np.array([_name(text) for text in batch["body"].iloc[used]], np.uint32)[which]
        # 40 bits tell buckets apart well enough here: the strings themselves are compared later
        yield _dealt(least, tasks, (least >> np.uint64(24)).astype(np.uint32), (least >> np.uint64(56)).astype(np.uint8), ids, names)


def _in_several(batches: Iterator[pd.DataFrame], tasks: int) -> Iterator[pd.DataFrame]:
    """The representatives that several texts have, dealt out by document."""
    low, high, ids, texts = _unpack([b for batch in batches for b in batch["data"]], np.uint32, np.uint8, np.int64, np.uint32)
    if not len(ids):
        return
    found = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
    order = np.lexsort((texts, found))
    found, ids, texts = found[order], ids[order], texts[order]
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    last = np.concatenate([first[1:], [len(found)]]) - 1
    several = np.repeat(texts[first] != texts[last], last - first + 1)
    yield _dealt(_owner(ids[several]), tasks, ids[several], found[several])


def _owner(ids: np.ndarray) -> np.ndarray:
    return _mix(ids.astype(np.uint64), np.uint64(1))


def _by_document(batches: Iterator[pd.DataFrame], *kinds) -> Iterator[pd.DataFrame]:
    """One row per document with all that was dealt out for it."""
    ids, *columns = _unpack([b for batch in batches for b in batch["data"]], np.int64, *kinds)
    order = np.argsort(ids, kind="stable")
    cuts = np.flatnonzero(np.diff(ids[order], prepend=-1 << 62))
    for at in range(0, len(cuts), 10_000):
        some = cuts[at : at + 10_000]
        ends = [*some[1:], cuts[at + 10_000] if at + 10_000 < len(cuts) else len(ids)]
        data = [b"".join([int(b - a).to_bytes(8, "little"), *[c[order[a:b]].tobytes() for c in columns]]) for a, b in zip(some, ends)]
        yield pd.DataFrame([*zip(ids[order[some]], data)])


def _listed(data: bytes | None, *kinds) -> list[np.ndarray]:
    if data is None:
        return [np.zeros(0, kind) for kind in kinds]
    n, at, found = int.from_bytes(data[:8], "little"), 8, []
    for kind in kinds:
        found.append(np.frombuffer(data, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return found


def _strings(batches: Iterator[pd.DataFrame], tasks: int) -> Iterator[pd.DataFrame]:
    """The 50-byte strings with a shared representative, refined from two buckets, as runs of neighbours.

    Of equal strings in one portion only those of the smallest id go on to be
    compared; the others are already known to be taken, and only their places
    are passed on.
    """
    for data, row, offset, starts, batch in _joined(batches):
        known = buckets(data)
        least = representatives(known)
        part, inside = _places(starts, len(least))
        short = least >> np.uint64(24)
        used, which = np.unique(row, return_inverse=True)
        wanted = np.unique(np.concatenate([_listed(x, np.uint64)[0] for x in batch["shared"].iloc[used]]))
        spot = np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)
        original = np.array([not _is_copy(b, c) for b, c in zip(batch["body"].iloc[used], batch["copies"].iloc[used])])
        at = np.flatnonzero(inside & (wanted[spot] == short) & original[which][part])
        if not len(at):
            continue
        whole, least, part = _mix(known[at], known[at + HALF]), least[at], part[at]
        ids = batch["id"].to_numpy(np.int64)[row[part]]
        taken = _later(whole, ids)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(part) > 0) | (least[1:] != least[:-1]) | (taken[1:] != taken[:-1])
        new = np.flatnonzero(new)
        length = np.diff(new, append=len(at))
        names = np.array([_name(text) for text in batch["body"].iloc[used]], np.uint32)
        runs = [
            ids[new], names[which[part[new]]], at[new] - starts[part[new]] + offset[part[new]],
            length.astype(np.uint32), taken[new], least[new],
        ]
        task = (least[new] >> np.uint64(32)) % np.uint64(tasks)
        order = np.argsort(task, kind="stable")
        cuts = np.searchsorted(task[order], np.arange(tasks + 1))
        ends = np.where(taken[new], 0, length)[order].cumsum()
        open_ = np.flatnonzero(~taken)
        strings = whole[open_][np.argsort(np.repeat(task, length)[open_], kind="stable")]
        for t, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if high > low:
                mine = strings[ends[low - 1] if low else 0 : ends[high - 1]]
                parts = [_pack(*[c[order[low:high]] for c in runs]), _pack(mine.astype(np.uint32), (mine >> np.uint64(32)).astype(np.uint16))]
                yield pd.DataFrame({"task": [t], "runs": parts[:1], "data": parts[1:]})


def _later(strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same string."""
    order = np.lexsort((ids, strings))
    same = np.concatenate([[False], strings[order[1:]] == strings[order[:-1]]])
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > ids[order[first]]
    return later


def _taken(batches: Iterator[pd.DataFrame], tasks: int) -> Iterator[pd.DataFrame]:
    """The runs of strings that a smaller id has, dealt out by document."""
    blobs = [pair for batch in batches for pair in zip(batch["runs"], batch["data"])]
    ids, names, start, length, taken, least = _unpack([b for b, _ in blobs], np.int64, np.uint32, np.int64, np.uint32, bool, np.uint64)
    if not len(ids):
        return
    low, high = _unpack([b for _, b in blobs], np.uint32, np.uint16)
    open_, length = np.flatnonzero(~taken), length.astype(np.int64)
    run = np.repeat(open_, length[open_])
    string = _mix(least[run], low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32))
    place = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(length[open_]) - length[open_], length[open_])
    later = np.flatnonzero(_later(string, ids[run]))
    run, place = run[later], place[later]
    new = np.flatnonzero((np.diff(run, prepend=-1) > 0) | (np.diff(place, prepend=-2) > 1))
    known = np.flatnonzero(taken)
    run_length = np.diff(new, append=len(run))
    owner = np.concatenate([run[new], known])
    places, lengths = np.concatenate([place[new], start[known]]), np.concatenate([run_length, length[known]])
    yield _dealt(_owner(ids[owner]), tasks, ids[owner], places, lengths.astype(np.uint32), names[owner])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take the covered bytes out of each text."""
    for batch in batches:
        found = []
        for i, text, covered, copies in zip(batch["id"], batch["body"], batch["covered"], batch["copies"]):
            if len(text) >= LENGTH and _is_copy(text, copies):
                found.append((i, len(text), len(text), 1, hashlib.sha256().hexdigest(), [[0, len(text)]]))
                continue
            start, length, name = _listed(covered, np.int64, np.uint32, np.uint32)
            mine = np.flatnonzero(name == _name(text)) if len(start) else []
            order = np.argsort(start[mine], kind="stable")
            start = start[mine][order]
            end = np.maximum.accumulate(start + length[mine][order] + LENGTH - 1)
            new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])[: len(start)])
            spans = np.stack([start[new], end[np.append(new[1:], len(end))[: len(new)] - 1]], axis=1)
            kept, at = hashlib.sha256(), 0
            for a, b in spans.tolist():
                kept.update(text[at:a])
                at = b
            kept.update(text[at:])
            removed = int((spans[:, 1] - spans[:, 0]).sum())
            found.append((i, len(text), removed, len(spans), kept.hexdigest(), spans.tolist()))
        yield pd.DataFrame(found, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
