"""Write and read web archives (WARC 1.1) compressed with Zstandard, one record per frame.

A file may begin with a skippable frame that holds the dictionary its records
were compressed with.  Spark's own text sink writes the files, to any storage:
its line separator is an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.rows import some_rows
from vitrine.session import checkpoint

DICTIONARY_FRAME = 0x184D2A5D
#: The empty frame 0x184D2A50 as text.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Pages and bytes of each that the dictionary is trained on, and its size.
SAMPLE, SAMPLE_BYTES, DICTIONARY_BYTES = 256, 16_384, 32_768
RECORD = "urn:page:"
FIELDS = (
    "archive string, page_id long, target_uri string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record per row of ``pages`` to archives in the new folder ``path``, a file per task.

    The payload is the UTF-8 text of ``body_col`` (null: empty).  Of equal
    payloads of ``least_bytes`` or more, the one with the smallest id is
    written as a response and the others as revisits that refer to it, without
    the payload.  Null ids and urls leave their field out; rows that repeat
    are written each, those with the smallest id as responses.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.encode(F.col(body_col).cast("string"), "UTF-8"), F.lit(b"")).alias("body"),
    ).withColumn("digest", F.sha1("body"))
    first = checkpoint(
        rows.where(F.octet_length("body") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    book = rows.sparkSession.sparkContext.broadcast(_dictionary(rows))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book_data = zstandard.ZstdCompressionDict(book.value) if book.value else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=book_data, write_checksum=True)
        if book.value:
            head = struct.pack("<II", DICTIONARY_FRAME, len(book.value))
            yield pd.DataFrame({"frame": [head + book.value]})
        for batch in batches:
            records = zip(batch["id"].astype("Int64"), batch["url"], batch["body"], batch["first"].astype("Int64"))
            yield pd.DataFrame({"frame": [packer.compress(_record(*record, date)) for record in records]})

    revisited = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("first")
    (
        rows.join(first, "digest", "left")
        .select("id", "url", "body", revisited)
        .mapInPandas(frames, "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", SEPARATOR)
        .text(path)
    )


def _dictionary(rows: DataFrame) -> bytes:
    """A dictionary from the starts of some pages; empty if there are too few to learn from."""
    sample = some_rows(rows.select("digest", "body"), SAMPLE).select(F.substring("body", 1, SAMPLE_BYTES).alias("body"))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sorted(bytes(r.body) for r in sample.collect())).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page, url, body: bytes, first, date: str) -> bytes:
    revisit = not pd.isna(first)
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = reply if revisit else reply + body
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD}{'' if pd.isna(page) else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Refers-To": f"<{RECORD}{first}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{_digest(body)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _digest(body: bytes) -> str:
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``; an archive that breaks the format is an error.

    Checked are the frames and their checksums, the version line, the fields
    every record must have, both lengths, and the digest of each payload.
    ``payloads=False`` leaves the payload column null.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                found = []
                for at, record in _frames(name, bytes(content)):
                    found.append((name, *_parsed(f"{name} at byte {at}", record, payloads)))
                    if len(found) == 1000:
                        yield _table(found)
                        found = []
                yield _table(found)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(records, FIELDS)


def _table(found: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in FIELDS.split(", ")]
    return pd.DataFrame(found, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def _frames(name: str, data: bytes) -> Iterator[tuple[int, bytes]]:
    """The unpacked frames of an archive and where they start."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_FRAME and at == 0:
                book = data[8 : 8 + size]
                if book[:4] == zstandard.FRAME_HEADER:
                    book = zstandard.ZstdDecompressor().decompress(book)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(book))
            at += 8 + size
            continue
        try:
            end = _frame_end(data, at)
            yield at, reader.decompress(data[at:end])
        except (zstandard.ZstdError, IndexError) as error:
            raise ValueError(f"{name} at byte {at}: {error}") from error
        at = end


def _frame_end(data: bytes, at: int) -> int:
    """Where a frame ends: after its header come blocks that state their size, the last one marked."""
    head = data[at : at + 18]
    checksum = zstandard.get_frame_parameters(head).has_checksum
    at += zstandard.frame_header_size(head)
    last = 0
    while not last:
        block = data[at] | data[at + 1] << 8 | data[at + 2] << 16
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * checksum


def _parsed(place: str, record: bytes, payloads: bool) -> tuple:
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if not gap or not version.startswith("WARC/1.") or missing:
        raise ValueError(f"{place}: not a WARC record: {version[:20]!r}, missing {sorted(missing)}")
    block = rest[:-4]
    if len(block) != int(fields["content-length"]) or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"{place}: the record has {len(block)} bytes, its header says {fields['content-length']}")
    reply, _, body = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in reply.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(body) != size or _digest(body) != digest):
        raise ValueError(f"{place}: the payload doesn't match its length or digest")
    ids = [fields.get(name, "").strip("<>").removeprefix(RECORD) for name in ("warc-record-id", "warc-refers-to")]
    page, first = (int(i) if i else None for i in ids)
    return page, fields.get("warc-target-uri"), fields["warc-type"], first, size, digest, body if payloads and not revisit else None
