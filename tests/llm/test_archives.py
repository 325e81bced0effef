"""Pages go through archives and back; broken archives are refused. All pages are made up."""

import base64
import glob
import hashlib

import pytest

from vitrine.llm.archives import read_archives, write_archives


def test_round_trip_with_revisits(spark, scratch):
    bodies = ["<p>é\r\n\r\nx</p>" * 20, "", None, "same", "same", "<b>\0</b>", *[f"<p>page {i} of many</p>" * 30 for i in range(300)]]
    rows = [(i, f"http://x.example/{i}", b, "y") for i, b in enumerate(bodies)]
    rows += [(None, None, "same", None), (None, None, "alone", None), (7, "u", "same", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch}/warc")
    got = read_archives(spark, f"{scratch}/warc").collect()
    assert len(got) == len(rows)
    first = {}
    for i, _, body, _ in rows:
        if i is not None:
            first.setdefault(body or "", i)
    expected = []
    for i, url, body, _ in rows:
        data = (body or "").encode()
        refers = first.get(body or "") if first.get(body or "") != i else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, url, "response" if refers is None else "revisit", refers, len(data), digest, data if refers is None else None))
    found = [(*tuple(r)[1:-1], None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_damage_is_reported(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "<p>text</p>" * 99)], "page_id long, url string, html string").coalesce(1)
    write_archives(pages, f"{scratch}/warc")
    name = max(glob.glob(f"{scratch}/warc/part*"))
    data = bytearray(open(name, "rb").read())
    data[60] ^= 0x55
    with open(f"{scratch}/broken", "wb") as out:
        out.write(data)
    with pytest.raises(Exception, match="at byte"):
        read_archives(spark, f"{scratch}/broken").collect()


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert read_archives(spark, f"{scratch}/warc").collect() == []
