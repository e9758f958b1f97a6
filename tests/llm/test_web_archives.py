"""WARC files: round trips, and salvage of records from damaged archives."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest

from vatbook.llm.web_archives import mark_revisits, read_archives, salvage, write_archives


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip(spark, tmp_path, compress):
    trap = "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n"  # looks like a record inside a page
    rows = [(1, "http://a/ b", "<p>é\n</p>"), (2, None, "<p>é\n</p>"), (3, "u", None), (0, "u", ""), (4, "u", trap), (4, "u", trap),
            (None, "u", "<p>é\n</p>"), (5, "u", "x" * 17_000_000), (6, "u", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    write_archives(mark_revisits(pages.withColumn("payload_digest", pages.url)), path, records_per_file=2,
                   compress=compress)
    records = read_archives(spark, path)
    assert records.where("status = 'gap'").count() == 0
    got = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload)
                 for r in records.collect())
    first = {"<p>é\n</p>": 1, "": 0}
    expected = []
    for page_id, _, html in rows:
        html = html or ""
        to = first.get(html) if first.get(html, page_id) != page_id else None
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        expected.append((str(page_id), len(html.encode()), digest, "response" if to is None else "revisit", to,
                         html if to is None else None))
    assert got == sorted(expected)


def _archive(spark, tmp_path, n=6):
    pages = spark.range(n).selectExpr("id as page_id", "'http://x' as url", "repeat(cast(id as string), 50) as html")
    path = str(tmp_path / "archive")
    write_archives(mark_revisits(pages).coalesce(1), path, compress=False)
    return open(glob.glob(path + "/part-*")[0], "rb").read()


def test_salvage_after_damage(spark, tmp_path):
    """The archives are damaged on purpose."""
    data = _archive(spark, tmp_path)
    rows = list(salvage(data))
    assert len(rows) == 6 and all(r["status"] == "record" for r in rows)
    third = rows[2]["offset"]
    for damaged in (data[:third + 30] + b"?" * 9 + data[third + 39:], data[:third] + b"WARC/1.1\r\n" + data[third:],
                    data[:rows[3]["offset"] - 60] + data[rows[3]["offset"] - 50:]):
        found = list(salvage(damaged))
        ids = [r["page_id"] for r in found if r["status"] == "record"]
        gaps = [r for r in found if r["status"] == "gap"]
        assert len(ids) >= 5 and len(gaps) == 1 and gaps[0]["offset"] == third
        covered = sum(r["skipped_bytes"] for r in gaps)
        assert 0 < covered <= len(damaged)
    assert [r["status"] for r in salvage(data[:-20])][-1] == "gap"
    assert list(salvage(b"")) == [] and [r["skipped_bytes"] for r in salvage(b"junk")] == [4]


def test_salvage_gzip_members(spark, tmp_path):
    data = _archive(spark, tmp_path)
    starts = [r["offset"] for r in salvage(data)] + [len(data)]
    members = [gzip.compress(data[a:b]) for a, b in zip(starts, starts[1:])]
    assert len([r for r in salvage(b"".join(members)) if r["status"] == "record"]) == 6
    members[1] = members[1][:40] + b"\0\0\0\0" + members[1][44:]  # damaged on purpose
    found = list(salvage(b"".join(members)))
    assert [r["status"] for r in found].count("record") == 5
    assert [r["skipped_bytes"] for r in found if r["status"] == "gap"] == [len(members[1])]
