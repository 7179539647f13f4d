"""Web archives: exact round trips, and salvage from archives that the tests damage on purpose."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from reelstats.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def archive(pages, packed):
    records = []
    for i, page in enumerate(pages):
        data = page.encode()
        record = warc.record(i, f"http://example.com/{i}", data, len(data), hashlib.sha256(data).hexdigest(), None)
        records.append(gzip.compress(record) if packed else record)
    return records


def salvaged(data):
    entries = list(warc.salvage(io.BytesIO(data), len(data)))
    at = 0
    for entry in entries:  # records and gaps cover the archive
        assert entry.offset == at
        at += entry.length
    assert at == len(data)
    return [e.payload.decode() if e.problem is None else None for e in entries]


PAGES = [f"<p>page {i}</p>" * (i * 40 + 1) for i in range(6)] + [""]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_touches(packed):
    records = archive(PAGES, packed)
    assert salvaged(b"".join(records)) == PAGES
    flipped = bytearray(records[2])
    flipped[len(flipped) // 2] ^= 0xFF
    assert salvaged(b"".join([*records[:2], bytes(flipped), *records[3:]])) == [*PAGES[:2], None, *PAGES[3:]]
    assert salvaged(b"".join([*records[:4], records[4][:-30], *records[5:]])) == [*PAGES[:4], None, *PAGES[5:]]
    assert salvaged(b"noise \x1f\x8b\x08 WARC/1.1\r\n" + b"".join(records) + b"\x1f\x8b\x08 more") == [None, *PAGES, None]
    assert salvaged(b"") == [] and salvaged(b"only noise") == [None]


@pytest.mark.parametrize("packed", [True, False])
def test_headers_of_any_length_are_read_back(packed):
    url, payload = "http://example.org/" + "a b" * 60_000, b"text"
    data = warc.record(7, url, payload, len(payload), hashlib.sha256(payload).hexdigest(), None)
    data = gzip.compress(data) if packed else data
    found = list(warc.salvage(io.BytesIO(data), len(data)))
    assert [(e.problem, e.payload) for e in found] == [(None, payload)]
    assert found[0].headers["warc-target-uri"] == url.replace(" ", "%20")


def test_lines_inside_a_payload_do_not_start_records():
    inner = archive(["inner page"], False)[0].decode()
    assert salvaged(b"".join(archive(["a", inner, "b"], False))) == ["a", inner, "b"]


def test_round_trip_through_archives(spark, tmp_path):
    shared = "é" * 80
    rows = [(7, "http://a/\r\nX: y", shared, "clash"), (3, "http://b", shared, None), (9, None, shared, None), (4, "u", "short", None),
            (5, "u", "short", None), (6, "u", None, None), (8, "u", "x" * 3_000_000, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    written = warc.write_archives(pages, str(tmp_path / "archives"))
    assert written.selectExpr("sum(records)").first()[0] == len(rows)
    found = {int(r["record_id"].split(":")[-1].rstrip(">")): r for r in warc.read_archives(written).collect()}
    html = {i: (text or "").encode() for i, _, text, _ in rows}
    assert {i: r["record_type"] for i, r in found.items()} == {i: "revisit" if i in (7, 9) else "response" for i in html}
    for i, r in found.items():
        assert r["problem"] is None and r["payload_bytes"] == len(html[i])
        assert r["payload_digest"] == "sha256:" + hashlib.sha256(html[i]).hexdigest()
        assert bytes(r["payload"]) == (b"" if i in (7, 9) else html[i])
    assert found[7]["refers_to"] == found[9]["refers_to"] == f"<{warc.PAGE_ID}3>"


def test_empty_table(spark, tmp_path):
    written = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "archives"))
    assert written.count() == 0 and warc.read_archives(written).count() == 0
