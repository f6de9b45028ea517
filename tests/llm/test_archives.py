"""Tests for WARC parsing and revisit resolution. All records, valid or corrupt, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from forecourt.llm.revisits import canonical_url, resolve_revisits
from forecourt.llm.warc import parse_warc, read_warc

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"


def make_warc_record(name, url, day, warc_type: str, block: bytes, *more: str) -> bytes:
    date = day and f"{datetime(2025, 1, 1) + timedelta(day):%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Record-ID": name,
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Type": warc_type,
    }
    lines = [
        "WARC/1.0",
        *(f"{key}: {value}" for key, value in fields.items() if value),
        *more,
    ]
    header = "\r\n".join([*lines, f"content-length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def make_http_response(status: int, headers, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body


def response(name, url, day, *headers: str, status=200, body=None, more=()) -> bytes:
    body = str(name).encode() if body is None else body
    return make_warc_record(
        name, url, day, "response", make_http_response(status, headers, body), *more
    )


def revisit(name, url, day, *headers: str, more=()) -> bytes:
    return make_warc_record(
        name, url, day, "revisit", make_http_response(304, headers), PROFILE, *more
    )


def parse_archives(spark, *archives: bytes | None):
    return parse_warc(
        spark.createDataFrame([(archive,) for archive in archives], "content binary")
    )


class TestReading:
    def test_reads_plain_and_compressed_files(self, spark, tmp_path):
        body = b"\x00\xff\r\n\r\nWARC/1.0\r\n" * 200_000
        records = [
            make_warc_record("info", None, 1, "warcinfo", b"software: made up"),
            response(
                "page", "<http://a.example/>", 2, "X-Folded: one", "\ttwo", body=body
            ),
        ]
        (tmp_path / "a plain.warc").write_bytes(b"".join(records))
        (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
        *info_rows, page, page_copy = (
            read_warc(spark, str(tmp_path)).orderBy("record_id").collect()
        )
        assert [(row.status, row.payload) for row in info_rows] == [
            (None, b"software: made up")
        ] * 2
        assert page == page_copy
        assert (page.url, page.fetched_at) == (
            "http://a.example/",
            datetime(2025, 1, 3),
        )
        assert (page.status, page.headers, page.payload) == (
            200,
            [("X-Folded", "one two")],
            body,
        )

    def test_corrupt_records_do_not_affect_valid_records(self, spark):
        valid = response("good", "u", 1)
        no_length = b"WARC/1.0\r\nWARC-Date: soon\r\n\r\nlost\r\n"
        archives = (
            b"junk\nmore\n" + valid,
            no_length + valid + valid[:-6],
            gzip.compress(valid)[:-9],
        )
        rows = parse_archives(spark, *archives, None, b"").collect()
        assert sorted(row.error for row in rows if row.error) == [
            "bytes outside any record",
            "no valid Content-Length",
            "the archive ends inside the record",
            "the compressed stream is damaged",
        ]
        assert sum(row.error is None and row.payload == b"good" for row in rows) >= 2


def test_canonical_urls(spark):
    cases = {
        "HTTP://me@A.Example:80?b=2&utm_source=x&a=1#top": "http://a.example/?a=1&b=2",
        "https://a.example:443/Path/?&gclid=1": "https://a.example/Path/",
        "https://a.example:80/x#a?b": "https://a.example:80/x",
        "dns:A.example": "dns:A.example",
    }
    actual = spark.range(1).select(*[canonical_url(lit(url)) for url in cases]).first()
    assert list(actual) == list(cases.values())


class TestRevisits:
    def test_validators_header_merging_and_edge_cases(self, spark):
        url = "http://a.example/"
        digest = ["WARC-Payload-Digest: sha1:AAAA"]
        stored = [
            'ETag: "1"',
            "Last-Modified: then",
            "Content-Length: 3",
            "Vary: a",
            "vary: b",
        ]
        update = [
            'etag: W/"1"',
            "Content-Length: 0",
            "VARY: c",
            "Connection: X-Hop",
            "X-Hop: 1",
        ]
        records = parse_archives(
            spark,
            response("old", url, 1, 'ETag: "0"'),
            response("loses tie", url, 2),
            response("new", url, 2, *stored, more=digest),
            response("partial", url, 3, status=206),
            response("cut", url, 3, more=["WARC-Truncated: length"]),
            response("later", url, 5),
            response("undated", url, None) + response("nowhere", None, 1),
            response("empty", "http://b.example/", 1, body=b""),
            revisit("tag", "HTTP://A.example:80#x", 4, *update),
            revisit("time", url, 5, "Last-Modified: then") * 2,
            revisit("old tag", url, 4, 'ETag: "0"', "Last-Modified: then"),
            revisit(
                "other digest",
                url,
                4,
                'ETag: "1"',
                more=["WARC-Payload-Digest: sha1:BBBB"],
            ),
            make_warc_record("bare", "http://b.example", 4, "revisit", b"", PROFILE),
            response("plain 304", url, 4, 'ETag: "1"', status=304),
            revisit("too early", url, 1)
            + revisit("no url", None, 4)
            + revisit(None, url, None),
        ).withColumns(
            dict.fromkeys(["row", "source", "is_full", "resolution"], lit("own"))
        )
        rows = resolve_revisits(records).collect()
        assert len(rows) == 10
        assert {
            row.record_id: (row.resolution, row.source_id, row.payload) for row in rows
        } == {
            "tag": ("validated", "new", b"new"),
            "time": ("validated", "new", b"new"),
            "plain 304": ("validated", "new", b"new"),
            "old tag": ("validator_mismatch", "new", None),
            "other digest": ("validator_mismatch", "new", None),
            "bare": ("unvalidated", "empty", b""),
            **dict.fromkeys(
                ["too early", "no url", None], ("no_earlier_response", None, None)
            ),
        }
        (merged,) = [row for row in rows if row.record_id == "tag"]
        assert merged.status == 200
        assert [": ".join(field) for field in merged.headers] == [
            *("Last-Modified: then", "Content-Length: 3", 'etag: W/"1"', "VARY: c")
        ]

    @pytest.mark.usefixtures("many_partitions")
    def test_resolves_revisits_with_skewed_urls(self, spark):
        rng = random.Random(6)
        fetches = [
            (
                f"{n:04}",
                rng.choice("aaaaaabc"),
                rng.randint(1, 300),
                rng.random() < 0.02,
            )
            for n in range(900)
        ]
        archive = b"".join(
            (response if full else revisit)(*fetch) for *fetch, full in fetches
        )
        expected = {
            record_id: max(
                ((d, n) for n, u, d, full in fetches if full and u == url and d < day),
                default=(0, None),
            )[1]
            for record_id, url, day, is_full in fetches
            if not is_full
        }
        resolved = resolve_revisits(parse_archives(spark, archive)).select(
            "record_id", "source_id"
        )
        assert dict(resolved.collect()) == expected

    def test_empty_input(self, spark):
        assert resolve_revisits(parse_archives(spark)).collect() == []
