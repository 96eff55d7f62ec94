"""Tests for reading and writing WARC archives. All pages and records are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from kinloom.llm import queries, warc
from tests.support import assert_rows_equal, collect_rows, table


def make_warc_record(kind, name, *concurrent_to, block=b"", extra=""):
    concurrent_headers = "".join(
        f"WARC-Concurrent-To: <{record_id}>\r\n" for record_id in concurrent_to
    )
    header = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID:\r\n <{name}>\r\n{concurrent_headers}{extra}Content-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_responses_and_revisits(spark, corpus):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        table(corpus, "pages"),
        key=lambda page: (page["page_id"] is None, page["page_id"]),
    ):
        payload = (page["html"] or "").encode()
        is_revisit = len(payload) >= 100 and payload in first_id_by_payload
        first_page_id = first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": first_page_id if is_revisit else None,
            }
        )
    assert_rows_equal(queries.archived_pages(spark, corpus).drop("url"), expected)


def test_payloads_are_deduplicated_on_write_and_restored_on_read(
    spark, odd_corpus, tmp_path
):
    (tmp_path / "part-000000-lostattempt.warc.gz").write_bytes(b"half written")
    pages = table(odd_corpus, "pages")
    pages_df = spark.read.parquet(f"{odd_corpus}/pages.parquet")
    manifest_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=3_000)
    archives = [
        gzip.decompress(Path(tmp_path, entry["archive"]).read_bytes())
        for entry in collect_rows(manifest_df)
    ]
    assert len(archives) > 3 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )
    assert b"".join(archives).count(("é" * 50).encode()) == 1
    records_df = warc.read_records(spark, str(tmp_path))
    assert records_df.select("record_id").distinct().count() == 3 * len(pages)
    assert_rows_equal(
        warc.flatten_captures(warc.assemble_captures(records_df)).select(
            "page_id", "payload"
        ),
        [
            {"page_id": page["page_id"], "payload": (page["html"] or "").encode()}
            for page in pages
        ],
    )


def test_captures_are_assembled_across_files_from_references_in_either_direction(
    spark, tmp_path
):
    http_kwargs = {
        "block": b"HTTP/1.1 404 Not Found\r\nA: b\r\n\r\ngone",
        "extra": "Content-Type: application/http\r\n",
    }
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "r2", "q2"),
    ]
    plain_records += [
        make_warc_record("request", "q4", "lost"),
        make_warc_record("response", "r3"),
        make_warc_record("metadata", "m1", "q1"),
    ]
    gzip_records = [
        make_warc_record("response", "r1", "q1", **http_kwargs),
        make_warc_record("revisit", "r2"),
        make_warc_record("request", "q2", "r2"),
    ]
    gzip_records += [
        make_warc_record("metadata", "m2b", "r2"),
        make_warc_record("metadata", "m4", "lost"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )
    captures = {
        row["capture_id"]: row
        for row in collect_rows(
            warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
        )
    }
    member_ids = {
        capture_id: [
            sorted(member["record_id"] for member in row[name])
            for name in ("requests", "metadata")
        ]
        for capture_id, row in captures.items()
    }
    assert member_ids == {
        "<r1>": [["<q1>"], ["<m1>"]],
        "<r2>": [["<q2>"], ["<m2>", "<m2b>"]],
        "<r3>": [[], []],
        "<lost>": [["<q4>"], ["<m4>"]],
    }
    response = captures["<r1>"]["response"]
    assert (response["http_head"], response["payload"]) == (
        "HTTP/1.1 404 Not Found\r\nA: b",
        b"gone",
    )
    assert captures["<lost>"]["response"] is None


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "r", block=b"x" * 50)[:-20]
    )
    with pytest.raises(PythonException, match="cut off"):
        warc.read_records(spark, str(tmp_path)).collect()
