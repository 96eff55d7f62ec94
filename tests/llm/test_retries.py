"""Tests for task retries after partial file writes. All texts are synthetic."""

from pyspark import TaskContext

from kinloom.llm import token_files, warc
from kinloom.llm.tokens import Encoding
from tests.llm import brute_force
from tests.llm.support import make_documents_df, random_text, token_ids
from tests.support import assert_rows_equal, collect_rows

TEXTS = [random_text(seed % 20, 40) for seed in range(30)]


class FlakyEncoding(Encoding):
    def encoder(self, spark):
        encode = super().encoder(spark)

        def flaky_encode(texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            return encode(texts)

        return flaky_encode


def test_token_files_contain_each_document_exactly_once_after_retries(spark, tmp_path):
    manifest_df = token_files.write_token_files(
        make_documents_df(spark, TEXTS), str(tmp_path), FlakyEncoding()
    )
    assert len(list(tmp_path.glob("*.bin"))) == 2 * manifest_df.count()
    checksums_df = (
        token_files.read_token_files(spark, str(tmp_path))
        .orderBy("start")
        .selectExpr("crc32(ids) checksum")
    )
    assert collect_rows(checksums_df) == [
        {"checksum": brute_force.checksum(ids)} for ids in token_ids(TEXTS)
    ]


def test_archives_contain_each_page_exactly_once_after_retries(
    spark, tmp_path, monkeypatch
):
    original_capture = warc._capture

    def flaky_capture(row, date):
        if row["page"]["page_id"] == 7 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return original_capture(row, date)

    monkeypatch.setattr(warc, "_capture", flaky_capture)
    pages_df = make_documents_df(spark, TEXTS).selectExpr(
        "doc_id page_id", "'http://example.org/' url", "text html"
    )
    manifest_df = warc.write_archives(pages_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.gz"))) == manifest_df.count() + 1
    captures_df = warc.flatten_captures(
        warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    )
    expected = [
        {"page_id": n, "html": text, "refers_to": n - 20 if n >= 20 else None}
        for n, text in enumerate(TEXTS)
    ]
    assert_rows_equal(
        captures_df.selectExpr("page_id", "string(payload) html", "refers_to"), expected
    )
