"""Write pages to WARC files, read their records, and assemble records into captures.

A capture is a response, or a revisit that references an earlier identical payload, together with its request and
metadata. Its records may appear in any order and in different files. They are linked only by their
``WARC-Concurrent-To`` identifiers, so captures are assembled by joins.
"""

import io
import posixpath
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinloom.llm.columns import TEXT_BATCH_BYTES, iter_text_batches, to_utf8_bytes
from kinloom.llm.staging import releasing_shuffles, stage
from kinloom.llm.url_filter import url_host
from kinloom.llm.warc_format import (
    BLANK_LINE,
    decode_records,
    encode_record,
    encode_fields,
    parse_fields,
)
from kinloom.operators.skew import salted_join
from kinloom.session import shuffle_partitions
from kinloom.sources.objects import arrow_uri, list_objects
from kinloom.sources.paths import exists

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAIN_TYPES = ("response", "revisit", "resource")
PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

MANIFEST = "archive string, n_pages bigint, n_bytes bigint"
# Maps record columns to single-valued WARC headers.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
RECORDS = (
    f"archive string, {', '.join(f'{name} string' for name in HEADERS)}, concurrent_to array<string>, "
    "http_head string, fields map<string, string>, payload binary"
)
RECORD_BATCHES = pa.schema(
    {
        **dict.fromkeys(("archive", *HEADERS), pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _record_id(role: str, page: dict, digest: str, copy_number: int = 1) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((role, page['page_id'], page['url'], digest, copy_number))).urn}>"


def _percent_encode(text: str | None, default: str) -> str:
    return quote(text or default, safe=string.punctuation)


def _capture(row: dict, date: str) -> bytes:
    """Encode a page's response or revisit, its request, and a metadata record with the page id."""
    page = row["page"]
    original = row["original"]
    digest = row["digest"]
    payload = row["payload"]
    main_id = _record_id("main", page, digest, row["copy"])
    common = {
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode(page["url"], NO_URL),
    }

    def encode_related_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        id_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(record_type, page, digest, row["copy"]),
        }
        return encode_record(
            id_headers
            | common
            | {"WARC-Concurrent-To": main_id, "Content-Type": content_type},
            block,
        )

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": main_id,
    } | common
    headers |= {
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id("main", original, digest)
        headers["WARC-Refers-To-Target-URI"] = _percent_encode(original["url"], NO_URL)
        headers["WARC-Refers-To-Date"] = date
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    request = f"GET /{_percent_encode(row['resource'], '')} HTTP/1.1\r\nHost: {_percent_encode(row['host'], '')}"
    return (
        encode_record(
            headers, http_head.encode() + BLANK_LINE + (b"" if original else payload)
        )
        + encode_related_record(
            "request",
            "application/http; msgtype=request",
            request.encode() + BLANK_LINE,
        )
        + encode_related_record(
            "metadata",
            "application/warc-fields",
            encode_fields({"page-id": page["page_id"]}),
        )
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and the ``original`` page it revisits, or null.

    Pages are salted to avoid skew: a payload shared by a third of them is spread over many tasks, and its first page
    is replicated only to the salts in use. Exact duplicate rows share a salt and differ by their ``copy`` number.
    """
    page = F.struct(
        F.isnull("page_id").alias("unnamed"),
        F.col("page_id").cast("long").alias("page_id"),
        "url",
    )
    salt = F.pmod(F.xxhash64("page"), F.lit(4 * shuffle_partitions(pages.sparkSession)))
    payloads = pages.select(page.alias("page"), to_utf8_bytes("html").alias("payload"))
    payloads = payloads.withColumns({"digest": F.sha2("payload", 256), "salt": salt})
    originals = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min("page").alias("first"),
            F.count("*").alias("pages"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.col("pages") > 1)
        .select("digest", F.explode("salts").alias("salt"), "first")
    )
    row_num = F.row_number().over(
        Window.partitionBy("digest", "salt", "page").orderBy("page")
    )
    numbered = (
        payloads.repartition("digest", "salt")
        .join(originals, ["digest", "salt"], "left")
        .withColumn("copy", row_num)
    )
    is_duplicate = (F.col("page") != F.col("first")) | (F.col("copy") > 1)
    return numbered.select(
        "page",
        "payload",
        "digest",
        "copy",
        F.when(is_duplicate, F.col("first")).alias("original"),
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a capture per row of ``page_id``, ``url`` and ``html`` to a new folder, and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: one row stores the payload and the rest become
    revisits. The stored row has the smallest id (nulls last), then the smallest URL; among exact duplicates, only
    one is stored. Null html is written as empty and a null URL as ``about:blank``. Other columns are ignored. Each
    task attempt writes its own files and only those in the manifest are read, so retries cannot corrupt the output.
    """
    spark = pages.sparkSession
    uri = arrow_uri(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        captures = (
            _capture(row, date)
            for _, batch in iter_text_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_capture in captures:
            name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
            n_pages = n_bytes = 0
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                posixpath.join(root, name), None, TEXT_BATCH_BYTES
            ) as file:
                for capture in chain([first_capture], captures):
                    n_pages, n_bytes = n_pages + 1, n_bytes + file.write(capture)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [name], "n_pages": [n_pages], "n_bytes": [n_bytes]}
            )

    request_cols = {
        "host": url_host("page.url"),
        "resource": F.regexp_extract("page.url", "://[^/?#]*/?([^#]*)", 1),
    }
    manifest = (
        _with_revisit_targets(pages, min_revisit_bytes)
        .withColumns(request_cols)
        .mapInArrow(write_partition, MANIFEST)
    )
    with releasing_shuffles(spark):
        manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _record_to_row(
    archive: str, number: int, headers: dict[str, list[str]], block: bytes
) -> dict:
    row = {column: headers.get(name, [None])[0] for column, name in HEADERS.items()}
    row |= {
        "archive": archive,
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "payload": block,
    }
    row["record_id"] = row["record_id"] or f"{archive}#{number}"
    content_type = headers.get("content-type", [""])[0].lower()
    if content_type.startswith("application/http"):
        head, _, row["payload"] = block.partition(BLANK_LINE)
        row["http_head"] = head.decode("latin-1")
    elif content_type.startswith("application/warc-fields"):
        row["fields"] = {
            name: ", ".join(values)
            for name, values in parse_fields(block.splitlines()).items()
        }
    return row


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    if exists(spark, f"{folder}/manifest"):
        return spark.read.parquet(f"{folder}/manifest").select("archive")
    if not exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    files = list_objects(spark, folder, "").select(F.col("object_key").alias("archive"))
    return files.filter(F.col("archive").rlike(r"\.warc(\.gz)?$"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the archives in a folder's manifest, or all ``.warc`` and ``.warc.gz`` files if it has none.

    HTTP messages are split into ``http_head`` and the raw ``payload``, and named fields are parsed into ``fields``.
    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed, not taken from headers. A corrupt archive raises
    ``CorruptArchive``, so no record is silently dropped.
    """
    uri = arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for archive in chain.from_iterable(
            batch.column("archive").to_pylist() for batch in batches
        ):
            rows, buffered_bytes = [], 0
            with io.BufferedReader(
                filesystem.open_input_stream(posixpath.join(root, archive)),
                TEXT_BATCH_BYTES,
            ) as stream:
                for record_index, (headers, block) in enumerate(
                    decode_records(stream, archive)
                ):
                    rows.append(_record_to_row(archive, record_index, headers, block))
                    buffered_bytes += len(block) + 256
                    if buffered_bytes >= TEXT_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_BATCHES)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_BATCHES)

    records = (
        _list_archives(spark, folder)
        .repartition(shuffle_partitions(spark))
        .mapInArrow(read_partition, RECORDS)
    )
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    return records.withColumns(payload_stats)


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each ``record_id`` linked to a main record within two hops to its nearest ``capture_id``."""
    is_main = F.col("record_type").isin(*MAIN_TYPES)
    references = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = references.union(references.select("other", "record_id"))
    main_ids = records.filter(is_main).select(F.col("record_id").alias("other"))
    direct = (
        edges.join(main_ids, "other", "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    indirect = edges.join(direct.withColumnRenamed("record_id", "other"), "other").drop(
        "other"
    )
    candidates = direct.withColumn("steps", F.lit(1)).unionByName(
        indirect.withColumn("steps", F.lit(2))
    )
    nearest = F.min(F.struct("steps", "capture_id"))["capture_id"]
    return candidates.groupBy("record_id").agg(nearest.alias("capture_id"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with its ``capture_id``, ``response``, and ``requests`` and ``metadata`` arrays.

    Each nested record has all columns of ``records``. The response may be a revisit or a resource. Links are followed
    in both directions, and metadata may reference the request instead of the response. Requests and metadata whose
    response is missing form captures with a null response. Other record types, such as warcinfo, are dropped.
    A duplicate response yields a duplicate capture, and duplicate requests or metadata are kept in their arrays.
    """
    nested = records.select("record_id", F.struct("*").alias("record"))
    record_type = F.col("record.record_type")
    responses = nested.filter(record_type.isin(*MAIN_TYPES)).toDF(
        "capture_id", "response"
    )
    related_types = {"requests": "request", "metadata": "metadata"}
    capture_id = F.coalesce(
        "capture_id", F.array_min("record.concurrent_to"), "record_id"
    )
    related_records = (
        nested.filter(record_type.isin(*related_types.values()))
        .join(_resolve_capture_ids(records), "record_id", "left")
        .groupBy(capture_id.alias("capture_id"))
        .agg(
            *(
                F.collect_list(F.when(record_type == value, F.col("record"))).alias(
                    name
                )
                for name, value in related_types.items()
            )
        )
    )
    captures = responses.join(related_records, "capture_id", "full")
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in related_types}
    )


def flatten_captures(captures: DataFrame) -> DataFrame:
    """Flatten captures with a response into pages, filling a revisit's payload columns from the page it ``refers_to``.

    ``page_id`` comes from the capture's metadata and is null if there is none. A revisit whose original is missing
    has null payload columns.
    """
    payload_cols = [
        name
        for name in PAYLOAD_COLUMNS
        if name in captures.schema["response"].dataType.names
    ]
    page_id = F.array_min(
        F.transform(
            "metadata", lambda record: record["fields"]["page-id"].try_cast("long")
        )
    )
    response_cols = [
        F.col(f"response.{name}").alias(name)
        for name in ("record_type", "refers_to", *payload_cols)
    ]
    with_response = captures.filter(F.isnotnull("response"))
    url = F.col("response.target_uri")
    pages = stage(
        with_response.select(
            "capture_id", page_id.alias("page_id"), url.alias("url"), *response_cols
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    stored = pages.filter(~is_revisit)
    originals = stored.select(
        F.col("capture_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        *payload_cols,
    )
    revisits = pages.filter(is_revisit).drop(*payload_cols)
    resolved = salted_join(
        revisits,
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
        ["capture_id"],
        "left",
    )
    all_pages = stored.unionByName(resolved, allowMissingColumns=True)
    return all_pages.select(
        "page_id",
        "url",
        *payload_cols,
        "record_type",
        F.col("original").alias("refers_to"),
    )
