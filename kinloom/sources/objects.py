"""Read and write whole files in a landing store as rows of ``object_key`` and ``body``.

Spark's file sources skip empty files and its writers choose their own file names. Neither behavior
suits uploads, so executors list, read and write the files through Arrow's file systems.
"""

import os
import posixpath
import sys
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinloom.session import shuffle_partitions
from kinloom.sources.paths import exists, qualify_path

# Serialize these helpers with the task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_BATCH = 32 << 20
_ENTRIES_PER_BATCH = 10_000
# Folders down to this depth are distributed across tasks; each task then lists its own folders recursively.
_SHARED_LEVELS = 3

# Size in bytes and modification time in nanoseconds, which distinguish two writes to the same key.
FILE_STAT_COLUMNS = ("size", "modified")
_FILE_STAT_SCHEMA = "size bigint, modified bigint"

# Success markers and checksum files that Hadoop writes alongside its output.
_METADATA_FILE_PATTERN = r"(^|/)(_SUCCESS|\.[^/]+\.crc)$"


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow's file systems can resolve from any node."""
    scheme, rest = qualify_path(spark, path).split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _list_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield each entry's name, size and mtime, with None stats for subfolders. Only local listings are streamed."""
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield info.base_name, info.size, info.mtime_ns
    elif os.path.isdir(folder):
        with os.scandir(folder) as listing:
            for entry in listing:
                if entry.is_dir():
                    yield entry.name, None, None
                elif entry.is_file():
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns


def _expand_folders(listing_df: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each folder row with its entries, in batches of bounded size. File rows pass through."""
    schema = pa.schema(
        [
            ("object_key", pa.string()),
            *((name, pa.int64()) for name in FILE_STAT_COLUMNS),
        ]
    )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)

        def walk(folder: str) -> Iterator[tuple]:
            for name, size, modified in _list_entries(
                file_system, posixpath.join(base, folder)
            ):
                key = posixpath.join(folder, name)
                yield from (
                    walk(key) if size is None and recursive else [(key, size, modified)]
                )

        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(schema)
            for folder in (
                batch["object_key"].filter(batch["size"].is_null()).to_pylist()
            ):
                for page in batched(walk(folder), _ENTRIES_PER_BATCH):
                    yield pa.record_batch(list(map(list, zip(*page))), schema=schema)

    return listing_df.mapInArrow(
        expand_batches, f"object_key string, {_FILE_STAT_SCHEMA}"
    )


def list_objects(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Recursively list each file's ``object_key`` (relative to ``root``) and ``FILE_STAT_COLUMNS``, without staging."""
    uri = arrow_uri(spark, root)
    null_stat = F.lit(None).cast("long")
    listing_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit(folder), null_stat, null_stat)
        .toDF("object_key", *FILE_STAT_COLUMNS)
    )
    for _ in range(_SHARED_LEVELS - 1):
        listing_df = _expand_folders(listing_df, uri, False).repartition(
            shuffle_partitions(spark), "object_key"
        )
    return _expand_folders(listing_df, uri, True).filter(
        ~F.col("object_key").rlike(_METADATA_FILE_PATTERN)
    )


def fetch_objects(
    keys: DataFrame, root: str, key_column: str = "object_key"
) -> DataFrame:
    """Add a binary ``body`` column with each object's contents."""
    spark = keys.sparkSession
    uri = arrow_uri(spark, root)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for rows_read, key in enumerate(batch[key_column].to_pylist(), 1):
                with file_system.open_input_stream(
                    _safe_object_path(base, key), compression=None
                ) as stream:
                    bodies.append(stream.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    yield batch[rows_read - len(bodies) : rows_read].append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    schema = StructType([*keys.schema.toNullable(), *StructType.fromDDL("body binary")])
    return keys.repartition(shuffle_partitions(spark), key_column).mapInArrow(
        fetch_batches, schema
    )


def stat_objects(keys: DataFrame, root: str) -> DataFrame:
    """Return each ``object_key`` with its current ``FILE_STAT_COLUMNS``."""
    uri = arrow_uri(keys.sparkSession, root)

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            file_infos = file_system.get_file_info(
                [
                    _safe_object_path(base, key)
                    for key in batch["object_key"].to_pylist()
                ]
            )
            stats = [
                pa.array([getattr(info, name) for info in file_infos], pa.int64())
                for name in ("size", "mtime_ns")
            ]
            yield pa.record_batch(
                [batch["object_key"], *stats], ["object_key", *FILE_STAT_COLUMNS]
            )

    return keys.select("object_key").mapInArrow(
        stat_batches, f"object_key string, {_FILE_STAT_SCHEMA}"
    )


def read_objects(
    spark: SparkSession, root: str, folder: str = "", must_exist: bool = False
) -> DataFrame:
    """Recursively read every file under a folder as bytes, including empty files."""
    if must_exist and not exists(spark, f"{root}/{folder}"):
        raise FileNotFoundError(f"{root}/{folder} does not exist")
    return fetch_objects(list_objects(spark, root, folder), root)


def _safe_object_path(base: str, key: str) -> str:
    """Build the path for a key, escaping empty and dot segments to prevent path traversal and invalid file names."""
    escapes = {"": "%2F", ".": "%2E", "..": "%2E%2E"}
    return posixpath.join(
        base, *(escapes.get(segment, segment) for segment in key.split("/"))
    )


def put_objects(
    files: DataFrame, root: str, key_column: str = "target_key"
) -> DataFrame:
    """Write each ``body`` to its key when the result is evaluated, and pass the other columns through.

    Rows with a null key write nothing. Task retries are idempotent: they write the same bytes to the same keys.
    """
    uri = arrow_uri(files.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = fs.FileSystem.from_uri(uri)
        folder = None
        for batch in batches:
            for key, body in zip(
                batch.column(key_column).to_pylist(), batch.column("body")
            ):
                if key is None:
                    continue
                path = _safe_object_path(base, key)
                if folder != posixpath.dirname(path):
                    folder = posixpath.dirname(path)
                    file_system.create_dir(folder)
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(body.as_py() or b"")
            yield batch.drop_columns(["body"])

    return files.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        write_batches, files.drop("body").schema
    )
