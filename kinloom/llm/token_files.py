"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

A folder holds shards of three little-endian files each, and a Parquet ``manifest`` that lists them in order:

- ``.bin``: the concatenated token ids of the shard's documents, as unsigned 16-bit integers, or 32-bit if needed;
- ``.idx``: unsigned 64-bit offsets into the token ids, one per document plus an end offset;
- ``.ids``: the signed 64-bit document ids. Documents with a null id come last and have no entry.

The manifest stores each shard's ``base``, the total token count of the preceding shards. Each task attempt writes
unique file names and only the manifest commits a shard, so retried or speculative tasks cannot corrupt the output.
"""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.llm.arrays import to_binary_array
from kinloom.llm.columns import iter_text_batches, to_utf8_bytes
from kinloom.llm.staging import releasing_shuffles
from kinloom.llm.tokens import TOKEN_ID, Encoding
from kinloom.operators.ordering import add_prefix_sum
from kinloom.session import shuffle_partitions
from kinloom.sources.objects import arrow_uri
from kinloom.sources.paths import exists
from kinloom.sources.workspace import materialize

OFFSET = np.dtype("<u8")
DOCUMENT_ID = np.dtype("<i8")
TOKENS_PER_BATCH = 1 << 20
MANIFEST_SCHEMA = (
    "shard bigint, name string, token_type string, n_docs bigint, n_tokens bigint"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class Shard:
    """One shard's files as arrays; ``shard[n]`` returns the token ids of its n-th document."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder_uri: str, name: str, token_type: str) -> "Shard":
        """Memory-map a shard from a mounted file system, or download it from an object store."""
        filesystem, base_path = fs.FileSystem.from_uri(folder_uri)
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )

        def read_array(suffix: str, dtype: np.dtype | str) -> np.ndarray:
            with opener(posixpath.join(base_path, name + suffix)) as file:
                return np.frombuffer(file.read_buffer(), dtype)

        return cls(
            read_array(".bin", token_type),
            read_array(".idx", OFFSET),
            read_array(".ids", DOCUMENT_ID),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.offsets[:-1][index] : self.offsets[1:][index]]

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                np.searchsorted(
                    self.offsets, self.offsets[start] + TOKENS_PER_BATCH, "right"
                )
                - 1,
            )
            offsets = self.offsets[start : stop + 1].astype(np.int64)
            non_null_doc_ids = self.doc_ids[start:stop]
            token_ids = to_binary_array(
                self.tokens[offsets[0] : offsets[-1]].astype(TOKEN_ID),
                (offsets - offsets[0]) * TOKEN_ID.itemsize,
            )
            doc_ids = pa.concat_arrays(
                [
                    pa.array(non_null_doc_ids),
                    pa.nulls(stop - start - len(non_null_doc_ids), pa.int64()),
                ]
            )
            columns = {
                "doc_id": doc_ids,
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(columns | {"ids": token_ids.cast(pa.binary())})
            start = stop


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding = Encoding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into a new folder, in ascending order of their integer id, and return its manifest.

    Null or empty text is encoded as just the end token. All rows are written, including duplicates; ties on id are
    broken by text hash, and null ids sort last. An empty table produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    uri = arrow_uri(spark, folder)
    encode = encoding.encoder(spark)
    token_type = "<u2" if encoding.largest_id() < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_batches(batches, "text")
        if (first_batch := next(text_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        n_docs = 0
        n_tokens = 0
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(base_path)
        with (
            filesystem.open_output_stream(f"{base_path}/{name}.bin") as token_file,
            filesystem.open_output_stream(f"{base_path}/{name}.idx") as offset_file,
            filesystem.open_output_stream(f"{base_path}/{name}.ids") as id_file,
        ):
            offset_file.write(np.zeros(1, OFFSET))
            for texts, batch in chain([first_batch], text_batches):
                token_ids, offsets = encode(texts)
                token_file.write(token_ids.astype(token_type))
                offset_file.write((n_tokens + offsets[1:]).astype(OFFSET))
                id_file.write(
                    batch.column("doc_id").drop_null().to_numpy().astype(DOCUMENT_ID)
                )
                n_docs, n_tokens = n_docs + len(texts), n_tokens + len(token_ids)
        entry = {
            "shard": shard_id,
            "name": name,
            "token_type": token_type,
            "n_docs": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        to_utf8_bytes(text_column).alias("text"),
    )
    with releasing_shuffles(spark):
        shards = materialize(
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_shard, MANIFEST_SCHEMA)
        )
        add_prefix_sum(shards, [F.asc("shard")], "n_tokens", "base").write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's shard manifest. Fails if the write never completed."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and 32-bit ``ids``."""
    uri = arrow_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from Shard.open(uri, entry["name"], entry["token_type"]).batches(
                    entry["base"]
                )

    partitioned_manifest = read_manifest(spark, folder).repartitionById(
        shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(read_shards, DOCUMENT_SCHEMA)
