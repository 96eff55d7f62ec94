"""Helpers for running NumPy and Arrow code over document DataFrames inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.llm.arrays import sizes_to_offsets

# Vectorized code uses tens of bytes of memory per byte of text, so limit the text in each batch.
TEXT_BATCH_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def iter_text_batches[Rows: (pa.RecordBatch, pa.StructArray)](
    batches: Iterable[Rows], text: str
) -> Iterator[tuple[list[bytes], Rows]]:
    """Yield ``(texts, rows)`` for consecutive slices of about ``TEXT_BATCH_BYTES`` of text. Texts are never split."""
    for batch in batches:
        column = (
            batch.field(text)
            if isinstance(batch, pa.StructArray)
            else batch.column(text)
        )
        texts = column.cast(pa.large_binary()).fill_null(b"")
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + TEXT_BATCH_BYTES, "right")
                - 1,
            )
            yield texts[start:stop].to_pylist(), batch[start:stop]
            start = stop


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *cols: Column | str,
) -> Column:
    """Apply ``func(texts, *other_arrays)`` to each text batch in an Arrow UDF that returns ``return_type``.

    The UDF is marked nondeterministic only to stop the optimizer from copying it into a filter and running it twice.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, rows in iter_text_batches(batches, "text"):
            yield func(texts, *rows.flatten()[1:])

    fields = (F.col(col) if isinstance(col, str) else col for col in cols)
    arguments = F.struct(
        to_utf8_bytes(text).alias("text"),
        *(field.alias(f"_{n}") for n, field in enumerate(fields)),
    )
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(arguments)


class _PickleByValue:
    """Wrapper that serializes a value and its class definitions with cloudpickle, and unpickles as that value."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of one of this subpackage's classes, which executors may be unable to import."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    struct_df = df.withColumn(name, struct)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def document_join_keys(docs: DataFrame, id_column: str, text: str) -> dict[str, Column]:
    """Return keys for joining results back to their documents, even if ids are null or shared by different texts."""
    return {
        unique_column_name(docs, "id_key"): F.xxhash64(id_column),
        unique_column_name(docs, "text_key"): F.hash(text),
    }
