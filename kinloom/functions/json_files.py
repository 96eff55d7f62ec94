"""Strict parsing of whole JSON files, in Arrow batches on the executors.

Spark's parsers accept trailing text and reject duplicate keys, so they cannot validate that a
file is exactly one JSON value. Python's standard decoder validates files and splits them into records;
all downstream processing runs in the JVM.
"""

import codecs
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Serialize these helpers with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_CHARS = " \t\r\n"
_WHITESPACE_PATTERN = re.compile(f"[{_WHITESPACE_CHARS}]*")
_ELEMENT_DELIMITER_PATTERN = re.compile(
    rf"[{_WHITESPACE_CHARS}]*(?:,[{_WHITESPACE_CHARS}]*|(?P<last>\])\Z)"
)
_ROWS_PER_BATCH = 2_000


def _decode(body: bytes) -> tuple[object, str | None]:
    try:
        return json.loads(body.decode("utf-8")), None
    except (ValueError, RecursionError) as error:
        return None, f"not JSON: {error}"


def _describe(body: bytes) -> dict:
    value, error = _decode(body)
    if error:
        return {"shape": "malformed", "error": error}
    if isinstance(value, (list, dict)):
        return {
            "shape": "array" if isinstance(value, list) else "object",
            "size": len(value),
        }
    return {"shape": "scalar"}


def describe_document(body: Column) -> Column:
    """Return a file's ``shape`` (array, object, scalar or malformed), top-level ``size`` and parse ``error``."""
    result_type = pa.struct(
        [("shape", pa.string()), ("size", pa.int64()), ("error", pa.string())]
    )

    @F.arrow_udf("struct<shape:string,size:bigint,error:string>")
    def describe(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_describe(item.as_py() or b"") for item in bodies], result_type
        )

    return describe(body.cast("binary"))


def _encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, replacing unpaired surrogates from JSON escapes with question marks."""
    return text.encode("utf-8", "replace")


def _to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _extract_string_fields(record: dict, keys: Sequence[str]) -> list[bytes | None]:
    return [
        _encode_utf8(value) if isinstance(value, str) else None
        for value in map(record.get, keys)
    ]


def _explode_files(
    files: DataFrame,
    parse_rows: Callable[[bytes], Iterable[tuple]],
    column_defs: list[str],
) -> DataFrame:
    """Explode each file's ``body`` into the rows returned by ``parse_rows``, preserving its other columns."""
    passthrough_schema = files.drop("body").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(", ".join(column_defs))]
    )
    arrow_schema = to_arrow_schema(schema)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, *row)
                for index, body in enumerate(batch["body"])
                for row in parse_rows(body.as_py() or b"")
            )
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                file_indices, *parsed_columns = map(list, zip(*chunk))
                yield pa.record_batch(
                    [
                        *(
                            batch[name].take(file_indices)
                            for name in passthrough_schema.names
                        ),
                        *parsed_columns,
                    ],
                    schema=arrow_schema,
                )

    return files.withColumn("body", F.col("body").cast("binary")).mapInArrow(
        explode_batches, schema
    )


def _parse_array_elements(text: str) -> list[tuple[object, str]]:
    """Return each element's parsed value and raw text. Raise ValueError unless the text is exactly one JSON array."""
    decoder = json.JSONDecoder()
    elements = []
    start = _WHITESPACE_PATTERN.match(text, 1).end()
    at_array_end = text[start:] == "]"
    while not at_array_end:
        value, end = decoder.raw_decode(text, start)
        elements.append((value, text[start:end]))
        if not (delimiter := _ELEMENT_DELIMITER_PATTERN.match(text, end)):
            raise ValueError("Expected a comma or the end of the array")
        start = delimiter.end()
        at_array_end = delimiter["last"]
    return elements


def _parse_layout_and_records(body: bytes) -> tuple[str, list[tuple[object, str]]]:
    """Return the file layout (array, object, lines or unreadable) and each record's parsed value and raw text."""
    with suppress(ValueError, RecursionError):
        text = body.decode("utf-8").strip(_WHITESPACE_CHARS)
        if text.startswith("["):
            return "array", _parse_array_elements(text)
        value, end = json.JSONDecoder().raw_decode(text)
        if isinstance(value, dict) and end == len(text):
            return "object", [(value, text)]
        lines = [(json.loads(line), line) for line in _iter_non_blank_lines(text)]
        if all(isinstance(value, dict) for value, _ in lines):
            return "lines", lines
    return "unreadable", []


def _iter_non_blank_lines(text: str) -> Iterator[str]:
    return filter(None, (line.strip(_WHITESPACE_CHARS) for line in text.split("\n")))


def explode_documents(files: DataFrame, string_keys: Sequence[str] = ()) -> DataFrame:
    """Explode files into one ``record`` per top-level object, with its ``position`` and the file's ``layout``.

    The layout is array, object or lines. Any other file produces one row with layout unreadable and a null
    record. Each of ``string_keys`` becomes a column containing that field if it is a JSON string.
    """

    def parse_rows(body: bytes) -> Iterator[tuple]:
        layout, elements = _parse_layout_and_records(body)
        if layout == "unreadable":
            yield None, layout, None, *_extract_string_fields({}, string_keys)
        for position, (value, text) in enumerate(elements):
            if isinstance(value, dict):
                yield position, layout, text, *_extract_string_fields(
                    value, string_keys
                )

    string_column_defs = [f"`{key}` string" for key in string_keys]
    return _explode_files(
        files,
        parse_rows,
        ["position int", "layout string", "record string", *string_column_defs],
    )


def explode_fields(files: DataFrame) -> DataFrame:
    """Explode files into one ``fields`` map per top-level object, with the file's ``layout``.

    Strings are decoded and other non-null values are serialized as JSON. A file with no objects
    produces one row with null ``fields``, so every file appears in the output.
    """

    def serialize_value(value: object) -> bytes | None:
        return (
            None
            if value is None
            else _encode_utf8(
                value if isinstance(value, str) else _to_compact_json(value)
            )
        )

    def parse_rows(body: bytes) -> Iterator[tuple]:
        layout, elements = _parse_layout_and_records(body)
        records = [value for value, _ in elements if isinstance(value, dict)]
        if not records:
            yield layout, None
        for record in records:
            yield layout, list(
                {
                    _encode_utf8(key): serialize_value(value)
                    for key, value in record.items()
                }.items()
            )

    return _explode_files(
        files, parse_rows, ["layout string", "fields map<string,string>"]
    )


def explode_events(files: DataFrame) -> DataFrame:
    """Return the raw ``payload`` and ``position`` of each JSON array element, or each non-blank line of other files."""

    def parse_rows(body: bytes) -> Iterator[tuple]:
        text = body.decode("utf-8", "replace")
        with suppress(ValueError, RecursionError):
            if text.lstrip(_WHITESPACE_CHARS).startswith("["):
                return enumerate(
                    payload
                    for _, payload in _parse_array_elements(
                        text.strip(_WHITESPACE_CHARS)
                    )
                )
        return enumerate(
            line.removesuffix("\r")
            for line in text.split("\n")
            if line.strip(_WHITESPACE_CHARS)
        )

    return _explode_files(files, parse_rows, ["position int", "payload string"])


def _parse_concatenated_objects(text: str) -> tuple[list[tuple[object, str]], str]:
    """Parse leading concatenated JSON objects, returning (value, raw text) pairs and the unparsed remainder."""
    decoder = json.JSONDecoder()
    objects = []
    start = _WHITESPACE_PATTERN.match(text).end()
    with suppress(ValueError, RecursionError):
        while text.startswith("{", start):
            value, end = decoder.raw_decode(text, start)
            objects.append((value, text[start:end]))
            start = _WHITESPACE_PATTERN.match(text, end).end()
    return objects, text[start:]


def explode_concatenated(
    files: DataFrame, string_keys: Sequence[str] = ()
) -> DataFrame:
    """Explode files of concatenated JSON objects into one raw ``payload`` per object.

    Parsing stops at the first text that is not a complete object; that ``remainder`` gets its own row.
    """

    def parse_rows(body: bytes) -> Iterator[tuple]:
        objects, remainder = _parse_concatenated_objects(
            body.decode("utf-8", "replace")
        )
        for position, (value, text) in enumerate(objects):
            yield position, text, None, *_extract_string_fields(value, string_keys)
        if remainder:
            yield len(objects), None, remainder, *_extract_string_fields(
                {}, string_keys
            )

    string_column_defs = [f"`{key}` string" for key in string_keys]
    return _explode_files(
        files,
        parse_rows,
        ["position int", "payload string", "remainder string", *string_column_defs],
    )


def explode_arrays(files: DataFrame) -> DataFrame:
    """Explode JSON array files into one raw ``payload`` per element. Other files produce one ``remainder`` row."""

    def parse_rows(body: bytes) -> Iterable[tuple]:
        layout, elements = _parse_layout_and_records(body)
        if layout != "array":
            return [(0, None, body.decode("utf-8", "replace"))]
        return ((position, text, None) for position, (_, text) in enumerate(elements))

    return _explode_files(
        files, parse_rows, ["position int", "payload string", "remainder string"]
    )


def rewrite_as_arrays(files: DataFrame) -> DataFrame:
    """Rewrite each array, object or JSON Lines ``body`` as a JSON array, stripping any BOM. Drop other files."""

    def rewrite_body(body: bytes) -> Iterator[tuple]:
        body = body.removeprefix(codecs.BOM_UTF8)
        layout, elements = _parse_layout_and_records(body)
        if layout != "unreadable":
            yield (
                (
                    body
                    if layout == "array"
                    else f"[{',\n'.join(text for _, text in elements)}]".encode()
                ),
            )

    return _explode_files(files, rewrite_body, ["body binary"])


def normalize_json(payload: Column) -> Column:
    """Normalize JSON for Spark's parsers, keeping the last value of any duplicate key.

    ``typed`` preserves NaN and Infinity. ``checked`` replaces them with a fractional placeholder
    for the stricter variant parser.
    """
    result_type = pa.struct([("typed", pa.string()), ("checked", pa.string())])

    def normalize_payload(text: str) -> tuple[bytes, bytes]:
        compact_json = _to_compact_json(json.loads(text))
        is_strict = "NaN" not in compact_json and "Infinity" not in compact_json
        strict_json = (
            compact_json
            if is_strict
            else _to_compact_json(
                json.loads(compact_json, parse_constant=lambda _: 0.5)
            )
        )
        return _encode_utf8(compact_json), _encode_utf8(strict_json)

    @F.arrow_udf("struct<typed:string,checked:string>")
    def rewrite(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [text and normalize_payload(text) for text in payloads.to_pylist()],
            result_type,
        )

    return rewrite(payload)
