"""Read records from JSON files without silently dropping data."""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from kinloom.functions.json_files import explode_documents
from kinloom.functions.json_values import (
    can_cast_losslessly,
    json_kind,
    cast_fields_leniently,
    json_to_string_map,
    variant_to_map,
)
from kinloom.sources.objects import read_objects
from kinloom.sources.workspace import materialize

CORRUPT_RECORD_COLUMN = "_corrupt_record"
EXTRA_FIELDS_COLUMN = "extra_fields"
SAMPLE_SIZE = 5

# Schema inference is limited to this nesting depth and this many of the most frequent (path, type) pairs.
# Deeper values remain variants and rarer keys go to the extra fields, so neither limit loses data.
TYPED_DEPTH = 3
MAX_PATHS = 5_000
SCALAR_TYPES = {
    "string": StringType(),
    "integer": LongType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
}


class CorruptInputError(ValueError):
    """Raised when no record in an input can be parsed."""

    def __init__(self, source: str, samples: list[str]):
        super().__init__(f"Nothing in {source} is readable JSON. Samples: {samples}")
        self.samples = samples


def _json_types_by_path(value: Column, path: Column, depth: int) -> Column:
    """Return the path and JSON type of a value and its nested values. A null path segment means any array element."""
    root_entry = F.array(F.struct(path.alias("path"), json_kind(value).alias("kind")))
    if not depth:
        return root_entry
    null_key = F.lit(None).cast("string").alias("key")
    elements = F.transform(
        value.try_cast("array<variant>"),
        lambda element: F.struct(null_key, element.alias("value")),
    )
    child_entries = F.transform(
        F.coalesce(F.map_entries(variant_to_map(value)), elements, F.array()),
        lambda child: _json_types_by_path(
            child["value"], F.array_append(path, child["key"]), depth - 1
        ),
    )
    return F.concat(root_entry, F.flatten(child_entries))


def discover_schema(
    lines: DataFrame, declared: StructType | None = None, text_keys: Sequence[str] = ()
) -> StructType:
    """Infer a schema with the ``declared`` fields plus each other key, typed by its most frequent JSON type.

    Column names cannot differ only by case, so such collisions resolve to the declared or most frequent key.
    ``text_keys`` are inferred as strings at any depth. With a declared schema, undeclared objects and arrays
    remain variants.
    """
    top_level_fields = lines.select(
        F.explode(variant_to_map(F.try_parse_json("value")))
    )
    depth = 0 if declared else TYPED_DEPTH - 1
    entries = top_level_fields.select(
        F.inline(_json_types_by_path(F.col("value"), F.array("key"), depth))
    )
    counts_df = (
        entries.groupBy("path", "kind").count().orderBy(F.desc("count"), "path", "kind")
    )
    counts_by_path = defaultdict(lambda: defaultdict(Counter))
    for (*parent, key), json_type, count in counts_df.take(MAX_PATHS):
        counts_by_path[tuple(parent)][key][json_type] = (
            0 if json_type == "null" else count
        )

    def infer_struct(
        path: tuple, declared_fields: Sequence[StructField] = ()
    ) -> StructType:
        fields = {field.name.lower(): field for field in declared_fields}
        for key in filter(None, counts_by_path[path]):
            fields.setdefault(key.lower(), StructField(key, infer_type(path, key)))
        return StructType(
            [
                field
                for name, field in fields.items()
                if path or name not in (CORRUPT_RECORD_COLUMN, EXTRA_FIELDS_COLUMN)
            ]
        )

    def infer_type(parent: tuple, key: str | None) -> DataType:
        type_counts = +counts_by_path[parent][key]
        path = (*parent, key)
        if type_counts["number"]:
            type_counts["number"] += type_counts.pop("integer", 0)
        json_type = (
            "string"
            if key in text_keys or not type_counts
            else type_counts.most_common(1)[0][0]
        )
        if json_type == "object" and (struct := infer_struct(path)):
            return struct
        if json_type == "array" and None in counts_by_path[path]:
            return ArrayType(infer_type(path, None))
        return SCALAR_TYPES.get(json_type, VariantType())

    return infer_struct((), declared or ())


def parse_typed_lines(
    lines: DataFrame, declared: StructType | None = None, text_keys: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON objects in the ``value`` column using their inferred schema, without data loss.

    The ``extra_fields`` map keeps each field that has no column or cannot be cast losslessly to its column type.
    Lines that are not JSON objects are kept in ``_corrupt_record``.
    """
    schema = discover_schema(lines, declared, text_keys)
    values = F.col("values")
    parsed_df = lines.withColumns(
        {
            "values": variant_to_map(F.try_parse_json("value")),
            "texts": json_to_string_map("value"),
        }
    )
    lossless_keys = [
        F.when(can_cast_losslessly(values[field.name], field.dataType), field.name)
        for field in schema
    ]
    parsed_df = parsed_df.withColumn(
        "others", F.array_except(F.map_keys(values), F.array(*lossless_keys))
    )
    return parsed_df.select(
        *cast_fields_leniently(values, F.col("texts"), schema),
        F.map_from_arrays(
            "others", F.transform("others", lambda key: values[key])
        ).alias(EXTRA_FIELDS_COLUMN),
        F.when(values.isNull(), F.col("value")).alias(CORRUPT_RECORD_COLUMN),
    )


def scan_json_lines(spark: SparkSession, path: str, **typing) -> DataFrame:
    """Read newline-delimited JSON, forwarding keyword arguments to ``parse_typed_lines``."""
    return parse_typed_lines(spark.read.text(path, recursiveFileLookup=True), **typing)


def scan_json_documents(spark: SparkSession, path: str, **typing) -> DataFrame:
    """Recursively read files of JSON arrays, objects or lines; ``_corrupt_record`` holds each unreadable file's key."""
    documents = explode_documents(read_objects(spark, path, must_exist=True))
    return parse_typed_lines(
        materialize(
            documents.select(F.coalesce("record", "object_key").alias("value"))
        ),
        **typing,
    )


def fail_if_all_corrupt(df: DataFrame, source: str = "the input") -> DataFrame:
    """Raise ``CorruptInputError`` with samples if every row is corrupt. Partially corrupt and empty inputs pass."""
    if (
        CORRUPT_RECORD_COLUMN in df.columns
        and df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).isEmpty()
    ):
        samples = [
            row[0]
            for row in df.select(CORRUPT_RECORD_COLUMN)
            .orderBy(CORRUPT_RECORD_COLUMN)
            .take(SAMPLE_SIZE)
        ]
        if samples:
            raise CorruptInputError(source, samples)
    return df
