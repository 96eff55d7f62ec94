"""Standardization of customer records. Only address deduplication needs a shuffle; the rest are projections."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from kinloom.functions.json_values import trim_nested_strings
from kinloom.functions.text import (
    blank_to_null,
    column,
    email_key,
    normalize_email,
    normalize_name,
    normalize_phone,
    postal_key,
    collapse_spaces,
)

log = logging.getLogger(__name__)

# Accepted aliases for the CRM contact columns, in order of preference.
CRM_ALIASES = {
    "email": ("email", "Email"),
    "first_name": ("first_name", "FirstName"),
    "last_name": ("last_name", "LastName"),
}

# Street line patterns in order of precedence, each with the field names of its capture groups.
STREET_FORMS = (
    (r"PO BOX ([0-9]+)", ("po_box",)),
    (r"([0-9]+)-([0-9]+[A-Z]?) (.+)", ("unit", "house_number", "street")),
    (r"([0-9]+[A-Z]?) (.+), APT ([0-9]+)", ("house_number", "street", "unit")),
    (r"([0-9]+[A-Z]?) (.+) UNIT ([0-9]+)", ("house_number", "street", "unit")),
    (r"([0-9]+[A-Z]?) (.+)", ("house_number", "street")),
)


def _columns(df: DataFrame) -> dict[str, Column]:
    return {name: column(name) for name in df.columns}


def trim_value(value: Column, kind: DataType = StringType()) -> Column:
    """Trim a string, or every string in a nested value, such as an address stored as a struct or a variant."""
    if isinstance(kind, VariantType):
        return trim_nested_strings(value)
    if isinstance(kind, StringType):
        return F.trim(value)
    if isinstance(kind, StructType):
        fields = (
            trim_value(value[field.name], field.dataType).alias(field.name)
            for field in kind
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda element: trim_value(element, kind.elementType))
    if isinstance(kind, MapType):
        return F.transform_values(
            value, lambda _, map_value: trim_value(map_value, kind.valueType)
        )
    return value


def trim_strings(df: DataFrame, leave: Sequence[str] = ()) -> DataFrame:
    """Recursively trim all strings, excluding the columns listed in ``leave``. Other types are unchanged."""
    fields = (field for field in df.schema if field.name not in leave)
    return df.withColumns(
        {field.name: trim_value(column(field.name), field.dataType) for field in fields}
    )


def standardize_contacts(df: DataFrame, leave: Sequence[str] = ()) -> DataFrame:
    """Clean the existing columns: trim strings, lowercase ``email`` and reduce ``phone`` to digits, if present."""
    normalizers = {"email": normalize_email, "phone": normalize_phone}
    return trim_strings(df, leave).withColumns(
        {
            name: normalize(F.col(name).cast("string"))
            for name, normalize in normalizers.items()
            if name in df.columns
        }
    )


def resolve_aliases(
    source_columns: Mapping[str, Column], aliases: Mapping[str, Sequence[str]]
) -> dict[str, Column]:
    """Resolve each name to its first alias present in the source (case-sensitive), or to null with a warning."""
    resolved = {}
    for name, candidates in aliases.items():
        matches = [
            source_columns[alias] for alias in candidates if alias in source_columns
        ]
        if not matches:
            log.warning("The source has no %s column; it is left null", name)
        resolved[name] = (matches[0] if matches else F.lit(None)).cast("string")
    return resolved


def ensure_columns(df: DataFrame, *names: str, kind: str = "string") -> DataFrame:
    """Add any missing columns as nulls of type ``kind``."""
    return df.withColumns(
        {name: F.lit(None).cast(kind) for name in names if name not in df.columns}
    )


def ensure_match_key(df: DataFrame) -> DataFrame:
    """Ensure ``email_normalized`` exists, deriving it from ``email`` or defaulting to null. Blanks become null."""
    if "email_normalized" in df.columns:
        return df.withColumn("email_normalized", blank_to_null("email_normalized"))
    email = resolve_aliases(_columns(df), {"email": CRM_ALIASES["email"]})["email"]
    return df.withColumn("email_normalized", email_key(email))


def add_lineage_columns(
    df: DataFrame, source: str, as_of: date | None = None
) -> DataFrame:
    """Add ``source_system`` and ``ingest_date``, which defaults to the current date."""
    return df.withColumns(
        {
            "source_system": F.lit(source),
            "ingest_date": F.lit(as_of) if as_of else F.current_date(),
        }
    )


def standardize_crm(
    df: DataFrame,
    as_of: date | None,
    source_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the normalized email, normalized names and lineage columns to a CRM table.

    ``source_columns`` maps source field names to column expressions and defaults to the table's columns.
    """
    resolved = resolve_aliases(
        _columns(df) if source_columns is None else source_columns, CRM_ALIASES
    )
    normalized = {
        "email_normalized": normalize_email(resolved["email"]),
        "first_name_std": normalize_name(resolved["first_name"]),
        "last_name_std": normalize_name(resolved["last_name"]),
    }
    return add_lineage_columns(df.withColumns(normalized), "crm", as_of)


def split_addresses(crm: DataFrame) -> DataFrame:
    """Return each account's distinct addresses in uppercase, with the street line parsed into components."""

    def normalize_field(field_name: str) -> Column:
        return blank_to_null(F.upper(collapse_spaces(f"address.{field_name}"))).alias(
            field_name
        )

    def parse_street_line(regex: str, group_names: Sequence[str]) -> Column:
        pattern = rf"(?s)\A{regex}\z"
        extracted = {
            name: F.regexp_extract("line1", pattern, index)
            for index, name in enumerate(group_names, 1)
        }
        names = ("po_box", "unit", "house_number", "street")
        parts = (
            extracted.get(name, F.lit(None).cast("string")).alias(name)
            for name in names
        )
        return F.when(F.col("line1").rlike(pattern), F.struct(*parts))

    postal_code = postal_key("address.postal_code").alias("postal_code")
    addresses = crm.select(
        "user_id",
        normalize_field("line1"),
        normalize_field("city"),
        postal_code,
        normalize_field("country"),
    )
    return (
        addresses.dropna(subset=["line1"])
        .distinct()
        .withColumn(
            "parts",
            F.coalesce(
                *(parse_street_line(*street_form) for street_form in STREET_FORMS)
            ),
        )
        .select(*addresses.columns, "parts.*")
    )
