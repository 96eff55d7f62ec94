"""JDBC access to operational databases, and include rules for selecting their tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType


class IncludeRule(NamedTuple):
    """Case-sensitive patterns matching a full schema name and table name; ``%`` is the only wildcard."""

    schema: str
    table: str


def is_included(rules: Sequence[IncludeRule]) -> Column:
    """Return whether any rule matches a row's ``db_schema`` and ``db_table``."""

    def matches(column: str, pattern: str) -> Column:
        return F.col(column).like(pattern.replace("\\", "\\\\").replace("_", "\\_"))

    return reduce(
        or_,
        (
            matches("db_schema", schema) & matches("db_table", table)
            for schema, table in rules
        ),
        F.lit(False),
    )


def parse_table_columns(text: str | None) -> dict[tuple[str, str], list[str]]:
    """Parse an option like ``crm.customers=user_id,crm.lines=order_id+line``."""
    entries = (entry.rsplit("=", 1) for entry in text.split(",")) if text else ()
    return {tuple(name.split(".", 1)): columns.split("+") for name, columns in entries}


def table_snapshot_path(zone: str, schema: str, table: str) -> str:
    return f"{zone}/schema={quote(schema, safe='')}/table={quote(table, safe='')}"


def _find_split_column(df: DataFrame) -> str | None:
    preferred_types = (IntegralType, (DateType, TimestampType, TimestampNTZType))
    return next(
        (
            field.name
            for types in preferred_types
            for field in df.schema
            if isinstance(field.dataType, types)
        ),
        None,
    )


@dataclass(frozen=True)
class JdbcSource:
    """A database accessed through Spark's JDBC reader.

    Each table is read by ``connections`` parallel tasks, range-partitioned on one column. The partition column
    comes from ``split_columns``, falling back to the first integral column, then the first date or timestamp column.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict)
    listing_query: str = (
        "SELECT table_schema, table_name FROM information_schema.tables"
    )
    split_columns: Mapping[tuple[str, str], str] = field(default_factory=dict)
    connections: int = 16
    quote: str = '"'

    def _reader(self, spark: SparkSession):
        return (
            spark.read.format("jdbc")
            .option("fetchsize", 10_000)
            .options(url=self.url, **self.options)
        )

    def _quoted(self, *names: str) -> str:
        return ".".join(
            self.quote + name.replace(self.quote, self.quote * 2) + self.quote
            for name in names
        )

    def tables(self, spark: SparkSession) -> DataFrame:
        return (
            self._reader(spark)
            .option("query", self.listing_query)
            .load()
            .toDF("db_schema", "db_table")
        )

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        qualified_name = self._quoted(schema, table)
        reader = self._reader(spark).option("dbtable", qualified_name)
        if column := self.split_columns.get((schema, table)) or _find_split_column(
            reader.load()
        ):
            bounds_query = f"SELECT MIN({self._quoted(column)}) AS lo, MAX({self._quoted(column)}) AS hi FROM {qualified_name}"
            lower, upper = (
                self._reader(spark).option("query", bounds_query).load().first()
            )
            if lower is not None:
                reader = reader.options(
                    partitionColumn=column,
                    lowerBound=str(lower),
                    upperBound=str(upper),
                    numPartitions=self.connections,
                )
        return reader.load()
