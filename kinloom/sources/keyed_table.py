"""Upserts on plain Parquet, which does not support MERGE."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.operators.ordering import get_max_row_per_key
from kinloom.sources.paths import list_complete_folders, total_bytes
from kinloom.sources.tables import union_all


class _Folder(NamedTuple):
    """A folder named ``kind-number``, or ``kind-number-batch`` if written by a streaming micro-batch."""

    number: int
    kind: str
    batch: str | None = None

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        kind, number, *batch = name.split("-", 2)
        return cls(int(number), kind, *batch)

    def __str__(self) -> str:
        return f"{self.kind}-{self.number}" + (f"-{self.batch}" if self.batch else "")


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, stored as versioned Parquet folders.

    An upsert writes only its own rows, to ``upsert-N``, so its cost scales with the batch rather than
    the table. Readers take each key's greatest row by ``order_by``, then by N. Partially written
    folders are ignored. Once the live folders total more than twice the size of the largest, or their
    count exceeds ``compact_every``, they are compacted into a ``state-N`` snapshot. Readers then skip
    the older folders, which are left to the storage lifecycle policy. With ``buckets``, rows are
    clustered by a hash of their key, so key lookups skip the files and pages of all other buckets.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    compact_every: int = 24
    buckets: int | None = None

    def _folders(self) -> list[_Folder]:
        return [
            _Folder.parse(name) for name in list_complete_folders(self.spark, self.path)
        ]

    def _live(self, before: int | None = None) -> list[_Folder]:
        folders = [
            folder
            for folder in self._folders()
            if before is None or folder.number < before
        ]
        snapshot = max(
            (folder for folder in folders if folder.kind == "state"), default=None
        )
        return [
            folder
            for folder in folders
            if not snapshot or folder == snapshot or folder.number > snapshot.number
        ]

    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(*(F.col(key).cast("string") for key in self.keys)),
            F.lit(self.buckets),
        )

    def version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max((folder.number for folder in self._live(before)), default=None)

    def batches(self) -> set[str]:
        """Return the names of the committed micro-batches."""
        return {folder.batch for folder in self._folders() if folder.batch}

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those ``before`` a version; ``among`` filters to the given keys before merging."""
        dfs = [
            self.spark.read.parquet(f"{self.path}/{folder}").withColumn(
                "_version", F.lit(folder.number)
            )
            for folder in self._live(before)
        ]
        if not dfs:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        if among is not None and self.buckets:
            bucket_ids = among.agg(F.collect_set(self._bucket())).first()[0]
            bucket_filter = (
                f"_bucket IN ({', '.join(map(str, bucket_ids or ['NULL']))})"
            )
            dfs = [
                df.filter(bucket_filter) if "_bucket" in df.columns else df
                for df in dfs
            ]
        merged_df = union_all(df.drop("_bucket") for df in dfs)
        if among is not None:
            merged_df = merged_df.join(
                among.distinct(), among.columns, "left_semi"
            ).select(*merged_df.columns)
        if len(dfs) > 1:
            merged_df = get_max_row_per_key(
                merged_df, self.keys, [*self.order_by, "_version"]
            )
        return merged_df.drop("_version")

    def _write(self, df: DataFrame, folder: _Folder) -> None:
        if self.buckets:
            df = (
                df.withColumn("_bucket", self._bucket())
                .repartition("_bucket")
                .sortWithinPartitions("_bucket")
            )
        df.write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _needs_compacting(self) -> bool:
        sizes = [
            total_bytes(self.spark, f"{self.path}/{folder}") for folder in self._live()
        ]
        return len(sizes) > self.compact_every or sum(sizes) > 2 * max(sizes)

    def upsert(
        self, df: DataFrame, version: int | None = None, batch: str | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return its rows as stored.

        An already committed ``version`` or ``batch`` is left unchanged, so replays are idempotent.
        """
        folders = self._folders()
        upserts = (folder for folder in folders if folder.kind == "upsert")
        folder = next(
            (
                commit
                for commit in upserts
                if commit.number == version or batch and commit.batch == batch
            ),
            None,
        )
        if folder is None:
            next_version = max((folder.number + 1 for folder in folders), default=0)
            folder = _Folder(
                next_version if version is None else version, "upsert", batch
            )
            if folder.number < next_version:
                raise ValueError(
                    f"{self.path} is past version {version}, which it does not hold"
                )
            self._write(df, folder)
            if self._needs_compacting():
                self._write(self.read(), _Folder(folder.number, "state"))
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")
