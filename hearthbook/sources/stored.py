"""A keyed Parquet table with atomic, idempotent batch writes.

Plain Parquet cannot update rows, and rewriting a table for every batch does not scale. Each batch
is therefore written to its own directory and committed with an empty marker file. All but small
batches are range-partitioned by key, so a lookup opens only the files that may contain its keys.
Upserts are merged on read, with later versions overriding earlier ones, and the affected files
are periodically compacted. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, rank
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from hearthbook.plans.joins import anti_join, semi_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.sieve import split_by_bloom_filter
from hearthbook.plans.sizes import is_broadcastable
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.ranges import (
    RangePartition,
    prune_partitions,
    write_range_partitions,
)
from hearthbook.sources.tables import create_literal_df

UPSERTS_PER_COMPACTION = 100

_SNAPSHOT = "snapshot"
_APPEND = "append"
_UPSERT = "upsert"
_COMMITS_DIR = "_commits"
_MANIFEST_FILE = "_parts.json"
_VERSION_FIELDS = (
    StructField("_sequence", IntegerType()),
    StructField("_removed", BooleanType()),
)
_LABEL_PATTERN = re.compile(r"[\w-]+")


class _CommitMarker(NamedTuple):
    """The dot-separated components of a commit marker's file name."""

    sequence: str
    kind: str
    label: str
    folder: str


class StoredTable:
    """A keyed table at ``path``. Each write has a label that serves as its idempotency key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._folder = HadoopDirectory(spark, path)

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [commit.label for commit in self._commits()]

    def labels_missing_from(self, downstream: "StoredTable") -> list[str]:
        """Return the labels of the appends and upserts not yet applied to ``downstream``."""
        applied_labels = set(downstream.labels())
        return [
            c.label
            for c in self._commits()
            if c.kind != _SNAPSHOT and c.label not in applied_labels
        ]

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._resolved(*self._live_parts())

    def read_matching(self, keys: DataFrame, sifted: bool = False) -> DataFrame:
        """Return the current rows that match a row of ``keys``.

        Unlike a join with ``read()``, this filters rows before resolving versions, so ``keys``
        may only contain columns that are constant across all versions of a row. Files are pruned
        if ``keys`` includes the table's first key column.

        With ``sifted``, a Bloom filter keeps most non-matching rows out of the shuffle when
        ``keys`` is too large to broadcast, at the cost of an extra pass over ``keys``.
        """
        base_parts, upsert_parts = self._live_parts()
        if self.key[0] in keys.columns:
            candidate_parts = set(
                prune_partitions(base_parts + upsert_parts, keys, self.key[0])
            )
            base_parts, upsert_parts = (
                [p for p in parts if p in candidate_parts]
                for parts in (base_parts, upsert_parts)
            )
        df = (
            self._versions(base_parts + upsert_parts)
            if upsert_parts
            else self._scan(base_parts, self.schema)
        )
        matched_df = semi_join(
            split_by_bloom_filter(df, keys).candidates if sifted else df, keys
        )
        return self._latest(matched_df) if upsert_parts else matched_df

    def rows_written(self, label: str) -> DataFrame:
        """Return the rows written by the commit with the given label."""
        return self._scan(
            self._parts(c for c in self._commits() if c.label == label), self.schema
        )

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(_SNAPSHOT, rows, label)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows``, whose keys must never have existed in the table."""
        self._commit(_APPEND, rows, label)

    def upsert(self, rows: DataFrame, label: str, remove: Column | None = None) -> None:
        """Insert or update one row per key, or delete the key where ``remove`` is true."""
        is_deleted = lit(False) if remove is None else coalesce(remove, lit(False))
        self._commit(_UPSERT, rows.withColumn("_removed", is_deleted), label)
        if (
            sum(c.kind == _UPSERT for c in self._live_commits())
            >= UPSERTS_PER_COMPACTION
        ):
            self._compact(f"compaction-after-{label}")

    def _compact(self, label: str) -> None:
        """Merge the upserts into a new snapshot, rewriting only the affected files."""
        base_parts, upsert_parts = self._live_parts()
        affected_parts = prune_partitions(
            base_parts, self._scan(upsert_parts, self.schema), self.key[0]
        )
        unchanged_parts = sorted(set(base_parts) - set(affected_parts))
        self._commit(
            _SNAPSHOT,
            self._resolved(affected_parts, upsert_parts),
            label,
            unchanged_parts,
        )

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str,
        kept: Sequence[RangePartition] = (),
    ) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label has only letters, digits, '_' and '-': {label!r}"
            )
        labels = self.labels()
        if label in labels:
            return
        commit = _CommitMarker(f"{len(labels):010d}", kind, label, uuid.uuid4().hex)
        columns = [col(field.name).cast(field.dataType) for field in self.schema]
        if kind == _UPSERT:
            columns += [lit(len(labels)).alias("_sequence"), col("_removed")]
        rows = rows.select(columns)
        if kind == _UPSERT and not is_broadcastable(rows):
            # An upsert is usually far smaller than its sources; checkpoint to measure its size.
            rows = checkpoint(rows)
        if kind != _SNAPSHOT and is_broadcastable(rows):
            sorted_df = rows.sortWithinPartitions(*self.key)
            sorted_df.write.parquet(f"{self._folder.path}/{commit.folder}")
        else:
            parts = write_range_partitions(
                rows, self._folder.path, commit.folder, self.key
            )
            self._folder.write(
                f"{commit.folder}/{_MANIFEST_FILE}",
                json.dumps([*kept, *parts]).encode(),
            )
        self._folder.touch(f"{_COMMITS_DIR}/{'.'.join(commit)}")

    def _commits(self) -> list[_CommitMarker]:
        return [
            _CommitMarker(*name.split(".")) for name in self._folder.names(_COMMITS_DIR)
        ]

    def _live_commits(self) -> list[_CommitMarker]:
        """Return the latest snapshot and all subsequent commits."""
        commits = self._commits()
        return commits[
            max((i for i, c in enumerate(commits) if c.kind == _SNAPSHOT), default=0) :
        ]

    def _live_parts(self) -> tuple[list[RangePartition], list[RangePartition]]:
        """Return the live base partitions (latest snapshot plus appends) and upsert partitions."""
        live_commits = self._live_commits()
        upsert_commits = [commit for commit in live_commits if commit.kind == _UPSERT]
        return self._parts(c for c in live_commits if c.kind != _UPSERT), self._parts(
            upsert_commits
        )

    def _parts(self, commits: Iterable[_CommitMarker]) -> list[RangePartition]:
        parts = []
        for commit in commits:
            manifest_path = f"{commit.folder}/{_MANIFEST_FILE}"
            if self._folder.exists(manifest_path):
                parts += map(
                    RangePartition._make, json.loads(self._folder.read(manifest_path))
                )
            else:
                parts.append(RangePartition(commit.folder))
        return parts

    def _resolved(
        self, base_parts: list[RangePartition], upsert_parts: list[RangePartition]
    ) -> DataFrame:
        """Return the base rows with the upserts applied. Only the upserted rows are ranked."""
        base_df = self._scan(base_parts, self.schema)
        if not upsert_parts:
            return base_df
        versions_df = self._versions(upsert_parts)
        return anti_join(base_df, versions_df.select(self.key)).unionByName(
            self._latest(versions_df)
        )

    def _versions(self, parts: list[RangePartition]) -> DataFrame:
        """Scan ``parts`` with the version columns, which are null for snapshots and appends."""
        return self._scan(parts, StructType([*self.schema, *_VERSION_FIELDS]))

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(desc_nulls_last("_sequence"))
        latest_df = versions_df.withColumn("_rank", rank().over(window)).filter(
            "_rank = 1"
        )
        return latest_df.filter(~col("_removed").eqNullSafe(True)).select(
            self.schema.names
        )

    def _scan(self, parts: list[RangePartition], schema: StructType) -> DataFrame:
        if not parts:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self._folder.path}/{part.name}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)
