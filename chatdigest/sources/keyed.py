"""Merge-on-read upserts on plain Parquet.

An upsert appends only its own rows, as a versioned load, so its cost doesn't grow with the table.
Reads deduplicate to the current row for each key. Files are never rewritten in place or deleted.
"""

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, max_by, struct
from pyspark.sql.types import BooleanType, LongType, StructType

from chatdigest.schemas import record
from chatdigest.sources import files
from chatdigest.sources.tables import load_path, read_folders

DELETED = "deleted"
CREATED_IN = "created_in"
CHANGED_IN = "changed_in"

LARGE_BASE_BYTES = 64 << 20
MAX_OVERLAY_ROWS = 1_000_000
MAX_PENDING_LOADS = 1_000

_METADATA_SCHEMA = record(
    **{DELETED: BooleanType(), CREATED_IN: LongType(), CHANGED_IN: LongType()}
)
_VERSION_DIGITS = 10
_PARTITION_FOLDER = "part"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key. Concurrent writers are not supported.

    The current row has the highest ``precedence`` values (nulls rank lowest), with ties going to the latest
    upsert. Every ``compact_every`` loads, the table is compacted if it has grown enough. If ``part`` names
    a key column, loads are partitioned by it and reads can prune partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    compact_every: int = 32
    part: str | None = None

    def upsert(self, df: DataFrame, load_id: str) -> int:
        """Upsert rows unless this load ID was already applied. Keys must be unique and non-null.

        A row whose ``deleted`` column is true is a tombstone for its key. Returns the load's version.
        """
        if applied_version := self.version_of(load_id):
            return applied_version
        paths = self._current_folders()
        version = _parse_version(paths[-1]) + 1 if paths else 1
        metadata_columns = {CREATED_IN: lit(version), CHANGED_IN: lit(version)}
        if DELETED not in df.columns:
            metadata_columns[DELETED] = lit(False)
        delta_df = (
            df.withColumns(metadata_columns)
            .select(self._stored_schema.fieldNames())
            .to(self._stored_schema)
        )
        self._write(
            delta_df, load_path(self.path, f"{version:0{_VERSION_DIGITS}d}-{load_id}")
        )
        if version % self.compact_every == 0 and self._is_worth_compacting():
            self.compact()
        return version

    def version_of(self, load_id: str) -> int | None:
        """Return the 1-based version at which a load was applied, or None if it wasn't."""
        load_paths = files.glob_paths(
            self.spark, f"{self.path}/load={'?' * _VERSION_DIGITS}-{load_id}"
        )
        return _parse_version(load_paths[0]) if load_paths else None

    def is_new(self) -> bool:
        """Return whether the table has never received an upsert."""
        return not self._current_folders()

    def read(
        self, partitions: Sequence[int] | None = None, versions: bool = False
    ) -> DataFrame:
        """Read the current rows, optionally only those whose ``part`` column value is in ``partitions``.

        With ``versions``, include the version that first inserted each key (``created_in``) and the one that
        wrote its current row (``changed_in``).
        """

        def scan(paths: list[str]) -> DataFrame:
            if partitions is not None:
                pattern = f"{_PARTITION_FOLDER}={{{','.join(map(str, partitions))}}}"
                paths = [
                    subdir
                    for path in paths
                    for subdir in files.glob_paths(self.spark, f"{path}/{pattern}")
                ]
            return read_folders(self.spark, paths, self._stored_schema)

        match self._current_folders():
            case []:
                df = scan([])
            case [base_path]:
                df = scan([base_path])
            case [
                base_path,
                *delta_paths,
            ] if partitions is None and self._is_lightly_changed(
                base_path, delta_paths
            ):
                df = self._overlay(scan([base_path]), scan(delta_paths))
            case paths:
                df = self._winners(scan(paths))
        version_columns = [CREATED_IN, CHANGED_IN] if versions else []
        return df.filter(~col(DELETED)).select(
            *self.schema.fieldNames(), *version_columns
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot that becomes the base for later reads."""
        paths = self._current_folders()
        if len(paths) > 1:
            snapshot_df = self.read(versions=True).withColumn(DELETED, lit(False))
            self._write(
                snapshot_df,
                f"{self.path}/snapshot={_parse_version(paths[-1]):0{_VERSION_DIGITS}d}",
            )

    def superseded(self) -> list[str]:
        """List the directories that a retention job can delete once no active read uses them.

        The latest load is always excluded, since a restarted job needs it to detect what was already applied.
        """
        loads = files.glob_paths(self.spark, f"{self.path}/load=*")
        snapshots = files.glob_paths(self.spark, f"{self.path}/snapshot=*")
        current_paths = set(self._current_folders())
        return [path for path in loads[:-1] + snapshots if path not in current_paths]

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, *_METADATA_SCHEMA.fields])

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.write
        if self.part:
            writer = df.withColumn(_PARTITION_FOLDER, col(self.part)).write.partitionBy(
                _PARTITION_FOLDER
            )
        files.write_once(self.spark, path, writer.parquet)

    def _current_folders(self) -> list[str]:
        """List the latest snapshot, if any, and the loads after it, oldest first."""
        snapshot = files.glob_paths(self.spark, f"{self.path}/snapshot=*")[-1:]
        snapshot_version = _parse_version(snapshot[0]) if snapshot else 0
        loads = files.glob_paths(self.spark, f"{self.path}/load=*")
        return snapshot + [
            path for path in loads if _parse_version(path) > snapshot_version
        ]

    def _is_worth_compacting(self) -> bool:
        """Return whether deltas reach half the base size (bounding write amplification) or are too many to list."""
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, path) for path in self._current_folders()
        )
        return (
            2 * sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_PENDING_LOADS
        )

    def _is_lightly_changed(self, base_path: str, delta_paths: list[str]) -> bool:
        """Return whether the base is expensive to shuffle and the delta keys are few enough to broadcast."""
        if files.size_in_bytes(self.spark, base_path) < LARGE_BASE_BYTES:
            return False
        return (
            self.spark.read.schema(self.schema).parquet(*delta_paths).count()
            <= MAX_OVERLAY_ROWS
        )

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        join_keys = list(self.keys)
        changed_keys_df = broadcast(delta_df.select(join_keys))
        candidates_df = base_df.join(
            changed_keys_df, join_keys, "left_semi"
        ).unionByName(delta_df)
        return base_df.join(changed_keys_df, join_keys, "left_anti").unionByName(
            self._winners(candidates_df)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.keys, CREATED_IN)
        ]
        current_row = max_by(
            struct(*value_columns), struct(*self.precedence, CHANGED_IN)
        )
        grouped_df = df.groupBy(*self.keys).agg(
            current_row.alias("winner"), F.min(CREATED_IN).alias(CREATED_IN)
        )
        return grouped_df.select(*self.keys, "winner.*", CREATED_IN)


def _parse_version(path: str) -> int:
    return int(re.match(r"\w+=(\d+)", posixpath.basename(path)).group(1))
