"""Upserts on plain Parquet, for clusters without a transactional table format."""

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, unix_date, xxhash64
from pyspark.sql.types import DateType, StructType

from trendmill.folders import ManagedFolders, glob_paths
from trendmill.operators.joins import KeySet, filter_by_keys
from trendmill.operators.versions import keep_latest_by_key
from trendmill.runtime import parquet_writer

# Commit types: a snapshot replaces the whole table, a merge replaces the partitions it contains,
# and a changes commit appends a delta without replacing anything.
_SNAPSHOT = "snapshot"
_MERGE = "merge"
_CHANGES = "changes"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _PartitionPath(NamedTuple):
    """The names of a commit folder and of one partition folder inside it."""

    write: str
    part: str


class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as base partitions plus deltas.

    The table is partitioned by the first key column: dates into ranges of ``days`` days, other
    types into ``buckets`` hash buckets. Neither value may change over the table's lifetime. Files
    are sorted by key, and reads filtered by key scan only the matching partitions.

    Each write goes to a new numbered folder and is committed only once Spark adds its success
    marker. Upsert cost is therefore proportional to the rows upserted, readers never see a partial
    write, and an interrupted write is safe to retry. Duplicate keys resolve to the latest write or,
    if the table has ``version`` columns, to the highest version. A partition is compacted,
    independently of the others, once it spans more than ``compact_after`` commits.

    Only one writer may be active at a time. It deletes the obsolete folders it created on its next
    write, giving in-flight reads until then to finish. To clean up after other writers, see
    :meth:`obsolete_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 24,
        buckets: int = 16,
        days: int = 91,
    ):
        self.spark, self.path = spark, path
        self.key, self.version = list(key), list(version)
        fields = StructType.fromDDL(schema)
        self.columns = fields.names
        self._stored_schema = f"{schema}, deleted boolean, write_no bigint"
        self._compact_after = compact_after
        self._own = ManagedFolders(spark, path)
        if fields[key[0]].dataType == DateType():
            self._part = floor(unix_date(key[0]) / days)
        else:
            self._part = pmod(xxhash64(key[0]), lit(buckets))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._writes())

    def read(self, key_set: KeySet | None = None) -> DataFrame:
        """Return the current rows. ``key_set`` filters on any key columns before merging."""
        parts = None
        if key_set and self.key[0] in key_set.columns:
            parts = {
                f"part={row[0]}"
                for row in key_set.keys.select(self._part).distinct().collect()
            }
        return (
            self._current(parts, key_set).filter(~col("deleted")).select(*self.columns)
        )

    def replace(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table with ``rows``, which must be unique by key.

        Rows that are already ``clustered`` by the first key column are written without a shuffle.
        """
        self._write(rows, _SNAPSHOT, clustered)

    def upsert(self, rows: DataFrame, clustered: bool = False) -> None:
        """Upsert ``rows``, which must be unique by key. See :meth:`replace` for ``clustered``.

        In a table without ``version`` columns, a row with ``deleted`` set is a tombstone that
        deletes its key.
        """
        self._write(rows, _CHANGES, clustered)
        commits, stored, active = self._layout()
        self._own.remove(_find_obsolete_paths(commits, stored, active))
        commit_counts = Counter(path.part for path in active)
        if to_compact := [
            part for part, n in commit_counts.items() if n > self._compact_after
        ]:
            self._write(self._current(to_compact), _MERGE)

    def compact(self) -> None:
        """Compact the whole table into a single snapshot, dropping tombstones."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """Return the folders superseded by later commits, which a retention job may delete."""
        return [f"{self.path}/{name}" for name in _find_obsolete_paths(*self._layout())]

    def _current(
        self, parts: Collection[str] | None, key_set: KeySet | None = None
    ) -> DataFrame:
        """Return the latest row per key, including tombstones, from ``parts`` (all if None)."""
        _, stored, active = self._layout()
        selected = {path for path in active if parts is None or path.part in parts}
        pruned_commits = {path.write for path in stored if path not in selected}

        def scan(paths: set[_PartitionPath]) -> DataFrame:
            names = {
                "/".join(p) if p.write in pruned_commits else p.write for p in paths
            }
            reader = self.spark.read.schema(self._stored_schema).option(
                "recursiveFileLookup", True
            )
            df = reader.parquet(*(f"{self.path}/{name}" for name in sorted(names)))
            return key_set.pick(df) if key_set else df

        def merge(paths: set[_PartitionPath]) -> DataFrame:
            if len({path.part for path in paths}) == len(paths):
                return scan(paths)
            return keep_latest_by_key(
                scan(paths), self.key, self.version or ["write_no"]
            )

        deltas = {path for path in selected if path.write.endswith(_CHANGES)}
        if self.version or deltas in (selected, set()):
            return merge(selected)
        # Deltas always override base rows, so the base needs no shuffle while the deltas are small.
        unchanged_df = filter_by_keys(
            scan(selected - deltas), scan(deltas).select(self.key), "anti"
        )
        return unchanged_df.unionByName(merge(deltas))

    def _write(self, rows: DataFrame, kind: str, clustered: bool = False) -> None:
        commits = self._writes()
        commit_no = int(commits[-1].partition("-")[0]) + 1 if commits else 0
        deleted = col("deleted") if "deleted" in rows.columns else lit(False)
        output_df = rows.select(*self.columns, deleted.alias("deleted")).withColumns(
            {"write_no": lit(commit_no).cast("bigint"), "part": self._part}
        )
        sort = output_df.sortWithinPartitions if clustered else output_df.sort
        writer = parquet_writer(sort("part", *self.key)).option(
            _SUCCESS_MARKER_OPTION, True
        )
        folder = self._own.name(f"{commit_no:012d}-{uuid.uuid4().hex[:8]}-{kind}")
        writer.save(folder, partitionBy="part", compression="zstd")

    def _writes(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        return [marker.split("/")[-2] for marker in markers]

    def _layout(self) -> tuple[list[str], list[_PartitionPath], set[_PartitionPath]]:
        """Return the commits, their partition paths, and the paths not yet superseded."""
        commits = self._writes()
        folders = glob_paths(self.spark, f"{self.path}/*/part=*")
        paths = (_PartitionPath(*folder.split("/")[-2:]) for folder in folders)
        stored = [path for path in paths if path.write in commits]
        last_merge = {
            path.part: path.write for path in stored if path.write.endswith(_MERGE)
        }
        last_snapshot = _find_latest_snapshot(commits)
        active = {
            p
            for p in stored
            if p.write >= max(last_snapshot, last_merge.get(p.part, ""))
        }
        return commits, stored, active


def _find_latest_snapshot(commits: list[str]) -> str:
    return max((commit for commit in commits if commit.endswith(_SNAPSHOT)), default="")


def _find_obsolete_paths(
    commits: list[str], stored: list[_PartitionPath], active: set[_PartitionPath]
) -> list[str]:
    """Return the commit and partition folders that are no longer needed.

    The latest snapshot is always retained because it supersedes older commits, and the latest
    commit because it determines the next commit number.
    """
    retained = {path.write for path in active} | {
        _find_latest_snapshot(commits),
        *commits[-1:],
    }
    obsolete_parts = [
        "/".join(p) for p in stored if p.write in retained and p not in active
    ]
    return [commit for commit in commits if commit not in retained] + obsolete_parts
