"""Versioned Parquet tables with atomic commits.

Each write gets a version number and a directory in every affected partition, and is committed once
a pointer file references that version. A job that fails mid-write therefore leaves the table
unchanged, and replayed batches are detected. Concurrent writers are not supported.

    data/PARTITION/VERSION-all     overwrite: replaces all earlier rows in the partition
    data/PARTITION/VERSION-more    append: adds rows to the partition
    data/PARTITION/VERSION-none    tombstone: an empty directory that marks earlier rows as deleted
    pointers/VERSION.json          commit pointer: the latest determines which versions are visible
"""

import json
import posixpath
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.clock import MINUTE, hour_of_day, utc_day
from millrace.operators.frames import create_literal_df
from millrace.sources import files

UNDATED_PARTITION = "undated"

_MAX_RETAINED_POINTERS = 8

Partitions = Iterable[date | str]


class IdempotencyKey(NamedTuple):
    """Identifies a write so that retries are no-ops. ``number`` must increase for each sender."""

    sender: str
    number: int = 0


@dataclass
class _CommitPointer:
    """Marks versions ``first`` to ``last`` as visible, except the aborted ones in ``stopped``."""

    first: int = 1
    last: int = 0
    stopped: list[int] = field(default_factory=list)
    delivered: dict[str, int] = field(default_factory=dict)

    def counts(self, version: int) -> bool:
        return self.first <= version <= self.last and version not in self.stopped


def day_partition(epoch_seconds: Column | str) -> Column:
    """Return the partition name for a timestamp's UTC day, such as ``2022-11-06``."""
    return F.coalesce(utc_day(epoch_seconds).cast("string"), F.lit(UNDATED_PARTITION))


def hour_partition(epoch_seconds: Column | str) -> Column:
    """Return the partition name for a timestamp's UTC hour, such as ``2022-11-06T05``."""
    return F.concat_ws(
        "T",
        day_partition(epoch_seconds),
        F.lpad(hour_of_day(epoch_seconds).cast("string"), 2, "0"),
    )


def collect_partition_names(rows: DataFrame, *partition_exprs: Column) -> list[str]:
    """Collect the distinct partition names to the driver. Days and hours have low cardinality."""
    return [
        name
        for (name,) in rows.select(F.explode(F.array(*partition_exprs)))
        .distinct()
        .collect()
    ]


class VersionedTable:
    """A versioned table stored in ``folder`` and partitioned by the ``partition`` expression.

    A partition with more than ``max_writes`` directories is compacted into one. Directories written
    by this instance are deleted ``grace`` seconds after it replaces them, so active readers can
    finish. ``gather`` rebalances each partition into a few large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition: Column | None = None,
        max_writes: int = 32,
        grace: float = 10 * MINUTE,
        gather: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.partition = partition
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.max_writes = max_writes
        self.grace = grace
        self.gather = gather
        self._written: dict[str, list[str]] = defaultdict(list)
        self._replaced: deque[tuple[float, str]] = deque()
        self._pointers: deque[str] = deque()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing any others."""
        return self._scan(self._live(partitions))

    def partitions(self) -> list[str]:
        """Return the sorted names of the partitions that have not been deleted."""
        return sorted(self._live(None))

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the write with this idempotency key has already been committed."""
        return (
            self._pointer().delivered.get(idempotency_key.sender, -1)
            >= idempotency_key.number
        )

    def add(self, rows: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Append the rows unless this idempotency key has already been committed."""
        if self.has(idempotency_key):
            return
        pointer = self._next_pointer()
        pointer.delivered[idempotency_key.sender] = idempotency_key.number
        affected_dirs = self._live(self._write(rows, pointer, "more"))
        if to_compact := [
            name
            for name, folders in affected_dirs.items()
            if len(folders) > self.max_writes
        ]:
            self.replace(self.read(to_compact), to_compact)

    def replace(self, rows: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite ``partitions`` and any others present in ``rows``, or the whole table if None."""
        pointer = self._next_pointer()
        if partitions is None:
            pointer.first = pointer.last
        self._write(rows, pointer, "all", emptied=map(str, partitions or ()))

    def expire(self, grace: float) -> None:
        """Delete directories this instance wrote and then replaced at least ``grace`` seconds ago."""
        while self._replaced and self._replaced[0][0] + grace <= time.monotonic():
            files.delete_path(self.spark, self._replaced.popleft()[1])

    def unused_folders(self) -> list[str]:
        """List obsolete directories, such as those left by earlier runs, for retention cleanup."""
        latest_version = self._pointer().last
        candidate_dirs = [
            folder
            for folder in self._folders("*")
            if _parse_write_number(folder) <= latest_version
        ]
        live_dirs = {
            folder for folders in self._live(None).values() for folder in folders
        }
        return [folder for folder in candidate_dirs if folder not in live_dirs]

    def _scan(self, live_dirs: dict[str, list[str]]) -> DataFrame:
        if not live_dirs:
            return create_literal_df(self.spark, [], self.schema)
        folders = [
            folder for version_dirs in live_dirs.values() for folder in version_dirs
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folders(self, partition: date | str) -> list[str]:
        return files.glob_paths(self.spark, f"{self.folder}/data/{partition}/*")

    def _live(self, partitions: Partitions | None) -> dict[str, list[str]]:
        pointer, live_dirs = self._pointer(), {}
        patterns = ["*"] if partitions is None else set(map(str, partitions))
        for pattern in patterns if pointer.last else ():
            for folder in self._folders(pattern):
                if pointer.counts(_parse_write_number(folder)):
                    name = folder.split("/")[-2]
                    previous_dirs = (
                        live_dirs.get(name, []) if folder.endswith("-more") else []
                    )
                    live_dirs[name] = [*previous_dirs, folder]
        return {
            name: version_dirs
            for name, version_dirs in live_dirs.items()
            if not version_dirs[-1].endswith("-none")
        }

    def _pointer(self) -> _CommitPointer:
        paths = files.glob_paths(self.spark, f"{self.folder}/pointers/*.json")
        return _CommitPointer(
            **json.loads(files.read_text(self.spark, paths[-1]) if paths else "{}")
        )

    def _next_pointer(self) -> _CommitPointer:
        pointer = self._pointer()
        pointer.last += 1
        while files.exists(self.spark, f"{self.folder}/staging/{pointer.last}"):
            pointer.stopped.append(pointer.last)
            pointer.last += 1
        return pointer

    def _write(
        self,
        rows: DataFrame,
        pointer: _CommitPointer,
        mode: str,
        emptied: Iterable[str] = (),
    ) -> list[str]:
        staging_dir = f"{self.folder}/staging/{pointer.last}"
        staged_dirs = self._stage(rows.to(self.schema), staging_dir)
        partition_modes = dict.fromkeys(emptied, "none") | dict.fromkeys(
            staged_dirs, mode
        )
        target_dirs = {
            name: f"{self.folder}/data/{name}/{pointer.last:012d}-{partition_mode}"
            for name, partition_mode in partition_modes.items()
        }
        for name, folder in target_dirs.items():
            if name in staged_dirs:
                files.make_dirs(self.spark, posixpath.dirname(folder))
                files.rename(self.spark, staged_dirs[name], folder)
            else:
                files.make_dirs(self.spark, folder)
        pointer_path = f"{self.folder}/pointers/{pointer.last:012d}.json"
        files.create_text(self.spark, pointer_path, json.dumps(asdict(pointer)))

        files.delete_path(self.spark, staging_dir)
        self._pointers.append(pointer_path)
        if len(self._pointers) > _MAX_RETAINED_POINTERS:
            files.delete_path(self.spark, self._pointers.popleft())
        if mode == "all":
            for name in list(
                self._written if pointer.first == pointer.last else target_dirs
            ):
                self._replaced += (
                    (time.monotonic(), old_dir)
                    for old_dir in self._written.pop(name, ())
                )
        for name, folder in target_dirs.items():
            self._written[name].append(folder)
        self.expire(self.grace)
        return list(target_dirs)

    def _stage(self, rows: DataFrame, staging_dir: str) -> dict[str, str]:
        if self.partition is None:
            rows.write.parquet(f"{staging_dir}/partition=whole")
        else:
            with_partition = rows.withColumn("partition", self.partition)
            # Rebalancing also splits a partition that is too large for one task.
            output_df = (
                with_partition.hint("rebalance", "partition")
                if self.gather
                else with_partition
            )
            output_df.write.partitionBy("partition").parquet(staging_dir)
        staged_dirs = files.glob_paths(self.spark, f"{staging_dir}/partition=*")
        return {path.rpartition("=")[2]: path for path in staged_dirs}


def list_unused_folders(spark: SparkSession, folder: str) -> str:
    """Return a table's obsolete directories, one per line, as input for a retention job."""
    return "\n".join(VersionedTable(spark, folder, StructType()).unused_folders())


class KeyedTable(VersionedTable):
    """A merge-on-read table of partial aggregates that returns one row per key.

    ``combine`` must reduce rows with the table's schema to one per key, regardless of their order.
    Rows must already be combined when they are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        partition: Column | None = None,
        max_writes: int = 32,
    ) -> None:
        super().__init__(spark, folder, schema, partition, max_writes)
        self.combine = combine

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions (all by default), merged to one row per key."""
        live_dirs = self._live(partitions)
        if all(len(folders) == 1 for folders in live_dirs.values()):
            return self._scan(live_dirs)
        return self.combine(self._scan(live_dirs)).to(self.schema)

    def read_uncombined(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the unmerged rows, avoiding a shuffle. A key may have multiple rows."""
        return super().read(partitions)


def _parse_write_number(folder: str) -> int:
    return int(posixpath.basename(folder).partition("-")[0])
