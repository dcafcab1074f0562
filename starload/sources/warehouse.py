"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder destroys data that a job may be reading. So every write goes
to a new folder, and a small versioned manifest lists the folders that make up each table. Changes become visible only
when the next manifest is written, and earlier manifests are retained as snapshots for rollback.
"""

from __future__ import annotations

import copy
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from operator import itemgetter
from threading import Lock
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starload.model.schema import Table
from starload.operators.frames import conform_to_schema, create_empty_df
from starload.sources.folders import Folder
from starload.sources.inputs import InputReader
from starload.sources.scratch import parquet_writer, new_scratch_path

MANIFEST_DIR = "_manifests"
PARTITION_COLUMN = "part"
ADOPTED = "adopted"
MERGED_AT_ONCE = 8


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. None of this commit's changes are visible; reopen the warehouse and retry."""


class Snapshot:
    """A view of the tables as recorded in one manifest.

    Each folder of a table may have two labels, used for selective reads and overwrites: the `batch` that wrote it,
    and the `partition` that its rows belong to.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    def tables(self) -> list[Table]:
        """Return all tables, each with its most recently declared or written schema."""
        entries = self._manifest["tables"].items()
        return [
            Table.from_schema(name, StructType.fromJson(entry["schema"]))
            for name, entry in entries
        ]

    def has(self, table: Table) -> bool:
        return table.qualified_name in self._manifest["tables"]

    def read(
        self,
        table: Table,
        batch: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by batch and partitions. A table that was never written is empty."""
        return self._scan(table, self._folders(table, batch, partitions))

    def locations(self, table: Table) -> list[str]:
        return [self._location(folder) for folder in self._folders(table)]

    def batches(self, table: Table) -> list[str]:
        """Return the table's batch labels, from least to most recently written."""
        newest_first = dict.fromkeys(
            folder["batch"] for folder in reversed(self._folders(table))
        )
        return list(reversed(newest_first))

    def partitions(self, table: Table) -> dict[str, int]:
        """Return the table's folder count per partition, sorted by partition label."""
        return Counter(
            sorted(
                folder["partition"]
                for folder in self._folders(table)
                if folder["partition"]
            )
        )

    def progress(self, name: str, default: Any = None) -> Any:
        """Return the value stored under `name` by `Commit.record_progress`."""
        return self._manifest["progress"].get(name, default)

    def _folders(
        self,
        table: Table,
        batch: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> list[dict]:
        folders = (
            self._manifest["tables"].get(table.qualified_name, {}).get("folders", [])
        )
        folders = [folder for folder in folders if batch in (None, folder["batch"])]
        if partitions is None:
            return folders
        if any(folder["partition"] is None for folder in folders):
            raise ValueError(
                f"{table.qualified_name} holds rows that were written without a partition"
            )
        selected_partitions = set(partitions)
        return [
            folder for folder in folders if folder["partition"] in selected_partitions
        ]

    def _location(self, folder: dict) -> str:
        return folder.get("external") or f"{self.root}/{folder['path']}"

    def _scan(self, table: Table, folders: list[dict]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(
            *map(self._location, folders)
        )


class Commit(Snapshot):
    """A thread-safe pending transaction. It reads its own writes; other readers see them only once committed."""

    def __init__(self, base: Snapshot, files: Folder):
        super().__init__(base.spark, base.root, copy.deepcopy(base._manifest))
        self._files = files
        self._lock = Lock()

    def create(self, table: Table) -> None:
        """Register the table and its schema, preserving any existing data."""
        self._files.make(f"{table.layer}/{table.name}")
        self._edit(table)

    def adopt(self, table: Table, path: str) -> None:
        """Point the table at external Parquet data, without copying or ever modifying that data."""
        folder = {
            "external": Folder(self.spark, path).uri,
            "batch": ADOPTED,
            "partition": None,
        }
        self._edit(table, drop=self._folders(table), add=[folder])

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch: str = "",
        partition_by: Column | None = None,
    ) -> DataFrame:
        """Append `df` to the table, matching columns by name, and return the written rows."""
        return self._write(table, df, batch, partition_by, drop=[])

    def replace(
        self,
        table: Table,
        df: DataFrame,
        batch: str | None = None,
        partition_by: Column | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only the given batch and partitions, with `df` and return the written rows."""
        return self._write(
            table,
            df,
            batch or "",
            partition_by,
            drop=self._folders(table, batch, partitions),
        )

    def clear(
        self,
        table: Table,
        batch: str | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        self._edit(table, drop=self._folders(table, batch, partitions))

    def publish(self, staging: Table, target: Table) -> None:
        """Replace the target's contents with those of the staging table. No data is copied."""
        self._edit(target, drop=self._folders(target), add=self._folders(staging))

    def attach(
        self, staging: Table, target: Table, batch: str, partitions: Mapping[str, str]
    ) -> None:
        """Append staged partitions to the target without copying data. `partitions` maps staging to target labels."""
        staged = self._folders(staging, partitions=partitions)
        self._edit(
            target,
            add=[
                folder | {"batch": batch, "partition": partitions[folder["partition"]]}
                for folder in staged
            ],
        )

    def compact(
        self, table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact each group of at least `MERGED_AT_ONCE` folders with the same batch, partition and size tier.

        `transform` selects the rows to retain. Size tiering keeps both the folder count and write amplification
        logarithmic in the table's size.
        """
        for (batch, partition), candidates in _find_compaction_groups(
            self._folders(table), itemgetter("batch", "partition")
        ):
            for _, tier_folders in _find_compaction_groups(
                candidates,
                lambda folder: int(math.log(1 + self._files.size(folder["path"]), 8)),
            ):
                df = transform(self._scan(table, tier_folders)).hint("rebalance")
                self._write(
                    table,
                    df,
                    batch,
                    None if partition is None else lit(partition),
                    drop=tier_folders,
                )

    def record_progress(self, name: str, value: Any) -> None:
        """Store a JSON-serializable value that is committed atomically with the data."""
        self._manifest["progress"][name] = value

    def _write(
        self,
        table: Table,
        df: DataFrame,
        batch: str,
        partition_by: Column | None,
        drop: list,
    ) -> DataFrame:
        path = f"{table.layer}/{table.name}/{uuid4().hex}"
        if partition_by is None:
            parquet_writer(conform_to_schema(df, table)).parquet(f"{self.root}/{path}")
            new_folders = [{"path": path, "batch": batch, "partition": None}]
        else:
            output_df = conform_to_schema(
                df.withColumn(PARTITION_COLUMN, partition_by.cast("string")),
                table,
                keep=[PARTITION_COLUMN],
            )
            parquet_writer(output_df).partitionBy(PARTITION_COLUMN).parquet(
                f"{self.root}/{path}"
            )
            new_folders = [
                {
                    "path": f"{path}/{name}",
                    "batch": batch,
                    "partition": unquote(name.removeprefix(f"{PARTITION_COLUMN}=")),
                }
                for name in self._files.names(path)
            ]
        self._edit(table, drop=drop, add=new_folders)
        return self._scan(table, new_folders)

    def _edit(
        self, table: Table, drop: Collection[dict] = (), add: Collection[dict] = ()
    ) -> None:
        dropped_locations = set(map(self._location, drop))
        with self._lock:
            retained_folders = [
                folder
                for folder in self._folders(table)
                if self._location(folder) not in dropped_locations
            ]
            entry = {
                "schema": table.schema.jsonValue(),
                "folders": [*retained_folders, *add],
            }
            self._manifest["tables"][table.qualified_name] = entry


class Warehouse(Snapshot):
    """The latest snapshot under `root` when opened, advanced by its own commits and by `refresh`.

    Supports one writer at a time and any number of readers. If `root` is omitted, a new scratch location is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._files = Folder(spark, root or new_scratch_path(spark, "warehouse"))
        self.version = 0
        super().__init__(spark, self._files.uri, self._load(0))
        self.refresh()

    def refresh(self) -> None:
        """Load the latest snapshot. Versions are contiguous, so exponential search avoids listing all manifests."""
        latest_version, step = self.version, 1
        while step:
            if self._files.holds(_manifest_name(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self.version:
            self.version, self._manifest = latest_version, self._load(latest_version)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the block's changes atomically on exit. Nothing is committed if the block raises."""
        pending = Commit(self, self._files)
        yield pending
        self._save(pending._manifest)

    def start_from(self, inputs: InputReader, *tables: Table) -> Warehouse:
        """Initialize each unpopulated table in `tables` by pointing it at the input table of the same name.

        No data is copied, so this suits tables that the job is about to overwrite.
        """
        with self.commit() as commit:
            for table in tables:
                if not commit.locations(table):
                    commit.adopt(table, inputs.path(table))
        return self

    def as_of(self, version: int) -> Snapshot:
        return Snapshot(self.spark, self.root, self._load(version))

    def roll_back(self, version: int) -> None:
        """Restore an earlier snapshot by committing it as a new version."""
        self._save(self._load(version))

    def expired_folders(self, keep_from: int) -> list[str]:
        """Return folders referenced only by snapshots before version `keep_from`. Deletion is left to the caller."""

        def get_referenced_paths(versions: range) -> set[str]:
            tables = (
                table
                for version in versions
                for table in self._load(version)["tables"].values()
            )
            return {
                folder["path"]
                for table in tables
                for folder in table["folders"]
                if "path" in folder
            }

        keep_from = min(keep_from, self.version)
        expired = get_referenced_paths(range(keep_from)) - get_referenced_paths(
            range(keep_from, self.version + 1)
        )
        return [f"{self.root}/{path}" for path in sorted(expired)]

    def _load(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"tables": {}, "progress": {}}
        return json.loads(self._files.read_text(_manifest_name(version)))

    def _save(self, manifest: dict[str, Any]) -> None:
        if manifest == self._manifest:
            return
        try:
            self._files.write_new(
                _manifest_name(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} moved past version {self.version} during this commit"
            ) from error
        self.version += 1
        self._manifest = manifest


def _find_compaction_groups(
    folders: list[dict], key_func: Callable[[dict], Any]
) -> list[tuple[Any, list[dict]]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key_func(folder)].append(folder)
    return [
        (key, group) for key, group in groups.items() if len(group) >= MERGED_AT_ONCE
    ]


def _manifest_name(version: int) -> str:
    return f"{MANIFEST_DIR}/{version:010d}.json"
