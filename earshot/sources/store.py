"""Versioned Parquet tables with atomic multi-table commits.

Data is only ever written to new directories. A commit becomes visible when its numbered manifest, which lists
the directories of every table, is created, so an interrupted job leaves the previous version intact.
A store supports one writer at a time and never deletes data.
"""

import json
import re
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from earshot.session import run_concurrently
from earshot.sources.files import Location

MergeFunction = Callable[[DataFrame], DataFrame]

# Tiered compaction: this many increments at one level are compacted into one at the next level. This keeps
# the directory count and write amplification low, and the base table is never rewritten.
INCREMENTS_PER_COMPACTION = 8


class ManifestEntry(TypedDict):
    """A table's manifest entry: its schema and the compaction level of each directory (None for the base)."""

    schema: dict[str, Any]
    folders: dict[str, int | None]


class VersionedStore:
    """A directory of named tables as of ``version``, which defaults to the latest when the store is opened.

    Increments are appended without rewriting existing data. ``merges`` maps a table to the function that
    merges its increments into final rows, such as a sum by key; it must accept its own output as input.
    ``partitions`` maps a table to its partition column. ``orders`` maps a table to its sort column, so that
    selective filters on that column skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        merges: Mapping[str, MergeFunction] | None = None,
        partitions: Mapping[str, str] | None = None,
        orders: Mapping[str, str] | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._merges = dict(merges or {})
        self._partitions = dict(partitions or {})
        self._orders = dict(orders or {})
        self._manifest = self._load(
            max(self.versions(), default=0) if version is None else version
        )

    @property
    def version(self) -> int:
        """The current version number, incremented by each commit; 0 for a new store."""
        return self._manifest["version"]

    @property
    def info(self) -> dict[str, Any]:
        """The JSON metadata stored in the manifest."""
        return dict(self._manifest["info"])

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    def versions(self) -> list[int]:
        """Return all committed versions, oldest first."""
        file_names = Location(self.spark, f"{self.path}/_versions").names()
        return sorted(
            int(match[1])
            for name in file_names
            if (match := re.fullmatch(r"(\d+)\.json", name))
        )

    def folders(self, name: str) -> list[str]:
        """Return the Parquet directories that make up a table."""
        return [
            f"{self.path}/{name}/{folder}" for folder in self._entry(name)["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories from other versions or incomplete commits, for external retention cleanup."""
        return [
            f"{self.path}/{name}/{folder}"
            for name, entry in self._manifest["tables"].items()
            for folder in Location(self.spark, f"{self.path}/{name}").names()
            if folder not in entry["folders"]
        ]

    def increments(self, name: str) -> DataFrame:
        """Read a table's stored rows without applying its merge function."""
        return self._scan(name, self._entry(name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows, merging increments on read."""
        df = self.increments(name)
        return self.merge(name, df) if len(self.folders(name)) > 1 else df

    def merge(self, name: str, df: DataFrame) -> DataFrame:
        """Apply the table's merge function to ``df``, if one is configured."""
        return self._merges[name](df) if name in self._merges else df

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        add: Mapping[str, DataFrame] | None = None,
        info: Mapping[str, Any] | None = None,
        check: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> None:
        """Atomically overwrite the tables in ``replace`` and append the increments in ``add``.

        Each increment must already be merged. ``check`` receives the changed tables after they are written
        but before they become visible, and can abort the commit by raising.
        """
        writes = {
            name: partial(self._write, name, df, {}, None)
            for name, df in (replace or {}).items()
        }
        writes |= {
            name: partial(self._extend, name, df) for name, df in (add or {}).items()
        }
        new_entries = dict(zip(writes, run_concurrently(self.spark, writes.values())))
        if check:
            check(
                {name: self._scan(name, entry) for name, entry in new_entries.items()}
            )
        manifest = {
            "version": self.version + 1,
            "tables": {**self._manifest["tables"], **new_entries},
            "info": {**self.info, **(info or {})},
        }
        manifest_json = json.dumps(manifest)
        self._manifest_file(manifest["version"]).create_text(manifest_json)
        self._manifest = json.loads(manifest_json)

    def _extend(self, name: str, df: DataFrame) -> ManifestEntry:
        """Append an increment, compacting each level that reaches ``INCREMENTS_PER_COMPACTION`` as a result."""
        folder_levels, level = (
            dict(self._entry(name)["folders"]) if name in self else {}
        ), 0
        while (
            len(
                to_compact := [
                    folder for folder in folder_levels if folder_levels[folder] == level
                ]
            )
            >= INCREMENTS_PER_COMPACTION - 1
        ):
            existing_df = self._scan(
                name,
                {
                    **self._entry(name),
                    "folders": {
                        folder: folder_levels.pop(folder) for folder in to_compact
                    },
                },
            )
            df, level = existing_df.unionByName(df), level + 1
        return self._write(
            name, self.merge(name, df) if level else df, folder_levels, level
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        folder_levels: Mapping[str, int | None],
        level: int | None,
    ) -> ManifestEntry:
        folder = f"commit=v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        if sort_column := self._orders.get(name):
            # Level-0 increments are small, so range partitioning is deferred to compaction. The hash splits hot keys.
            partitioned_df = (
                df
                if level == 0
                else df.repartitionByRange(sort_column, xxhash64(*df.columns))
            )
            df = partitioned_df.sortWithinPartitions(sort_column)
        df.write.parquet(
            f"{self.path}/{name}/{folder}", partitionBy=self._partitions.get(name)
        )
        return {
            "schema": df.schema.jsonValue(),
            "folders": {**folder_levels, folder: level},
        }

    def _entry(self, name: str) -> ManifestEntry:
        if name not in self:
            raise LookupError(f"No table {name!r} has been committed to {self.path}")
        return self._manifest["tables"][name]

    def _scan(self, name: str, entry: ManifestEntry) -> DataFrame:
        table_path = f"{self.path}/{name}"
        schema = StructType.fromJson(entry["schema"])
        folders = [f"{table_path}/{folder}" for folder in entry["folders"]]
        # Use a single directory as its own basePath, so partition discovery cannot shadow a data column named ``commit``.
        reader = self.spark.read.schema(schema).option(
            "basePath", folders[0] if len(folders) == 1 else table_path
        )
        return reader.parquet(*folders).select(
            *(f"`{column.replace('`', '``')}`" for column in schema.names)
        )

    def _load(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"version": 0, "tables": {}, "info": {}}
        return json.loads(self._manifest_file(version).read_text())

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version:06d}.json")
