"""Named Parquet tables under one root, updated using the write-audit-publish pattern.

Overwriting a Parquet directory is not atomic, and a job cannot read the table it is overwriting.
Every write therefore goes to a new directory, and a small versioned JSON manifest lists each
table's directories. A job commits its changes atomically by writing the next manifest. If it stops
before that, the published tables are unchanged. Active readers keep the snapshot they started with.

Upserts are merge-on-read and leave existing files untouched: new rows are written as a patch, and
reads filter out rows superseded by later patches. `compact` merges patches into new base files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConcurrentChangeError, MissingTableError
from tallyhouse.model import ddl
from tallyhouse.operators.combining import anti_join
from tallyhouse.operators.sizing import estimate_size_bytes, can_broadcast
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import new_scratch_path

_PUBLISHED_DIR = "_published"
_FINISHED_DIR = "_finished"
_PUBLISH_LOCK = Lock()

# Metadata columns on patch rows: the patch sequence number, and whether the row is an upsert or an append.
_PATCH_COLUMNS = {"_patch": "int", "_replaces": "boolean"}

# Merge patches into one at this threshold to keep the manifest small for streaming jobs.
_MOST_PATCHES = 50


@dataclass(frozen=True)
class TableVersion:
    """One version of a table: its schema, data paths relative to the root, and job metadata.

    `patches` lists patch directories, oldest first, whose rows supersede earlier rows with the same `patch_key`.
    """

    columns: dict[str, str]
    paths: list[str]
    notes: dict[str, Any] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    patch_key: list[str] = field(default_factory=list)


class TableSet:
    """A point-in-time snapshot of a warehouse's tables."""

    def __init__(
        self, spark: SparkSession, root: str, versions: Mapping[str, TableVersion]
    ):
        self.spark = spark
        self.root = root
        self.versions = dict(versions)

    def __contains__(self, name: str) -> bool:
        return name in self.versions

    def read(self, name: str) -> DataFrame:
        version = self._version(name)
        base_df = self._scan(version.columns, version.paths)
        if not version.patches:
            return base_df
        upserts_df = self._scan(
            version.columns | _PATCH_COLUMNS, version.patches
        ).where("_replaces")
        unchanged_df = anti_join(base_df, upserts_df.select(*version.patch_key))
        return unchanged_df.unionByName(
            self._patches_in_force(version).drop(*_PATCH_COLUMNS)
        )

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata recorded by the job that wrote the table."""
        return self._version(name).notes

    def patch_rows(self, name: str) -> int:
        """Count the rows in the table's patches."""
        version = self._version(name)
        return (
            self._scan(version.columns, version.patches).count()
            if version.patches
            else 0
        )

    def is_heavily_patched(self, name: str, max_ratio: float) -> bool:
        """Return whether the patches are too large to broadcast and exceed `max_ratio` of the base files' size."""
        version = self._version(name)
        if not version.patches:
            return False
        base_df, patch_df = (
            self._scan(version.columns, paths)
            for paths in (version.paths, version.patches)
        )
        return not can_broadcast(patch_df) and estimate_size_bytes(
            patch_df
        ) > max_ratio * estimate_size_bytes(base_df)

    def _version(self, name: str) -> TableVersion:
        if name not in self.versions:
            raise MissingTableError(f"{self.root} has no table {name}")
        return self.versions[name]

    def _patches_in_force(self, version: TableVersion) -> DataFrame:
        latest_upsert_sql = f"max(IF(_replaces, _patch, 0)) OVER (PARTITION BY {', '.join(version.patch_key)})"
        patch_df = self._scan(version.columns | _PATCH_COLUMNS, version.patches)
        if len(version.patches) == 1:
            return patch_df
        return (
            patch_df.withColumn("_latest", F.expr(latest_upsert_sql))
            .where("_patch >= _latest")
            .drop("_latest")
        )

    def _scan(self, columns: Mapping[str, str], paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(ddl(columns)).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )


class Release(TableSet):
    """An open transaction that can read its own writes, which stay invisible to others until published."""

    def __init__(self, published: TableSet):
        super().__init__(published.spark, published.root, published.versions)
        self.published = published

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or replace the table with the data and schema of `df`."""
        self.versions[name] = TableVersion(dict(df.dtypes), [self._write(name, df)])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def replace_with_part(
        self,
        name: str,
        columns: Sequence[str],
        df: DataFrame,
        partition_column: str,
        partition_value: str,
    ) -> DataFrame:
        """Write `df` once, partitioned by `partition_column`, and use the `partition_value` partition as the table.

        Returns all written rows so that the caller can process the other partitions.
        """
        path = f"{name}/{uuid4().hex}"
        partition_dir = f"{partition_column}={partition_value}"
        df.write.parquet(f"{self.root}/{path}", partitionBy=partition_column)
        if Folder(self.spark.sparkContext, f"{self.root}/{path}").contains(
            partition_dir
        ):
            self.versions[name] = TableVersion(
                dict(df.select(*columns).dtypes), [f"{path}/{partition_dir}"]
            )
        else:
            self.replace(name, df.select(*columns).limit(0))
        return self._scan(dict(df.dtypes), [path])

    def reload(self, name: str, df: DataFrame) -> None:
        """Truncate and reload an existing table, preserving its column names, order and types."""
        columns = self._version(name).columns
        self.versions[name] = TableVersion(
            columns, [self._write(name, _cast_to_schema(df, columns))]
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without rewriting existing files, creating the table if needed.

        Columns are matched by name. A column missing from either side is filled with nulls.
        """
        version = self._widened_for(name, df)
        if version.patches:
            self._add_patch(name, version, df, replaces=False)
        else:
            path = self._write(name, _cast_to_schema(df, version.columns))
            self.versions[name] = replace(version, paths=[*version.paths, path])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df`, replacing all existing rows with the same key (null-safe). Only `df` is written."""
        if name not in self:
            return self.replace(name, df)
        if self.versions[name].patch_key not in ([], list(key)):
            self.compact(name)
        self._add_patch(
            name,
            replace(self._widened_for(name, df), patch_key=list(key)),
            df,
            replaces=True,
        )

    def compact(self, name: str, ordered_by: Sequence[str] = ()) -> None:
        """Rewrite a table into evenly sized files with its patches applied, to speed up reads.

        Args:
            ordered_by: A unique key to sort by. Each file then covers one key range, which enables data skipping.
        """
        df = self.read(name)
        path = self._write(
            name, df.orderBy(*ordered_by) if ordered_by else df.hint("rebalance")
        )
        self.versions[name] = TableVersion(
            self.versions[name].columns, [path], self.notes(name)
        )

    def note(self, name: str, **notes: Any) -> None:
        """Attach JSON-serializable metadata to a table. Replacing or reloading the table clears it."""
        version = self._version(name)
        self.versions[name] = replace(version, notes={**version.notes, **notes})

    def adopt(self, tables: TableSet, names: Sequence[str] | None = None) -> None:
        """Register tables already written under the same root, optionally limited to `names`."""
        self.versions.update(
            {name: tables.versions[name] for name in names or tables.versions}
        )

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{name}/{uuid4().hex}"
        df.write.parquet(f"{self.root}/{path}")
        return path

    def _widened_for(self, name: str, df: DataFrame) -> TableVersion:
        version = self.versions.get(name, TableVersion({}, []))
        new_columns = {
            column: dtype
            for column, dtype in df.dtypes
            if column not in version.columns
        }
        return replace(version, columns=version.columns | new_columns)

    def _add_patch(
        self, name: str, version: TableVersion, df: DataFrame, *, replaces: bool
    ) -> None:
        patches = version.patches
        if len(patches) >= _MOST_PATCHES:
            patches = [
                self._write(
                    name, self._patches_in_force(version).withColumn("_patch", F.lit(0))
                )
            ]
        metadata_columns = {"_patch": F.lit(len(patches)), "_replaces": F.lit(replaces)}
        path = self._write(
            name, _cast_to_schema(df, version.columns).withColumns(metadata_columns)
        )
        self.versions[name] = replace(version, patches=[*patches, path])


class Warehouse:
    """The tables published under `root`, on any file system that Spark supports."""

    def __init__(
        self, spark: SparkSession, root: str, manifest_dir: str = _PUBLISHED_DIR
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._listings = Folder(spark.sparkContext, f"{self.root}/{manifest_dir}")
        self._known = 0

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, or an empty one in scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def tables(self) -> TableSet:
        """Return a snapshot of the currently published tables, unaffected by later releases."""
        return TableSet(self.spark, self.root, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.tables().read(name)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Open a transaction and publish its changes atomically on exit, unless the block raises."""
        release = Release(self.tables())
        yield release
        base_versions = release.published.versions
        changed = {
            name: version
            for name, version in release.versions.items()
            if version != base_versions.get(name)
        }
        if changed:
            self._publish(changed, base_versions)

    def work_in_progress(self) -> Warehouse:
        """Return a warehouse with the same root and separate manifests, for completed but unpublished tables."""
        return type(self)(self.spark, self.root, _FINISHED_DIR)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        tables = self.tables()
        for name in tables.versions:
            tables.read(name).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List orphaned directories left by superseded versions and interrupted jobs.

        The library never deletes them because it cannot tell whether they have active readers or writers.
        """
        table_versions = [
            *self.tables().versions.items(),
            *self.work_in_progress().tables().versions.items(),
        ]
        referenced = {
            path.split("/")[1]
            for _, version in table_versions
            for path in version.paths + version.patches
        }
        return sorted(
            f"{self.root}/{name}/{folder}"
            for name in dict(table_versions)
            for folder in Folder(self.spark.sparkContext, f"{self.root}/{name}").names()
            if folder not in referenced
        )

    def _latest(self) -> tuple[int, dict[str, TableVersion]]:
        """Return the latest manifest's ID and table versions. IDs are contiguous, allowing exponential search."""
        manifest_id, step = self._known, 1
        while step:
            if self._listings.contains(_format_manifest_name(manifest_id + step)):
                manifest_id, step = manifest_id + step, step * 2
            else:
                step //= 2
        self._known = manifest_id
        manifest = (
            json.loads(self._listings.read_text(_format_manifest_name(manifest_id)))
            if manifest_id
            else {}
        )
        return manifest_id, {
            name: TableVersion(**version) for name, version in manifest.items()
        }

    def _publish(
        self,
        changed: Mapping[str, TableVersion],
        base_versions: Mapping[str, TableVersion],
    ) -> None:
        with _PUBLISH_LOCK:
            while True:
                manifest_id, current_versions = self._latest()
                conflicts = [
                    name
                    for name in changed
                    if current_versions.get(name) != base_versions.get(name)
                ]
                if conflicts:
                    raise ConcurrentChangeError(
                        f"another job has changed {', '.join(conflicts)}"
                    )
                manifest = {
                    name: asdict(version)
                    for name, version in {**current_versions, **changed}.items()
                }
                if self._listings.add_text(
                    _format_manifest_name(manifest_id + 1),
                    json.dumps(manifest, indent=1),
                ):
                    return


def _format_manifest_name(manifest_id: int) -> str:
    return f"{manifest_id:09d}.json"


def _cast_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    source_columns = {name: f"`{name}`" for name in df.columns}
    casts = (
        f"CAST({source_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in columns.items()
    )
    return df.selectExpr(*casts)
