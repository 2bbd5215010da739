"""File-based tables with crash-safe overwrites and upserts.

Spark's overwrite mode deletes before it writes, so a failed job loses the table. These tables stage
new files in a directory under `_versions` and track the active directories in a numbered commit log
under `_commits`. Nothing is ever deleted. Each table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.sources import storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedFolder:
    """A set of data directories with a commit log that tracks which ones are active."""

    spark: SparkSession
    path: str

    def head(self) -> tuple[int, dict]:
        """Return the latest commit's version and contents, or `(0, {})` if there are no commits."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._record(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest:
            return 0, {}
        return latest, json.loads(storage.read_text(self.spark, self._record(latest)))

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed writes. Do not call during a write."""
        _, commit = self.head()
        used = {*commit.get("folders", []), commit.get("draft")}
        names = storage.list_folder(self.spark, self._inside("_versions"))
        unused = sorted(
            map(self._inside, {f"_versions/{name}" for name in names} - used)
        )
        return [
            folder for folder in unused if storage.size_in_bytes(self.spark, folder)
        ]

    def _record(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _commit(self, base_version: int, **contents) -> None:
        storage.create_text(
            self.spark, self._record(base_version + 1), json.dumps(contents)
        )

    def _new_folder(self) -> str:
        return f"_versions/{uuid.uuid4().hex[:16]}"

    def _inside(self, folder: str) -> str:
        return f"{self.path}/{folder}"


@dataclass(frozen=True)
class Table(VersionedFolder):
    """A directory of data files with an explicit schema.

    The table is always a plain directory that any tool can read. An overwrite is staged and then
    swapped in, and the previous data is kept as a version. During the swap, the latest commit points
    `read` and the next writer to the directory that holds the remaining rows.
    """

    schema: StructType
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        """Reader options that enable recursive file lookup for unpartitioned tables."""
        return {} if self.partition_by else {"recursiveFileLookup": "true"}

    def partition_name(self, *values) -> str:
        """The relative folder of a partition, such as year=2020/month=1."""
        levels = zip(self.partition_by, values, strict=True)
        return "/".join(
            f"{key}={NULL_PARTITION if v is None else v}" for key, v in levels
        )

    def partition_of_row(self) -> Column:
        """Return a column expression that computes `partition_name` for each row."""
        levels = [
            F.concat(
                F.lit(f"{key}="),
                F.coalesce(F.col(key).cast("string"), F.lit(NULL_PARTITION)),
            )
            for key in self.partition_by
        ]
        return F.concat_ws("/", *levels)

    def read(self, *extra_cols: str) -> DataFrame:
        """Read the table (empty before the first write). `extra_cols` can add `_metadata` columns."""
        folders = self.path, *map(self._inside, self.head()[1].get("folders", []))
        return reduce(
            DataFrame.union, (self._scan(folder, *extra_cols) for folder in folders)
        )

    def stream(self) -> DataFrame:
        """Read the table's existing and newly appended rows as a stream."""
        self._require_plain_folder()
        storage.make_folder(self.spark, self.path)
        # Micro-batches put partition columns last, and the stream matches columns by position.
        columns = sorted(
            self.schema, key=lambda column: column.name in self.partition_by
        )
        reader = self.spark.readStream.format(self.format).schema(StructType(columns))
        return reader.load(self.path, **self.read_options).selectExpr(
            *self.schema.names
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the table with exactly-once semantics."""
        self._require_plain_folder()
        return self._configured(self._arranged(df).writeStream).option(
            "path", self.path
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table as new files."""
        self.settle()
        self._configured(self._arranged(df).write).mode("append").save(self.path)

    def batch(self, batch_id: int | str) -> "Table":
        """Return a table over the subdirectory where `append_once` writes the given batch."""
        return replace(self, path=self._inside(f"batch_no={batch_id}"))

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return storage.exists(self.spark, self.path)

    def append_once(self, df: DataFrame, batch_id: int | str) -> "Table":
        """Idempotently write a batch to its own subdirectory and return a table over it."""
        self.settle()
        batch_table = self.batch(batch_id)
        if not batch_table.exists():
            with storage.drafting(self.spark, batch_table.path) as staging_path:
                self._configured(self._arranged(df).write).save(staging_path)
        return batch_table

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        with self.replacing() as staging_table:
            staging_table.append(df)

    @contextmanager
    def replacing(self, partitions: Iterable[str] | None = None) -> Iterator["Table"]:
        """Yield an empty staging table that replaces this table, or the given partitions, on exit.

        Staged data becomes visible to readers only if the block succeeds. Files in all other
        partitions are left untouched.
        """
        version = self.settle()
        staging_folder = self._new_folder()
        backup_folder = self._new_folder()
        yield replace(self, path=self._inside(staging_folder))
        partition_names = None if partitions is None else list(partitions)
        self._commit(
            version,
            folders=[backup_folder],
            draft=staging_folder,
            partitions=partition_names,
        )
        self.settle()

    def settle(self) -> int:
        """Complete any pending overwrite and return the latest commit version."""
        if storage.exists(self.spark, self._inside("_spark_metadata")):
            raise ValueError(
                f"{self.path} belongs to a stream; write batch results elsewhere"
            )
        version, commit = self.head()
        if not commit:
            return version
        (folder,), partition_names = commit["folders"], commit["partitions"]
        if "draft" in commit:
            self._move(partition_names, self.path, self._inside(folder))
            self._commit(version, folders=[commit["draft"]], partitions=partition_names)
        else:
            self._move(partition_names, self._inside(folder), self.path)
            self.update_catalog()
            self._commit(version)
        return self.settle()

    def declared_as(self, name: str) -> None:
        """Record that a catalog table points to this directory, so it can be kept in sync."""
        if not storage.exists(self.spark, self._inside(f"_declared/{name}")):
            storage.create_text(self.spark, self._inside(f"_declared/{name}"), "")

    def update_catalog(self) -> None:
        """Refresh the files and partitions of the catalog tables that point to this directory."""
        table_names = storage.list_folder(self.spark, self._inside("_declared"))
        for name in table_names:
            if not name.startswith(".") and self.spark.catalog.tableExists(name):
                if self.partition_by:
                    self.spark.catalog.recoverPartitions(name)
                self.spark.catalog.refreshTable(name)

    def _move(self, names: list[str] | None, source: str, target: str) -> None:
        if names is None:
            names = [
                name
                for name in storage.list_folder(self.spark, source)
                if name[0] not in "._"
            ]
        for name in names:
            if storage.exists(self.spark, f"{source}/{name}"):
                storage.move(self.spark, f"{source}/{name}", f"{target}/{name}")

    def _scan(self, folder: str, *extra_cols: str) -> DataFrame:
        paths = [folder] if storage.exists(self.spark, folder) else []
        reader = self.spark.read.format(self.format).schema(self.schema)
        return reader.load(paths, **self.read_options).selectExpr(
            *self.schema.names, *extra_cols
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Apply the schema and rebalance into few tasks per partition, splitting skewed ones."""
        df = df.to(self.schema)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _configured(self, writer):
        writer = writer.format(self.format).options(**self.write_options)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _require_plain_folder(self) -> None:
        if self.head()[0]:
            raise ValueError(
                f"{self.path} has been replaced by a batch job and cannot be streamed"
            )


@dataclass(frozen=True)
class KeyedTable(VersionedFolder):
    """A merge-on-read Parquet table with one row per key, updated by upserts.

    `merge` combines rows with the same `keys` and must be commutative and associative. Upserts write
    only the changed keys and reads merge only those, so both costs scale with the changes rather
    than the table. A directory is compacted with the newer ones once their total size reaches its
    own, which keeps the directory count low and write amplification logarithmic.
    """

    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self.head()[1].get("folders", []))

    def upsert(self, changes: DataFrame, source: str, batch_id: int = 0) -> bool:
        """Upsert the next batch from `source`. Skip it and return False if already applied."""
        version, commit = self.head()
        last_batch_ids = commit.get("applied", {})
        if batch_id <= last_batch_ids.get(source, -1):
            return False
        folders = self._folded(
            [*commit.get("folders", []), self._stage(self.merge(changes))]
        )
        self._commit(
            version, folders=folders, applied=last_batch_ids | {source: batch_id}
        )
        return True

    def _folded(self, folders: list[str]) -> list[str]:
        sizes = [
            storage.size_in_bytes(self.spark, self._inside(folder))
            for folder in folders
        ]
        for start in range(len(folders) - 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return [
                    *folders[:start],
                    self._stage(self.merge(self._scan(folders[start:]))),
                ]
        return folders

    def _merged(self, folders: list[str]) -> DataFrame:
        """Merge deltas into the base. Spark broadcasts small deltas' keys to avoid shuffling it."""
        base = self._scan(folders[:1])
        if len(folders) < 2:
            return base
        delta_keys = self._scan(folders[1:]).select(*self.keys).distinct()
        join_cond = [base[key].eqNullSafe(delta_keys[key]) for key in self.keys]
        merged = self.merge(
            base.join(delta_keys, join_cond, "semi").union(self._scan(folders[1:]))
        )
        return base.join(delta_keys, join_cond, "anti").union(
            merged.selectExpr(*self.schema.names)
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._inside, folders))

    def _stage(self, df: DataFrame) -> str:
        folder = self._new_folder()
        df.to(self.schema).write.parquet(self._inside(folder))
        return folder
