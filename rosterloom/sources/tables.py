"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to
a new directory, and a small manifest then lists the directories that make up the table::

    roster/_data/3f2a.../part-00000.parquet
    roster/_commits/00000004.json

An interrupted job leaves a directory that no manifest references, so readers keep seeing the old
version. Nothing is ever deleted: :meth:`Table.unused_folders` lists what a retention job may
expire. Each table supports one writer at a time.

The tables in ``OUTPUTS`` are also published at a fixed path for downstream consumers.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterloom.sources.files import Journal, list_names, move
from rosterloom.sources.formats import PARQUET, Format
from rosterloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

OUTPUTS = (
    "roster",
    "stats",
    "curated",
    "curated_csv",
    "athlete_documents",
    "cards_csv",
)


def create_small_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


class Table:
    """A versioned table. Commits can carry ``marks``: metadata such as the last batch id."""

    def __init__(self, spark: SparkSession, path: str, format: Format = PARQUET):
        self.spark = spark
        self.path = path
        self.format = format
        self._commits = Journal(spark, f"{self._home()}/_commits")

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return len(self._commits)

    def marks(self) -> dict:
        return self._manifest(self.version())["marks"]

    def folders(self) -> list[str]:
        """List the current data directories. Any Parquet, CSV or JSON reader can open them."""
        return [
            self._located(name) for name in self._manifest(self.version())["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """List directories of old versions and uncommitted writes, including those in progress."""
        referenced = {
            name.split("/")[0] for name in self._manifest(self.version())["folders"]
        }
        names = list_names(self.spark, f"{self._home()}/_data")
        return [self._located(name) for name in names if name not in referenced]

    def read(
        self, if_absent: StructType | str | None = None, skip: int = 0
    ) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame.

        Fails before the first commit, unless ``if_absent`` provides a schema for an empty result.
        ``skip`` excludes that many of the oldest data directories.
        """
        version = self.version()
        if version:
            manifest = self._manifest(version)
            return self._scan(
                manifest["folders"][skip:], StructType.fromJson(manifest["schema"])
            )
        if if_absent is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return create_empty_df(self.spark, if_absent)

    def stage(self, df: DataFrame, partition_by: str | None = None) -> "Draft":
        """Write rows without committing them, so they can be validated before readers see them."""
        version, name = self.version(), uuid.uuid4().hex
        self.format.write(df, self._located(name), partition_by)
        folders = [name]
        if partition_by:
            folders = [
                f"{name}/{partition}"
                for partition in list_names(self.spark, self._located(name))
            ]
        return Draft(self, version, folders, df.schema)

    def replace(self, df: DataFrame, **marks) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        staged = self.stage(df)
        staged.commit(**marks)
        return staged.read()

    def append(self, df: DataFrame, **marks) -> None:
        """Append rows to the table."""
        staged = self.stage(df)
        staged.commit(keep=self._manifest(staged.version)["folders"], **marks)

    def replace_partitions(self, df: DataFrame, column: str, **marks) -> None:
        """Overwrite the ``column`` partitions present in ``df``, leaving the others unchanged."""
        staged = self.stage(df, column)
        overwritten = {name.split("/")[1] for name in staged.folders}
        existing = self._manifest(staged.version)["folders"]
        staged.commit(
            keep=[name for name in existing if name.split("/")[1] not in overwritten],
            **marks,
        )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], skip: int = 0
    ) -> None:
        """Compact all but the oldest ``skip`` directories into one, applying ``transform``."""
        retained_folders = self._manifest(self.version())["folders"][:skip]
        self.stage(transform(self.read(skip=skip))).commit(keep=retained_folders)

    def _manifest(self, version: int) -> dict:
        return (
            self._commits.read(version - 1) if version else {"folders": [], "marks": {}}
        )

    def _commit(self, version: int, manifest: dict) -> None:
        self._commits.write(version, manifest)

    def _home(self) -> str:
        return self.path

    def _located(self, name: str) -> str:
        return f"{self._home()}/_data/{name}"

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        scans = []
        for parent, names in groupby(
            sorted(folders), lambda name: name.rpartition("/")[0]
        ):
            options = {"basePath": self._located(parent)} if parent else {}
            paths = [self._located(name) for name in names]
            scan = self.format.read(self.spark, paths, schema, **options)
            scans.append(scan.select(*schema.names) if parent else scan)
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, schema)
        )


class PublishedTable(Table):
    """A table whose current files are published directly under its path for external readers.

    Manifests and version directories are stored in a sibling ``_versions`` directory. A commit
    archives the previous version's files to their version directory, then moves the new ones in.
    Files that the table did not write are never touched.

    An external reader that lists the path during those moves sees a partial version, but never a
    mix of two. :meth:`read` always sees a complete version, and an interrupted publish is repaired
    by the next commit.
    """

    def folders(self) -> list[str]:
        return [self.path] if self.exists() else []

    def _home(self) -> str:
        parent, separator, name = self.path.rpartition("/")
        return f"{parent}{separator}_versions/{name}"

    def _commit(self, version: int, manifest: dict) -> None:
        super()._commit(version, manifest)
        unreferenced = set(self.unused_folders())
        # Published file names are prefixed with the name of their version directory.
        for published_name in list_names(self.spark, self.path):
            folder, _, name = published_name.partition("-")
            if self._located(folder) in unreferenced:
                move(
                    self.spark,
                    f"{self.path}/{published_name}",
                    f"{self._located(folder)}/{name}",
                )
        for folder in manifest["folders"]:
            for name in list_names(self.spark, self._located(folder)):
                move(
                    self.spark,
                    f"{self._located(folder)}/{name}",
                    f"{self.path}/{folder}-{name}",
                )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        published_folders = {
            name.partition("-")[0] for name in list_names(self.spark, self.path)
        }
        paths = [
            f"{self.path}/{folder}-*"
            for folder in folders
            if folder in published_folders
        ]
        return self.format.read(
            self.spark, [*paths, *map(self._located, folders)], schema
        )


@dataclass(frozen=True)
class Draft:
    """A staged write that has not yet been committed to its table."""

    table: Table
    version: int
    folders: list[str]
    schema: StructType

    def read(self) -> DataFrame:
        return self.table._scan(self.folders, self.schema)

    def commit(self, keep: list[str] | None = None, **marks) -> None:
        """Commit the rows. Fails if the table has changed since they were staged."""
        manifest = {
            "folders": [*(keep or []), *self.folders],
            "marks": self.table._manifest(self.version)["marks"] | marks,
            "schema": self.schema.jsonValue(),
        }
        self.table._commit(self.version, manifest)


class Store:
    """A directory of output tables. Defaults to a new directory in the shared scratch space.

    ``addresses`` maps tables in ``OUTPUTS`` to custom paths, which may be outside the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        addresses: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.addresses = dict(addresses or {})
        self.path = str(path) if path else new_scratch_path(spark)
        if unknown := self.addresses.keys() - OUTPUTS:
            raise ValueError(
                f"only {OUTPUTS} can have an address, not {sorted(unknown)}"
            )

    def table(self, name: str, format: Format = PARQUET) -> Table:
        path = str(self.addresses.get(name, f"{self.path}/{name}")).rstrip("/")
        return (PublishedTable if name in OUTPUTS else Table)(self.spark, path, format)

    def report(self, name: str, issues: DataFrame) -> DataFrame:
        """Overwrite a table of issues and log a warning if there are any."""
        stored = self.table(name).replace(issues)
        if not stored.isEmpty():
            log.warning(
                "found %s; see %s", name.replace("_", " "), self.table(name).path
            )
        return stored
