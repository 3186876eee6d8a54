"""Merge-on-read upserts whose cost scales with the size of the change rather than the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rosterloom.operators.entities import dedup_keep_last
from rosterloom.sources.tables import Table, create_empty_df


class KeyedTable:
    """A table with one row per key.

    Changes are appended, and reads keep the latest row per key, ordered by ``newest_by`` (if given)
    and then by write order. Compaction runs when the folder count exceeds ``max_folders``.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType | str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_folders: int = 16,
    ):
        self.table = table
        self.schema = schema
        self.keys = keys
        self.newest_by = newest_by
        self.max_folders = max_folders

    def marks(self) -> dict:
        return self.table.marks()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on its key columns."""
        num_folders = len(self.table.folders())
        if not num_folders:
            return create_empty_df(self.table.spark, self.schema)
        df = self.table.read()
        columns = df.drop("_version", "_alive").columns
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if num_folders > 1:
            df = self._last_rows(df)
        return df.filter("_alive").select(*columns)

    def upsert(
        self, updates: DataFrame, delete: DataFrame | None = None, **marks
    ) -> None:
        """Delete the rows in ``delete`` and upsert ``updates`` (one row per key) in one commit."""
        version = self.table.version()
        changes = self._stamped(updates, version)
        if delete is not None and version:
            changes = changes.unionByName(self._stamped(delete, version, alive=False))
        self.table.append(changes, **marks)
        if len(self.table.folders()) > self.max_folders:
            self._compact()

    def _compact(self) -> None:
        # The base folder holds most of the table, so rewrite it only once the deltas are as large.
        if 2 * self.table.read(skip=1).count() < self.table.read().count():
            self.table.rewrite(self._last_rows, skip=1)
        else:
            self.table.rewrite(lambda df: self._last_rows(df).filter("_alive"))

    def _last_rows(self, df: DataFrame) -> DataFrame:
        return dedup_keep_last(df, self.keys, [*self.newest_by, "_version", "_alive"])

    @staticmethod
    def _stamped(df: DataFrame, version: int, alive: bool = True) -> DataFrame:
        return df.withColumns({"_version": lit(version), "_alive": lit(alive)})
