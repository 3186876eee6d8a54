"""File formats, configured so that values round-trip unchanged."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Format:
    """A Spark data source and its options. ``indexed`` leaves the first column's header empty."""

    source: str
    options: Mapping[str, str | bool] = field(default_factory=dict)
    indexed: bool = False

    def write(self, df: DataFrame, path: str, partition_by: str | None = None) -> None:
        """Write a DataFrame to a new directory. Fails if the path already exists."""
        if self.indexed:
            df = df.toDF("", *df.columns[1:])
        df.write.options(**self.options).save(
            path, self.source, partitionBy=partition_by
        )

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType | str,
        **options: str
    ) -> DataFrame:
        """Read files or directories with an explicit schema."""
        return spark.read.load(paths, self.source, schema, **self.options, **options)


# RFC 4180. By default Spark trims values, escapes with a backslash and rewrites line endings.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}

PARQUET = Format("parquet")
CSV = Format("csv", _CSV_OPTIONS)
INDEXED_CSV = Format("csv", _CSV_OPTIONS, indexed=True)
JSON_LINES = Format("json", {"ignoreNullFields": False, "mode": "FAILFAST"})
