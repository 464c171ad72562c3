"""Storage for a job's output tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from trendmill.folders import make_folder, new_folder_path, path_exists
from trendmill.runtime import run_concurrently, parquet_writer

log = logging.getLogger(__name__)

# RFC 4180 CSV with whitespace trimming disabled, so strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". The reader can distinguish them only
# if nullValue is set to something else.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": True, "nullValue": "\x00"}


class ResultStore:
    """Stores each output table in its own subfolder. Writes overwrite, so reruns are idempotent.

    If no ``path`` is given, tables go to a new folder named after ``job`` in the shared folder.
    """

    def __init__(self, spark: SparkSession, path: str | None, job: str = "results"):
        self.spark = spark
        self.root = path.rstrip("/") if path else new_folder_path(spark, job)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a job has written the named table to this store."""
        return path_exists(self.spark, self.path(f"_tables/{name}"))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this store."""
        return self.spark.read.parquet(self.path(name))

    def claim(self, name: str) -> str:
        """Reserve and return a table's path. Raise if it exists but no job created it."""
        marker = self.path(f"_tables/{name}")
        if not path_exists(self.spark, marker):
            if path_exists(self.spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} is in the way and is no result table."
                )
            make_folder(self.spark, marker)
        return self.path(name)

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        self._write(name, parquet_writer(rows), partition_by)
        saved_df = self.spark.read.schema(rows.schema).parquet(self.path(name))
        return saved_df.select(*rows.columns) if partition_by else saved_df

    def save_csv(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as CSV files with headers and read it back."""
        self._write(
            name, rows.write.format("csv").options(**_CSV_OPTIONS), partition_by
        )
        reader = self.spark.read.schema(rows.schema).options(**_CSV_READ_OPTIONS)
        return reader.csv(self.path(name)).select(*rows.columns)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent Parquet tables concurrently and read them back."""
        saved_dfs = run_concurrently(
            self.spark, lambda table: self.save(*table), tables.items()
        )
        return dict(zip(tables, saved_dfs, strict=True))

    def _write(
        self, name: str, writer: DataFrameWriter, partition_by: Sequence[str]
    ) -> None:
        log.info("Writing %s", self.path(name))
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.save(self.claim(name), partitionBy=list(partition_by) or None)
